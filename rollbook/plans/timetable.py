"""Weekly meetings and predicates for detecting schedule conflicts.

A meeting is valid if it has a weekday and a positive duration within that day; ``end_minute`` is
exclusive. Duplicate meetings are dropped. The predicates compare the two sides of
:func:`rollbook.operators.pairs.join_pairs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    sequence,
)

from rollbook.plans.dimensions import inner_join_dimensions
from rollbook.plans.semesters import before
from rollbook.sources.records import Records

TIME_COLUMNS = ("weekday", "start_minute", "end_minute")
DATE_COLUMNS = ("season", "start_date", "end_date")

_MINUTES_PER_DAY = 1440
_PERIOD_MINUTES = 120


def valid_meetings(records: Records) -> DataFrame:
    """Return the valid, deduplicated meetings joined to their offering and term."""
    start = col("start_minute")
    end = col("end_minute")
    has_valid_time = col("weekday").between(1, 7) & (start >= 0) & (start < end)
    meetings = records["meetings"].filter(has_valid_time & (end <= _MINUTES_PER_DAY))
    distinct_meetings = meetings.select(
        "offering_id", "room_id", *TIME_COLUMNS
    ).distinct()
    return inner_join_dimensions(distinct_meetings, records, "term")


def dated_meetings(records: Records) -> DataFrame:
    """Return conflict candidates: meetings whose term has valid dates, with their ``season``."""
    return valid_meetings(records).join(
        assign_seasons(records).select("term_id", "season"), "term_id"
    )


def assign_seasons(records: Records) -> DataFrame:
    """Group overlapping terms into numbered seasons. The unpartitioned window covers only terms."""
    window = Window.orderBy("start_date", "term_id")
    return (
        records["terms"]
        .filter("start_date <= end_date")
        .withColumn("opens", col("start_date") > F.max("end_date").over(before(window)))
        .withColumn("season", count_if("opens").over(window))
        .select("term_id", *DATE_COLUMNS)
    )


def meeting_periods() -> Column:
    """Explode a meeting into the periods (time buckets) that it spans.

    Only meetings in the same period need to be compared.
    """
    first_period = _period_of(col("start_minute"))
    last_period = _period_of(col("end_minute") - 1)
    return explode(sequence(first_period, last_period))


def overlaps_in_period() -> Column:
    """Return whether two meetings start overlapping in this ``period``, so a pair matches once."""
    overlap_start = greatest("start_minute_a", "start_minute_b")
    has_overlap = overlap_start < least("end_minute_a", "end_minute_b")
    return has_overlap & (_period_of(overlap_start) == col("period"))


def terms_overlap() -> Column:
    """Return whether two terms overlap by at least one day."""
    return greatest("start_date_a", "start_date_b") <= least("end_date_a", "end_date_b")


def _period_of(minute: Column) -> Column:
    return floor(minute / _PERIOD_MINUTES)
