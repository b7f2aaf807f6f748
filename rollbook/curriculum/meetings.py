"""Room utilization and scheduling conflicts in the weekly timetable.

See :mod:`rollbook.plans.timetable` for the definition of a valid meeting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from rollbook.functions.numbers import percent, zero_if_null
from rollbook.operators.joins import join_null_safe
from rollbook.operators.latest import latest_rows
from rollbook.operators.pairs import join_pairs
from rollbook.plans.dimensions import join_seats
from rollbook.plans.seats import SEAT_KEYS
from rollbook.plans.semesters import before
from rollbook.plans.timetable import (
    DATE_COLUMNS,
    TIME_COLUMNS,
    dated_meetings,
    valid_meetings,
    overlaps_in_period,
    meeting_periods,
    terms_overlap,
)
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize

_USAGE_COLUMNS = ("meeting_count", "busy_minutes", "taken", "offered", "overfull_count")


def room_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute booked time and seat occupancy for each room and building per term.

    ``busy_minutes`` is the weekly booked time, counting overlaps within a room once.
    ``fill_percent`` is the time-weighted ratio of students to capacity, and ``overfull_count`` is
    the number of meetings over capacity; both exclude rooms without a capacity. ``idle_rooms`` is
    the number of a building's rooms with no meetings in the term. A room's building and capacity
    come from its latest row.
    """
    records = open_records(spark, source)
    room_details = records["meetings"].select(
        "room_id", "meeting_id", "building_id", "capacity"
    )
    rooms = materialize(
        latest_rows(room_details.dropna(subset="room_id"), ["room_id"], ["meeting_id"])
    )
    room_usage = materialize(_aggregate_room_usage(records, rooms))

    building_usage = room_usage.groupBy("term_id", "building_id").agg(
        *(F.sum(name).alias(name) for name in _USAGE_COLUMNS),
        count("*").alias("used_rooms"),
    )
    building_usage = join_null_safe(
        building_usage, rooms.groupBy("building_id").count(), ["building_id"]
    )
    room_cols = {"level": lit("room"), "idle_rooms": lit(0)}
    building_cols = {
        "level": lit("building"),
        "idle_rooms": col("count") - col("used_rooms"),
    }
    return (
        room_usage.withColumns(room_cols)
        .unionByName(
            building_usage.withColumns(building_cols), allowMissingColumns=True
        )
        .select(
            "term_id",
            "level",
            "building_id",
            "room_id",
            "meeting_count",
            "busy_minutes",
            percent("taken", "offered").alias("fill_percent"),
            "overfull_count",
            "idle_rooms",
        )
    )


def timetable_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find offerings that meet at the same time and share a room, an instructor or students.

    The terms' date ranges must overlap, so terms with null or reversed dates never conflict. The
    self-join only compares bookings for the same room or person within the same weekly period and
    the same group of overlapping terms (``season``).
    """
    bookings = materialize(_bookings_by_period(open_records(spark, source)))
    is_ordered_pair = col("offering_id_a") < col("offering_id_b")
    return (
        join_pairs(
            bookings, bookings, ["kind", "holder", "season", "weekday", "period"]
        )
        .filter(is_ordered_pair & overlaps_in_period() & terms_overlap())
        .withColumnsRenamed(
            {"offering_id_a": "offering_id", "offering_id_b": "other_offering_id"}
        )
        .select("offering_id", "other_offering_id", "kind", "holder")
        .distinct()
        .groupBy("offering_id", "other_offering_id")
        .agg(
            bool_or(col("kind") == "room_id").alias("same_room"),
            bool_or(col("kind") == "employee_id").alias("same_instructor"),
            count_if(col("kind") == "student_id").alias("shared_students"),
        )
    )


def _aggregate_room_usage(records: Records, rooms: DataFrame) -> DataFrame:
    """Aggregate usage per room and term; ``taken`` and ``offered`` are in seat-minutes."""
    headcounts = records["enrollments"].groupBy("offering_id")
    headcounts = headcounts.agg(count_distinct("student_id").alias("headcount"))
    headcount = zero_if_null("headcount")
    capacity = col("capacity").cast("bigint")
    minutes_with_capacity = when(capacity > 0, col("end_minute") - col("start_minute"))
    room_term_keys = ["term_id", "building_id", "room_id"]
    # Grouping by start minute caps each window partition at one row per minute of the day, however
    # overbooked the room is.
    preceding_window = before(
        Window.partitionBy(*room_term_keys, "weekday").orderBy("start_minute")
    )
    effective_start = greatest(
        "start_minute", F.max("end_minute").over(preceding_window)
    )
    return (
        valid_meetings(records)
        .join(rooms, "room_id")
        .join(headcounts, "offering_id", "left")
        .groupBy(*room_term_keys, "weekday", "start_minute")
        .agg(
            count("*").alias("meeting_count"),
            F.sum(minutes_with_capacity * headcount).alias("taken"),
            F.sum(minutes_with_capacity * capacity).alias("offered"),
            count_if((capacity > 0) & (headcount > capacity)).alias("overfull_count"),
            F.max("end_minute").alias("end_minute"),
        )
        .withColumn(
            "busy_minutes", greatest(col("end_minute") - effective_start, lit(0))
        )
        .groupBy(*room_term_keys)
        .agg(*(F.sum(name).alias(name) for name in _USAGE_COLUMNS))
    )


def _bookings_by_period(records: Records) -> DataFrame:
    """Return room, instructor and student bookings, exploded to one row per overlapped period."""
    meetings = materialize(
        dated_meetings(records).select(
            "offering_id", "room_id", "employee_id", *DATE_COLUMNS, *TIME_COLUMNS
        )
    )
    times = meetings.drop("room_id", "employee_id")
    seats = records["enrollments"].select(*SEAT_KEYS).distinct()
    meetings_by_id_col = {
        "room_id": meetings,
        "employee_id": meetings,
        "student_id": join_seats(seats, times.distinct(), ["offering_id"], records),
    }
    booking_dfs = (
        df.select(
            lit(id_col).alias("kind"), col(id_col).alias("holder"), *times.columns
        )
        for id_col, df in meetings_by_id_col.items()
    )
    return (
        reduce(DataFrame.union, booking_dfs)
        .dropna(subset="holder")
        .withColumn("period", meeting_periods())
    )
