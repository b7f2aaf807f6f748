"""Seats and people that are on file more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rollbook.functions.text import normalize_campus_id
from rollbook.operators.groups import with_group_totals
from rollbook.plans.seats import SEAT_KEYS, has_seat
from rollbook.sources.records import Source, open_records


def repeated_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """Find and classify seats with duplicate rows, which inflate counts and GPAs.

    ``kind`` is ``copy`` for one entry stored several times, ``double_entry`` for several entries
    with the same grade and credits, and ``conflict`` otherwise.
    """
    duplicate_kind = (
        when(count("*") == 1, "copy")
        .when(_all_equal("grade_id") & _all_equal("credits"), "double_entry")
        .otherwise("conflict")
    )
    return (
        open_records(spark, source)["enrollments"]
        .filter(has_seat())
        .groupBy(*SEAT_KEYS, "enrollment_id", "grade_id", "credits")
        .agg(count("*").alias("copies"))
        .groupBy(*SEAT_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("entry_count"),
            duplicate_kind.alias("kind"),
        )
        .filter(col("row_count") > 1)
    )


def duplicate_students(spark: SparkSession, source: Source) -> DataFrame:
    """Find people with multiple student ids by matching on card number.

    The lowest id is the primary one, and ``enrollment_rows`` counts the enrollments under each id.
    Names are ignored; use ``link_student_records`` to match on names as well.
    """
    records = open_records(spark, source)
    cards = records["students"].select(
        "student_id", normalize_campus_id("campus_id").alias("card")
    )
    cards_with_counts = with_group_totals(
        cards.filter(col("card").isNotNull()),
        ["card"],
        {"primary_student_id": F.min("student_id"), "record_count": count("*")},
    )
    enrollment_counts = records["enrollments"].groupBy("student_id").count()
    return (
        cards_with_counts.filter(col("record_count") > 1)
        .join(
            enrollment_counts.toDF("student_id", "enrollment_rows"),
            "student_id",
            "left",
        )
        .fillna({"enrollment_rows": 0})
    )


def _all_equal(column: str) -> Column:
    """Return an aggregate that is true if a group's values are all null, or all non-null and equal."""
    non_null_count = count(column)
    return (non_null_count == 0) | (
        (non_null_count == count("*")) & (F.min(column) == F.max(column))
    )
