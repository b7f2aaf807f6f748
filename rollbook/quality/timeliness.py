"""Checks for invalid term dates and late or missing grades."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit, struct, when

from rollbook.functions.grading import is_low_gpa
from rollbook.plans.dimensions import enrollment_rows, inner_join_dimensions
from rollbook.plans.seats import ENTRY_ORDER, SEAT_KEYS, current_entries
from rollbook.policy import GRADE_DEADLINE_DAYS, IN_PROGRESS_GRADE_ID
from rollbook.sources.records import Source, open_records


def term_calendar_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Flag missing, reversed or out-of-order term dates, with offering and enrollment counts.

    A term is out of order if one with a lower id starts later, which affects any report that
    assumes term ids are chronological.
    """
    records = open_records(spark, source)
    enrollment_counts = (
        records["enrollments"].groupBy("offering_id").agg(count("*").alias("entries"))
    )
    term_counts = (
        records["offerings"]
        .join(enrollment_counts, "offering_id", "left")
        .groupBy("term_id")
        .agg(
            count("*").alias("offering_count"),
            F.sum("entries").alias("enrollment_rows"),
        )
    )
    start = col("start_date")
    end = col("end_date")
    # An unpartitioned window is safe here: the terms table does not grow with the data volume.
    running_max_start = F.max(start).over(Window.orderBy("term_id"))
    flags = records["terms"].select(
        "term_id",
        (start.isNull() | end.isNull()).alias("undated"),
        (end < start).eqNullSafe(True).alias("reversed"),
        (start < running_max_start).eqNullSafe(True).alias("out_of_order"),
    )
    return flags.join(term_counts, "term_id", "left").fillna(
        0, ["offering_count", "enrollment_rows"]
    )


def overdue_grades(
    spark: SparkSession, source: Source, *, run_date: date = date(2024, 11, 20)
) -> DataFrame:
    """List offerings that ended before the run date and still have seats in progress.

    Only each seat's current entry is used, so superseded in-progress entries are ignored.
    """
    records = open_records(spark, source)
    in_progress_offerings = (
        current_entries(records["enrollments"], "grade_id")
        .groupBy("offering_id")
        .agg(
            count("*").alias("seats"),
            count_if(col("grade_id") == IN_PROGRESS_GRADE_ID).alias("open_seats"),
        )
        .filter(col("open_seats") > 0)
    )
    return (
        inner_join_dimensions(in_progress_offerings, records, "term")
        .withColumn("days_overdue", datediff(lit(run_date), "end_date"))
        .filter(col("days_overdue") > 0)
        .select("offering_id", "employee_id", "seats", "open_seats", "days_overdue")
    )


def gpa_restatements(
    spark: SparkSession, source: Source, *, deadline_days: int = GRADE_DEADLINE_DAYS
) -> DataFrame:
    """Find term GPAs changed by late-arriving or corrected grades after reports were published.

    ``reported_gpa`` uses each seat's latest entry as of the grade deadline after the term ends, and
    ``current_gpa`` uses its latest entry overall. ``standing_changed`` flags GPAs that crossed the
    probation threshold. Rows with a null ``recorded_at`` or ``end_date`` cannot be compared with
    the deadline and are excluded.
    """
    records = open_records(spark, source)
    entry = struct(*ENTRY_ORDER, "quality_point")
    is_on_time = datediff(col("recorded_at").cast("date"), "end_date") <= deadline_days
    return (
        enrollment_rows(records, "grade", "term", "student")
        .dropna(subset=["recorded_at", "end_date"])
        .groupBy(*SEAT_KEYS, "term_id")
        .agg(
            F.max(when(is_on_time, entry)).alias("reported"),
            F.max(entry).alias("current"),
        )
        .groupBy("student_id", "term_id")
        .agg(
            avg("reported.quality_point").alias("reported_gpa"),
            avg("current.quality_point").alias("current_gpa"),
        )
        .filter(~col("reported_gpa").eqNullSafe(col("current_gpa")))
        .withColumn(
            "standing_changed", is_low_gpa("reported_gpa") != is_low_gpa("current_gpa")
        )
    )
