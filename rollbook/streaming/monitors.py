"""Streaming metrics for departments: class sizes, low GPAs and grade postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from rollbook.functions.grading import is_fail, is_graded, is_low_gpa
from rollbook.plans.dimensions import inner_join_dimensions
from rollbook.plans.seats import ENTRY_ORDER, has_seat
from rollbook.policy import BREAK_EVEN_STUDENTS, GRADE_DEADLINE_DAYS
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import scratch_folder
from rollbook.sources.stored import BatchId, StoredTable
from rollbook.streaming.feed import read_input_stream, run_until_caught_up
from rollbook.streaming.headcounts import running_headcounts


def stream_break_even_monitor(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain each offering's headcount and break-even time in ``<output>/headcounts``.

    The break-even time is the first timestamp of the student who brought the offering to break-even
    size. The headcount state keeps only that many earliest students, however large the offering.
    """
    records = open_records(spark, source)
    output = output or scratch_folder(spark, "break-even")
    headcounts = StoredTable(spark, f"{output}/headcounts", key=["offering_id"])

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        matched_offerings = inner_join_dimensions(batch_df, records, "offering").select(
            "offering_id",
            "student_count",
            (col("student_count") >= BREAK_EVEN_STUDENTS).alias("breaks_even"),
            col("reached").alias("break_even_at"),
        )
        headcounts.upsert(matched_offerings, batch_id)

    enrollments = read_input_stream(spark, records, "enrollments", output, inbox)
    run_until_caught_up(
        running_headcounts(enrollments, BREAK_EVEN_STUDENTS), write_batch, output
    )
    return headcounts.read()


def stream_probation_watch(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain a list in ``<output>/watch_list`` of students whose GPA is below the threshold.

    The GPA uses each seat's current entry, so a grade correction can remove a student from the list.
    The state store holds each student's distinct entries.
    """
    records = open_records(spark, source)
    output = output or scratch_folder(spark, "probation-watch")
    watch_list = StoredTable(spark, f"{output}/watch_list", key=["student_id"])

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        standings = inner_join_dimensions(batch_df, records, "student").select(
            "student_id", "program_id", "graded_seats", "gpa"
        )
        watch_list.upsert(standings, batch_id, remove_if=~is_low_gpa("gpa"))

    enrollments = read_input_stream(spark, records, "enrollments", output, inbox)
    run_until_caught_up(
        _running_gpas(inner_join_dimensions(enrollments, records, "grade")),
        write_batch,
        output,
    )
    return watch_list.read()


def stream_daily_grade_postings(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain daily counts of posted grades per teaching department in ``<output>/postings``.

    ``failing`` counts grades below the pass mark and ``overdue`` those posted after the term's
    deadline. The state store holds these counts.
    """
    records = open_records(spark, source)
    output = output or scratch_folder(spark, "grade-postings")
    postings = StoredTable(
        spark, f"{output}/postings", key=["department_id", "posting_date"]
    )

    enrollments = read_input_stream(spark, records, "enrollments", output, inbox)
    posting_date = col("recorded_at").cast("date")
    totals = (
        inner_join_dimensions(
            enrollments, records, "grade", "term", "teaching_department"
        )
        .filter(is_graded() & posting_date.isNotNull())
        .groupBy(
            col("teaching_department_id").alias("department_id"),
            posting_date.alias("posting_date"),
        )
        .agg(
            count("*").alias("posted"),
            count_if(is_fail()).alias("failing"),
            count_if(datediff(posting_date, "end_date") > GRADE_DEADLINE_DAYS).alias(
                "overdue"
            ),
        )
    )
    run_until_caught_up(totals, postings.upsert, output)
    return postings.read()


def _running_gpas(entries: DataFrame) -> DataFrame:
    def is_current(entry: Column, index: Column) -> Column:
        return ~entry["offering_id"].eqNullSafe(
            get("entries", index + 1)["offering_id"]
        )

    entry = struct("offering_id", *ENTRY_ORDER, "quality_point")
    total_points = aggregate("points", lit(0.0), lambda acc, x: acc + x)
    graded_seats = size("points")
    return (
        entries.filter(has_seat())
        .groupBy("student_id")
        .agg(sort_array(collect_set(entry)).alias("entries"))
        .withColumn(
            "points", array_compact(F.filter("entries", is_current)["quality_point"])
        )
        .select(
            "student_id",
            graded_seats.cast("long").alias("graded_seats"),
            try_divide(total_points, graded_seats).alias("gpa"),
        )
    )
