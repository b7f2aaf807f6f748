"""Audit trails that stay correctly ordered when records arrive late."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_set,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
)

from rollbook.functions.grading import is_finished
from rollbook.plans.seats import ENTRY_ORDER, SEAT_KEYS
from rollbook.sources.deliveries import accepted_rows, validate_lines, rejected_lines
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import scratch_folder
from rollbook.sources.stored import BatchId, StoredTable
from rollbook.streaming.feed import read_input_stream, run_until_caught_up

_DETAIL_COLUMNS = ("first_name", "middle_name", "last_name", "campus_id")


def stream_student_deliveries(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of student names and campus IDs in ``<output>/history``.

    Each delivered line that differs from the student's previous line starts a new version, valid
    until the next version's delivery. Rejected lines are written to ``<output>/quarantine``. The
    state store holds each student's accepted lines.
    """
    records = open_records(spark, source)
    output = output or scratch_folder(spark, "student-history")
    quarantine = StoredTable(spark, f"{output}/quarantine", key=["line_id"])
    history = StoredTable(spark, f"{output}/history", key=["student_id", "version"])

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        quarantine.upsert(
            batch_df.dropna(subset="rejected").select("rejected.*").distinct(), batch_id
        )
        # New lines never reduce a student's version count, so the upsert leaves no stale versions.
        history.upsert(batch_df.select("student_id", inline("versions")), batch_id)

    validated = validate_lines(
        read_input_stream(spark, records, "extract_lines", output, inbox), "students"
    )
    rejected = rejected_lines(validated).select(struct("*").alias("rejected"))
    versions = _student_versions(accepted_rows(validated, "students"))
    run_until_caught_up(
        versions.unionByName(rejected, allowMissingColumns=True), write_batch, output
    )
    return history.read()


def stream_grade_changes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain an audit trail in ``<output>/changes`` of entries that changed a seat's final grade.

    The first grade after "in progress" is not a change. Entries without a timestamp cannot be
    ordered and are dropped. The state store holds each seat's distinct finished entries.
    """
    records = open_records(spark, source)
    output = output or scratch_folder(spark, "grade-changes")
    changes = StoredTable(spark, f"{output}/changes", key=["enrollment_id"])

    enrollments = read_input_stream(spark, records, "enrollments", output, inbox)
    finished = (
        enrollments.select(*SEAT_KEYS, *ENTRY_ORDER, "grade_id")
        .dropna()
        .filter(is_finished())
    )
    # A late entry can invalidate a stored change, which must then be deleted.
    same_grade = col("old_grade_id") == col("new_grade_id")
    run_until_caught_up(
        _with_previous_entry(finished),
        partial(changes.upsert, remove_if=same_grade),
        output,
    )
    return changes.read()


def _student_versions(lines: DataFrame) -> DataFrame:
    """Aggregate each student's lines into an ordered ``versions`` array."""

    def is_change(line: Column, index: Column) -> Column:
        return ~line["details"].eqNullSafe(get("lines", index - 1)["details"])

    def build_version(line: Column, index: Column) -> Column:
        return struct(
            (index + 1).cast("long").alias("version"),
            *(line["details"][name].alias(name) for name in _DETAIL_COLUMNS),
            line["delivery_id"].alias("from_delivery_id"),
            get("changes", index + 1)["delivery_id"].alias("to_delivery_id"),
        )

    line = struct("line_id", "delivery_id", struct(*_DETAIL_COLUMNS).alias("details"))
    return (
        lines.groupBy("student_id")
        .agg(sort_array(collect_set(line)).alias("lines"))
        .withColumn("changes", F.filter("lines", is_change))
        .select("student_id", transform("changes", build_version).alias("versions"))
    )


def _with_previous_entry(entries: DataFrame) -> DataFrame:
    """Pair each entry with the previous one, for seats with more than one distinct grade."""
    pair_count = size("entries") - 1
    adjacent_pairs = arrays_zip(
        F.slice("entries", 1, pair_count), F.slice("entries", 2, pair_count)
    )
    return (
        entries.groupBy(*SEAT_KEYS)
        .agg(sort_array(collect_set(struct(*ENTRY_ORDER, "grade_id"))).alias("entries"))
        .filter(array_min("entries.grade_id") != array_max("entries.grade_id"))
        .select(*SEAT_KEYS, inline(adjacent_pairs).alias("old", "new"))
        .select(
            "new.enrollment_id",
            *SEAT_KEYS,
            col("old.enrollment_id").alias("previous_enrollment_id"),
            col("old.grade_id").alias("old_grade_id"),
            col("new.grade_id").alias("new_grade_id"),
            col("new.recorded_at").alias("changed_at"),
        )
    )
