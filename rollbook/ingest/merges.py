"""Upserts into the stored students and seats tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from rollbook.operators.latest import latest_rows
from rollbook.plans.seats import ENTRY_ORDER, SEAT_KEYS, current_entries, has_seat
from rollbook.sources.arrivals import stage_replay_files
from rollbook.sources.deliveries import (
    FILE_FIELDS,
    accepted_rows,
    validate_lines,
    rejected_lines,
)
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import TABLES
from rollbook.sources.scratch import materialize, scratch_folder
from rollbook.sources.stored import BatchId, StoredTable

_COLUMNS_NOT_IN_FILE = [
    name for name in TABLES["students"] if name not in FILE_FIELDS["students"]
]


def merge_students(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert the delivered student records into a copy of the students in ``<output>/students``.

    Returns the merged table with an ``action`` column of ``inserted``, ``updated`` or
    ``unchanged``, relative to the source's students table.
    """
    records = open_records(spark, source)
    output = output or scratch_folder(spark, "student-merge")
    students = stored_students(spark, output)
    if not students.exists():
        students.upsert(
            records["students"].withColumn("line_id", lit(None).cast("bigint"))
        )
    upsert_student_lines(records["extract_lines"], output)

    compared_fields = struct(*FILE_FIELDS["students"])
    originals = records["students"].select(
        "student_id", compared_fields.alias("original")
    )
    action = (
        when(col("original").isNull(), "inserted")
        .when(compared_fields.eqNullSafe(col("original")), "unchanged")
        .otherwise("updated")
    )
    merged = students.read().join(originals, "student_id", "left")
    return merged.select(*TABLES["students"], action.alias("action"))


def stored_students(spark: SparkSession, output: str) -> StoredTable:
    """Return the merged students table. ``line_id`` identifies each row's source line, if any."""
    return StoredTable(
        spark, f"{output}/students", key=["student_id"], precedence=["line_id"]
    )


def upsert_student_lines(lines: DataFrame, output: str) -> None:
    """Upsert each student's latest accepted line, unless a later one has already been applied.

    A line overwrites the names and campus id, even with nulls. Level and program are preserved.
    """
    spark = lines.sparkSession
    validated = materialize(validate_lines(lines, "students"))
    StoredTable(spark, f"{output}/quarantine", key=["line_id"]).upsert(
        rejected_lines(validated)
    )

    students = stored_students(spark, output)
    accepted = accepted_rows(validated, "students").select(
        "line_id", *FILE_FIELDS["students"]
    )
    existing = students.read(matching=accepted.select("student_id")).select(
        "student_id", *_COLUMNS_NOT_IN_FILE, col("line_id").alias("applied_line_id")
    )
    students.upsert(
        latest_rows(accepted, ["student_id"], ["line_id"])
        .join(existing, "student_id", "left")
        .filter(
            col("applied_line_id").isNull() | (col("line_id") > col("applied_line_id"))
        )
        .select(*TABLES["students"], "line_id")
    )


def merge_enrollments(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Build the table of current seats in ``<output>/seats`` by upserting enrollments in batches.

    Reruns are incremental: they skip completed batches and merge only new source rows. A batch
    that is known to be new can be passed directly to :func:`upsert_enrollments`.
    """
    enrollments = open_records(spark, source)["enrollments"]
    output = output or scratch_folder(spark, "seat-merge")
    for file_group in stage_replay_files(enrollments, output):
        # Batch numbers depend on the batch size, so a restart with a different size starts over.
        feed_name = f"{file_group.name} by {file_group.files_per_batch} files"
        for batch_number, files in enumerate(file_group.batches()):
            batch_df = spark.read.schema(enrollments.schema).parquet(*files)
            upsert_enrollments(batch_df, output, BatchId(feed_name, batch_number))
    seats = stored_seats(spark, output).read()
    return seats.select(
        *SEAT_KEYS, "enrollment_id", "grade_id", "credits", "recorded_at"
    )


def stored_seats(spark: SparkSession, output: str) -> StoredTable:
    """Return the table that holds the latest enrollment record for each seat."""
    return StoredTable(spark, f"{output}/seats", key=SEAT_KEYS, precedence=ENTRY_ORDER)


def upsert_enrollments(
    enrollments: DataFrame, output: str, batch_id: BatchId | None = None
) -> None:
    """Upsert a batch of enrollment rows, and quarantine those without a student or an offering.

    Conflicts are resolved by event time rather than arrival time. The upsert does not need to read
    the stored seats, and is idempotent and independent of batch order.
    """
    spark = enrollments.sparkSession
    quarantine = StoredTable(spark, f"{output}/quarantine", key=["enrollment_id"])
    quarantine.upsert(enrollments.filter(~has_seat()).distinct(), batch_id)
    stored_seats(spark, output).upsert(
        current_entries(enrollments, "grade_id", "credits"), batch_id
    )
