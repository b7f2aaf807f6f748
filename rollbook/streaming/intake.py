"""Streaming ingestion of the enrollment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.dimensions import left_join_dimensions
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import TABLES
from rollbook.sources.scratch import scratch_folder
from rollbook.sources.stored import BatchId, StoredTable
from rollbook.streaming.feed import read_input_stream, run_until_caught_up


def stream_enrollment_intake(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append deduplicated entries to ``<output>/entries``, enriched with their course and term.

    Duplicates are dropped no matter how late they arrive. The state store holds the enrollment IDs.
    """
    records = open_records(spark, source)
    output = output or scratch_folder(spark, "intake")
    entries = StoredTable(spark, f"{output}/entries")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        enriched = left_join_dimensions(
            batch_df, records.replacing(enrollments=batch_df), "offering"
        )
        entries.append(
            enriched.select(*TABLES["enrollments"], "course_id", "term_id"), batch_id
        )

    enrollments = read_input_stream(spark, records, "enrollments", output, inbox)
    run_until_caught_up(
        enrollments.dropDuplicates(["enrollment_id"]), write_batch, output
    )
    return entries.read()
