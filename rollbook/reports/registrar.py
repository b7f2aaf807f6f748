"""Student transcript reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.text import normalize_integer_text
from rollbook.operators.partitions import colocate_by_key
from rollbook.plans.dimensions import skewed_foreign_key_predicate
from rollbook.reports.inputs import report_rows
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import scratch_folder
from rollbook.sources.stored import overwrite_table

_SORT_COLUMNS = ("student_id", "start_date", "end_date", "subject", "course_number")
_LINE_COLUMNS = (
    "student_id",
    "first_name",
    "middle_name",
    "last_name",
    "semester",
    "year",
    "program",
    "subject",
    "course_number",
    "student_level",
    "course_title",
    "grade",
    "quality_point",
    "start_date",
    "end_date",
    "instructor_first_name",
    "instructor_last_name",
    "credits",
)
_BIGINT_RANGE = range(-(2**63), 2**63)


def transcript_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List every student's courses with grade, credits and instructor, in no particular order.

    Identical rows are deduplicated, so a duplicate enrollment adds no row but a changed grade does.
    Courses in progress are included. Rows with no instructor or student level are excluded.
    """
    return _lines_with_duplicates(open_records(spark, source)).distinct()


def transcripts(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write every student's transcript to a folder, each in term order, and return the rows.

    Each student's rows are colocated in one file. This needs no global sort, so deduplication and
    sorting reuse the shuffle from the student join. Only transcripts too large for one task are
    sorted globally and written to consecutive files.
    """
    records = open_records(spark, source)
    output = output or scratch_folder(spark, "transcripts")
    lines_df = _lines_with_duplicates(records)
    is_skewed = skewed_foreign_key_predicate(records, "student_id", "inner")
    if is_skewed is None:
        return overwrite_table(_deduplicate_and_sort(lines_df), output)
    skewed_df = lines_df.filter(is_skewed).distinct().orderBy(*_SORT_COLUMNS)
    stored_df = overwrite_table(
        _deduplicate_and_sort(lines_df.filter(~is_skewed)).unionByName(skewed_df),
        output,
    )
    # Re-sort the skewed keys: a scan preserves order within a file, but orders files by size.
    return stored_df.filter(~is_skewed).unionByName(
        stored_df.filter(is_skewed).orderBy(*_SORT_COLUMNS)
    )


def transcript_request(
    spark: SparkSession, source: Source, *, student_ids: Sequence[str] = ("111",)
) -> DataFrame:
    """Return the transcripts of the given students, in term order.

    IDs are raw input strings. A non-integer ID raises an error, and an unknown ID returns no rows.
    The ID filter is pushed down to both the enrollments and students scans.
    """
    is_requested = col("student_id").isin(_parse_ids(student_ids))
    records = open_records(spark, source)
    filtered_tables = {
        table: records[table].filter(is_requested)
        for table in ("enrollments", "students")
    }
    return transcript_lines(spark, records.replacing(**filtered_tables)).orderBy(
        "start_date", "end_date"
    )


def _lines_with_duplicates(records: Records) -> DataFrame:
    enrollments_df = report_rows(records, "transcripts")
    return enrollments_df.filter(col("student_level").isNotNull()).select(
        *_LINE_COLUMNS
    )


def _deduplicate_and_sort(lines_df: DataFrame) -> DataFrame:
    return (
        colocate_by_key(lines_df, "student_id")
        .distinct()
        .sortWithinPartitions(*_SORT_COLUMNS)
    )


def _parse_ids(raw_ids: Sequence[str]) -> list[int]:
    id_strings = [raw_ids] if isinstance(raw_ids, str) else raw_ids
    ids = {
        int(normalize_integer_text(id_string, "student id")) for id_string in id_strings
    }
    return sorted(student_id for student_id in ids if student_id in _BIGINT_RANGE)
