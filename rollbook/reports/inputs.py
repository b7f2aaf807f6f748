"""Report inputs: the dimensions an enrollment must match to appear in each report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.partitions import task_count
from rollbook.plans.dimensions import (
    LARGE_DIMENSIONS,
    skewed_foreign_key_predicate,
    enrollment_rows,
    matches_dimensions,
    join_lookup_dimensions,
)
from rollbook.session import SHUFFLE_PARTITIONS
from rollbook.sources.records import Records
from rollbook.sources.scratch import materialize, materialize_bucketed

REPORT_DIMENSIONS = {
    "transcripts": ("grade", "term", "subject", "instructor", "program"),
    "classification_headcount": ("grade", "program"),
    "passing_students_by_term": ("grade", "program", "term"),
    "course_pass_rates": ("grade", "program", "term", "teaching_department"),
    "low_enrollment_courses": ("grade", "program", "term", "teaching_department"),
    "gpa_distribution": ("grade", "term", "teaching_department", "program"),
    "probation_students": ("grade", "home_department", "term", "course"),
    "probation_exits": ("grade", "home_department", "term"),
    "program_scorecard": ("grade", "term", "program"),
    "repeated_courses": ("grade", "term", "course", "student"),
}

_UNUSED_COLUMNS = ("recorded_at", "offering_id", "employee_id", "campus_id")


class JoinedRecords(Records):
    """Records with enrollments pre-joined to the large dimensions, for reuse across reports.

    ``joined`` is materialized and bucketed by student, so no report shuffles it again. If a
    student has too many rows for one task, it is materialized without bucketing.
    """

    def __init__(self, records: Records):
        super().__init__(records.__getitem__)
        enrollments_df = records["enrollments"].dropna(subset="student_id")
        filtered_records = records.replacing(enrollments=enrollments_df)
        joined_df = enrollment_rows(filtered_records, *LARGE_DIMENSIONS, how="left")
        joined_df = joined_df.filter(matches_dimensions("student")).drop(
            *_UNUSED_COLUMNS
        )
        if skewed_foreign_key_predicate(filtered_records, "student_id", "left") is None:
            self.joined = materialize_bucketed(
                joined_df, "student_id", _bucket_count(enrollments_df)
            )
        else:
            self.joined = materialize(joined_df)


def report_rows(records: Records, report_name: str) -> DataFrame:
    """Return enrollments joined to a report's dimensions, before report-specific filters."""
    if isinstance(records, JoinedRecords):
        return join_lookup_dimensions(
            records.joined, records, *REPORT_DIMENSIONS[report_name]
        )
    return enrollment_rows(records, *REPORT_DIMENSIONS[report_name])


def _bucket_count(enrollments_df: DataFrame) -> int:
    """Match the bucket count to the student join's task count, so each task writes one bucket."""
    spark = enrollments_df.sparkSession
    num_tasks = task_count(enrollments_df)
    if num_tasks is None:
        return spark.sparkContext.defaultParallelism
    return max(num_tasks, SHUFFLE_PARTITIONS.get(spark))
