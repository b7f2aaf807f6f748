"""Academic probation reports based on term GPA."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, struct

from rollbook.functions.grading import is_finished, is_low_gpa, mean_points
from rollbook.functions.text import is_one_of
from rollbook.policy import PROBATION_GPA
from rollbook.reports.inputs import report_rows
from rollbook.reports.parameters import DEFAULT_PARAMETERS
from rollbook.sources.records import Source, open_records


def probation_students(
    spark: SparkSession,
    source: Source,
    *,
    departments: Sequence[str] = DEFAULT_PARAMETERS.probation_departments,
    threshold: float = PROBATION_GPA,
) -> DataFrame:
    """List the departments' majors with each term in which their GPA was below the threshold.

    GPA is computed separately for each sub-term. ``probation_entries`` uses the cumulative GPA and
    lists only the semester in which it dropped below the threshold.
    """
    records = open_records(spark, source)
    return (
        _term_gpas(report_rows(records, "probation_students"), departments)
        .filter((col("gpa") >= 0) & is_low_gpa("gpa", threshold))
        .join(records["terms"], "term_id")
        .join(records["students"], "student_id")
        .select(
            "term_id",
            "student_id",
            "gpa",
            "year",
            "semester",
            "first_name",
            "last_name",
        )
    )


def probation_exits(
    spark: SparkSession,
    source: Source,
    *,
    departments: Sequence[str] = DEFAULT_PARAMETERS.probation_departments,
    threshold: float = PROBATION_GPA,
) -> DataFrame:
    """List the departments' majors whose GPA is below the threshold one term and meets it the next.

    Each student's terms are ordered by ``term_id``, which may not be chronological.
    ``probation_recoveries`` uses chronological order and the cumulative GPA.
    """
    records = open_records(spark, source)
    student_window = Window.partitionBy("student_id").orderBy("term_id")
    next_term = lead(struct("gpa", "year", "semester", "start_date", "end_date")).over(
        student_window
    )
    return (
        _term_gpas(report_rows(records, "probation_exits"), departments)
        .join(records["terms"], "term_id")
        .withColumn("next", next_term)
        .filter(is_low_gpa("gpa", threshold) & (col("next.gpa") >= threshold))
        .join(records["students"], "student_id")
        .orderBy(
            "last_name", "first_name", "next.start_date", "next.end_date", "student_id"
        )
        .select(
            "first_name",
            "middle_name",
            "last_name",
            col("year").alias("probation_year"),
            col("semester").alias("probation_semester"),
            col("next.year").alias("exit_year"),
            col("next.semester").alias("exit_semester"),
            col("next.gpa").alias("exit_gpa"),
        )
    )


def _term_gpas(df: DataFrame, departments: Sequence[str]) -> DataFrame:
    """Compute GPA by student and term ID; names are joined later to the small filtered result."""
    return (
        df.filter(is_finished() & is_one_of("home_department", departments))
        .groupBy("student_id", "term_id")
        .agg(mean_points().alias("gpa"))
    )
