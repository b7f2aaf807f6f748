"""The program scorecard and its supporting running GPA ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from rollbook.functions.grading import is_finished, is_graded, is_low_gpa
from rollbook.functions.text import is_one_of
from rollbook.operators.groups import OrderedGroups
from rollbook.plans.dimensions import enrollment_rows
from rollbook.policy import GRADUATION_CREDITS, PROBATION_GPA
from rollbook.reports.inputs import report_rows
from rollbook.reports.parameters import DEFAULT_PARAMETERS
from rollbook.sources.formats import CSV
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import scratch_folder
from rollbook.sources.stored import overwrite_table

_SHEET_ORDER = ("semester", "year", "program")


def program_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    excluded_programs: Sequence[str] = DEFAULT_PARAMETERS.excluded_programs,
    threshold: float = PROBATION_GPA,
    graduation_credits: int = GRADUATION_CREDITS,
    output: str | None = None,
) -> DataFrame:
    """Write a CSV of headcount, GPA, and probation and graduate counts by program and semester.

    Metrics use each student's maximum running GPA and attempted credits within the semester. A
    student counts as a graduate in every semester in which they have enough credits.
    ``program_scorecard_closing`` uses end-of-semester values and earned credits.
    """
    records = open_records(spark, source)
    is_included = col("program").isNotNull() & ~is_one_of("program", excluded_programs)
    enrollments_df = report_rows(records, "program_scorecard").filter(is_included)
    scorecard_df = (
        _running_totals(records, enrollments_df, "program")
        .rows()
        .groupBy("student_id", "program", "year", "semester")
        .agg(
            F.max("running_gpa").alias("peak_gpa"),
            F.max("running_credits").alias("peak_credits"),
        )
        .groupBy("program", "year", "semester")
        .agg(
            count("*").alias("student_count"),
            avg("peak_gpa").alias("program_gpa"),
            count_if(is_low_gpa("peak_gpa", threshold)).alias("probation_count"),
            count_if(col("peak_credits") >= graduation_credits).alias("graduate_count"),
        )
        .select(
            "program",
            "student_count",
            "program_gpa",
            "probation_count",
            "graduate_count",
            "semester",
            "year",
        )
        .orderBy(*_SHEET_ORDER)
    )
    return overwrite_table(
        scorecard_df, output or scratch_folder(spark, "scorecard"), CSV
    ).orderBy(*_SHEET_ORDER)


def running_gpa_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's running GPA and credits per enrollment, for auditing the scorecard."""
    records = open_records(spark, source)
    enrollments_df = enrollment_rows(records, "grade", "term", "student")
    return (
        _running_totals(records, enrollments_df, "term_id")
        .totals("year", "semester", semester_peak_gpa=F.max("running_gpa"))
        .rows()
        .select(
            "student_id",
            "position",
            "enrollment_id",
            "term_id",
            "running_gpa",
            "running_credits",
            "semester_peak_gpa",
        )
    )


def _running_totals(
    records: Records, df: DataFrame, *extra_columns: str
) -> OrderedGroups:
    """Compute running totals of finished enrollments, ordered by term start, then enrollment ID."""
    sort_columns = ("start_date", "enrollment_id")
    finished_df = df.filter(is_finished()).select(
        "student_id",
        *sort_columns,
        "year",
        "semester",
        "quality_point",
        "credits",
        *extra_columns,
    )
    return (
        OrderedGroups.of(
            finished_df, ["student_id"], sort_columns, sized_by=records["enrollments"]
        )
        .running_sums(
            position=lit(1),
            points=col("quality_point"),
            graded=is_graded().cast("int"),
            running_credits=col("credits"),
        )
        .transform(
            lambda sums_df: sums_df.withColumn(
                "running_gpa", try_divide("points", "graded")
            )
        )
    )
