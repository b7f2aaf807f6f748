"""Per-program student counts by class band, course results and GPA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from rollbook.functions.grading import gapless_range_counts, is_low_gpa
from rollbook.functions.numbers import zero_if_null
from rollbook.operators.bands import classify
from rollbook.plans.semesters import (
    SEMESTER_KEYS,
    before,
    year_window,
    student_semesters,
    student_years,
    with_progress,
)
from rollbook.policy import GRADUATION_CREDITS, PROBATION_GPA
from rollbook.sources.records import Source, open_records


def classification_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Count students by program and class band at the start of each year they are enrolled.

    The band is based on credits earned in prior years. Totals that match no band form a null group.
    """
    records = open_records(spark, source)
    years = student_years(records, "program")
    prior_credits = zero_if_null(F.sum("new_credits").over(before(year_window())))
    return (
        classify(years, records["classifications"], classification=prior_credits)
        .groupBy("program_id", "year", "classification")
        .agg(count("*").alias("student_count"))
    )


def passed_all_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Count students who passed all of a semester's courses, by program and class band.

    In-progress, withdrawn and audited courses do not count as passed. The band is based on
    cumulative credits earned at the end of the semester.
    """
    records = open_records(spark, source)
    semesters = with_progress(student_semesters(records, "program"))
    return (
        classify(
            semesters, records["classifications"], classification=col("earned_credits")
        )
        .groupBy("program_id", *SEMESTER_KEYS, "classification")
        .agg(
            count("*").alias("student_count"),
            count_if(col("passed_rows") == col("enrollment_rows")).alias(
                "passed_all_count"
            ),
        )
    )


def gpa_distribution_by_semester(spark: SparkSession, source: Source) -> DataFrame:
    """Count students by semester GPA range for each program and semester.

    Every graded student falls into exactly one of the eight ranges.
    """
    records = open_records(spark, source)
    return (
        student_semesters(records, "program", graded_only=True)
        .groupBy("program_id", *SEMESTER_KEYS)
        .agg(count("*").alias("student_count"), *gapless_range_counts("gpa"))
    )


def program_scorecard_closing(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = PROBATION_GPA,
    graduation_credits: int = GRADUATION_CREDITS,
) -> DataFrame:
    """Return each program's end-of-semester headcount, GPA, probation count and new graduates.

    The program GPA is the mean of its students' cumulative GPAs. Each graduate is counted only once.
    """
    records = open_records(spark, source)
    semesters = student_semesters(records, "program")
    return (
        with_progress(semesters, graduation_credits)
        .groupBy("program_id", *SEMESTER_KEYS)
        .agg(
            count("*").alias("student_count"),
            avg("cumulative_gpa").alias("program_gpa"),
            count_if(is_low_gpa("cumulative_gpa", threshold)).alias("probation_count"),
            count_if("graduates").alias("graduate_count"),
        )
    )
