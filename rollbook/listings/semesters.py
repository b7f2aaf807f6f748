"""GPA and credit metrics per student and semester."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, try_divide

from rollbook.plans.semesters import (
    SEMESTER_KEYS,
    semester_window,
    student_semesters,
    with_progress,
)
from rollbook.policy import PROBATION_GPA
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import materialize

_STUDENT_SEMESTER_KEY = ("student_id", *SEMESTER_KEYS)


def cumulative_gpas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's semester GPA and cumulative GPA for every semester."""
    return with_progress(_load_student_semesters(spark, source)).select(
        *_STUDENT_SEMESTER_KEY, "gpa", "cumulative_gpa"
    )


def cumulative_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's earned credits per semester, with a running total."""
    return with_progress(_load_student_semesters(spark, source)).select(
        *_STUDENT_SEMESTER_KEY, "new_credits", "earned_credits"
    )


def next_semester_gpas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each semester GPA with the student's next semester GPA; null for the last one."""
    next_gpa = lead("gpa").over(semester_window())
    return _load_student_semesters(spark, source).select(
        *_STUDENT_SEMESTER_KEY, "gpa", next_gpa.alias("next_gpa")
    )


def best_semester_gpas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each semester GPA with the student's highest semester GPA as a benchmark."""
    best_gpa = F.max("gpa").over(Window.partitionBy("student_id"))
    return _load_student_semesters(spark, source).select(
        *_STUDENT_SEMESTER_KEY, "gpa", best_gpa.alias("best_gpa")
    )


def peer_semester_gpas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each semester GPA with the mean of that semester's grades in the student's program."""
    peer_keys = ["program_id", *SEMESTER_KEYS]
    student_gpa_df = materialize(
        _load_student_semesters(spark, source).select(
            "student_id", *peer_keys, "gpa", "points", "graded_rows"
        )
    )
    program_gpa = try_divide(F.sum("points"), F.sum("graded_rows"))
    program_gpa_df = materialize(
        student_gpa_df.groupBy(*peer_keys).agg(program_gpa.alias("program_gpa"))
    )
    return student_gpa_df.join(program_gpa_df, peer_keys).select(
        *_STUDENT_SEMESTER_KEY, "gpa", "program_gpa"
    )


def honor_roll(
    spark: SparkSession, source: Source, *, min_gpa: float = 3.5, min_credits: int = 12
) -> DataFrame:
    """List students in good standing who meet ``min_gpa`` and ``min_credits``, per semester."""
    return (
        with_progress(_load_student_semesters(spark, source))
        .filter((col("gpa") >= min_gpa) & (col("new_credits") >= min_credits))
        .filter(col("cumulative_gpa") >= PROBATION_GPA)
        .select(
            *_STUDENT_SEMESTER_KEY,
            "gpa",
            count("*").over(semester_window()).alias("times_honored"),
        )
    )


def _load_student_semesters(spark: SparkSession, source: Source) -> DataFrame:
    return student_semesters(open_records(spark, source))
