"""Aggregates per student."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rollbook.functions.grading import earned_credits, is_fail, mean_points
from rollbook.operators.bands import classify, define_band_function
from rollbook.plans.dimensions import enrollment_rows
from rollbook.sources.records import Source, open_records


def overall_gpas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrolled student's overall GPA; null if all their quality points are null."""
    return (
        enrollment_rows(open_records(spark, source), "grade", "student")
        .groupBy("student_id", "program_id", "student_level")
        .agg(mean_points().alias("gpa"))
    )


def above_average_students(spark: SparkSession, source: Source) -> DataFrame:
    """List students whose GPA exceeds the mean of all grades, with the margin."""
    overall_mean = (
        enrollment_rows(open_records(spark, source), "grade")
        .agg(mean_points())
        .scalar()
    )
    return (
        overall_gpas(spark, source)
        .select("student_id", "gpa", (col("gpa") - overall_mean).alias("margin"))
        .filter(col("margin") > 0)
    )


def attempted_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each student's attempted credit hours regardless of outcome; null if all are null."""
    return (
        enrollment_rows(open_records(spark, source), "student")
        .groupBy("student_id")
        .agg(F.sum("credits").alias("attempted_credits"))
    )


def attempted_credit_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each student a class band by attempted credits, as if they had passed every course."""
    bands_df = open_records(spark, source)["classifications"]
    totals_df = attempted_credits(spark, source)
    return classify(totals_df, bands_df, classification=col("attempted_credits"))


def earned_credit_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrolled student's earned credits and the corresponding class band."""
    records = open_records(spark, source)
    totals_df = (
        enrollment_rows(records, "grade", "student")
        .groupBy("student_id")
        .agg(earned_credits().alias("earned_credits"))
    )
    return classify(
        totals_df, records["classifications"], classification=col("earned_credits")
    )


def students_in_bands(
    spark: SparkSession,
    source: Source,
    *,
    classifications: Sequence[str] = ("4th Year", "Alumni"),
) -> DataFrame:
    """List students whose total points fall in the given bands, to drill down into a headcount."""
    records = open_records(spark, source)
    define_band_function(records["classifications"], "class_band")
    return spark.sql(
        """
        SELECT student_id, program, class_band(sum(quality_point)) AS classification
        FROM {rows}
        GROUP BY student_id, program
        HAVING array_contains(:wanted, class_band(sum(quality_point)))
        """,
        args={"wanted": lit(list(classifications))},
        rows=enrollment_rows(records, "grade", "program"),
    )


def attendance_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's dates of attendance, for enrollment verification.

    The lowest and highest course numbers, compared as strings, indicate the levels studied.
    """
    records = open_records(spark, source)
    return (
        enrollment_rows(records, "term", "student")
        .join(records["courses"], "course_id", "left")
        .groupBy("student_id")
        .agg(
            F.min("start_date").alias("attended_from"),
            F.max("end_date").alias("attended_until"),
            F.min("course_number").alias("lowest_course_number"),
            F.max("course_number").alias("highest_course_number"),
        )
    )


def failure_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the end dates of each student's first and latest failed course; null if none."""
    failure_date = when(is_fail(), col("end_date"))
    return (
        enrollment_rows(open_records(spark, source), "grade", "term", "student")
        .groupBy("student_id")
        .agg(
            F.min(failure_date).alias("first_failure"),
            F.max(failure_date).alias("latest_failure"),
        )
    )
