"""Listings of students, instructors, courses and offerings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.plans.dimensions import offering_rows
from rollbook.sources.records import Source, open_records


def student_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List students using the public directory's column names, omitting card numbers."""
    return open_records(spark, source)["students"].select(
        "student_id",
        col("last_name").alias("family_name"),
        col("first_name").alias("given_name"),
        col("student_level").alias("level"),
    )


def staffed_offerings(spark: SparkSession, source: Source) -> DataFrame:
    """List the offerings that have been assigned an instructor."""
    return open_records(spark, source)["offerings"].filter(
        col("employee_id").isNotNull()
    )


def teaching_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """List distinct instructor-course pairs across all terms, for finding a substitute."""
    return (
        staffed_offerings(spark, source).select("employee_id", "course_id").distinct()
    )


def course_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List courses sorted by subject code and course number, nulls first."""
    records = open_records(spark, source)
    return (
        records["courses"]
        .join(records["subjects"], "subject_id", "left")
        .select("subject", "course_number", "course_id", "course_title")
        .orderBy("subject", "course_number", "course_id")
    )


def offering_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """List offerings sorted by term start and end date, nulls first."""
    return (
        offering_rows(open_records(spark, source), "term")
        .orderBy("start_date", "end_date", "offering_id")
        .select("offering_id", "course_id", "year", "semester", "term_type")
    )
