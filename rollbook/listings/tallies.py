"""Aggregates per offering, term, program and level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from rollbook.functions.grading import (
    is_fail,
    is_finished,
    is_pass,
    published_range_counts,
)
from rollbook.functions.numbers import percent
from rollbook.listings.students import overall_gpas
from rollbook.plans.dimensions import enrollment_rows
from rollbook.sources.records import Source, open_records


def offering_entry_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count enrollment rows, non-null grades and non-null credits per offering."""
    return (
        open_records(spark, source)["enrollments"]
        .groupBy("offering_id")
        .agg(
            count("*").alias("enrollment_rows"),
            count("grade_id").alias("with_grade"),
            count("credits").alias("with_credits"),
        )
    )


def offering_results(spark: SparkSession, source: Source) -> DataFrame:
    """Count passed, failed and in-progress enrollments per offering."""
    return (
        enrollment_rows(open_records(spark, source), "grade")
        .groupBy("offering_id")
        .agg(
            count_if(is_pass()).alias("pass_count"),
            count_if(is_fail()).alias("fail_count"),
            count_if(~is_finished()).alias("in_progress_count"),
        )
    )


def large_offerings(
    spark: SparkSession, source: Source, *, room_size: int = 30
) -> DataFrame:
    """List offerings with more than ``room_size`` distinct students."""
    return (
        enrollment_rows(open_records(spark, source), "offering")
        .groupBy("offering_id")
        .agg(count_distinct("student_id").alias("student_count"))
        .filter(col("student_count") > room_size)
    )


def term_headcounts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct students and enrollment rows per term."""
    return (
        enrollment_rows(open_records(spark, source), "term")
        .groupBy("term_id")
        .agg(
            count_distinct("student_id").alias("student_count"),
            count("*").alias("enrollment_rows"),
        )
    )


def term_pass_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of passing grades per term; null if the term has no grades yet."""
    return (
        enrollment_rows(open_records(spark, source), "grade", "term")
        .groupBy("term_id")
        .agg(percent(count_if(is_pass()), count("quality_point")).alias("pass_percent"))
    )


def program_level_headcounts(spark: SparkSession, source: Source) -> DataFrame:
    """Count all students by program and level; nulls form their own group."""
    students = open_records(spark, source)["students"]
    return students.groupBy("program_id", "student_level").agg(
        count("*").alias("student_count")
    )


def program_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each program's share of students, along with the number of non-empty programs."""
    records = open_records(spark, source)
    # An unpartitioned window is safe here: it sees one row per program, regardless of data volume.
    global_window = Window.partitionBy()
    total_students = F.sum("student_count").over(global_window)
    return (
        records["students"]
        .join(records["programs"], "program_id", "left_semi")
        .groupBy("program_id")
        .agg(count("*").alias("student_count"))
        .withColumn("percent_of_all", percent("student_count", total_students))
        .withColumn("program_count", count("*").over(global_window))
    )


def program_mean_gpas(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean student GPA per program, weighting all students equally."""
    return (
        overall_gpas(spark, source)
        .groupBy("program_id")
        .agg(count("gpa").alias("graded_students"), avg("gpa").alias("mean_gpa"))
    )


def gpa_ranges_by_level(spark: SparkSession, source: Source) -> DataFrame:
    """Count students per level, bucketed into the published ranges by overall GPA."""
    return (
        overall_gpas(spark, source)
        .groupBy("student_level")
        .agg(*published_range_counts("gpa"))
    )
