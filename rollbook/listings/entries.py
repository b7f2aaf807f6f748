"""Filtered views of enrollment rows. Duplicates are retained unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rollbook.functions.grading import is_fail, is_finished, is_pass
from rollbook.functions.text import normalize_integer_text, is_one_of
from rollbook.plans.dimensions import ALL_DIMENSIONS, enrollment_rows
from rollbook.plans.seats import SEAT_KEYS, has_seat
from rollbook.policy import PASS_MARK, PASSING_GRADES
from rollbook.reports.parameters import DEFAULT_PARAMETERS
from rollbook.sources.records import Source, open_records

_ENTRY_COLUMNS = ("enrollment_id", *SEAT_KEYS)


def enrollment_entries(spark: SparkSession, source: Source) -> DataFrame:
    """List all enrollment rows as stored, with their declared types."""
    return open_records(spark, source)["enrollments"]


def occupied_seats(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct student-offering pairs in the enrollments."""
    return (
        enrollment_entries(spark, source)
        .filter(has_seat())
        .select(*SEAT_KEYS)
        .distinct()
    )


def finished_entries(spark: SparkSession, source: Source) -> DataFrame:
    """List enrollments with a grade other than "in progress"."""
    return enrollment_entries(spark, source).filter(is_finished())


def oversized_entries(
    spark: SparkSession, source: Source, *, max_credits: int = 6
) -> DataFrame:
    """List enrollments with more than ``max_credits`` credit hours, likely data entry errors."""
    return enrollment_entries(spark, source).filter(col("credits") > max_credits)


def passing_entries(spark: SparkSession, source: Source) -> DataFrame:
    """List enrollments graded C or better by both letter and points in the grades table."""
    records = open_records(spark, source)
    is_c_or_better = is_one_of("grade", PASSING_GRADES) & is_finished() & is_pass()
    passing_grades_df = records["grades"].filter(is_c_or_better)
    return (
        records["enrollments"]
        .join(passing_grades_df, "grade_id", "left_semi")
        .select(*_ENTRY_COLUMNS, "grade_id")
    )


def withdrawals(
    spark: SparkSession, source: Source, *, grades: Sequence[str] = ("W", "WF")
) -> DataFrame:
    """List enrollments from which the student withdrew, with or without penalty."""
    df = enrollment_rows(open_records(spark, source), "grade")
    return df.filter(is_one_of("grade", grades)).select(
        *_ENTRY_COLUMNS, "grade", "recorded_at"
    )


def borderline_grades(
    spark: SparkSession,
    source: Source,
    *,
    lowest: float = 1.5,
    highest: float = PASS_MARK,
) -> DataFrame:
    """List enrollments graded near the pass mark, where an appeal can change the result."""
    df = enrollment_rows(open_records(spark, source), "grade")
    is_borderline = col("quality_point").between(lowest, highest)
    return df.filter(is_borderline).select(*_ENTRY_COLUMNS, "grade", "quality_point")


def failed_credit_entries(spark: SparkSession, source: Source) -> DataFrame:
    """List finished, for-credit enrollments graded below the pass mark."""
    df = enrollment_rows(open_records(spark, source), "grade")
    is_failed_for_credit = is_finished() & is_fail() & (col("credits") > 0)
    return df.filter(is_failed_for_credit).select(*_ENTRY_COLUMNS, "grade", "credits")


def entry_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Label each enrollment as in progress, passed or failed; null if finished with null points."""
    outcome = (
        when(~is_finished(), "in progress")
        .when(is_pass(), "passed")
        .when(is_fail(), "failed")
    )
    df = enrollment_rows(open_records(spark, source), "grade")
    return df.select(*_ENTRY_COLUMNS, outcome.alias("outcome"))


def entries_with_offering(spark: SparkSession, source: Source) -> DataFrame:
    """List enrollments that match an offering, with its course, term and instructor ids."""
    df = enrollment_rows(open_records(spark, source), "offering")
    return df.select(*_ENTRY_COLUMNS, "course_id", "term_id", "employee_id")


def complete_entries(spark: SparkSession, source: Source) -> DataFrame:
    """List enrollments whose foreign keys all resolve, with names in place of ids."""
    return enrollment_rows(open_records(spark, source), *ALL_DIMENSIONS).select(
        "enrollment_id",
        "last_name",
        "program",
        "home_department_code",
        "teaching_department_code",
        "subject",
        "course_number",
        "instructor_last_name",
        "year",
        "semester",
        "grade",
    )


def out_of_department_entries(spark: SparkSession, source: Source) -> DataFrame:
    """List enrollments in courses taught outside the student's home department."""
    df = enrollment_rows(
        open_records(spark, source), "teaching_department", "home_department"
    )
    is_out_of_department = col("teaching_department_id") != col("home_department_id")
    return df.filter(is_out_of_department).select(
        *_ENTRY_COLUMNS, "home_department", "teaching_department"
    )


def entries_of_year(
    spark: SparkSession, source: Source, *, year: str = "2021"
) -> DataFrame:
    """List enrollments for a calendar year given as a string; non-integer input is rejected."""
    target_year = lit(normalize_integer_text(year, "year")).try_cast("int")
    df = enrollment_rows(open_records(spark, source), "term")
    return df.filter(col("year") == target_year).select(
        *_ENTRY_COLUMNS, "semester", "grade_id"
    )


def current_term_entries(
    spark: SparkSession,
    source: Source,
    *,
    current_term_end: date = DEFAULT_PARAMETERS.current_term_end,
) -> DataFrame:
    """List enrollments in terms ending on ``current_term_end``, whose grades are due together."""
    df = enrollment_rows(open_records(spark, source), "term")
    is_current_term = col("end_date") == lit(current_term_end).cast("date")
    return df.filter(is_current_term).select(*_ENTRY_COLUMNS, "term_id", "grade_id")
