"""Course reports: pass rates, low enrollment and repeated courses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    lit,
    sort_array,
    when,
)

from rollbook.functions.grading import is_fail, is_finished, is_pass
from rollbook.functions.numbers import percent
from rollbook.functions.text import is_one_of
from rollbook.policy import BREAK_EVEN_STUDENTS, IN_PROGRESS_LABEL, PASS_MARK
from rollbook.reports.inputs import report_rows
from rollbook.reports.parameters import DEFAULT_PARAMETERS
from rollbook.sources.records import Source, open_records

_TERM_COLUMNS = ("year", "semester", "start_date", "end_date")


def course_pass_rates(
    spark: SparkSession,
    source: Source,
    *,
    departments: Sequence[str] = DEFAULT_PARAMETERS.teaching_departments,
    programs: Sequence[str] = DEFAULT_PARAMETERS.programs,
    pass_mark: float = PASS_MARK,
) -> DataFrame:
    """Compute pass and fail rates by course and term for the given departments and programs.

    Withdrawals and audits count as neither pass nor fail, but are included in the denominator of
    both percentages. Identical output rows are deduplicated. ``department_class_list`` also lists
    courses with no students from the given programs.
    """
    finished_df = report_rows(open_records(spark, source), "course_pass_rates").filter(
        is_finished()
    )
    pass_count = count_if(is_pass(pass_mark))
    fail_count = count_if(is_fail(pass_mark))
    return (
        _group_by_course_and_term(finished_df, departments, programs)
        .agg(
            pass_count.alias("pass_count"),
            fail_count.alias("fail_count"),
            percent(pass_count, count("*")).alias("pass_percent"),
            percent(fail_count, count("*")).alias("fail_percent"),
        )
        .drop("course_id")
        .distinct()
        .orderBy("start_date", "end_date", "course_title")
    )


def low_enrollment_courses(
    spark: SparkSession,
    source: Source,
    *,
    departments: Sequence[str] = DEFAULT_PARAMETERS.teaching_departments,
    programs: Sequence[str] = DEFAULT_PARAMETERS.programs,
    break_even: int = BREAK_EVEN_STUDENTS,
) -> DataFrame:
    """List the departments' courses whose enrollment from the given programs is below break-even.

    Sections are combined, and the count is of enrollments rather than distinct students. Courses
    with no enrollments are omitted. ``under_enrolled_offerings`` evaluates every section and counts
    all its students.
    """
    enrollments_df = report_rows(open_records(spark, source), "low_enrollment_courses")
    return (
        _group_by_course_and_term(enrollments_df, departments, programs)
        .agg(count("*").alias("student_count"))
        .filter(col("student_count") < break_even)
        .select("course_title", "student_count", *_TERM_COLUMNS)
        .distinct()
        .orderBy("start_date", "end_date", "course_title")
    )


def repeated_courses(
    spark: SparkSession,
    source: Source,
    *,
    current_term_end: date = DEFAULT_PARAMETERS.current_term_end,
) -> DataFrame:
    """List students with more than one enrollment for the same course title.

    The initial and final semesters and grades are independent alphabetical min/max values, so one
    row may mix attempts; the alphabetically first grade is reported as the final grade.
    ``repeat_attempts`` returns the actual first and last attempts.
    """
    records = open_records(spark, source)
    # Min/max on strings forces a sort aggregate, so aggregate positions in these small arrays.
    semesters = _sorted_distinct_values(records["terms"], "semester")
    grades = _sorted_distinct_values(records["grades"], "grade")
    repeats_df = (
        report_rows(records, "repeated_courses")
        .withColumn("semester", array_position(semesters, col("semester")))
        .withColumn("grade", when(is_finished(), array_position(grades, col("grade"))))
        .groupBy("student_id", "course_title")
        .agg(
            count("*").alias("entries"),
            *(
                F.min(name).alias(f"least_{name}")
                for name in ("semester", "end_date", "grade")
            ),
            *(
                F.max(name).alias(f"greatest_{name}")
                for name in ("semester", "end_date", "grade")
            ),
        )
        .filter(col("entries") > 1)
    )
    is_in_progress = col("greatest_end_date") == lit(current_term_end).cast("date")
    final_grade = when(is_in_progress, IN_PROGRESS_LABEL).otherwise(
        _value_at(grades, "least_grade")
    )
    return (
        repeats_df.join(records["students"], "student_id")
        .select(
            "student_id",
            "first_name",
            "last_name",
            _value_at(semesters, "least_semester").alias("initial_semester"),
            col("least_end_date").alias("initial_end_date"),
            _value_at(grades, "greatest_grade").alias("initial_grade"),
            _value_at(semesters, "greatest_semester").alias("final_semester"),
            col("greatest_end_date").alias("final_end_date"),
            final_grade.alias("final_grade"),
            "course_title",
        )
        .orderBy("first_name", "course_title", "student_id")
    )


def _sorted_distinct_values(lookup_df: DataFrame, column: str) -> Column:
    return lookup_df.coalesce(1).agg(sort_array(collect_set(column))).scalar()


def _value_at(values: Column, position_column: str) -> Column:
    return element_at(values, col(position_column).cast("int"))


def _group_by_course_and_term(
    df: DataFrame, departments: Sequence[str], programs: Sequence[str]
) -> GroupedData:
    is_selected = is_one_of("teaching_department", departments) & is_one_of(
        "program", programs
    )
    return df.filter(is_selected).groupBy(
        "course_id", "course_title", "subject_name", *_TERM_COLUMNS
    )
