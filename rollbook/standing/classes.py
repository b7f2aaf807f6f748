"""Course and section metrics, including empty offerings, and repeats in chronological order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    least,
    when,
)

from rollbook.functions.grading import is_fail, is_graded, is_pass
from rollbook.functions.numbers import percent, zero_if_null
from rollbook.plans.dimensions import enrollment_rows, offering_rows
from rollbook.plans.seats import course_attempts
from rollbook.plans.semesters import SEMESTER_KEYS
from rollbook.policy import (
    BREAK_EVEN_STUDENTS,
    IN_PROGRESS_GRADE_ID,
    IN_PROGRESS_LABEL,
    PASS_MARK,
)
from rollbook.sources.records import Records, Source, open_records


def department_class_list(
    spark: SparkSession, source: Source, *, pass_mark: float = PASS_MARK
) -> DataFrame:
    """List each department's courses per semester, with pass and fail counts for its own majors.

    Courses with no graded majors have counts of 0 and null percentages.
    """
    records = open_records(spark, source)
    pass_fail_counts = (
        enrollment_rows(records, "grade", "program")
        .filter(is_graded())
        .groupBy("offering_id", col("home_department_id").alias("department_id"))
        .agg(
            count_if(is_pass(pass_mark)).alias("passes"),
            count_if(is_fail(pass_mark)).alias("fails"),
        )
    )
    pass_count = zero_if_null(F.sum("passes"))
    fail_count = zero_if_null(F.sum("fails"))
    return (
        offering_rows(records, "term", "teaching_department")
        .dropna(subset=SEMESTER_KEYS)
        .withColumnRenamed("teaching_department_id", "department_id")
        .join(pass_fail_counts, ["offering_id", "department_id"], "left")
        .groupBy("department_id", "course_id", *SEMESTER_KEYS)
        .agg(
            pass_count.alias("pass_count"),
            fail_count.alias("fail_count"),
            percent(pass_count, pass_count + fail_count).alias("pass_percent"),
            percent(fail_count, pass_count + fail_count).alias("fail_percent"),
        )
    )


def under_enrolled_offerings(
    spark: SparkSession, source: Source, *, break_even: int = BREAK_EVEN_STUDENTS
) -> DataFrame:
    """Find offerings with enrollment below the break-even threshold, including empty ones.

    Enrollment is the count of distinct students, regardless of grade or program.
    """
    records = open_records(spark, source)
    return (
        _with_headcounts(records["offerings"], records)
        .filter(col("student_count") < break_even)
        .join(records["courses"], "course_id", "left")
        .join(records["subjects"], "subject_id", "left")
        .select(
            "offering_id",
            "course_id",
            "term_id",
            "course_title",
            "department_id",
            "student_count",
            (break_even - col("student_count")).alias("shortfall"),
        )
    )


def section_mergers(
    spark: SparkSession, source: Source, *, break_even: int = BREAK_EVEN_STUDENTS
) -> DataFrame:
    """Find courses with multiple sections in a term where at least one is below break-even.

    ``sections_to_keep`` is the number of sections that total enrollment could fill to break-even
    size. If it equals ``sections``, rebalancing students is enough and no section has to be
    cancelled. Courses with total enrollment below break-even are excluded, as merging cannot help.
    """
    records = open_records(spark, source)
    section_count = count("*")
    seat_count = F.sum("student_count")
    max_viable_sections = floor(seat_count / break_even)
    return (
        _with_headcounts(offering_rows(records, "term", "course"), records)
        .groupBy("course_id", "term_id")
        .agg(
            section_count.alias("sections"),
            count_if(col("student_count") < break_even).alias("thin_sections"),
            seat_count.alias("seats"),
            least(section_count, max_viable_sections).alias("sections_to_keep"),
        )
        .filter((col("sections") > 1) & (col("thin_sections") > 0))
        .filter(col("seats") >= break_even)
    )


def repeat_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest attempt for each course a student repeated or is repeating.

    An attempt is a distinct student and offering pair, so duplicate entries, grade changes and
    other courses with the same title do not count as repeats.
    """
    records = open_records(spark, source)
    enrollments = enrollment_rows(records, "grade", "term", "course", "student")
    repeats = course_attempts(enrollments, "term_id", "grade_id").filter(
        col("attempts") > 1
    )
    # Aggregate on ids only, then join term and grade labels onto the much smaller set of repeats.
    for attempt, prefix in (("first", "initial"), ("last", "final")):
        for table, join_key in (("terms", "term_id"), ("grades", "grade_id")):
            join_condition = col(f"{attempt}.{join_key}") == col(
                f"{prefix}_{table}.{join_key}"
            )
            repeats = repeats.join(
                records[table].alias(f"{prefix}_{table}"), join_condition
            )
    in_progress = col("last.grade_id") == IN_PROGRESS_GRADE_ID
    final_grade = when(in_progress, IN_PROGRESS_LABEL).otherwise(
        col("final_grades.grade")
    )
    return repeats.select(
        "student_id",
        "course_id",
        "attempts",
        col("initial_terms.year").alias("initial_year"),
        col("initial_terms.semester").alias("initial_semester"),
        col("initial_grades.grade").alias("initial_grade"),
        col("final_terms.year").alias("final_year"),
        col("final_terms.semester").alias("final_semester"),
        final_grade.alias("final_grade"),
    )


def _with_headcounts(offerings: DataFrame, records: Records) -> DataFrame:
    student_count = count_distinct("student_id").alias("student_count")
    headcounts = records["enrollments"].groupBy("offering_id").agg(student_count)
    return offerings.join(headcounts, "offering_id", "left").fillna(
        {"student_count": 0}
    )
