"""Expressions over an enrollment row's ``grade_id``, ``quality_point`` and ``credits``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from rollbook.functions.numbers import zero_if_null
from rollbook.policy import (
    IN_PROGRESS_GRADE_ID,
    LETTER_GRADES,
    PASS_MARK,
    PROBATION_GPA,
)


def is_finished() -> Column:
    """Check that the grade is not "in progress". Withdrawals and audits count as finished."""
    return col("grade_id") != IN_PROGRESS_GRADE_ID


def is_graded() -> Column:
    """Check that the grade has quality points and therefore counts towards a GPA."""
    return col("quality_point").isNotNull()


def is_pass(pass_mark: float = PASS_MARK) -> Column:
    """Check that the quality points are at least the pass mark; null for ungraded rows."""
    return col("quality_point") >= pass_mark


def is_fail(pass_mark: float = PASS_MARK) -> Column:
    """Check that the quality points are below the pass mark; null for ungraded rows."""
    return col("quality_point") < pass_mark


def is_low_gpa(gpa_column: str, threshold: float = PROBATION_GPA) -> Column:
    """Check that the GPA is below the probation threshold; false, not null, for a null GPA."""
    return coalesce(col(gpa_column) < threshold, lit(False))


def mean_points() -> Column:
    """Compute the unweighted GPA, skipping ungraded rows and ignoring credit hours."""
    return avg("quality_point")


def earned_credits() -> Column:
    """Sum the credit hours of rows with positive quality points; 0 if there are none."""
    return zero_if_null(F.sum(when(col("quality_point") > 0, col("credits"))))


def published_range_counts(gpa_column: str) -> list[Column]:
    """Count GPAs per letter grade by the published inclusive ranges, excluding any in a gap."""
    return [
        count_if(col(gpa_column).between(letter.lowest_gpa, letter.highest_gpa)).alias(
            letter.column
        )
        for letter in LETTER_GRADES
    ]


def gapless_range_counts(gpa_column: str) -> list[Column]:
    """Count GPAs per letter grade, assigning each the highest grade whose lower bound it meets."""
    *higher_grades, lowest_grade = LETTER_GRADES
    assigned_grade = coalesce(
        *(
            when(col(gpa_column) >= letter.lowest_gpa, letter.grade)
            for letter in higher_grades
        ),
        when(col(gpa_column).isNotNull(), lowest_grade.grade),
    )
    return [
        count_if(assigned_grade == letter.grade).alias(letter.column)
        for letter in LETTER_GRADES
    ]
