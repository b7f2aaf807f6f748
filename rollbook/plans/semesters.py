"""Per-student aggregates and chronological windows by semester or year.

Enrollments are aggregated to one row per student and period before any window is applied. Each
window partition is then bounded by the number of calendar periods, regardless of how many
enrollments the student has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from rollbook.functions.grading import earned_credits, is_graded, is_pass
from rollbook.operators.partitions import repartition_if_large
from rollbook.plans.dimensions import enrollment_rows
from rollbook.policy import GRADUATION_CREDITS
from rollbook.sources.records import Records

SEMESTER_KEYS = ("year", "semester")


def semester_calendar(records: Records) -> DataFrame:
    """Return each non-null ``year`` and ``semester`` pair with a chronological ``semester_seq``.

    Term ids are not chronological, so semesters are ordered by earliest start date, nulls first.
    The calendar grows by only three semesters a year, so it is sorted as a single array.
    """
    sorted_semesters = sort_array(collect_list(struct("start_date", *SEMESTER_KEYS)))
    return (
        records["terms"]
        .dropna(subset=SEMESTER_KEYS)
        .coalesce(1)
        .groupBy(*SEMESTER_KEYS)
        .agg(F.min("start_date").alias("start_date"))
        .select(posexplode(sorted_semesters).alias("semester_seq", "named"))
        .select("named.year", "named.semester", "semester_seq")
    )


def student_semesters(
    records: Records, *dimensions: str, graded_only: bool = False, **extra_aggs: Column
) -> DataFrame:
    """Aggregate enrollments by student and semester, keeping the student's ``program_id``.

    Rows must match a student, grade and term, plus any additional ``dimensions``. Sub-terms are
    rolled up into their semester, and terms with a null year or semester are excluded.
    """
    enrollments = _student_rows(records, dimensions)
    if graded_only:
        enrollments = enrollments.filter(is_graded())
    return _aggregate_by_period(enrollments, SEMESTER_KEYS, extra_aggs).join(
        semester_calendar(records), list(SEMESTER_KEYS)
    )


def student_years(
    records: Records, *dimensions: str, **extra_aggs: Column
) -> DataFrame:
    """Like :func:`student_semesters`, but aggregate by calendar year."""
    enrollments = _student_rows(records, dimensions).filter(col("year").isNotNull())
    return _aggregate_by_period(enrollments, ["year"], extra_aggs)


def with_progress(
    semesters: DataFrame, graduation_credits: int = GRADUATION_CREDITS
) -> DataFrame:
    """Add cumulative end-of-semester progress to the output of :func:`student_semesters`.

    The columns are ``semester_no``, ``cumulative_gpa``, ``earned_credits`` and ``graduates``.
    ``graduates`` is true only the first time the credits reach ``graduation_credits``, even though
    a negative entry can later drop them below the threshold.
    """
    window = cumulative_window(semester_window())
    has_required_credits = col("earned_credits") >= graduation_credits
    return semesters.withColumns(
        {
            "semester_no": count("*").over(window),
            "cumulative_gpa": gpa_over(window),
            "earned_credits": F.sum("new_credits").over(window),
        }
    ).withColumn(
        "graduates",
        has_required_credits & (count_if(has_required_credits).over(window) == 1),
    )


def semester_window() -> WindowSpec:
    """Return a window partitioned by student and ordered chronologically by semester."""
    return Window.partitionBy("student_id").orderBy("semester_seq")


def year_window() -> WindowSpec:
    """Return a window partitioned by student and ordered by year."""
    return Window.partitionBy("student_id").orderBy("year")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def gpa_over(window: WindowSpec) -> Column:
    """Return the mean grade points of all enrollments in the window, not a mean of period GPAs."""
    return try_divide(F.sum("points").over(window), F.sum("graded_rows").over(window))


def _student_rows(records: Records, dimensions: Sequence[str]) -> DataFrame:
    """Join enrollments to dimensions, students last so aggregations and windows reuse the shuffle."""
    return enrollment_rows(records, "grade", "term", "student", *dimensions)


def _aggregate_by_period(
    enrollments: DataFrame, period_keys: Sequence[str], extra_aggs: Mapping[str, Column]
) -> DataFrame:
    total_points = F.sum("quality_point")
    graded_count = count("quality_point")
    totals = enrollments.groupBy("student_id", "program_id", *period_keys).agg(
        count("*").alias("enrollment_rows"),
        graded_count.alias("graded_rows"),
        count_if(is_pass()).alias("passed_rows"),
        total_points.alias("points"),
        try_divide(total_points, graded_count).alias("gpa"),
        earned_credits().alias("new_credits"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    # This adds no shuffle unless the student join was broadcast or salted.
    return repartition_if_large(totals, "student_id")
