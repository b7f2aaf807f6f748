"""Probation entries and recoveries, based on cumulative GPA."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    last,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from rollbook.functions.grading import is_finished, is_low_gpa, mean_points
from rollbook.plans.dimensions import enrollment_rows
from rollbook.plans.seats import current_entries
from rollbook.plans.semesters import (
    SEMESTER_KEYS,
    semester_window,
    cumulative_window,
    student_semesters,
    with_progress,
)
from rollbook.policy import HIGHEST_POINTS, PROBATION_GPA
from rollbook.reports.parameters import DEFAULT_PARAMETERS
from rollbook.sources.records import Records, Source, open_records


def probation_entries(
    spark: SparkSession, source: Source, *, threshold: float = PROBATION_GPA
) -> DataFrame:
    """Return a row for each semester in which a student's cumulative GPA fell below the threshold.

    This includes a first semester below the threshold and any re-entry after a recovery.
    """
    return (
        _gpa_history(open_records(spark, source))
        .filter(_enters_probation(threshold))
        .select(
            "student_id", *SEMESTER_KEYS, "program_id", "previous_gpa", "cumulative_gpa"
        )
    )


def probation_recoveries(
    spark: SparkSession, source: Source, *, threshold: float = PROBATION_GPA
) -> DataFrame:
    """Return a row for each semester in which a student's cumulative GPA recovered to the threshold.

    Each row includes the semester in which the probation began and its length in graded semesters.
    Ungraded semesters neither count towards the length nor end the probation.
    """
    entry_semester = when(
        _enters_probation(threshold), struct("semester_no", *SEMESTER_KEYS)
    )
    return (
        _gpa_history(open_records(spark, source))
        .withColumn(
            "entry",
            last(entry_semester, ignorenulls=True).over(
                cumulative_window(semester_window())
            ),
        )
        .filter(_exits_probation(threshold))
        .select(
            "student_id",
            *SEMESTER_KEYS,
            "previous_gpa",
            "cumulative_gpa",
            col("entry.year").alias("entry_year"),
            col("entry.semester").alias("entry_semester"),
            (col("semester_no") - col("entry.semester_no")).alias(
                "semesters_on_probation"
            ),
        )
    )


def probation_outcomes(
    spark: SparkSession, source: Source, *, threshold: float = PROBATION_GPA
) -> DataFrame:
    """Count student outcomes by program and year of first probation.

    Students have either ``recovered`` at least once, are ``still_low`` after further semesters, or
    have ``no_later_grades``, which for earlier cohorts means that they left.
    """
    entry_semester_no = when(_enters_probation(threshold), col("semester_no"))
    has_recovered = col("has_recovered")
    has_later_grades = col("last_no") > col("entry_no")
    return (
        _gpa_history(open_records(spark, source))
        .groupBy("student_id", "program_id")
        .agg(
            F.min(entry_semester_no).alias("entry_no"),
            min_by("year", entry_semester_no).alias("entry_year"),
            F.max("semester_no").alias("last_no"),
            bool_or(_exits_probation(threshold)).alias("has_recovered"),
        )
        .filter(col("entry_no").isNotNull())
        .groupBy("program_id", "entry_year")
        .agg(
            count("*").alias("student_count"),
            count_if(has_recovered).alias("recovered"),
            count_if(has_later_grades & ~has_recovered).alias("still_low"),
            count_if(~has_later_grades).alias("no_later_grades"),
        )
    )


def probation_targets(
    spark: SparkSession,
    source: Source,
    *,
    current_term_end: date = DEFAULT_PARAMETERS.current_term_end,
    threshold: float = PROBATION_GPA,
) -> DataFrame:
    """Compute the average each student on probation needs in their current courses to recover.

    Only each seat's current entry is used. A target above the highest grade is not ``attainable``.
    """
    enrollments = enrollment_rows(
        open_records(spark, source), "grade", "term", "student"
    )
    in_progress = ~is_finished() & (col("end_date") == lit(current_term_end))
    total_seats = col("graded_seats") + col("open_seats")
    target = try_divide(threshold * total_seats - col("points"), col("open_seats"))
    return (
        current_entries(enrollments, "grade_id", "quality_point", "end_date")
        .groupBy("student_id")
        .agg(
            mean_points().alias("gpa"),
            F.sum("quality_point").alias("points"),
            count("quality_point").alias("graded_seats"),
            count_if(in_progress).alias("open_seats"),
        )
        .filter(is_low_gpa("gpa", threshold) & (col("open_seats") > 0))
        .withColumns({"target_points": target, "attainable": target <= HIGHEST_POINTS})
        .drop("points")
    )


def _gpa_history(records: Records) -> DataFrame:
    semesters = student_semesters(records, graded_only=True)
    previous_gpa = lag("cumulative_gpa").over(semester_window())
    return with_progress(semesters).withColumn("previous_gpa", previous_gpa)


def _enters_probation(threshold: float) -> Column:
    return is_low_gpa("cumulative_gpa", threshold) & ~is_low_gpa(
        "previous_gpa", threshold
    )


def _exits_probation(threshold: float) -> Column:
    return is_low_gpa("previous_gpa", threshold) & ~is_low_gpa(
        "cumulative_gpa", threshold
    )
