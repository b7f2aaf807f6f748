"""Grade statistics by course, instructor and program."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    percentile,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from rollbook.functions.grading import is_graded, is_pass
from rollbook.functions.numbers import percent
from rollbook.operators.effects import fit_effects
from rollbook.operators.groups import with_group_totals
from rollbook.plans.dimensions import (
    enrollment_rows,
    inner_join_dimensions,
    left_join_dimensions,
)
from rollbook.plans.seats import course_attempts
from rollbook.plans.semesters import SEMESTER_KEYS, student_semesters
from rollbook.policy import IN_PROGRESS_GRADE_ID, LETTER_GRADES, PASS_MARK
from rollbook.sources.records import Records, Source, open_records

_GRADE_METRICS = ("graded_rows", "passed_rows", "points")
_PERCENTILES = (10, 25, 50, 75, 90)


def course_grade_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count letter grades per course and compute the mean and exact median quality points.

    ``n_other`` covers withdrawals, audits and unknown grades, so the counts sum to
    ``enrollment_rows``. The median is computed from per-grade frequencies, so the aggregation
    state stays small regardless of course size.
    """
    records = open_records(spark, source)
    counts = enrollment_rows(records, "course").groupBy("course_id", "grade_id").count()
    grade_bucket = coalesce(
        when(col("grade_id") == IN_PROGRESS_GRADE_ID, "n_in_progress"),
        *(
            when(col("grade") == letter.grade, letter.column)
            for letter in LETTER_GRADES
        ),
        lit("n_other"),
    )
    buckets = [*(letter.column for letter in LETTER_GRADES), "n_in_progress", "n_other"]
    count = col("count")
    points = col("quality_point")
    return (
        left_join_dimensions(counts, records, "grade")
        .withColumn("heading", grade_bucket)
        .groupBy("course_id")
        .agg(
            F.sum(count).alias("enrollment_rows"),
            *(
                F.sum(when(col("heading") == b, count).otherwise(0)).alias(b)
                for b in buckets
            ),
            (F.sum(points * count) / F.sum(when(is_graded(), count))).alias(
                "mean_points"
            ),
            percentile(points, 0.5, count).alias("median_points"),
        )
    )


def instructor_grading_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each instructor's grades with those of the other instructors of the same course.

    Peer metrics are the course totals minus the instructor's own, which avoids a pairwise
    self-join. Courses with a single instructor are excluded.
    """
    records = open_records(spark, source)
    totals = _aggregate_grades_by(
        records, ["course_id", "employee_id"], "course", "instructor"
    )
    course_aggs = {f"course_{name}": F.sum(name) for name in _GRADE_METRICS}

    def peer_sum(name: str) -> Column:
        return col(f"course_{name}") - col(name)

    return (
        with_group_totals(
            totals, ["course_id"], course_aggs, sized_by=records["offerings"]
        )
        .filter(peer_sum("graded_rows") > 0)
        .select(
            "course_id",
            "employee_id",
            col("graded_rows").alias("own_rows"),
            peer_sum("graded_rows").alias("peer_rows"),
            try_divide("points", "graded_rows").alias("own_mean"),
            try_divide(peer_sum("points"), peer_sum("graded_rows")).alias("peer_mean"),
            percent("passed_rows", "graded_rows").alias("own_pass_percent"),
            percent(peer_sum("passed_rows"), peer_sum("graded_rows")).alias(
                "peer_pass_percent"
            ),
        )
    )


def hardest_courses(
    spark: SparkSession, source: Source, *, places: int = 5, min_graded_rows: int = 10
) -> DataFrame:
    """Return the top ``places`` courses by failure rate for each department and year.

    Ties are broken by most graded rows, then lowest course ID. Spark applies the window group
    limit in each task before the shuffle, so no single task receives all of a department's courses.
    """
    records = open_records(spark, source)
    partition_keys = ("department_id", "year")
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        desc("fail_percent"), desc("graded_rows"), "course_id"
    )
    group_keys = ["teaching_department_id", "year", "course_id"]
    return (
        _aggregate_grades_by(records, group_keys, "term", "teaching_department")
        .withColumnRenamed("teaching_department_id", "department_id")
        .filter(col("year").isNotNull() & (col("graded_rows") >= min_graded_rows))
        .withColumn("fail_count", col("graded_rows") - col("passed_rows"))
        .withColumn("fail_percent", percent("fail_count", "graded_rows"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            *partition_keys,
            "place",
            "course_id",
            "graded_rows",
            "fail_count",
            "fail_percent",
        )
    )


def retake_outcomes(
    spark: SparkSession, source: Source, *, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Summarize retakes and final outcomes per course for students who failed their first attempt.

    ``mean_gain`` is the mean change in quality points from the first graded attempt to the last,
    among students who retook the course.
    """
    records = open_records(spark, source)
    graded = enrollment_rows(records, "grade", "term", "course", "student").filter(
        is_graded()
    )
    first_points = col("first.quality_point")
    last_points = col("last.quality_point")
    has_retake = col("attempts") > 1
    return (
        course_attempts(graded, "quality_point")
        .filter(first_points < pass_mark)
        .groupBy("course_id")
        .agg(
            F.count("*").alias("failed_first"),
            count_if(has_retake).alias("retook"),
            count_if(last_points >= pass_mark).alias("passed_last"),
            avg(when(has_retake, last_points - first_points)).alias("mean_gain"),
        )
    )


def adjusted_course_grades(
    spark: SparkSession,
    source: Source,
    *,
    penalty: float = 5.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Estimate each course's mean grade, controlling for student ability.

    ``adjusted_mean`` is the predicted grade of an average student, from a ridge regression with
    one effect per student and one per course. ``penalty`` shrinks the estimates for courses with
    few grades towards the global mean.
    """
    enrollments = enrollment_rows(
        open_records(spark, source), "grade", "course", "student"
    )
    model = fit_effects(
        enrollments.filter(is_graded()),
        "student_id",
        "course_id",
        "quality_point",
        penalty=penalty,
        tolerance=tolerance,
    )
    return model.columns.select(
        "course_id",
        col("count").alias("graded_rows"),
        (col("total") / col("count")).alias("raw_mean"),
        (col("effect") + model.mean).alias("adjusted_mean"),
    )


def approx_gpa_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate GPA percentiles per program and semester, for honors and warning cutoffs.

    Each percentile is an observed GPA with a relative rank error of at most ``1 / accuracy``. A
    mergeable quantile sketch avoids collecting or sorting a program's GPAs.
    """
    records = open_records(spark, source)
    quantiles = percentile_approx("gpa", [p / 100 for p in _PERCENTILES], accuracy)
    return (
        student_semesters(records, "program", graded_only=True)
        .groupBy("program_id", *SEMESTER_KEYS)
        .agg(
            F.count("*").alias("student_count"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(_PERCENTILES)),
        )
    )


def _aggregate_grades_by(
    records: Records, keys: list[str], *dimensions: str
) -> DataFrame:
    """Sum grade metrics by offering attributes, pre-aggregating per offering before the join."""
    per_offering = (
        enrollment_rows(records, "grade")
        .filter(is_graded())
        .groupBy("offering_id")
        .agg(
            F.count("*").alias("graded_rows"),
            count_if(is_pass()).alias("passed_rows"),
            F.sum("quality_point").alias("points"),
        )
    )
    return (
        inner_join_dimensions(per_offering, records, *dimensions)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in _GRADE_METRICS))
    )
