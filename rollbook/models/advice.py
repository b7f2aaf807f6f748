"""Course recommendations and grade predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from rollbook.functions.grading import is_graded, mean_points
from rollbook.functions.numbers import clamp, zero_if_null
from rollbook.operators.effects import fit_effects
from rollbook.operators.groups import OrderedGroups
from rollbook.operators.partitions import repartition_if_large
from rollbook.plans.dimensions import enrollment_rows, offering_rows
from rollbook.policy import HIGHEST_POINTS, PASS_MARK
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize, materialize_with_metrics

_COURSES_PER_STAGE = 8
_MAX_STAGE = 3
_GLOBAL_AUDIENCE = "all"


def grade_prediction(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2024,
    penalty: float = 3.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Predict grade points per student and course in ``year``, training on earlier years.

    A prediction is the global mean plus the student's and the course's ridge-regression effects.
    Unseen students and courses have an effect of 0. ``actual_points`` is the observed value.
    """
    records = open_records(spark, source)
    graded_enrollments = enrollment_rows(
        records, "grade", "term", "course", "student"
    ).filter(is_graded())
    model = fit_effects(
        graded_enrollments.filter(col("year") < year),
        "student_id",
        "course_id",
        "quality_point",
        penalty=penalty,
        tolerance=tolerance,
    )
    student_effects = materialize(model.rows.toDF("student_id", "strength"))
    course_effects = model.columns.select("course_id", col("effect").alias("leniency"))
    baseline = PASS_MARK if model.mean is None else model.mean
    prediction = baseline + zero_if_null("strength") + zero_if_null("leniency")
    return (
        graded_enrollments.filter(col("year") == year)
        .groupBy("student_id", "course_id")
        .agg(mean_points().alias("actual_points"))
        .join(student_effects, "student_id", "left")
        .join(course_effects, "course_id", "left")
        .select(
            "student_id",
            "course_id",
            "actual_points",
            clamp(prediction, 0.0, HIGHEST_POINTS).alias("predicted_points"),
        )
    )


def course_recommendations(
    spark: SparkSession, source: Source, *, year: int = 2024, places: int = 5
) -> DataFrame:
    """Recommend the top untaken courses offered in ``year`` to the previous year's students.

    Courses are ranked per audience (a program and a stage of study) by how many of its students
    took them at that stage. When that ranking is exhausted, global popularity is the fallback.
    """
    records = open_records(spark, source)
    history = _course_history(records, year)
    offerings = offering_rows(records, "term", "course").filter(col("year") == year)
    rankings = _rank_courses(history, offerings.select("course_id").distinct())
    # On average, next year's courses are taken half a stage later.
    next_course_no = col("courses") + _COURSES_PER_STAGE // 2
    students = (
        history.groupBy("student_id", "program_id")
        .agg(count("*").alias("courses"), F.max("last_year").alias("last_year"))
        .filter(col("last_year") == year - 1)
        .select("student_id", "courses", _explode_audiences(next_course_no))
    )
    audience_rank = F.min(when(col("audience") != _GLOBAL_AUDIENCE, col("rank")))
    rank_window = Window.partitionBy("student_id").orderBy(
        asc_nulls_last("own_rank"), "rank"
    )
    return (
        _top_untaken_courses(students, history, rankings, places)
        .groupBy("student_id", "course_id")
        .agg(audience_rank.alias("own_rank"), F.min("rank").alias("rank"))
        .select(
            "student_id", row_number().over(rank_window).alias("place"), "course_id"
        )
        .filter(col("place") <= places)
    )


def _top_untaken_courses(
    students: DataFrame, history: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return candidates that include the ``top_k`` untaken courses per student and audience.

    Each of those is at most ``top_k`` ranks after a taken course or the start of the ranking.
    Checking only those ranks is exact and avoids a cross join of students and courses.
    """
    students, metrics = materialize_with_metrics(students, record=F.max("courses"))
    # Ranks past this cutoff are never needed; dropping them usually allows a broadcast join.
    rankings = materialize(
        rankings.filter(col("rank") <= (metrics["record"] or 0) + top_k)
    )
    join_keys = ["student_id", "audience", "rank"]
    student_courses = repartition_if_large(
        history.select("student_id", "course_id"), "student_id"
    )
    taken_ranks = materialize(
        students.join(student_courses, "student_id")
        .join(rankings, ["audience", "course_id"])
        .filter(col("rank") <= col("courses") + top_k)
        .select(*join_keys)
        .unionByName(students.withColumn("rank", lit(0)).select(*join_keys))
    )
    candidate_ranks = taken_ranks.withColumn(
        "rank", explode(sequence("rank", col("rank") + top_k))
    )
    untaken_ranks = repartition_if_large(
        candidate_ranks, *join_keys, growth=top_k + 1
    ).join(taken_ranks, join_keys, "left_anti")
    return repartition_if_large(
        untaken_ranks.join(rankings, ["audience", "rank"]),
        "student_id",
        growth=top_k + 1,
    )


def _course_history(records: Records, year: int) -> DataFrame:
    """Return each student's courses before ``year``, with a running course count."""
    courses = (
        enrollment_rows(records, "term", "course", "student")
        .filter(col("year") < year)
        .groupBy("student_id", "program_id", "course_id")
        .agg(
            F.min("year").alias("first_year"),
            F.min("start_date").alias("first_start"),
            F.max("year").alias("last_year"),
        )
    )
    sort_keys = ["first_year", "first_start", "course_id"]
    return materialize(
        OrderedGroups.of(
            courses, ["student_id"], sort_keys, sized_by=records["enrollments"]
        )
        .running_sums(course_no=lit(1))
        .rows()
        .select("student_id", "program_id", "course_id", "course_no", "last_year")
    )


def _rank_courses(history: DataFrame, offered_courses: DataFrame) -> DataFrame:
    """Rank offered courses by popularity per audience. The global ranking includes all of them."""
    popularity = (
        history.select(
            "course_id", _explode_audiences(col("course_no")), lit(1).alias("takers")
        )
        .unionByName(
            offered_courses.withColumns(
                {"audience": lit(_GLOBAL_AUDIENCE), "takers": lit(0)}
            )
        )
        .groupBy("audience", "course_id")
        .agg((-F.sum("takers")).alias("unpopularity"))
        .join(offered_courses, "course_id", "left_semi")
    )
    return (
        OrderedGroups.of(
            materialize(popularity), ["audience"], ["unpopularity", "course_id"]
        )
        .running_sums(rank=lit(1))
        .rows()
        .select("audience", "course_id", "rank")
    )


def _explode_audiences(course_no: Column) -> Column:
    """Explode each row into two audiences: the student's program and stage, and the global one."""
    stage = least(floor(course_no / _COURSES_PER_STAGE), lit(_MAX_STAGE))
    program_audience = concat_ws("/", stage, "program_id")
    return explode(array(program_audience, lit(_GLOBAL_AUDIENCE))).alias("audience")
