"""Analyses of course sequences and of students with similar course histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
)

from rollbook.functions.grading import is_graded, is_pass
from rollbook.functions.numbers import percent
from rollbook.operators.groups import OrderedGroups
from rollbook.operators.page_rank import page_rank
from rollbook.operators.pairs import PAIRS_PER_ROW, frequent_pair_candidates, join_pairs
from rollbook.operators.partitions import repartition_if_large
from rollbook.operators.similar_sets import find_similar_sets
from rollbook.plans.dimensions import enrollment_rows
from rollbook.plans.semesters import SEMESTER_KEYS, semester_calendar
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import materialize


def course_sequence_outcomes(
    spark: SparkSession, source: Source, *, min_students: int = 3
) -> DataFrame:
    """Compare a course's pass rates after passing or failing an earlier course in the same subject.

    A large gap between the two rates suggests an implicit prerequisite. Only a student's first
    graded attempt at each course is used, and the earlier course must end before the later starts.
    """
    records = open_records(spark, source)
    student_subject_keys = ("student_id", "subject_id")
    # Invert the id so that ties within the earliest term resolve to the latest enrollment.
    attempt_order = struct("start_date", bitwise_not("enrollment_id"))
    outcome = struct("start_date", "end_date", is_pass().alias("passed"))
    first_attempts = materialize(
        enrollment_rows(records, "grade", "term", "subject", "student")
        .filter(is_graded())
        .dropna(subset=["start_date", "end_date"])
        .groupBy(*student_subject_keys, "course_id")
        .agg(min_by(outcome, attempt_order).alias("first"))
        .select(*student_subject_keys, "course_id", "first.*")
    )
    earlier = col("course_id_a")
    later = col("course_id_b")
    is_sequential = (earlier != later) & (col("end_date_a") < col("start_date_b"))
    passed_earlier = col("passed_a")
    passed_later = col("passed_b")
    return (
        frequent_pair_candidates(
            first_attempts,
            student_subject_keys,
            "course_id",
            is_sequential,
            min_students,
        )
        .groupBy(earlier.alias("earlier_course_id"), later.alias("later_course_id"))
        .agg(
            count("*").alias("student_count"),
            count_if(passed_earlier).alias("passed_earlier"),
            *(
                percent(count_if(in_group & passed_later), count_if(in_group)).alias(
                    f"pass_percent_{name}"
                )
                for name, in_group in (
                    ("after_pass", passed_earlier),
                    ("after_fail", ~passed_earlier),
                )
            ),
        )
        .filter(col("student_count") >= min_students)
    )


def gateway_course_rank(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score courses with PageRank to find gateway courses, where failure blocks the most progress.

    Each course has an edge to every course that its students took in their preceding semester,
    weighted by the number of such students.
    """
    records = open_records(spark, source)
    student_courses = (
        enrollment_rows(records, "term", "course", "student")
        .join(semester_calendar(records), list(SEMESTER_KEYS))
        .select("student_id", "semester_seq", "course_id")
        .distinct()
    )
    is_new_semester = ~col("previous_seq").eqNullSafe(col("semester_seq"))
    course_steps = materialize(
        OrderedGroups.of(
            student_courses,
            ["student_id"],
            ["semester_seq"],
            sized_by=records["enrollments"],
        )
        .previous(previous_seq=col("semester_seq"))
        .running_sums(step=is_new_semester.cast("int"))
        .rows()
        .select("student_id", "step", "course_id")
    )
    next_steps = course_steps.filter(col("step") > 1).withColumn(
        "step", col("step") - 1
    )
    pairs = join_pairs(next_steps, course_steps, ["student_id", "step"])
    edges = (
        repartition_if_large(pairs, "course_id_a", "course_id_b", growth=PAIRS_PER_ROW)
        .filter(col("course_id_a") != col("course_id_b"))
        .groupBy(col("course_id_a").alias("source"), col("course_id_b").alias("target"))
        .agg(count_distinct("student_id").alias("weight"))
    )
    nodes = course_steps.select(col("course_id").alias("node")).distinct()
    return page_rank(nodes, edges, iterations, damping).toDF("course_id", "score")


def similar_students(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 0.5,
    min_courses: int = 10,
) -> DataFrame:
    """Find all pairs of students with largely the same courses, as peers for advising.

    ``similarity`` is the Jaccard similarity of the two students' course sets.
    """
    enrollments = enrollment_rows(open_records(spark, source), "course", "student")
    memberships = materialize(
        enrollments.select("student_id", "course_id").distinct().toDF("owner", "item")
    )
    return find_similar_sets(memberships, threshold, min_courses).toDF(
        "student_a", "student_b", "shared_courses", "similarity"
    )
