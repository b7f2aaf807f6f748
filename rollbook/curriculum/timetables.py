"""Class rosters and scheduling conflicts.

Two offerings conflict if they are in the same term and share a student, regardless of grade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from rollbook.functions.numbers import zero_if_null
from rollbook.operators.coloring import first_fit_colors
from rollbook.operators.components import connected_components
from rollbook.operators.groups import OrderedGroups, with_group_totals
from rollbook.operators.neighbors import count_neighbors
from rollbook.operators.pairs import frequent_pair_candidates
from rollbook.plans.dimensions import (
    enrollment_rows,
    offering_rows,
    inner_join_dimensions,
)
from rollbook.plans.seats import SEAT_KEYS
from rollbook.plans.semesters import SEMESTER_KEYS
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize


def class_rosters(spark: SparkSession, source: Source) -> DataFrame:
    """Number the students of each offering in name order, for rosters that omit names.

    Names are compared as stored, by code point. Heavily skewed offerings are split and numbered
    in parallel, and the numbers remain consecutive.
    """
    records = open_records(spark, source)
    name_columns = ("last_name", "first_name", "middle_name")
    seats = records["enrollments"].select(*SEAT_KEYS).distinct()
    roster = inner_join_dimensions(seats, records, "student", "offering").select(
        *SEAT_KEYS, *name_columns
    )
    return (
        OrderedGroups.of(
            roster,
            ["offering_id"],
            [*name_columns, "student_id"],
            sized_by=records["enrollments"],
        )
        .running_sums(seat_no=lit(1))
        .totals(class_size=count("*"))
        .rows()
        .select("offering_id", "student_id", "seat_no", "class_size")
    )


def courses_taken_together(
    spark: SparkSession, source: Source, *, min_schedules: int = 3
) -> DataFrame:
    """Find pairs of courses often taken in the same semester, to help avoid timetable conflicts.

    A schedule is one student's set of courses in one semester. ``lift`` is the ratio of the pair's
    observed co-occurrence count to the count expected if the courses were independent.
    """
    schedule_keys = ("student_id", *SEMESTER_KEYS)
    schedule_courses = materialize(
        enrollment_rows(open_records(spark, source), "term", "course", "student")
        .dropna(subset=SEMESTER_KEYS)
        .select(*schedule_keys, "course_id")
        .distinct()
    )
    is_ordered_pair = col("course_id_a") < col("course_id_b")
    pairs = (
        frequent_pair_candidates(
            schedule_courses, schedule_keys, "course_id", is_ordered_pair, min_schedules
        )
        .groupBy(
            col("course_id_a").alias("course_a"), col("course_id_b").alias("course_b")
        )
        .agg(count("*").alias("together"))
        .filter(col("together") >= min_schedules)
    )
    course_counts = materialize(schedule_courses.groupBy("course_id").count())
    total_schedules = schedule_courses.agg(
        count_distinct(*schedule_keys).cast("double")
    ).scalar()
    count_product = col("schedules_a").cast("double") * col("schedules_b")
    return (
        pairs.join(course_counts.toDF("course_a", "schedules_a"), "course_a")
        .join(course_counts.toDF("course_b", "schedules_b"), "course_b")
        .select(
            "course_a",
            "course_b",
            "together",
            "schedules_a",
            "schedules_b",
            (col("together") * total_schedules / count_product).alias("lift"),
        )
    )


def exam_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Split each term's offerings into blocks that share no students and can be scheduled apart.

    A block is a connected component, identified by its minimum offering id. Linking each of a
    student's offerings to the one with the minimum id (the anchor) gives the same components as
    linking all conflicting pairs, with only one edge per seat.
    """
    records = open_records(spark, source)
    seats = _seats_with_term_aggregates(records, anchor_id=F.min("offering_id"))
    edges = materialize(seats.groupBy("offering_id", "anchor_id").count())
    is_anchor = col("offering_id") == col("anchor_id")
    components = connected_components(
        edges.filter(~is_anchor).select("offering_id", "anchor_id")
    )
    offerings = materialize(
        offering_rows(records, "term")
        .join(
            components.withColumnRenamed("node", "offering_id"), "offering_id", "left"
        )
        .join(edges.filter(is_anchor), "offering_id", "left")
        .select(
            "offering_id",
            "term_id",
            coalesce("component", "offering_id").alias("block_id"),
            # Students are counted only at their anchor offering, so the sum is a distinct count.
            zero_if_null("count").alias("anchored"),
        )
    )
    block_aggregates = {
        "block_offerings": count("*"),
        "block_students": F.sum("anchored"),
    }
    return with_group_totals(offerings, ["block_id"], block_aggregates).drop("anchored")


def exam_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each offering an exam slot so that no student has two exams at once.

    Uses first-fit graph coloring, so no offering can move to a lower slot without a conflict. This
    keeps the exam period short but not necessarily minimal. ``clash_count`` is the number of
    conflicting offerings.
    """
    records = open_records(spark, source)
    seats = _seats_with_term_aggregates(records, exams=count("*"))
    seats = materialize(seats.filter(col("exams") > 1).drop("exams"))
    memberships = seats.select("term_id", "student_id", "offering_id").toDF(
        "part", "group", "node"
    )
    conflict_counts = count_neighbors(memberships, ["part", "group"])
    return (
        offering_rows(records, "term")
        .select("offering_id", "term_id")
        .join(conflict_counts.toDF("offering_id", "clash_count"), "offering_id", "left")
        .join(
            first_fit_colors(memberships).toDF("offering_id", "slot"),
            "offering_id",
            "left",
        )
        .fillna({"clash_count": 0, "slot": 1})
    )


def _seats_with_term_aggregates(records: Records, **aggregates: Column) -> DataFrame:
    """Return distinct seats with their term and the given aggregates per student and term."""
    seats = (
        enrollment_rows(records, "term", "student")
        .select(*SEAT_KEYS, "term_id")
        .distinct()
    )
    return with_group_totals(
        seats,
        ["student_id"],
        aggregates,
        within=["term_id"],
        sized_by=records["enrollments"],
    )
