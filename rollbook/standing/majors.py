"""Degree audits, outstanding requirements and student transitions between programs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lag,
    last,
    max_by,
    row_number,
    struct,
)

from rollbook.functions.grading import is_finished, is_pass
from rollbook.operators.latest import latest_rows
from rollbook.plans.dimensions import (
    enrollment_rows,
    join_seats,
    offering_rows,
    left_join_dimensions,
)
from rollbook.plans.requirements import (
    is_option_in_effect,
    requirement_options,
    with_catalog_dates,
)
from rollbook.plans.seats import SEAT_KEYS, current_entries
from rollbook.plans.semesters import SEMESTER_KEYS, cumulative_window
from rollbook.policy import AUDIT_DATE
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import materialize

_STUDENT_REQUIREMENT_KEYS = ["student_id", "requirement_id"]
_REQUIREMENT_VERSION_KEYS = ["program_id", "requirement_id", "valid_from", "valid_to"]


def degree_audit(
    spark: SparkSession, source: Source, *, today: date = AUDIT_DATE
) -> DataFrame:
    """Return each student's unmet program requirements.

    The applicable requirements are those in effect on the student's ``catalog_date``: their latest
    declaration of the program, or ``today`` if none is recorded. A requirement is met by a C or
    better in any of its courses, based on each seat's current entry. ``attempts`` counts the seats
    taken towards the requirement, and ``in_progress`` is true if any of them is unfinished.
    """
    records = open_records(spark, source)
    students = materialize(with_catalog_dates(records, today))
    options = requirement_options(records)

    # Deduplicate to versions before joining: course options grow with the catalog, versions are few.
    option_names = options.select(
        *_REQUIREMENT_VERSION_KEYS, "option_id", "requirement"
    )
    versions = materialize(
        latest_rows(option_names, _REQUIREMENT_VERSION_KEYS, ["option_id"])
    )
    requirements = (
        students.join(versions, "program_id")
        .filter(is_option_in_effect())
        .drop("valid_from", "valid_to")
    )
    requirements = latest_rows(
        requirements,
        [*_STUDENT_REQUIREMENT_KEYS, "program_id", "catalog_date"],
        ["option_id"],
    )

    seats = current_entries(records["enrollments"], "grade_id").select(
        *SEAT_KEYS, "grade_id"
    )
    seats = join_seats(
        left_join_dimensions(seats, records, "grade"), students, ["student_id"], records
    )
    # Expand options by offering to avoid a skewed join of seats on course_id.
    offering_options = offering_rows(records, "course").select(
        "offering_id", "course_id"
    )
    offering_options = offering_options.join(
        options.select(*_REQUIREMENT_VERSION_KEYS, "course_id").distinct(), "course_id"
    )
    progress = (
        join_seats(
            seats, materialize(offering_options), ["offering_id", "program_id"], records
        )
        .filter(is_option_in_effect())
        .groupBy(*_STUDENT_REQUIREMENT_KEYS)
        .agg(
            count_distinct("offering_id").alias("attempts"),
            bool_or(~is_finished()).alias("in_progress"),
            bool_or(is_finished() & is_pass()).alias("is_met"),
        )
    )
    return (
        requirements.join(progress, _STUDENT_REQUIREMENT_KEYS, "left")
        .fillna({"attempts": 0, "in_progress": False, "is_met": False})
        .filter("NOT is_met")
        .select(
            *_STUDENT_REQUIREMENT_KEYS,
            "program_id",
            "catalog_date",
            "requirement",
            "attempts",
            "in_progress",
        )
    )


def requirement_backlog(
    spark: SparkSession, source: Source, *, today: date = AUDIT_DATE
) -> DataFrame:
    """Count this year's students per unmet requirement, for section planning.

    Each student falls into exactly one of ``taking``, ``retake`` or ``not_started``.
    """
    records = open_records(spark, source)
    enrolled = enrollment_rows(records, "term").filter(col("year") == today.year)
    in_progress = col("in_progress")
    has_attempted = col("attempts") > 0
    return (
        degree_audit(spark, records, today=today)
        .join(enrolled.select("student_id").distinct(), "student_id", "left_semi")
        .groupBy("program_id", "requirement_id")
        .agg(
            count("*").alias("student_count"),
            count_if(in_progress).alias("taking"),
            count_if(has_attempted & ~in_progress).alias("retake"),
            count_if(~has_attempted).alias("not_started"),
        )
    )


def program_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count the students who enter, stay in or switch programs in each semester.

    A student's program in a semester is their latest declaration as of its start date, or null if
    there is none. ``from_program_id`` is the program in their previous enrolled semester, regardless
    of gaps; ``entering`` flags their first semester. Semesters with no start date are excluded.
    """
    records = open_records(spark, source)
    calendar = (
        records["terms"]
        .dropna(subset=[*SEMESTER_KEYS, "start_date"])
        .groupBy(*SEMESTER_KEYS)
        .agg(F.min("start_date").alias("opening"))
    )
    enrolled_semesters = (
        enrollment_rows(records, "term", "student")
        .select("student_id", *SEMESTER_KEYS)
        .distinct()
        .join(calendar, list(SEMESTER_KEYS))
    )
    # Keep only the latest declaration per semester start, so the calendar bounds the window size.
    effective_date = array_min(
        F.filter("openings", lambda start_date: start_date >= col("declared_on"))
    )
    declarations = (
        records["program_history"]
        .join(records["programs"], "program_id", "left_semi")
        .withColumn("openings", calendar.agg(collect_set("opening")).scalar())
        .groupBy("student_id", effective_date.alias("opening"))
        .agg(
            max_by("program_id", struct("declared_on", "declaration_id")).alias(
                "program_id"
            )
        )
    )
    # Declarations have a null year, so they sort before semesters starting on their effective date.
    student_window = Window.partitionBy("student_id").orderBy(
        asc_nulls_last("opening"), *SEMESTER_KEYS
    )
    return (
        enrolled_semesters.unionByName(declarations, allowMissingColumns=True)
        .withColumn(
            "program_id",
            last("program_id", ignorenulls=True).over(
                cumulative_window(student_window)
            ),
        )
        .dropna(subset="year")
        .withColumn("entering", row_number().over(student_window) == 1)
        .withColumn("from_program_id", lag("program_id").over(student_window))
        .groupBy(*SEMESTER_KEYS, "entering", "from_program_id", "program_id")
        .agg(count("*").alias("student_count"))
    )
