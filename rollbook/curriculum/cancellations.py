"""Student impact of cancelling offerings below break-even enrollment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, count, count_if, when, xxhash64

from rollbook.operators.groups import with_group_totals
from rollbook.operators.pairs import join_pairs
from rollbook.plans.dimensions import join_seats, offering_rows
from rollbook.plans.requirements import (
    is_option_in_effect,
    requirement_options,
    with_catalog_dates,
)
from rollbook.plans.seats import SEAT_KEYS
from rollbook.plans.timetable import (
    DATE_COLUMNS,
    TIME_COLUMNS,
    dated_meetings,
    overlaps_in_period,
    meeting_periods,
    assign_seasons,
    terms_overlap,
)
from rollbook.policy import AUDIT_DATE, BREAK_EVEN_STUDENTS
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize

_COURSE_TERM_KEY = ["course_id", "term_id"]
_COUNT_COLUMNS = ["stranded_count", "required_count", "blocked_count"]


def cancellation_impact(
    spark: SparkSession,
    source: Source,
    *,
    min_size: int = BREAK_EVEN_STUDENTS,
    today: date = AUDIT_DATE,
) -> DataFrame:
    """Count the students affected by cancelling each offering below break-even enrollment.

    ``stranded_count`` counts students who are not enrolled in another section of the course that
    term and whose remaining schedule conflicts with every such section. ``required_count`` counts
    students whose applicable ``degree_audit`` requirements list the course, whether or not they are
    already met. ``blocked_count`` counts students in both groups. Each offering, including empty
    ones, is evaluated independently, and room capacity is ignored.

    Sections with identical meeting times are grouped and each student's time slots are
    deduplicated, which prevents join fan-out from large courses or heavy schedules.
    """
    records = open_records(spark, source)
    seats = materialize(records["enrollments"].select(*SEAT_KEYS).dropna().distinct())
    times = materialize(
        dated_meetings(records)
        .select("offering_id", *DATE_COLUMNS, *TIME_COLUMNS)
        .distinct()
    )
    sections = _summarize_sections(records, seats, times)
    under_enrolled = sections.filter(col("student_count") < min_size)
    affected_seats = materialize(
        join_seats(seats, under_enrolled, ["offering_id"], records)
    )

    seats_with_alternatives = affected_seats.filter("other_sections > 0")
    student_ids = materialize(seats_with_alternatives.select("student_id").distinct())
    schedules = materialize(join_seats(seats, student_ids, ["student_id"], records))
    multi_section_students = (
        join_seats(
            schedules,
            sections.select("offering_id", *_COURSE_TERM_KEY),
            ["offering_id"],
            records,
        )
        .groupBy("student_id", *_COURSE_TERM_KEY)
        .agg((count("*") > 1).alias("is_elsewhere"))
        .filter("is_elsewhere")
    )
    conflict_counts = _count_conflicting_sections(
        _busy_times(records, seats_with_alternatives, schedules, times), sections, times
    )
    has_no_alternative = ~col("is_elsewhere") & (col("closed") == col("other_sections"))
    is_required = col("is_required")
    impact_counts = (
        affected_seats.join(conflict_counts, list(SEAT_KEYS), "left")
        .join(
            _flag_required_seats(records, affected_seats, today),
            list(SEAT_KEYS),
            "left",
        )
        .join(multi_section_students, ["student_id", *_COURSE_TERM_KEY], "left")
        .fillna({"closed": 0, "is_required": False, "is_elsewhere": False})
        .groupBy("offering_id")
        .agg(
            *map(
                count_if,
                [has_no_alternative, is_required, has_no_alternative & is_required],
            )
        )
        .toDF("offering_id", *_COUNT_COLUMNS)
    )
    candidates = under_enrolled.select(
        "offering_id", *_COURSE_TERM_KEY, "student_count", "other_sections"
    )
    return candidates.join(impact_counts, "offering_id", "left").fillna(
        0, _COUNT_COLUMNS
    )


def _summarize_sections(
    records: Records, seats: DataFrame, times: DataFrame
) -> DataFrame:
    """Return each offering's student count, number of other sections and weekly schedule hash."""
    student_counts = seats.groupBy("offering_id").agg(count("*").alias("student_count"))
    schedule_hashes = times.groupBy("offering_id").agg(
        bit_xor(xxhash64(*TIME_COLUMNS)).alias("pattern")
    )
    offerings = offering_rows(records, "course", "term").select(
        "offering_id", *_COURSE_TERM_KEY
    )
    section_counts = with_group_totals(
        offerings,
        _COURSE_TERM_KEY,
        {"sections": count("*")},
        sized_by=records["offerings"],
    )
    return materialize(
        section_counts.select(
            *offerings.columns, (col("sections") - 1).alias("other_sections")
        )
        .join(schedule_hashes, "offering_id", "left")
        .join(student_counts, "offering_id", "left")
        .fillna({"student_count": 0})
    )


def _busy_times(
    records: Records, affected_seats: DataFrame, schedules: DataFrame, times: DataFrame
) -> DataFrame:
    """Return, for each affected seat, the weekly time slots used by the student's other offerings."""
    offering_id = col("offering_id")
    only_offering_id = when(
        F.min(offering_id) == F.max(offering_id), F.min(offering_id)
    ).alias("sole_reason")
    busy_slots = join_seats(schedules, times, ["offering_id"], records)
    busy_slots = materialize(
        busy_slots.groupBy("student_id", *DATE_COLUMNS, *TIME_COLUMNS).agg(
            only_offering_id
        )
    )
    section_cols = ["offering_id", *_COURSE_TERM_KEY, "pattern"]
    dated_seats = affected_seats.join(assign_seasons(records), "term_id").select(
        "student_id", *section_cols, *DATE_COLUMNS
    )
    return (
        join_pairs(dated_seats, busy_slots, ["student_id", "season"])
        .filter(
            terms_overlap() & ~col("sole_reason_b").eqNullSafe(col("offering_id_a"))
        )
        .select(
            "student_id",
            *(f"{name}_a" for name in section_cols),
            *(f"{name}_b" for name in TIME_COLUMNS),
        )
        .toDF("student_id", *section_cols, *TIME_COLUMNS)
        .distinct()
    )


def _count_conflicting_sections(
    busy_slots: DataFrame, sections: DataFrame, times: DataFrame
) -> DataFrame:
    """Count, for each seat, the other sections that conflict with the student's schedule."""
    section_slots = (
        sections.filter("other_sections > 0")
        .join(times, "offering_id")
        .groupBy(*_COURSE_TERM_KEY, "pattern", *TIME_COLUMNS)
        .agg(count("*").alias("sections"))
    )
    busy_slots, section_slots = (
        materialize(df.withColumn("period", meeting_periods()))
        for df in (busy_slots, section_slots)
    )
    own_section_count = col("pattern_a").eqNullSafe(col("pattern_b")).cast("int")
    return (
        join_pairs(busy_slots, section_slots, [*_COURSE_TERM_KEY, "weekday", "period"])
        .filter(overlaps_in_period())
        .select(
            "student_id_a",
            "offering_id_a",
            "pattern_b",
            col("sections_b") - own_section_count,
        )
        .toDF(*SEAT_KEYS, "pattern", "others")
        .distinct()
        .groupBy(*SEAT_KEYS)
        .agg(F.sum("others").alias("closed"))
    )


def _flag_required_seats(
    records: Records, affected_seats: DataFrame, today: date
) -> DataFrame:
    join_keys = ["program_id", "course_id"]
    required_courses = (
        requirement_options(records)
        .select(*join_keys, "valid_from", "valid_to")
        .distinct()
    )
    return (
        join_seats(
            affected_seats, with_catalog_dates(records, today), ["student_id"], records
        )
        .join(required_courses, join_keys)
        .groupBy(*SEAT_KEYS)
        .agg(bool_or(is_option_in_effect()).alias("is_required"))
    )
