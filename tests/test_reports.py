"""Test the semester reports and their standing counterparts on small, hand-verifiable datasets."""

from __future__ import annotations

from datetime import date
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook import listings, reports, standing
from rollbook.session import MAX_GROUP_ROWS
from tests.support.college import (
    APPLIED_COMPUTING,
    BEHAVIORAL_SCIENCE,
    DATA_SYSTEMS,
    FALL_23,
    FALL_24,
    LATE_SPRING_21,
    ORPHAN_SUBJECT_ID,
    SPRING_21,
    SPRING_23,
    SPRING_24,
    nulls_first,
    values,
)


def test_transcript_deduplicates_enrollments_and_requires_instructor(spark, college):
    offering = college.offering(FALL_23, college.course(subject_id=ORPHAN_SUBJECT_ID))
    college.enroll(111, offering, "B")
    college.enroll(111, offering, "B")
    college.take(111, FALL_24, "In Progress")
    college.enroll(111, college.offering(FALL_23, employee_id=None))
    college.take(112, FALL_23, "A")

    ids = ["111", " 0111 ", "404", str(2**70)]
    transcript_df = reports.transcript_request(spark, college.save(), student_ids=ids)

    assert [row.grade for row in transcript_df.collect()] == ["B", "In Progress"]


@pytest.mark.parametrize("text", ["", "1.0", "1e2", "1_1", "abc", "\u0661", "1 OR 1=1"])
def test_transcript_request_rejects_non_integer_ids(spark, small_sample, text):
    with pytest.raises(ValueError, match="not an integer"):
        reports.transcript_request(spark, small_sample, student_ids=["111", text])


@pytest.mark.parametrize("max_group_rows", [40, 50_000])
def test_transcript_rows_are_contiguous_per_student_and_sorted_by_term(
    session_with, small_sample, output, max_group_rows
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    spark = session_with({MAX_GROUP_ROWS.key: max_group_rows, **no_coalesce_conf})
    sort_cols = ["student_id", "start_date", "end_date"]

    returned = (
        reports.transcripts(spark, small_sample, output=output)
        .select(sort_cols)
        .collect()
    )

    tables = [
        pq.ParquetFile(path).read(sort_cols)
        for path in sorted(Path(output).rglob("*.parquet"))
    ]
    stored = [tuple(row.values()) for table in tables for row in table.to_pylist()]
    assert len(stored) == len(returned) > 0
    for rows in (stored, returned):
        groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
        assert len(groups) == len({row[0] for row in rows})
        assert all(group == sorted(group, key=nulls_first) for group in groups)


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (reports.transcript_request, ["start_date", "end_date"]),
        (reports.passing_students_by_term, ["start_date", "end_date"]),
        (reports.course_pass_rates, ["start_date", "end_date"]),
        (reports.low_enrollment_courses, ["start_date", "end_date"]),
        (reports.probation_exits, ["last_name", "first_name"]),
        (reports.program_scorecard, ["semester", "year"]),
        (reports.repeated_courses, ["first_name", "course_title"]),
        (listings.course_catalog, ["subject", "course_number", "course_id"]),
    ],
)
def test_report_rows_are_sorted_with_nulls_first(spark, small_sample, job, order):
    keys = [
        nulls_first(row[name] for name in order)
        for row in job(spark, small_sample).collect()
    ]

    assert len(keys) > 1
    assert keys == sorted(keys)


def test_timeline_is_sorted_by_dates_not_in_output(spark, college):
    fall, spring, undated = (
        college.offering(term) for term in (FALL_23, SPRING_23, SPRING_21)
    )

    timeline_df = listings.offering_timeline(spark, college.save())

    assert [row.offering_id for row in timeline_df.collect()] == [undated, spring, fall]


def test_headcount_classifies_by_points_and_breakdown_by_credits(spark, college):
    college.student(1, program_id=DATA_SYSTEMS)
    college.take(1, FALL_23, *"A" * 8)
    college.take(1, FALL_24, "In Progress")
    college.take(2, FALL_23, "A")
    records = college.save()

    def get_headcount(**filters):
        return values(reports.classification_headcount(spark, records, **filters))

    both_programs = ["Applied Computing", "Data & Information Systems"]
    assert get_headcount(classifications=["Sophomore"]) == [(1,)]
    assert get_headcount(classifications=["Senior"]) == []
    assert get_headcount(
        classifications=["Freshman", "Sophomore"], programs=both_programs
    ) == [(2,)]
    breakdown = values(standing.classification_breakdown(spark, records))
    assert (DATA_SYSTEMS, 2024, "Freshman", 1) in breakdown


def test_partial_pass_counts_in_passing_by_term_but_not_in_passed_all(spark, college):
    for student in range(1, 11):
        college.take(student, FALL_23, "A", "F")
    records = college.save()

    by_term_df = reports.passing_students_by_term(spark, records)
    passed_all_df = standing.passed_all_courses(spark, records)

    assert values(by_term_df, "classification", "student_count") == [("Sophomore", 10)]
    assert values(passed_all_df) == [
        (APPLIED_COMPUTING, 2023, "Fall", "Freshman", 10, 0)
    ]


def test_pass_rates_combine_undated_sub_terms_and_include_withdrawals_in_total(
    spark, college
):
    course = college.course()
    early = college.offering(SPRING_21, course)
    late = college.offering(LATE_SPRING_21, course)
    for student, grade in enumerate(["A", "C", "D+", "F", "W", "In Progress"], start=1):
        college.enroll(student, early if student < 3 else late, grade)
    college.offering(SPRING_21)
    records = college.save()

    metric_cols = ("pass_count", "fail_count", "pass_percent", "fail_percent")
    assert values(reports.course_pass_rates(spark, records), *metric_cols) == [
        (2, 2, 40.0, 40.0)
    ]
    assert values(standing.department_class_list(spark, records), *metric_cols) == [
        (0, 0, None, None),
        (2, 2, 50.0, 50.0),
    ]


def test_low_enrollment_aggregates_sections_for_courses_but_not_offerings(
    spark, college
):
    non_majors = [
        college.student(100 + n, program_id=BEHAVIORAL_SCIENCE) for n in range(20)
    ]
    split_course = college.course("Split")
    sections = [
        (split_course, range(1, 7)),
        (split_course, range(7, 13)),
        (college.course("Service"), [1, 2, 3, *non_majors]),
        (college.course("Empty"), []),
        (college.course("Nine"), range(1, 10)),
        (college.course("Ten"), range(1, 11)),
    ]
    for course, students in sections:
        offering = college.offering(FALL_23, course)
        for student in students:
            college.enroll(student, offering)
    records = college.save()

    courses_df = reports.low_enrollment_courses(spark, records)
    offerings_df = standing.under_enrolled_offerings(spark, records)

    assert values(courses_df, "course_title", "student_count") == [
        ("Nine", 9),
        ("Service", 3),
    ]
    assert values(offerings_df, "course_title", "shortfall") == [
        ("Empty", 10),
        ("Nine", 1),
        ("Split", 4),
        ("Split", 4),
    ]
    assert values(standing.section_mergers(spark, records)) == [
        (split_course, FALL_23, 2, 2, 12, 1)
    ]


def test_published_gpa_ranges_have_gaps_and_count_each_sub_term(spark, college):
    college.take(1, SPRING_21, "A", "B")
    college.take(2, SPRING_21, "In Progress")
    college.take(3, SPRING_21, *["B+"] * 50, "B")
    college.take(4, SPRING_21, "A")
    college.take(4, LATE_SPRING_21, "C")
    college.enroll(
        5,
        college.offering(SPRING_21, college.course(subject_id=ORPHAN_SUBJECT_ID)),
        "F",
    )
    records = college.save()

    published_df = reports.gpa_distribution(spark, records)
    gapless_df = standing.gpa_distribution_by_semester(spark, records)

    assert values(published_df) == [(2021, "Spring", 1, 1, 0, 0, 1, 0, 0, 0)]
    assert values(gapless_df) == [
        (APPLIED_COMPUTING, 2021, "Spring", 4, 0, 1, 2, 0, 0, 0, 0, 1)
    ]


def test_gpa_distribution_repeats_combined_counts_for_each_selected_semester(
    spark, college
):
    college.take(1, SPRING_23, "A")
    college.take(1, FALL_23, "F")

    df = reports.gpa_distribution(
        spark, college.save(), semesters=["Spring", "Fall"], years=2023
    )

    assert values(df, "semester", "n_a", "n_f") == [("Fall", 1, 1), ("Spring", 1, 1)]


def test_probation_lists_every_low_gpa_term_but_entries_only_the_first(spark, college):
    college.take(1, SPRING_23, "C")
    college.take(1, FALL_23, "C", "D")
    college.take(1, SPRING_24, "D")
    records = college.save()

    probation_df = reports.probation_students(spark, records)
    entries_df = standing.probation_entries(spark, records)

    assert values(probation_df, "term_id", "gpa") == [(FALL_23, 1.5), (SPRING_24, 1.0)]
    assert values(entries_df) == [(1, 2023, "Fall", APPLIED_COMPUTING, 2.0, 5 / 3)]


def test_probation_exits_use_term_id_order_and_recoveries_use_calendar_order(
    spark, college
):
    for student in (1, 2):
        college.student(student, first_name="Sam", last_name="Same")
        college.take(student, FALL_23, "F")
        college.take(student, SPRING_23, "A")
    college.take(3, SPRING_23, "F")
    college.take(3, FALL_23, "C")
    college.take(3, FALL_24, "W")
    college.take(3, SPRING_24, "A")
    records = college.save()

    exits_df = reports.probation_exits(spark, records)
    recoveries_df = standing.probation_recoveries(spark, records)

    assert (
        values(exits_df)
        == [("Sam", None, "Same", 2023, "Fall", 2023, "Spring", 4.0)] * 2
    )
    assert values(recoveries_df) == [(3, 2024, "Spring", 1.0, 2.0, 2023, "Spring", 2)]


def test_probation_targets_and_outcomes(spark, college):
    for student, grades in {1: "D", 2: "FFF", 3: "D", 4: "D"}.items():
        college.take(student, SPRING_23, *grades)
        college.take(student, FALL_24, "In Progress", "In Progress")
    college.take(3, FALL_23, "A")
    college.take(4, FALL_23, "C")
    records = college.save()

    targets_df = standing.probation_targets(spark, records)

    assert values(targets_df, "student_id", "target_points", "attainable") == [
        (1, 2.5, True),
        (2, 5.0, False),
        (4, 2.5, True),
    ]
    outcomes_df = standing.probation_outcomes(spark, records)
    assert values(outcomes_df) == [(APPLIED_COMPUTING, 2023, 4, 1, 1, 2)]


def test_scorecard_uses_peak_gpa_but_closing_scorecard_does_not(spark, college, output):
    college.student(2, program_id=DATA_SYSTEMS)
    college.take(1, FALL_23, "A", "F")
    college.take(2, FALL_23, "F", "A")
    records = college.save()

    reports.program_scorecard(spark, records, output=output)

    (csv_path,) = Path(output).rglob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "program,student_count,program_gpa,probation_count,graduate_count,semester,year",
        "Applied Computing,1,4.0,0,0,Fall,2023",
        "Data & Information Systems,1,2.0,0,0,Fall,2023",
    ]
    assert (
        values(standing.program_scorecard_closing(spark, records), "program_gpa")
        == [(2.0,)] * 2
    )


def test_scorecard_double_counts_graduate_but_closing_scorecard_does_not(
    spark, college
):
    college.take(1, SPRING_23, "B", credits=120)
    college.take(1, FALL_23, "B", credits=-3)
    college.take(1, SPRING_24, "B", credits=6)
    records = college.save()

    def get_graduation_semesters(scorecard_job):
        return values(
            scorecard_job(spark, records).filter("graduate_count = 1"),
            "year",
            "semester",
        )

    assert get_graduation_semesters(reports.program_scorecard) == [
        (2023, "Spring"),
        (2024, "Spring"),
    ]
    assert get_graduation_semesters(standing.program_scorecard_closing) == [
        (2023, "Spring")
    ]


def test_repeats_are_alphabetical_by_title_and_attempts_chronological_by_course(
    spark, college
):
    course = college.course("Algebra")
    spring, fall, current = (
        college.offering(t, course) for t in (SPRING_23, FALL_23, FALL_24)
    )
    same_title = college.offering(FALL_23, college.course("Algebra"))
    for student, first_grade, retake, last_grade in [
        (1, "F", fall, "B"),
        (2, "B", fall, "B+"),
        (3, "D", current, "In Progress"),
        (4, "A", same_title, "A"),
    ]:
        college.enroll(student, spring, first_grade)
        college.enroll(student, retake, last_grade)
    records = college.save()

    cols = (
        "student_id",
        "initial_semester",
        "initial_grade",
        "final_semester",
        "final_grade",
    )
    assert values(reports.repeated_courses(spark, records), *cols) == [
        (1, "Fall", "F", "Spring", "B"),
        (2, "Fall", "B+", "Spring", "B"),
        (3, "Fall", "D", "Spring", "In Progress"),
        (4, "Fall", "A", "Spring", "A"),
    ]
    assert values(standing.repeat_attempts(spark, records), *cols) == [
        (1, "Spring", "F", "Fall", "B"),
        (2, "Spring", "B", "Fall", "B+"),
        (3, "Spring", "D", "Fall", "In Progress"),
    ]
    next_term_df = reports.repeated_courses(
        spark, records, current_term_end=date(2025, 4, 29)
    )
    assert (3, "D") in values(next_term_df, "student_id", "final_grade")


def test_equal_gpas_share_a_rank_and_leave_a_gap(spark, college):
    college.student(4, program_id=DATA_SYSTEMS)
    for student, grades in {1: "A", 2: "AC", 3: "B", 4: "C"}.items():
        college.take(student, FALL_23, *grades)

    ranks_df = standing.class_rank(spark, college.save())

    assert values(
        ranks_df, "student_id", "program_rank", "overall_rank", "percentile"
    ) == [
        (1, 1, 1, 100.0),
        (2, 2, 2, 75.0),
        (3, 2, 2, 75.0),
        (4, 1, 4, 25.0),
    ]
