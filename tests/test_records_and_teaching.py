"""Test student records, teaching metrics and curriculum paths against manually computed results."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from rollbook import analytics, curriculum, reports, standing
from tests.support.college import (
    BEHAVIORAL_SCIENCE,
    FALL_23,
    FALL_24,
    LATE_SPRING_21,
    SPRING_21,
    SPRING_23,
    SPRING_24,
    values,
)


def enroll_with_grades(college, offering, grades, credits=3):
    for student, grade in enumerate(grades, start=1):
        college.enroll(student, offering, grade, credits)


def test_students_are_classified_by_points_and_by_earned_credits(spark, college):
    college.take(1, FALL_23, *"AAAAAAA", "D+", "F", credits=4)
    college.take(2, FALL_23, "W")
    college.student(3)

    assert values(standing.classify_students(spark, college.save())) == [
        (1, 29.5, 32, None, "Sophomore"),
        (2, None, 0, None, "Freshman"),
        (3, None, 0, None, "Freshman"),
    ]


def test_running_gpa_ledger_orders_by_date_and_skips_nulls(spark, college):
    college.take(1, FALL_23, "A", "F", "In Progress")
    college.take(1, SPRING_23, "C")
    college.enroll(1, college.offering(SPRING_21), "W", credits=None)

    assert values(reports.running_gpa_ledger(spark, college.save())) == [
        (1, 1, 5, SPRING_21, None, None, None),
        (1, 2, 4, SPRING_23, 2.0, 3, 2.0),
        (1, 3, 1, FALL_23, 3.0, 6, 3.0),
        (1, 4, 2, FALL_23, 2.0, 9, 3.0),
    ]


def test_probation_exits_break_name_ties_by_exit_date(spark, college):
    terms = [(FALL_23, FALL_24), (FALL_23, SPRING_23), (FALL_24, SPRING_24)]
    for student, (failing_term, passing_term) in enumerate(terms, start=1):
        college.student(student, first_name="Ada", last_name="Roe")
        college.take(student, failing_term, "F")
        college.take(student, passing_term, "A")

    exits = reports.probation_exits(spark, college.save()).collect()

    assert [(row.exit_year, row.exit_semester) for row in exits] == [
        (2023, "Spring"),
        (2024, "Spring"),
        (2024, "Fall"),
    ]


def test_transcript_documents_are_plain_json_in_semester_order(spark, college, output):
    college.take(1, FALL_23, "A", "F")
    college.take(1, SPRING_23, "B+")
    college.student(2, first_name=None)

    standing.transcript_documents(spark, college.save(), output=output)

    files = Path(output).glob("commit=1/*.json")
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    enrolled, unenrolled = map(json.loads, lines)
    assert unenrolled == {
        "student_id": 2,
        "first_name": None,
        "last_name": "Family2",
        "semesters": [],
    }
    assert [tuple(semester.values()) for semester in enrolled["semesters"]] == [
        (2023, "Spring", [3], 3.5, 3.5, 3),
        (2023, "Fall", [1, 2], 2.0, 2.5, 6),
    ]


def test_rosters_deduplicate_students_and_number_in_code_point_order(spark, college):
    offering = college.offering(FALL_23)
    for student, last_name in enumerate(["abel", "Émile", "Zed", None, "Zed"], start=1):
        college.student(student, first_name="Same", last_name=last_name)
    for _ in range(2):
        enroll_with_grades(college, offering, "AAAAA")

    rosters = curriculum.class_rosters(spark, college.save())

    assert values(rosters, "seat_no", "student_id", "class_size") == [
        (seat, student, 5) for seat, student in enumerate([4, 3, 5, 1, 2], start=1)
    ]


def test_service_teaching_percentages_sum_to_100(spark, college):
    college.student(2, program_id=BEHAVIORAL_SCIENCE)
    college.take(1, FALL_23, "A")
    college.take(2, FALL_23, "A", "F", "W")
    other_dept_course = college.course(
        subject_id=college.add("subjects", department_id=2)
    )
    college.enroll(1, college.offering(FALL_23, other_dept_course), credits=None)

    teaching = analytics.service_teaching(spark, college.save())

    assert values(teaching.drop("teaching_department", "home_department")) == [
        (1, 1, 1, 1, 3, 25.0, 20.0),
        (1, 2, 3, 1, 9, 75.0, 60.0),
        (2, 1, 1, 1, None, 100.0, 20.0),
    ]


def test_course_grade_distribution_returns_counts_and_exact_median(spark, college):
    offering = college.offering(FALL_23)
    enroll_with_grades(college, offering, ["A", "A", "C+", "F", "W", "In Progress"])
    college.add("enrollments", offering_id=offering, grade_id=404)

    assert values(analytics.course_grade_distribution(spark, college.save())) == [
        (1, 7, 2, 0, 0, 1, 0, 0, 0, 1, 1, 2, 2.625, 3.25)
    ]


def test_credit_hours_rollup_sums_credits_and_counts_distinct_students(spark, college):
    other_subject = college.add("subjects", department_id=1)
    enroll_with_grades(college, college.offering(FALL_23), "AF")
    other_course = college.course(subject_id=other_subject)
    college.enroll(1, college.offering(SPRING_23, other_course), "W", credits=-1)
    college.enroll(1, college.offering(FALL_24), credits=None)

    assert values(analytics.credit_hours_totals(spark, college.save())) == [
        ("department", 2023, 1, None, 3, 5, 2),
        ("department", 2024, 1, None, 1, 0, 1),
        ("subject", 2023, 1, 1, 2, 6, 2),
        ("subject", 2023, 1, other_subject, 1, -1, 1),
        ("subject", 2024, 1, 1, 1, 0, 1),
        ("total", None, None, None, 4, 5, 2),
        ("year", 2023, None, None, 3, 5, 2),
        ("year", 2024, None, None, 1, 0, 1),
    ]


def test_time_to_degree_counts_semesters_attended_until_credit_requirement_is_met(
    spark, college
):
    for student, grades in enumerate(
        [["AA"], ["A", "", "A", "A"], ["A", "F", "W", "D"], ["A"]], 1
    ):
        for term, term_grades in zip([SPRING_23, FALL_23, SPRING_24, FALL_24], grades):
            college.take(student, term, *term_grades, credits=60)
    college.take(5, FALL_24, "In Progress", credits=120)

    assert values(analytics.time_to_degree(spark, college.save())) == [
        (1, 2023, 4, 3, pytest.approx(7 / 3), 2.0),
        (1, 2024, 1, 0, None, None),
    ]


def test_workload_aggregates_sub_terms_and_deduplicates_enrollments(spark, college):
    course = college.course()
    large = college.offering(SPRING_21, course)
    small = college.offering(LATE_SPRING_21, course)
    enroll_with_grades(college, large, "A" * 10)
    for credits in (2, 4, None):
        college.enroll(1, small, credits=credits)
    college.offering(FALL_23)

    assert values(analytics.instructor_workload(spark, college.save())) == [
        (1, 2021, "Spring", 2, 1, 10, 34, 1),
        (1, 2023, "Fall", 1, 1, 0, 0, 1),
    ]


def test_instructor_grades_are_compared_with_pooled_peer_grades(spark, college):
    course = college.course()
    for grades in ("A", "CCF", "BW"):
        enroll_with_grades(
            college, college.offering(FALL_23, course, college.add("employees")), grades
        )
    college.take(1, FALL_23, "A")

    assert values(analytics.instructor_grading_comparison(spark, college.save())) == [
        (course, 2, 1, 4, 4.0, 1.75, 100.0, 75.0),
        (course, 3, 3, 2, pytest.approx(4 / 3), 3.5, pytest.approx(200 / 3), 100.0),
        (course, 4, 1, 4, 3.0, 2.0, 100.0, 75.0),
    ]


def test_top_five_hardest_courses_break_ties_by_size_then_id(spark, college):
    for fails, passes in [(9, 0), (4, 8), (4, 8), (5, 10), (6, 4), (1, 9), (0, 10)]:
        enroll_with_grades(
            college, college.offering(FALL_23), "D" * fails + "C" * passes + "W"
        )

    hardest = analytics.hardest_courses(spark, college.save())

    assert values(hardest, "place", "course_id", "graded_rows", "fail_count") == [
        (1, 5, 10, 6),
        (2, 4, 15, 5),
        (3, 2, 12, 4),
        (4, 3, 12, 4),
        (5, 6, 10, 1),
    ]


def test_course_sequence_outcomes_use_first_attempts(spark, college):
    intro_course = college.course()
    next_course = college.course()
    enroll_with_grades(college, college.offering(SPRING_23, intro_course), "ACF")
    enroll_with_grades(college, college.offering(FALL_23, intro_course), "AAA")
    enroll_with_grades(college, college.offering(SPRING_24, next_course), "BDF")
    enroll_with_grades(college, college.offering(FALL_24), "AA")

    assert values(curriculum.course_sequence_outcomes(spark, college.save())) == [
        (intro_course, next_course, 3, 2, 50.0, 0.0)
    ]


def test_common_predecessor_course_has_highest_gateway_rank(spark, college):
    enroll_with_grades(college, college.offering(SPRING_23), "AF")
    college.take(1, FALL_23, "A")
    college.take(2, FALL_24, "A")

    scores = dict(values(curriculum.gateway_course_rank(spark, college.save())))

    # Each later course converges to x = 0.05 + 0.85 * (1 - 2x) / 3; 20 iterations approximate this.
    assert scores == pytest.approx({1: 27 / 47, 2: 10 / 47, 3: 10 / 47}, abs=1e-5)


def test_similar_students_require_jaccard_similarity_of_at_least_half(spark, college):
    offerings = [college.offering(FALL_23) for _ in range(17)]
    for student, (start, stop) in enumerate(
        [(0, 12), (4, 16), (5, 17), (0, 9)], start=1
    ):
        for offering in [*offerings[start:stop], offerings[start]]:
            college.enroll(student, offering)

    assert values(curriculum.similar_students(spark, college.save())) == [
        (1, 2, 8, 0.5),
        (2, 3, 11, 11 / 13),
    ]
