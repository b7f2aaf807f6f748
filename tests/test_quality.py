"""Test data quality checks against manually computed results."""

from __future__ import annotations

from datetime import date

from rollbook import quality
from tests.support.college import FALL_23, ORPHAN_SUBJECT_ID, SPRING_23, values


def test_foreign_key_violations_are_counted_by_row_and_distinct_value(spark, college):
    college.take(1, FALL_23, "A")
    for offering in (None, 404, 404, 405):
        college.enroll(1, offering)

    counts = {
        row[:2]: row[2:]
        for row in values(quality.broken_references(spark, college.save()))
    }

    assert len(counts) == 10
    assert counts["enrollments", "offering_id"] == (5, 1, 3, 2)
    assert counts["enrollments", "student_id"] == (5, 0, 0, 0)
    assert counts["subjects", "department_id"] == (2, 1, 0, 0)


def test_each_report_drops_only_rows_unmatched_by_its_joins(spark, college):
    college.student(2, program_id=None)
    for copies, student, offering in [
        (1, 1, college.offering(FALL_23, employee_id=None)),
        (2, 1, college.offering(FALL_23, college.course(subject_id=ORPHAN_SUBJECT_ID))),
        (4, 1, college.offering(FALL_23, course_id=404)),
        (8, 2, college.offering(FALL_23)),
        (16, 1, 404),
    ]:
        for _ in range(copies):
            college.enroll(student, offering)

    coverage = values(quality.report_coverage(spark, college.save()))

    assert all(matched + unmatched == 31 for _, matched, unmatched in coverage)
    assert {report: matched for report, matched, _ in coverage} == {
        "transcripts": 2,
        "classification_headcount": 1 + 2 + 4 + 16,
        **dict.fromkeys(
            ["passing_students_by_term", "program_scorecard", "probation_exits"], 7
        ),
        **dict.fromkeys(
            ["course_pass_rates", "low_enrollment_courses", "gpa_distribution"], 1
        ),
        "probation_students": 1 + 2,
        "repeated_courses": 1 + 2 + 8,
    }


def test_duplicate_students_match_on_campus_id_ignoring_padding_and_ascii_case(
    spark, college
):
    for student, campus_id in enumerate(
        [" c-1", "C-1 ", "é-2", "É-2", "", " ", None], start=1
    ):
        college.student(student, first_name="Ada", last_name="Roe", campus_id=campus_id)
    college.take(2, FALL_23, "A", "B")

    assert values(quality.duplicate_students(spark, college.save())) == [
        (1, "C-1", 1, 2, 0),
        (2, "C-1", 1, 2, 2),
    ]


def test_calendar_faults_are_flagged_with_affected_row_counts(spark, college):
    college.add("terms", start_date=date(2024, 8, 20), end_date=date(2024, 8, 1))
    college.take(1, SPRING_23, "A", "B")
    college.offering(SPRING_23)

    assert values(quality.term_calendar_faults(spark, college.save())) == [
        (1, False, False, False, 0, 0),
        (2, False, False, True, 3, 2),
        (3, False, False, False, 0, 0),
        (4, False, False, True, 0, 0),
        (5, True, False, False, 0, 0),
        (6, True, False, False, 0, 0),
        (7, False, True, False, 0, 0),
    ]
