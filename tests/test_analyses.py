"""Tests for quality checks, analytics and forecasts on small, hand-verifiable datasets."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from rollbook import analytics, curriculum, models, quality, standing
from tests.support.college import (
    APPLIED_COMPUTING,
    FALL_23,
    FALL_24,
    SPRING_21,
    SPRING_23,
    SPRING_24,
    values,
)


def test_duplicate_enrollments_are_classified_by_row_differences(spark, college):
    offering = college.offering(FALL_23)
    college.enroll(1, offering)
    college.tables["enrollments"] *= 2
    for student, credits in [(2, None), (2, None), (3, 3), (3, None), (4, 3)]:
        college.enroll(student, offering, credits=credits)

    duplicates_df = quality.repeated_enrollments(spark, college.save()).drop(
        "offering_id"
    )

    assert values(duplicates_df) == [
        (1, 2, 1, "copy"),
        (2, 2, 2, "double_entry"),
        (3, 2, 2, "conflict"),
    ]


def test_late_grades_restate_gpa_and_missing_grades_are_overdue(spark, college):
    offering = college.offering(FALL_23)
    for student in (1, 2, 3):
        college.enroll(
            student, offering, "In Progress", recorded_at=datetime(2023, 8, 1)
        )
    college.enroll(1, offering, "F", recorded_at=datetime(2023, 12, 29, 23, 59))
    college.enroll(2, offering, "F", recorded_at=datetime(2023, 12, 30))
    records = college.save()

    overdue_df = quality.overdue_grades(spark, records, run_date=date(2023, 12, 31))

    assert values(quality.gpa_restatements(spark, records)) == [
        (2, FALL_23, None, 0.0, True)
    ]
    assert values(overdue_df, "seats", "open_seats", "days_overdue") == [(3, 1, 16)]


def test_retake_is_reflected_in_outcomes_and_gpa_policies(spark, college):
    course = college.course()
    spring = college.offering(SPRING_23, course)
    fall = college.offering(FALL_23, course)
    college.enroll(1, fall, "B", credits=1)
    college.enroll(1, spring, "F", credits=3)
    college.enroll(2, spring, "D", credits=0)
    records = college.save()

    assert values(analytics.retake_outcomes(spark, records)) == [(course, 2, 1, 1, 3.0)]
    assert values(standing.gpa_policy_comparison(spark, records)) == [
        (1, 1.5, 0.75, 3.0, True),
        (2, 1.0, None, 1.0, False),
    ]


def test_peak_credit_load_sums_overlapping_terms_with_inclusive_bounds(spark, college):
    for start, end, credits in [
        (1, 30, 3),
        (5, 10, 2),
        (10, 12, 1),
        (20, 21, 3),
        (29, 2, 9),
    ]:
        term = college.add(
            "terms", start_date=date(2030, 6, start), end_date=date(2030, 6, end)
        )
        college.take(1, term, "A", credits=credits)

    peak_load_df = analytics.peak_credit_load(spark, college.save())

    assert values(peak_load_df) == [(1, 6, date(2030, 6, 10), 3)]


def test_study_break_counts_missed_semesters_and_lowers_retention(spark, college):
    college.take(1, SPRING_21, "D")
    college.take(1, SPRING_24, "B")
    college.take(2, FALL_23, "A")
    records = college.save()

    retention_df = analytics.cohort_retention(spark, records).filter(
        "entry_year = 2021"
    )

    assert values(analytics.study_breaks(spark, records)) == [
        (1, 2021, "Spring", 2024, "Spring", 5, 1.0, 3.0)
    ]
    assert dict(values(retention_df, "year", "retention_percent")) == {
        2021: 100,
        2023: 0,
        2024: 100,
    }


def test_exam_blocks_connect_offerings_with_shared_students_within_term(spark, college):
    a, b, c, empty = (college.offering(FALL_23) for _ in range(4))
    other_term = college.offering(SPRING_23)
    for student, offerings in enumerate(
        [(a, b), (a, b), (a, b), (b, c, other_term)], start=1
    ):
        for offering in offerings:
            college.enroll(student, offering)
    records = college.save()

    assert values(curriculum.exam_blocks(spark, records).drop("term_id")) == [
        *((offering, a, 3, 4) for offering in (a, b, c)),
        (empty, empty, 1, 0),
        (other_term, other_term, 1, 1),
    ]
    assert values(curriculum.courses_taken_together(spark, records)) == [
        (a, b, 3, 3, 4, 1.25)
    ]


def test_graduation_outlook_compounds_observed_yearly_transitions(spark, college):
    for term, credits in [(SPRING_21, 3), (SPRING_23, 3), (SPRING_24, 120)]:
        college.take(1, term, "A", credits=credits)
    college.take(2, SPRING_21, "A")
    college.take(3, SPRING_23, "F")

    outlook_df = models.graduation_outlook(
        spark, college.save(), observed_through=2023, horizon=2
    )

    assert values(outlook_df) == [
        (APPLIED_COMPUTING, 0, 1, 4, 1 / 4),
        (APPLIED_COMPUTING, 0, 2, 4, 1 / 4 + 1 / 16),
    ]


def test_demand_forecast_follows_trend_and_is_clamped_at_zero(spark, college):
    declining_subject = college.add("subjects", department_id=1)
    college.enroll(
        1, college.offering(SPRING_23, college.course(subject_id=declining_subject))
    )
    college.take(1, SPRING_23, "A")
    college.take(1, SPRING_24, *"AAA")
    college.take(1, FALL_24, *"AA")

    assert values(models.subject_demand_forecast(spark, college.save())) == [
        (1, "Fall", 1, 2025, 2.0),
        (1, "Spring", 2, 2025, pytest.approx(5.0)),
        (declining_subject, "Spring", 2, 2025, 0.0),
    ]
