"""Tests for the listing jobs on a small dataset with hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from rollbook import listings
from tests.support.college import (
    BEHAVIORAL_SCIENCE,
    FALL_23,
    FALL_24,
    ORPHAN_SUBJECT_ID,
    SPRING_23,
    CollegeBuilder,
    values,
)


@pytest.fixture(scope="module")
def records(tmp_path_factory) -> str:
    college = CollegeBuilder(tmp_path_factory.mktemp("listings"))
    college.student(3, program_id=BEHAVIORAL_SCIENCE, student_level="Graduate")
    for term, subject, course_number, instructor in [
        (FALL_23, 1, "99", 1),
        (SPRING_23, 1, "101L", 1),
        (FALL_24, ORPHAN_SUBJECT_ID, None, None),
    ]:
        course = college.add("courses", subject_id=subject, course_number=course_number)
        college.offering(term, course, instructor)
    for enrollment in [
        (1, 2, "A", 30),
        (1, 1, "C", 3),
        (1, 3, "In Progress", 3),
        (2, 1, "F", 3),
        (2, 1, "W", None),
        (3, 1, "D+", 0),
        (3, 404, "B+", 3),
    ]:
        college.enroll(*enrollment)
    return college.save()


@pytest.mark.parametrize(
    ("job", "entries"),
    [
        (listings.enrollment_entries, [1, 2, 3, 4, 5, 6, 7]),
        (listings.finished_entries, [1, 2, 4, 5, 6, 7]),
        (listings.oversized_entries, [1]),
        (listings.passing_entries, [1, 2, 7]),
        (listings.withdrawals, [5]),
        (listings.borderline_grades, [2, 6]),
        (listings.failed_credit_entries, [4]),
        (listings.entries_with_offering, [1, 2, 3, 4, 5, 6]),
        (listings.complete_entries, [1, 2, 4, 5, 6]),
        (listings.out_of_department_entries, [6]),
        (listings.current_term_entries, [3]),
    ],
)
def test_filters_return_expected_enrollments(spark, records, job, entries):
    assert values(job(spark, records), "enrollment_id") == [
        (enrollment_id,) for enrollment_id in entries
    ]


@pytest.mark.parametrize(
    ("job", "column", "figures"),
    [
        (listings.cumulative_gpas, "cumulative_gpa", [3.0, 4.0, 3.0, 0.0, 1.5]),
        (listings.cumulative_credits, "earned_credits", [33, 30, 33, 0, 0]),
        (listings.next_semester_gpas, "next_gpa", [None, 2.0, None, None, None]),
        (listings.best_semester_gpas, "best_gpa", [4.0, 4.0, 4.0, 0.0, 1.5]),
        (listings.peer_semester_gpas, "program_gpa", [1.0, 4.0, None, 1.0, 1.5]),
    ],
)
def test_semester_metrics_use_chronological_order(spark, records, job, column, figures):
    semesters = [(1, 2023, "Fall"), (1, 2023, "Spring"), (1, 2024, "Fall")]
    semesters += [(2, 2023, "Fall"), (3, 2023, "Fall")]

    assert values(job(spark, records), "student_id", "year", "semester", column) == [
        (*semester, metric) for semester, metric in zip(semesters, figures)
    ]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (listings.honor_roll, [(1, 2023, "Spring", 4.0, 1)]),
        (listings.occupied_seats, [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 404)]),
        (listings.teaching_assignments, [(1, 1), (1, 2)]),
        (listings.staffed_offerings, [(1, 1, FALL_23, 1), (2, 2, SPRING_23, 1)]),
        (
            listings.offering_entry_counts,
            [(1, 4, 4, 3), (2, 1, 1, 1), (3, 1, 1, 1), (404, 1, 1, 1)],
        ),
        (
            listings.offering_results,
            [(1, 1, 2, 0), (2, 1, 0, 0), (3, 0, 0, 1), (404, 1, 0, 0)],
        ),
        (
            listings.term_headcounts,
            [(FALL_23, 3, 4), (SPRING_23, 1, 1), (FALL_24, 1, 1)],
        ),
        (
            listings.term_pass_rates,
            [(FALL_23, 100 / 3), (SPRING_23, 100.0), (FALL_24, None)],
        ),
        (
            listings.program_level_headcounts,
            [(1, "Undergraduate", 2), (3, "Graduate", 1)],
        ),
        (listings.program_shares, [(1, 2, 200 / 3, 2), (3, 1, 100 / 3, 2)]),
        (listings.program_mean_gpas, [(1, 2, 1.5), (3, 1, 2.5)]),
        (listings.above_average_students, [(1, 3.0, 3.0 - 2.2), (3, 2.5, 2.5 - 2.2)]),
        (listings.attempted_credits, [(1, 36), (2, 3), (3, 3)]),
        (
            listings.attempted_credit_bands,
            [(1, 36, "Sophomore"), (2, 3, "Freshman"), (3, 3, "Freshman")],
        ),
        (
            listings.earned_credit_bands,
            [(1, 33, "Sophomore"), (2, 0, "Freshman"), (3, 3, "Freshman")],
        ),
        (
            listings.gpa_ranges_by_level,
            [
                ("Graduate", 0, 0, 0, 1, 0, 0, 0, 0),
                ("Undergraduate", 0, 0, 1, 0, 0, 0, 0, 1),
            ],
        ),
        (
            listings.attendance_spans,
            [
                (1, date(2023, 1, 9), date(2024, 12, 16), "101L", "99"),
                (2, date(2023, 8, 21), date(2023, 12, 15), "99", "99"),
                (3, date(2023, 8, 21), date(2023, 12, 15), "99", "99"),
            ],
        ),
        (
            listings.failure_dates,
            [
                (1, None, None),
                *[(n, date(2023, 12, 15), date(2023, 12, 15)) for n in (2, 3)],
            ],
        ),
    ],
)
def test_aggregations_return_expected_rows(spark, records, job, rows):
    assert values(job(spark, records)) == rows


def test_listing_parameters_and_sort_order(spark, records):
    outcomes = values(
        listings.entry_outcomes(spark, records), "enrollment_id", "outcome"
    )
    freshmen_df = listings.students_in_bands(
        spark, records, classifications=["Freshman"]
    )

    assert outcomes[1:5] == [
        (2, "passed"),
        (3, "in progress"),
        (4, "failed"),
        (5, None),
    ]
    assert values(freshmen_df, "student_id") == [(1,), (2,), (3,)]
    assert values(listings.large_offerings(spark, records, room_size=2)) == [(1, 3)]
    assert [
        row.course_id for row in listings.course_catalog(spark, records).collect()
    ] == [2, 1, 3]
    assert [row[0] for row in listings.offering_timeline(spark, records).collect()] == [
        2,
        1,
        3,
    ]


def test_year_string_is_compared_numerically(spark, records):
    padded_year_df = listings.entries_of_year(spark, records, year=" +02024")

    assert values(padded_year_df, "enrollment_id") == [(3,)]
    assert listings.entries_of_year(spark, records, year="9" * 30).isEmpty()


@pytest.mark.parametrize("year", ["2_021", "2021.0", "٢٠٢١", ""])
def test_non_integer_year_is_rejected(spark, records, year):
    with pytest.raises(ValueError, match="not an integer"):
        listings.entries_of_year(spark, records, year=year)


def test_student_directory_renames_columns_and_excludes_campus_id(spark, college):
    college.student(
        1, first_name="Ada", middle_name="Q", last_name="Roe", campus_id="C-1"
    )
    college.student(
        2, first_name=" bo ", last_name=None, student_level=None, campus_id="C-2"
    )
    college.student(3, first_name="Ada", last_name="Roe", student_level="Graduate")

    directory_df = listings.student_directory(spark, college.save())

    assert directory_df.columns == ["student_id", "family_name", "given_name", "level"]
    assert values(directory_df) == [
        (1, "Roe", "Ada", "Undergraduate"),
        (2, None, " bo ", None),
        (3, "Roe", "Ada", "Graduate"),
    ]
    assert (
        "campus_id" not in directory_df._jdf.queryExecution().executedPlan().toString()
    )


def test_overall_gpa_is_unweighted_and_skips_grades_without_points(spark, college):
    college.take(1, FALL_23, "A", credits=1)
    college.take(1, SPRING_23, "F", "C+", "B+", "W", credits=6)
    college.take(2, FALL_24, "In Progress")
    college.student(3)

    gpas_df = listings.overall_gpas(spark, college.save())

    assert values(gpas_df, "student_id", "gpa") == [(1, 2.5), (2, None)]
