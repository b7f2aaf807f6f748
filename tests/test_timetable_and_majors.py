"""Tests for room utilization, timetable clashes, degree audits and program changes.

Expected values are calculated by hand.
"""

from __future__ import annotations

from datetime import date, datetime

from rollbook import curriculum, standing
from tests.support.college import FALL_23, FALL_24, SPRING_21, SPRING_23, values


def add_meeting(college, offering, start, end, room=None, weekday=1, **extra_fields):
    time_slot = {"weekday": weekday, "start_minute": start, "end_minute": end}
    college.add(
        "meetings", offering_id=offering, room_id=room, **time_slot, **extra_fields
    )


def test_room_utilization_merges_overlaps_and_counts_idle_rooms_per_building(
    spark, college
):
    full = college.offering(FALL_23)
    empty = college.offering(FALL_23)
    for student in (1, 2, 3, 3):
        college.enroll(student, full)
    add_meeting(college, full, 600, 660, room=1, building_id=8, capacity=99)
    add_meeting(college, full, 600, 660, room=1)
    add_meeting(college, full, 700, 700, room=1)
    add_meeting(college, empty, 630, 750, room=1, building_id=7, capacity=2)
    add_meeting(college, empty, 0, 30, room=2, building_id=7, capacity=0)
    add_meeting(college, None, None, None, room=3, building_id=7)
    add_meeting(college, full, 0, 10, room=4, capacity=12)

    assert values(curriculum.room_utilization(spark, college.save())) == [
        (FALL_23, "building", None, None, 1, 10, 25.0, 0, 0),
        (FALL_23, "building", 7, None, 3, 180, 50.0, 1, 1),
        (FALL_23, "room", None, 4, 1, 10, 25.0, 0, 0),
        (FALL_23, "room", 7, 1, 2, 150, 50.0, 1, 0),
        (FALL_23, "room", 7, 2, 1, 30, None, 0, 0),
    ]


def test_clashes_require_time_and_date_overlap_and_shared_resource(spark, college):
    boundary_term = college.add(
        "terms", start_date=date(2023, 12, 15), end_date=date(2024, 1, 5)
    )
    base = college.offering(FALL_23)
    same_room = college.offering(boundary_term, employee_id=None)
    same_teacher = college.offering(FALL_23)
    back_to_back = college.offering(FALL_23)
    unrelated = college.offering(FALL_23, employee_id=None)
    undated = college.offering(SPRING_21)
    for offering in (base, base, same_room, undated, college.offering(SPRING_23)):
        add_meeting(college, offering, 500, 800, room=1)
    add_meeting(college, same_teacher, 799, 800, room=2)
    add_meeting(college, same_teacher, 500, 800, room=1, weekday=2)
    add_meeting(college, back_to_back, 800, 900, room=1)
    add_meeting(college, unrelated, 500, 800)
    for student in (1, 2, 2):
        for offering in (base, same_teacher, back_to_back):
            college.enroll(student, offering)

    assert values(curriculum.timetable_clashes(spark, college.save())) == [
        (base, same_room, True, False, 0),
        (base, same_teacher, False, True, 2),
    ]


def test_degree_audit_applies_rules_as_of_declaration_date_to_latest_records(
    spark, college
):
    algebra = college.course()
    geometry = college.course()
    cutoff_date = date(2022, 1, 1)
    for requirement_id, course, name, validity_period in [
        (1, algebra, "Algebra", {}),
        (1, algebra, "Mathematics", {}),
        (1, geometry, "Any mathematics", {"valid_to": cutoff_date}),
        (2, None, "Thesis", {"valid_from": date(2022, 1, 2)}),
    ]:
        option = {
            "requirement_id": requirement_id,
            "course_id": course,
            "requirement": name,
        }
        college.add("requirement_courses", program_id=1, **option, **validity_period)
    college.add("program_history", student_id=1, program_id=1, declared_on=cutoff_date)
    college.add("program_history", student_id=2, program_id=2, declared_on=cutoff_date)
    for student in (1, 2):
        college.enroll(student, college.offering(FALL_23, geometry), "C")
    regraded_offering = college.offering(FALL_23, algebra)
    college.enroll(2, regraded_offering, "D", recorded_at=datetime(2023, 12, 20))
    college.enroll(2, regraded_offering, "A", recorded_at=datetime(2023, 12, 10))
    college.enroll(2, college.offering(FALL_24, algebra), "In Progress")
    records = college.save()

    assert values(standing.degree_audit(spark, records)) == [
        (2, 1, 1, date(2024, 11, 20), "Mathematics", 2, True),
        (2, 2, 1, date(2024, 11, 20), "Thesis", 0, False),
    ]
    assert values(standing.requirement_backlog(spark, records)) == [
        (1, 1, 1, 1, 0, 0),
        (1, 2, 1, 0, 0, 1),
    ]


def test_program_flows_use_program_declared_as_of_term_start(spark, college):
    for term in (SPRING_21, SPRING_23, FALL_23, FALL_24):
        college.take(1, term, "A", "W")
    term_start = date(2023, 8, 21)
    next_day = date(2023, 8, 22)
    for program, day in [
        (1, term_start),
        (2, term_start),
        (3, next_day),
        (404, date(2024, 1, 1)),
    ]:
        college.add(
            "program_history", student_id=1, program_id=program, declared_on=day
        )
    for day in (None, date(2023, 2, 1), date(2024, 8, 21)):
        college.add("program_history", student_id=1, program_id=1, declared_on=day)

    assert values(standing.program_flows(spark, college.save())) == [
        (2023, "Fall", False, None, 2, 1),
        (2023, "Spring", True, None, None, 1),
        (2024, "Fall", False, 2, 3, 1),
    ]


def test_sections_are_merged_only_if_combined_enrollment_breaks_even(spark, college):
    courses = {
        college.course(): sizes for sizes in [(3, 3), (6, 4), (15, 5), (10, 10), (7,)]
    }
    for course, sizes in courses.items():
        for size in sizes:
            section = college.offering(FALL_23, course)
            for student in range(size):
                college.enroll(student, section)

    mergers_df = standing.section_mergers(spark, college.save())

    assert values(
        mergers_df, "course_id", "thin_sections", "seats", "sections_to_keep"
    ) == [
        (2, 2, 10, 1),
        (3, 1, 20, 2),
    ]


def test_cancellation_impact_counts_students_with_no_alternative_section(
    spark, college
):
    course = college.course()
    underenrolled, same_time, afternoon = (
        college.offering(FALL_23, course) for _ in range(3)
    )
    all_day, midday, next_year = (
        college.offering(term) for term in (FALL_23, FALL_23, FALL_24)
    )
    for offering, start, end in [
        (underenrolled, 540, 600),
        (same_time, 540, 600),
        (afternoon, 780, 900),
        (all_day, 599, 781),
        (midday, 600, 800),
        (next_year, 0, 1440),
    ]:
        add_meeting(college, offering, start, end)
    schedules = {
        1: [all_day],
        2: [all_day],
        3: [midday],
        4: [all_day, afternoon],
        5: [next_year],
    }
    for student, other_offerings in schedules.items():
        for offering in [underenrolled, underenrolled, *other_offerings]:
            college.enroll(student, offering)
    rule = {"requirement_id": 1, "course_id": course, "program_id": 1}
    college.add("requirement_courses", **rule, valid_from=date(2020, 1, 1))
    college.add(
        "program_history", student_id=2, program_id=1, declared_on=date(2019, 12, 31)
    )

    impact_rows = values(curriculum.cancellation_impact(spark, college.save()))

    assert [(row[0], *row[3:]) for row in impact_rows] == [
        (underenrolled, 5, 2, 2, 4, 1),
        (same_time, 0, 2, 0, 0, 0),
        (afternoon, 1, 2, 0, 1, 0),
        (all_day, 3, 0, 3, 0, 0),
        (midday, 1, 0, 1, 0, 0),
        (next_year, 1, 0, 1, 0, 0),
    ]


def test_cancellation_allows_unscheduled_alternatives_and_omits_min_size_sections(
    spark, college
):
    course = college.course()
    small = college.offering(FALL_23, course)
    online = college.offering(FALL_23, course)
    add_meeting(college, all_day := college.offering(FALL_23), 0, 1440)
    for student, offering in [
        (1, small),
        (1, all_day),
        (2, all_day),
        (2, online),
        (3, online),
    ]:
        college.enroll(student, offering)

    impact_df = curriculum.cancellation_impact(spark, college.save(), min_size=2)

    assert values(impact_df, "offering_id", "other_sections", "stranded_count") == [
        (small, 1, 0)
    ]
