"""Timetable and course pathway analysis based on shared student enrollments."""

from rollbook.curriculum.cancellations import cancellation_impact
from rollbook.curriculum.meetings import room_utilization, timetable_clashes
from rollbook.curriculum.pathways import (
    course_sequence_outcomes,
    gateway_course_rank,
    similar_students,
)
from rollbook.curriculum.timetables import (
    class_rosters,
    courses_taken_together,
    exam_blocks,
    exam_slots,
)

__all__ = [
    "class_rosters",
    "courses_taken_together",
    "exam_blocks",
    "exam_slots",
    "timetable_clashes",
    "room_utilization",
    "cancellation_impact",
    "course_sequence_outcomes",
    "gateway_course_rank",
    "similar_students",
]
