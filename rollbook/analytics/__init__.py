"""Teaching, grading and student progress metrics for departments and institutional research."""

from rollbook.analytics.grading import (
    adjusted_course_grades,
    approx_gpa_percentiles,
    course_grade_distribution,
    hardest_courses,
    instructor_grading_comparison,
    retake_outcomes,
)
from rollbook.analytics.progress import (
    cohort_retention,
    peak_credit_load,
    study_breaks,
    time_to_degree,
)
from rollbook.analytics.teaching import (
    approx_subject_reach,
    credit_hours_totals,
    instructor_workload,
    service_teaching,
)

__all__ = [
    "service_teaching",
    "credit_hours_totals",
    "instructor_workload",
    "approx_subject_reach",
    "course_grade_distribution",
    "instructor_grading_comparison",
    "hardest_courses",
    "retake_outcomes",
    "adjusted_course_grades",
    "approx_gpa_percentiles",
    "cohort_retention",
    "time_to_degree",
    "study_breaks",
    "peak_credit_load",
]
