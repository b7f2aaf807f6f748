"""The ten semester reports, with metrics kept backward compatible for existing consumers.

Several follow legacy business rules that differ from their stated purpose. Each docstring explains
the difference and names the job in :mod:`rollbook.standing` that computes the intended result. In
all ten, rows are not deduplicated, and GPA is the unweighted mean of grade points.
"""

from rollbook.reports.courses import (
    course_pass_rates,
    low_enrollment_courses,
    repeated_courses,
)
from rollbook.reports.headcounts import (
    classification_headcount,
    gpa_distribution,
    passing_students_by_term,
)
from rollbook.reports.probation import probation_exits, probation_students
from rollbook.reports.registrar import transcript_lines, transcript_request, transcripts
from rollbook.reports.scorecard import program_scorecard, running_gpa_ledger
from rollbook.reports.suite import run_report_suite

__all__ = [
    "transcript_lines",
    "transcripts",
    "transcript_request",
    "classification_headcount",
    "passing_students_by_term",
    "course_pass_rates",
    "low_enrollment_courses",
    "gpa_distribution",
    "probation_students",
    "probation_exits",
    "program_scorecard",
    "repeated_courses",
    "running_gpa_ledger",
    "run_report_suite",
]
