"""Academic standing jobs that directly answer the questions behind the semester reports.

While :mod:`rollbook.reports` preserves the established metrics, these jobs order semesters
chronologically, evaluate students by cumulative GPA, count only earned credits and cover all
programs at once. A student record holds one program, so a change of major also applies to past
semesters; only the jobs in :mod:`rollbook.standing.majors` use the declaration history.
"""

from rollbook.standing.classes import (
    department_class_list,
    repeat_attempts,
    section_mergers,
    under_enrolled_offerings,
)
from rollbook.standing.majors import degree_audit, program_flows, requirement_backlog
from rollbook.standing.probation import (
    probation_entries,
    probation_outcomes,
    probation_recoveries,
    probation_targets,
)
from rollbook.standing.programs import (
    classification_breakdown,
    gpa_distribution_by_semester,
    passed_all_courses,
    program_scorecard_closing,
)
from rollbook.standing.students import (
    class_rank,
    classify_students,
    gpa_policy_comparison,
    transcript_documents,
)

__all__ = [
    "classification_breakdown",
    "passed_all_courses",
    "department_class_list",
    "under_enrolled_offerings",
    "section_mergers",
    "gpa_distribution_by_semester",
    "probation_entries",
    "probation_recoveries",
    "probation_outcomes",
    "probation_targets",
    "program_scorecard_closing",
    "repeat_attempts",
    "classify_students",
    "transcript_documents",
    "gpa_policy_comparison",
    "class_rank",
    "degree_audit",
    "requirement_backlog",
    "program_flows",
]
