"""Data quality checks that find issues in the records and measure their impact on reports."""

from rollbook.quality.duplicates import duplicate_students, repeated_enrollments
from rollbook.quality.extracts import extract_reconciliation
from rollbook.quality.foreign_keys import (
    broken_references,
    quarantine_enrollments,
    report_coverage,
)
from rollbook.quality.linkage import link_student_records, person_transcripts
from rollbook.quality.timeliness import (
    gpa_restatements,
    overdue_grades,
    term_calendar_faults,
)

__all__ = [
    "extract_reconciliation",
    "broken_references",
    "quarantine_enrollments",
    "report_coverage",
    "repeated_enrollments",
    "duplicate_students",
    "link_student_records",
    "person_transcripts",
    "term_calendar_faults",
    "overdue_grades",
    "gpa_restatements",
]
