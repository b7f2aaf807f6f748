"""Routine listings and aggregates for a registrar's office, supplementing the reports."""

from rollbook.listings.directories import (
    course_catalog,
    offering_timeline,
    staffed_offerings,
    student_directory,
    teaching_assignments,
)
from rollbook.listings.entries import (
    borderline_grades,
    complete_entries,
    current_term_entries,
    enrollment_entries,
    entries_of_year,
    entries_with_offering,
    entry_outcomes,
    failed_credit_entries,
    finished_entries,
    occupied_seats,
    out_of_department_entries,
    oversized_entries,
    passing_entries,
    withdrawals,
)
from rollbook.listings.semesters import (
    best_semester_gpas,
    cumulative_credits,
    cumulative_gpas,
    honor_roll,
    next_semester_gpas,
    peer_semester_gpas,
)
from rollbook.listings.students import (
    above_average_students,
    attempted_credit_bands,
    attempted_credits,
    attendance_spans,
    earned_credit_bands,
    failure_dates,
    overall_gpas,
    students_in_bands,
)
from rollbook.listings.tallies import (
    gpa_ranges_by_level,
    large_offerings,
    offering_entry_counts,
    offering_results,
    program_level_headcounts,
    program_mean_gpas,
    program_shares,
    term_headcounts,
    term_pass_rates,
)

__all__ = [
    "student_directory",
    "staffed_offerings",
    "teaching_assignments",
    "course_catalog",
    "offering_timeline",
    "enrollment_entries",
    "occupied_seats",
    "finished_entries",
    "oversized_entries",
    "passing_entries",
    "withdrawals",
    "borderline_grades",
    "failed_credit_entries",
    "entry_outcomes",
    "entries_with_offering",
    "complete_entries",
    "out_of_department_entries",
    "entries_of_year",
    "current_term_entries",
    "cumulative_gpas",
    "cumulative_credits",
    "next_semester_gpas",
    "best_semester_gpas",
    "peer_semester_gpas",
    "honor_roll",
    "overall_gpas",
    "above_average_students",
    "attempted_credits",
    "attempted_credit_bands",
    "earned_credit_bands",
    "students_in_bands",
    "attendance_spans",
    "failure_dates",
    "offering_entry_counts",
    "offering_results",
    "large_offerings",
    "term_headcounts",
    "term_pass_rates",
    "program_level_headcounts",
    "program_shares",
    "program_mean_gpas",
    "gpa_ranges_by_level",
]
