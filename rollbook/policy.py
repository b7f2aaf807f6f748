"""Academic policy constants shared across jobs."""

from datetime import date
from typing import NamedTuple

PASS_MARK = 2.0
PROBATION_GPA = 2.0
HIGHEST_POINTS = 4.0
GRADUATION_CREDITS = 120
BREAK_EVEN_STUDENTS = 10
GRADE_DEADLINE_DAYS = 14

# Default catalog date for students with no program declaration on record.
AUDIT_DATE = date(2024, 11, 20)

IN_PROGRESS_GRADE_ID = 9
IN_PROGRESS_LABEL = "In Progress"

# The letter grades that count as "C or better".
PASSING_GRADES = ("A", "B+", "B", "C+", "C")


class LetterGrade(NamedTuple):
    """A letter grade with its count column name and inclusive GPA range."""

    grade: str
    column: str
    lowest_gpa: float
    highest_gpa: float


# The published GPA ranges, highest first. They are stated to two decimals, which leaves small gaps.
LETTER_GRADES = (
    LetterGrade("A", "n_a", 4.0, float("inf")),
    LetterGrade("B+", "n_b_plus", 3.5, 3.99),
    LetterGrade("B", "n_b", 3.0, 3.49),
    LetterGrade("C+", "n_c_plus", 2.5, 2.99),
    LetterGrade("C", "n_c", 2.0, 2.49),
    LetterGrade("D+", "n_d_plus", 1.5, 1.99),
    LetterGrade("D", "n_d", 1.0, 1.49),
    LetterGrade("F", "n_f", 0.0, 0.99),
)
