"""Parameters for the semester report suite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ReportParameters:
    """Filter values for all ten reports. Names must match the stored values exactly."""

    headcount_programs: Sequence[str] = ("Data & Information Systems",)
    headcount_classifications: Sequence[str] = ("Alumni",)
    passing_programs: Sequence[str] = ("Applied Computing",)
    programs: Sequence[str] = ("Applied Computing", "Data & Information Systems")
    teaching_departments: Sequence[str] = ("Computing & Mathematics",)
    probation_departments: Sequence[str] = (
        "Society & Culture",
        "Computing & Mathematics",
    )
    excluded_programs: Sequence[str] = ("Behavioral Science",)
    semesters: Sequence[str] = ("Spring",)
    years: Sequence[int] = (2021,)
    current_term_end: date = date(2024, 12, 16)


DEFAULT_PARAMETERS = ReportParameters()
