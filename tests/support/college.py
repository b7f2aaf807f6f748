"""Build small college datasets for hand-written tests. All people and records are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rollbook.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

GRADE_POINTS = {
    "A": 4.0,
    "B+": 3.5,
    "B": 3.0,
    "C+": 2.5,
    "C": 2.0,
    "D+": 1.5,
    "D": 1.0,
    "F": 0.0,
    "In Progress": None,
    "W": None,
}
GRADE_IDS = {grade: grade_id for grade_id, grade in enumerate(GRADE_POINTS, start=1)}

# Term IDs are not chronological: as in the real calendar, Fall precedes the same year's Spring.
FALL_23, SPRING_23, FALL_24, SPRING_24, SPRING_21, LATE_SPRING_21 = range(1, 7)
APPLIED_COMPUTING, DATA_SYSTEMS, BEHAVIORAL_SCIENCE = range(1, 4)
ORPHAN_SUBJECT_ID = 2

_LOOKUP_TABLES = {
    "grades": [
        (GRADE_IDS[grade], grade, points) for grade, points in GRADE_POINTS.items()
    ],
    "classifications": [
        (1, "Freshman", 0, 29),
        (2, "Sophomore", 30, 59),
        (3, "Junior", 60, 89),
        (4, "Senior", 90, 500),
    ],
    "departments": [
        (1, "CM", "Computing & Mathematics"),
        (2, "SC", "Society & Culture"),
    ],
    "programs": [
        (APPLIED_COMPUTING, 1, "Applied Computing"),
        (DATA_SYSTEMS, 1, "Data & Information Systems"),
        (BEHAVIORAL_SCIENCE, 2, "Behavioral Science"),
    ],
    "subjects": [
        (1, 1, "CMP", "Computing"),
        (ORPHAN_SUBJECT_ID, None, "GEN", "General"),
    ],
    "employees": [(1, "Ivo", "Teachwell")],
    "terms": [
        (FALL_23, "Fall", 2023, "Whole", date(2023, 8, 21), date(2023, 12, 15)),
        (SPRING_23, "Spring", 2023, "Whole", date(2023, 1, 9), date(2023, 5, 1)),
        (FALL_24, "Fall", 2024, "Whole", date(2024, 8, 20), date(2024, 12, 16)),
        (SPRING_24, "Spring", 2024, "Whole", date(2024, 1, 8), date(2024, 5, 1)),
        (SPRING_21, "Spring", 2021, "Early", None, None),
        (LATE_SPRING_21, "Spring", 2021, "Late", None, None),
    ],
}


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as row tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=nulls_first)


def nulls_first(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


class CollegeBuilder:
    """Builds test tables in memory. Missing students are created on their first enrollment."""

    def __init__(self, folder: Path):
        self._folder = folder
        self._saves = count()
        self.tables: dict[str, list[dict]] = {table: [] for table in TABLES}
        for table, rows in _LOOKUP_TABLES.items():
            self.tables[table] = [dict(zip(TABLES[table], row)) for row in rows]

    def add(self, table: str, **columns) -> int:
        """Add a row and return its primary key, which is auto-incremented unless provided."""
        key = next(iter(TABLES[table]))
        row = {key: 1 + max((r[key] for r in self.tables[table]), default=0), **columns}
        self.tables[table].append(row)
        return row[key]

    def student(self, student_id: int, **columns) -> int:
        defaults = {
            "first_name": f"Given{student_id}",
            "last_name": f"Family{student_id}",
            "student_level": "Undergraduate",
            "program_id": APPLIED_COMPUTING,
        }
        return self.add("students", student_id=student_id, **(defaults | columns))

    def course(self, title: str | None = None, subject_id: int = 1) -> int:
        title = title or f"Course {len(self.tables['courses']) + 1}"
        return self.add(
            "courses", subject_id=subject_id, course_number="101", course_title=title
        )

    def offering(
        self, term_id: int, course_id: int | None = None, employee_id: int | None = 1
    ) -> int:
        course_id = course_id or self.course()
        return self.add(
            "offerings", course_id=course_id, term_id=term_id, employee_id=employee_id
        )

    def enroll(
        self,
        student_id: int,
        offering_id: int,
        grade: str = "A",
        credits: int | None = 3,
        recorded_at: datetime | None = None,
    ) -> int:
        if all(row["student_id"] != student_id for row in self.tables["students"]):
            self.student(student_id)
        return self.add(
            "enrollments",
            student_id=student_id,
            offering_id=offering_id,
            grade_id=GRADE_IDS[grade],
            credits=credits,
            recorded_at=recorded_at,
        )

    def take(
        self, student_id: int, term_id: int, *grades: str, credits: int = 3
    ) -> None:
        """Enroll a student in one new course per grade."""
        for grade in grades:
            self.enroll(student_id, self.offering(term_id), grade, credits)

    def deliver(
        self, delivery_id: int, file_name: str, *lines: str, header: str = "ID"
    ) -> None:
        for line_no, line in enumerate([header, *lines], start=1):
            self.add(
                "extract_lines",
                delivery_id=delivery_id,
                file_name=file_name,
                line_no=line_no,
                raw_line=line,
            )

    def save(self) -> str:
        """Write a snapshot of the tables to a new folder and return its path."""
        folder = self._folder / str(next(self._saves))
        for table, rows in self.tables.items():
            write_table(folder / f"{table}.parquet", table, rows)
        return str(folder)
