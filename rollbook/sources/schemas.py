"""Declared table schemas. The first column is the primary key; the others are nullable."""

from __future__ import annotations

from collections.abc import Mapping

TABLES: dict[str, dict[str, str]] = {
    "enrollments": {
        "enrollment_id": "bigint",
        "student_id": "bigint",
        "offering_id": "bigint",
        "grade_id": "bigint",
        "credits": "int",
        "recorded_at": "timestamp_ntz",
    },
    "students": {
        "student_id": "bigint",
        "first_name": "string",
        "middle_name": "string",
        "last_name": "string",
        "campus_id": "string",
        "student_level": "string",
        "program_id": "bigint",
    },
    "offerings": {
        "offering_id": "bigint",
        "course_id": "bigint",
        "term_id": "bigint",
        "employee_id": "bigint",
    },
    "courses": {
        "course_id": "bigint",
        "subject_id": "bigint",
        "course_number": "string",
        "course_title": "string",
    },
    "employees": {
        "employee_id": "bigint",
        "instructor_first_name": "string",
        "instructor_last_name": "string",
    },
    "terms": {
        "term_id": "bigint",
        "semester": "string",
        "year": "int",
        "term_type": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "grades": {"grade_id": "bigint", "grade": "string", "quality_point": "double"},
    "classifications": {
        "classification_id": "bigint",
        "classification": "string",
        "min_credits": "int",
        "max_credits": "int",
    },
    "programs": {
        "program_id": "bigint",
        "department_id": "bigint",
        "program": "string",
    },
    "subjects": {
        "subject_id": "bigint",
        "department_id": "bigint",
        "subject": "string",
        "subject_name": "string",
    },
    "departments": {
        "department_id": "bigint",
        "department_code": "string",
        "department_name": "string",
    },
    "applications": {
        "application_id": "bigint",
        "student_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "birth_date": "date",
        "email": "string",
        "phone": "string",
        "postcode": "string",
    },
    "program_history": {
        "declaration_id": "bigint",
        "student_id": "bigint",
        "program_id": "bigint",
        "declared_on": "date",
    },
    "requirement_courses": {
        "option_id": "bigint",
        "requirement_id": "bigint",
        "course_id": "bigint",
        "program_id": "bigint",
        "requirement": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    "meetings": {
        "meeting_id": "bigint",
        "offering_id": "bigint",
        "room_id": "bigint",
        "weekday": "int",
        "start_minute": "int",
        "end_minute": "int",
        "building_id": "bigint",
        "room": "string",
        "capacity": "int",
    },
    "buildings": {"building_id": "bigint", "building": "string"},
    "rooms": {"room_id": "bigint", "building_id": "bigint", "room": "string"},
    "extract_lines": {
        "line_id": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
}

# The tables that the semester reports read.
ACADEMIC_TABLES = (
    "enrollments",
    "students",
    "offerings",
    "courses",
    "employees",
    "terms",
    "grades",
    "classifications",
    "programs",
    "subjects",
    "departments",
)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def primary_key(table: str) -> str:
    """Return the name of a table's primary key column."""
    return next(iter(TABLES[table]))
