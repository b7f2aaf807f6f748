"""Deduplicate enrollments into seats and aggregate course attempts.

A seat is one student in one offering. It may have several entries, for instance after a grade
change. Its current entry is the most recently recorded one, with ties broken by the highest id;
null timestamps sort earliest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rollbook.operators.latest import latest_rows

SEAT_KEYS = ("student_id", "offering_id")
ENTRY_ORDER = ("recorded_at", "enrollment_id")


def has_seat() -> Column:
    """Return whether both ``student_id`` and ``offering_id`` are non-null."""
    return col("student_id").isNotNull() & col("offering_id").isNotNull()


def current_entries(enrollments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate enrollments to the latest entry per seat, keeping the given extra columns."""
    entries = enrollments.filter(has_seat()).select(*SEAT_KEYS, *ENTRY_ORDER, *columns)
    return latest_rows(entries, SEAT_KEYS, ENTRY_ORDER)


def course_attempts(enrollments: DataFrame, *columns: str) -> DataFrame:
    """Count each student's seats per course, with the ``first`` and ``last`` attempts as structs.

    ``enrollments`` must already be joined to terms. Attempts are ordered by term end date, nulls
    first, and the structs hold the given columns of the seat's current entry.
    """
    attempt = struct("end_date", "enrollment_id", *columns)
    return (
        current_entries(enrollments, "course_id", "end_date", *columns)
        .groupBy("student_id", "course_id")
        .agg(
            count("*").alias("attempts"),
            F.min(attempt).alias("first"),
            F.max(attempt).alias("last"),
        )
    )
