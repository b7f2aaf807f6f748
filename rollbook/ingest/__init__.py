"""Jobs that load deliveries, keep stored tables up to date and publish them.

Each job writes its tables to an ``output`` folder, which defaults to shared scratch space. All jobs
are idempotent and can be safely rerun after an interruption.
"""

from rollbook.ingest.loads import (
    load_lookup_csvs,
    load_room_directory,
    load_students_csv,
)
from rollbook.ingest.merges import merge_enrollments, merge_students
from rollbook.ingest.term_gpa import refresh_term_gpa

__all__ = [
    "load_students_csv",
    "load_lookup_csvs",
    "load_room_directory",
    "merge_students",
    "merge_enrollments",
    "refresh_term_gpa",
]
