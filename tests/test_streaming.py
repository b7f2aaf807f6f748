"""Test the streaming jobs with out-of-order data, interruptions and restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook import streaming
from rollbook.session import BACKFILL_BATCHES, SHUFFLE_PARTITIONS, clone_session
from rollbook.sources.stored import StoredTable
from tests.support.college import FALL_23, GRADE_IDS, values, write_table


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with few shuffle partitions, since each opens its own state store."""
    return clone_session(
        spark, {SHUFFLE_PARTITIONS.key: "2", BACKFILL_BATCHES.key: "1"}
    )


class LandingDirectory:
    """A landing directory for one table's incoming Parquet files."""

    def __init__(self, folder: Path, table: str = "enrollments"):
        folder.mkdir()
        self.path = str(folder)
        self._table = table
        self._files = 0

    def receive(self, *rows: dict) -> Path:
        self._files += 1
        write_table(
            file := Path(self.path, f"{self._files}.parquet"), self._table, rows
        )
        return file


def test_intake_ingests_files_of_any_age_and_drops_duplicates(
    spark, college, tmp_path, output
):
    college.take(1, FALL_23, "A", "B")
    first, second = college.tables["enrollments"]
    records = college.save()
    landing_dir = LandingDirectory(tmp_path / "inbox")
    landing_dir.receive(first)
    streaming.stream_enrollment_intake(
        spark, records, output=output, inbox=landing_dir.path
    )
    os.utime(landing_dir.receive(first, second), (1, 1))

    df = streaming.stream_enrollment_intake(
        spark, records, output=output, inbox=landing_dir.path
    )

    assert values(df, "enrollment_id") == [(1,), (2,)]


def test_late_arriving_enrollment_updates_break_even_timestamp(
    spark, college, tmp_path, output
):
    offering = college.offering(FALL_23)
    landing_dir = LandingDirectory(tmp_path / "inbox")
    records = college.save()

    def process_batch(*enrollments):
        for student, day in enrollments:
            college.enroll(
                student, offering, recorded_at=day and datetime(2023, 8, day)
            )
        landing_dir.receive(*college.tables["enrollments"][-len(enrollments) :])
        df = streaming.stream_break_even_monitor(
            spark, records, output=output, inbox=landing_dir.path
        )
        return values(df, "student_count", "breaks_even", "break_even_at")

    assert process_batch((10, None), *((n, 10 + n) for n in range(1, 10))) == [
        (10, True, None)
    ]
    assert process_batch((10, 25), (11, 28), (1, 30)) == [
        (11, True, datetime(2023, 8, 25))
    ]
    assert process_batch((11, 2)) == [(11, True, datetime(2023, 8, 19))]


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark, college):
    spark = clone_session(spark, {"spark.sql.session.timeZone": "Europe/Berlin"})
    offering = college.offering(FALL_23)
    dst_gap_timestamp = datetime(2023, 3, 26, 2, 30, 0, 7)
    for student in range(10):
        college.enroll(student, offering, recorded_at=dst_gap_timestamp)

    headcounts_df = streaming.stream_break_even_monitor(spark, college.save())

    assert values(headcounts_df, "break_even_at") == [(dst_gap_timestamp,)]


def test_rejected_student_lines_are_quarantined(spark, college, output):
    # The malformed lines are synthetic test data.
    college.deliver(1, "students.csv", "1,Ada,Roe,,C-1", "x,No,Id,,C-2", '3,"Open')

    history_df = streaming.stream_student_deliveries(
        spark, college.save(), output=output
    )

    quarantined_df = StoredTable(spark, f"{output}/quarantine").read()
    assert values(history_df, "student_id", "version") == [(1, 1)]
    assert values(quarantined_df, "line_no", "fault") == [
        (3, "bad_id"),
        (4, "broken_quoting"),
    ]


def test_missing_landing_directory_raises_error(spark, college, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streaming.stream_enrollment_intake(
            spark, college.save(), inbox=str(tmp_path / "mistyped")
        )


def test_grade_correction_removes_student_from_watch_list(
    spark, college, tmp_path, output
):
    offering = college.offering(FALL_23)
    college.enroll(1, offering, "F", recorded_at=datetime(2023, 12, 1))
    college.enroll(2, offering, "D", recorded_at=datetime(2023, 12, 1))
    records = college.save()
    landing_dir = LandingDirectory(tmp_path / "inbox")

    def run_probation_watch(**options):
        watch_list_df = streaming.stream_probation_watch(
            spark, records, output=output, **options
        )
        return values(watch_list_df, "student_id", "gpa")

    assert run_probation_watch(inbox=landing_dir.path) == []
    assert run_probation_watch() == [(1, 0.0), (2, 1.0)]
    college.enroll(1, offering, "W", recorded_at=datetime(2023, 12, 9))
    college.enroll(2, offering, "A", recorded_at=datetime(2023, 11, 1))
    landing_dir.receive(*college.tables["enrollments"][-2:])
    assert run_probation_watch(inbox=landing_dir.path) == [(2, 1.0)]


def test_late_arriving_enrollment_supersedes_stored_grade_change(
    spark, college, tmp_path, output
):
    offering = college.offering(FALL_23)
    first_id, late_id, last_id = (
        college.enroll(1, offering, grade, recorded_at=datetime(2023, 12, day))
        for day, grade in enumerate("FBB", start=1)
    )
    enrollments_by_id = {
        row["enrollment_id"]: row for row in college.tables["enrollments"]
    }
    records = college.save()
    landing_dir = LandingDirectory(tmp_path / "inbox")

    def process_batch(*ids):
        landing_dir.receive(
            *(enrollments_by_id[enrollment_id] for enrollment_id in ids)
        )
        df = streaming.stream_grade_changes(
            spark, records, output=output, inbox=landing_dir.path
        )
        return values(df, "previous_enrollment_id", "enrollment_id", "new_grade_id")

    assert process_batch(first_id, last_id) == [(first_id, last_id, GRADE_IDS["B"])]
    assert process_batch(late_id, first_id) == [(first_id, late_id, GRADE_IDS["B"])]
