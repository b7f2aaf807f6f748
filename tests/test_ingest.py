"""Tests for ingestion and publishing jobs: stored output, reruns and failure recovery.

All input lines, valid and malformed, are synthetic.
"""

from __future__ import annotations

import csv
import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from rollbook import Records, ingest, quality
from rollbook.catalog import equivalent_sql
from rollbook.ingest.mapped import load_csv_sets
from rollbook.ingest.merges import (
    upsert_enrollments,
    upsert_student_lines,
    stored_seats,
    stored_students,
)
from rollbook.sources.schemas import TABLES
from rollbook.sources.stored import StoredTable
from tests.support.college import (
    APPLIED_COMPUTING,
    FALL_23,
    GRADE_IDS,
    SPRING_23,
    SPRING_24,
    values,
    write_table,
)
from tests.support.comparison import assert_matches_sql
from tests.support.stops import stopping_at, unreadable

OLD = datetime(2024, 5, 31, 23, 59)
NEW = datetime(2024, 6, 1)


def read_stored_table(spark, output, table_name):
    return StoredTable(spark, f"{output}/{table_name}").read()


def current_folders(spark, output):
    return {
        path.split("/output/")[1]
        for path in StoredTable(spark, output).current_folders()
    }


def test_student_load_quarantines_malformed_lines_with_raw_text(spark, college, output):
    malformed_lines = {
        " ": "blank",
        '2,"Bo,Roe,,C-2': "broken_quoting",
        "3,Cy,Roe": "wrong_width",
        "NULL,Di,Roe,,C-4": "bad_id",
    }
    valid_line = ' 1 ,"Ada ""A""","Roe, Jr. ",NULL,c-1'
    college.deliver(4, "students.csv", *malformed_lines, valid_line, header="\ufeffID")
    records = college.save()

    loaded_df = ingest.load_students_csv(spark, records, output=output)

    assert values(loaded_df) == [(4, 1, 'Ada "A"', None, "Roe, Jr.", "c-1")]
    assert (
        dict(
            values(read_stored_table(spark, output, "quarantine"), "raw_line", "fault")
        )
        == malformed_lines
    )
    assert TABLES["students"].items() <= set(
        read_stored_table(spark, output, "students").dtypes
    )
    assert values(quality.extract_reconciliation(spark, records)) == [
        (4, "students.csv", True, 5, 1, 1, 1, 1, 1)
    ]


def test_lookup_load_writes_one_typed_table_per_lookup(spark, college, output):
    invalid_date_line = "2,Fall,2030,Whole,2030-02-30,"
    college.deliver(
        1,
        "terms.csv",
        "1,Fall,2030,,2030-08-01,NULL",
        invalid_date_line,
        header="TermsID",
    )
    college.deliver(1, "grades.csv", "13,A+,4.50")

    loaded_df = ingest.load_lookup_csvs(spark, college.save(), output=output)

    assert (1, "grades", 13, "quality_point", "4.50") in values(loaded_df)
    assert values(read_stored_table(spark, output, "grades"), *TABLES["grades"]) == [
        (13, "A+", 4.5)
    ]
    assert values(read_stored_table(spark, output, "terms"), *TABLES["terms"]) == [
        (1, "Fall", 2030, None, date(2030, 8, 1), None)
    ]
    assert read_stored_table(spark, output, "programs").isEmpty()
    assert values(
        read_stored_table(spark, output, "quarantine"), "raw_line", "fault"
    ) == [(invalid_date_line, "bad_value")]


def test_room_directory_keeps_latest_valid_record_per_room(spark, college, output):
    college.deliver(1, "buildings.csv", "1,9WEST")
    college.deliver(1, "rooms.csv", "1,2,001", "2,5,014b")
    college.deliver(2, "rooms.csv", "1,1,002", "1,one,003")

    directory_df = ingest.load_room_directory(spark, college.save(), output=output)

    assert values(directory_df) == [(1, 1, "002", "9WEST"), (2, 5, "014b", None)]
    assert values(read_stored_table(spark, output, "quarantine"), "raw_line") == [
        ("1,one,003",)
    ]


def test_student_merge_handles_interruption_rerun_and_stale_delivery(
    spark, college, output
):
    for student in (1, 2, 3):
        college.student(student, middle_name="Q")
    college.deliver(
        1, "students.csv", "1,Early,Name,Q,", "2,Given2,Family2,Q,", "broken"
    )
    college.deliver(2, "students.csv", "1,Late,Name,NULL,", "4,New,Comer,,C-4")
    records = college.save()
    preserved_fields = ("Undergraduate", APPLIED_COMPUTING)
    expected = [
        (1, "Late", None, "Name", None, *preserved_fields, "updated"),
        (2, "Given2", "Q", "Family2", None, *preserved_fields, "unchanged"),
        (3, "Given3", "Q", "Family3", None, *preserved_fields, "unchanged"),
        (4, "New", None, "Comer", "C-4", None, None, "inserted"),
    ]

    with stopping_at(f"{output}/students", commit=2):
        ingest.merge_students(spark, records, output=output)
    students = stored_students(spark, output)
    tables = Records.from_folder(spark, records)
    assert values(students.read(), *TABLES["students"]) == values(tables["students"])

    assert values(ingest.merge_students(spark, records, output=output)) == expected
    assert values(ingest.merge_students(spark, records, output=output)) == expected
    upsert_student_lines(tables["extract_lines"].filter("delivery_id = 1"), output)
    assert values(students.read(), *TABLES["students"]) == [
        row[:-1] for row in expected
    ]
    assert values(read_stored_table(spark, output, "quarantine"), "raw_line") == [
        ("broken",)
    ]


def test_enrollment_merge_resumes_mid_batch(spark, small_sample, output):
    with stopping_at(f"{output}/seats", commit=2):
        ingest.merge_enrollments(spark, small_sample, output=output)
    partial_count = stored_seats(spark, output).read().count()

    merged_df = ingest.merge_enrollments(spark, small_sample, output=output)

    assert 0 < partial_count < merged_df.count()
    assert_matches_sql(
        merged_df, equivalent_sql(ingest.merge_enrollments), small_sample
    )
    null_keys_sql = "SELECT DISTINCT * FROM enrollments WHERE student_id IS NULL OR offering_id IS NULL"
    assert_matches_sql(
        read_stored_table(spark, output, "quarantine"), null_keys_sql, small_sample
    )


def test_upsert_never_overwrites_newer_enrollment_with_older(spark, college, output):
    offering = college.offering(FALL_23)
    newer_id = college.enroll(1, offering, "B", credits=None, recorded_at=NEW)
    older_id = college.enroll(1, offering, "F", recorded_at=OLD)
    undated_id = college.enroll(1, offering, "D")
    enrollments_df = Records.from_folder(spark, college.save())["enrollments"]

    for enrollment_id in (older_id, newer_id, undated_id, older_id):
        upsert_enrollments(
            enrollments_df.filter(enrollments_df.enrollment_id == enrollment_id), output
        )

    merged_df = stored_seats(spark, output).read()
    assert values(merged_df, "enrollment_id", "grade_id", "credits") == [
        (newer_id, GRADE_IDS["B"], None)
    ]


def test_refresh_is_idempotent_and_rewrites_only_partitions_with_new_grades(
    spark, college, output
):
    for student, term, grade, recorded_at in [
        (1, SPRING_23, "A", None),
        (1, FALL_23, "A", OLD),
        (1, FALL_23, "C", NEW),
        (2, FALL_23, "D", OLD),
        (2, SPRING_24, "B", NEW),
    ]:
        college.enroll(student, college.offering(term), grade, recorded_at=recorded_at)
    records = college.save()

    with stopping_at(output, commit=2):
        ingest.refresh_term_gpa(spark, records, output=output)
    for _ in range(2):
        assert values(ingest.refresh_term_gpa(spark, records, output=output)) == [
            (1, FALL_23, 2, 3.0, "revised"),
            (1, SPRING_23, 1, 4.0, "kept"),
            (2, FALL_23, 1, 1.0, "kept"),
            (2, SPRING_24, 1, 3.0, "added"),
        ]

    assert f"commit=1/term_id={SPRING_23}" in current_folders(spark, output)


def test_incremental_refresh_matches_full_rebuild(spark, college, output):
    spring = college.offering(SPRING_23)
    fall = college.offering(FALL_23)
    later_cutoff = datetime(2024, 9, 1)
    college.enroll(1, spring, "A", recorded_at=OLD)
    college.enroll(1, fall, "C", recorded_at=NEW)

    def refresh_and_verify(**options):
        records = college.save()
        rows = values(ingest.refresh_term_gpa(spark, records, output=output, **options))
        assert rows == values(ingest.refresh_term_gpa(spark, records, **options))
        return rows

    refresh_and_verify()
    college.enroll(1, fall, "F", recorded_at=later_cutoff)
    college.enroll(2, college.offering(SPRING_24), "B", recorded_at=NEW)
    assert refresh_and_verify()[0] == (1, FALL_23, 2, 1.0, "added")
    assert refresh_and_verify(new_since=later_cutoff) == [
        (1, FALL_23, 2, 1.0, "revised"),
        (1, SPRING_23, 1, 4.0, "kept"),
        (2, SPRING_24, 1, 3.0, "kept"),
    ]
    assert f"commit=1/term_id={SPRING_23}" in current_folders(spark, output)
    college.enroll(1, spring, "C", recorded_at=None)
    assert refresh_and_verify(new_since=later_cutoff)[1] == (
        1,
        SPRING_23,
        2,
        3.0,
        "kept",
    )


def test_refresh_skips_already_aggregated_files(spark, college, output):
    spring = college.offering(SPRING_23)
    fall = college.offering(FALL_23)
    college.student(1)
    records = college.save()
    later_cutoff = datetime(2024, 9, 1)
    enrollments_path = Path(records, "enrollments.parquet")
    enrollments_path.unlink()

    def write_enrollment_file(file_number, offering, grade, recorded_at):
        college.enroll(1, offering, grade, recorded_at=recorded_at)
        path = enrollments_path / f"{file_number}.parquet"
        write_table(path, "enrollments", college.tables["enrollments"][-1:])
        os.utime(path, (0, len(college.tables["enrollments"])))
        return path

    def run_refresh(**options):
        return values(ingest.refresh_term_gpa(spark, records, output=output, **options))

    old_file = write_enrollment_file(1, spring, "A", OLD)
    new_file = write_enrollment_file(2, fall, "C", NEW)
    run_refresh()
    with unreadable(old_file):
        undated_file = write_enrollment_file(3, spring, "C", None)
        assert run_refresh() == [
            (1, FALL_23, 1, 2.0, "added"),
            (1, SPRING_23, 2, 3.0, "kept"),
        ]
        assert run_refresh(new_since=later_cutoff)[0] == (1, FALL_23, 1, 2.0, "kept")
    with unreadable(old_file, new_file, undated_file):
        write_enrollment_file(4, fall, "A", later_cutoff)
        assert run_refresh(new_since=later_cutoff)[0] == (1, FALL_23, 2, 3.0, "revised")
    write_enrollment_file(1, spring, "F", OLD)
    assert run_refresh(new_since=later_cutoff)[1] == (1, SPRING_23, 2, 1.0, "kept")


def test_rerun_merges_new_source_rows(spark, college, output):
    offering = college.offering(FALL_23)
    college.enroll(1, offering, "F", recorded_at=OLD)
    initial_snapshot = college.save()
    ingest.merge_enrollments(spark, initial_snapshot, output=output)
    regraded_id = college.enroll(1, offering, "B", recorded_at=NEW)
    added_id = college.enroll(2, offering)

    merged_df = ingest.merge_enrollments(spark, college.save(), output=output)

    assert values(merged_df, "student_id", "enrollment_id") == [
        (1, regraded_id),
        (2, added_id),
    ]
    with pytest.raises(ValueError, match="lacks rows"):
        ingest.merge_enrollments(spark, initial_snapshot, output=output)


def test_mapped_csv_sets_load_into_one_table_and_report_schema_mismatches(
    spark, tmp_path, output
):
    (tmp_path / "RoomList.csv").write_text('Label,Note,No\n"007\nB",x,1\n')
    (tmp_path / "Annex.csv").write_text("RoomID,BuildingID,Room\n2,NULL, 12 \n")
    csv_sets = {name: str(tmp_path / f"{name}.csv") for name in ("RoomList", "Annex")}

    load_csv_sets(spark, "rooms", csv_sets, {"No": "room_id", "Label": "room"}, output)

    assert values(read_stored_table(spark, output, "rooms")) == [
        (1, None, "007\nB", "RoomList"),
        (2, None, "12", "Annex"),
    ]
    assert values(read_stored_table(spark, output, "misfits")) == [
        ("RoomList", "Note", "unmapped"),
        ("RoomList", "building_id", "absent"),
    ]
    assert load_csv_sets(spark, "rooms", {"Annex": csv_sets["Annex"]}).misfits.isEmpty()
    with pytest.raises(ValueError, match="has no columns"):
        load_csv_sets(spark, "rooms", csv_sets, {"No": "room_no"})


def test_every_enrollment_is_either_accepted_or_quarantined(
    spark, small_sample, output
):
    rejected_df = quality.quarantine_enrollments(spark, small_sample, output=output)

    validated_df = StoredTable(spark, output).read()
    accepted_df = validated_df.filter("outcome = 'accepted'")
    assert_matches_sql(
        validated_df.select(*TABLES["enrollments"]), "FROM enrollments", small_sample
    )
    assert (
        accepted_df.count() + sum(row.copies for row in rejected_df.collect())
        == validated_df.count()
    )
    assert values(accepted_df.select("reason").distinct()) == [(None,)]
