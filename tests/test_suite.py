"""Test the semester report suite and the CLI."""

from __future__ import annotations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook import reports
from rollbook.catalog import JOBS
from rollbook.cli import main
from rollbook.sources.records import SchemaError
from rollbook.sources.stored import StoredTable
from tests.support.college import FALL_23, values


def test_suite_recomputes_reports_when_input_changes(spark, college, output):
    counts = []
    for student in (1, 2):
        college.take(student, FALL_23, "D")
        summary_df = reports.run_report_suite(spark, college.save(), output=output)
        counts.append(dict(values(summary_df, "report", "row_count")))

    assert [(run["transcripts"], run["probation_students"]) for run in counts] == [
        (1, 1),
        (2, 2),
    ]


def test_suite_reports_all_schema_errors_before_writing(spark, college, output):
    records = Path(college.save())
    pq.write_table(
        pa.table({"grade_id": ["1"], "grade": ["A"]}), records / "grades.parquet"
    )
    (records / "terms.parquet").unlink()

    with pytest.raises(SchemaError) as exc_info:
        reports.run_report_suite(spark, records, output=output)

    assert "terms cannot be read" in str(exc_info.value)
    assert "grades.grade_id is string, expected bigint" in str(exc_info.value)
    assert "grades.quality_point is missing" in str(exc_info.value)
    assert not Path(output).exists()


def test_cli_lists_all_jobs(capsys):
    main(["list"])

    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_cli_writes_job_output(spark, college, output):
    college.take(1, FALL_23, "C")
    options = ["--input", college.save(), "--output", output, "--format", "json"]

    main(["run", "probation_students", *options, "--set", "threshold=2.5"])

    assert values(StoredTable(spark, output).read(), "student_id", "gpa") == [(1, 2.0)]


def test_cli_loads_delivery_files(spark, college, tmp_path, output):
    delivery_dir = tmp_path / "deliveries" / "7"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "students.csv").write_text(
        "ID,First,Last,Middle,Card\n1,Ada,Roe,NULL,C-1\n"
    )
    options = [
        "--input",
        college.save(),
        "--deliveries",
        str(delivery_dir.parent),
        "--output",
        output,
    ]

    main(["run", "load_students_csv", *options])

    loaded_df = StoredTable(spark, f"{output}/students").read()
    assert values(loaded_df, "delivery_id", "student_id", "last_name") == [
        (7, 1, "Roe")
    ]


def test_cli_loads_files_with_custom_names_and_headers(spark, tmp_path, output, capsys):
    (tmp_path / "Halls.csv").write_text("Floors,No\n3,7\n")
    options = ["--files", f"Halls={tmp_path}/Halls.csv", "--header", "No=building_id"]

    main(["load", "buildings", *options, "--output", output])

    assert values(StoredTable(spark, f"{output}/buildings").read()) == [
        (7, None, "Halls")
    ]
    assert "Floors" in capsys.readouterr().out
