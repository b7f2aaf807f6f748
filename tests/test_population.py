"""Test ingestion from a folder of files. All names and malformed lines are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from rollbook.cli import main
from rollbook.ingest.population import FileKind, populate_tables, open_populated_records
from rollbook.sources.csv_tables import LayoutWarning
from rollbook.sources.records import SchemaError
from rollbook.sources.schemas import TABLES
from rollbook.sources.stored import StoredTable
from tests.support.college import values
from tests.support.stops import stopping_at

FILE_KINDS = {
    "People.csv": FileKind(
        "students", {"Nr": "student_id", "Id": "student_id", "N": "last_name"}
    ),
    "Rooms + keys.csv": FileKind.usual("rooms", {"Label": "room"}),
}


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_stored_table(spark, output: str, name: str):
    return StoredTable(spark, f"{output}/{name}").read()


def test_loads_or_quarantines_every_line_and_warns_on_schema_mismatch(
    spark, tmp_path, output
):
    files = {
        "1/People.csv": '\ufeffNr,N,Card\n1," Roe, Jr ",C-1\n\n2,"Open,C-2\n3,Poe\nx,Doe,C-4\n',
        "2/People.csv": 'N,"Id",Nr\r\nNULL,1,9\r\nNULL,1,9\r\nN,"Id",Nr\r\nLee,,5',
        "3/People.csv": "nr,N\n7,Case\n",
        "1/Rooms + keys.csv": "Label,RoomID,BuildingID\n037,1,2\n214B,2,two\n",
        "2/Rooms + keys.csv": "RoomID,BuildingID,Room",
        "notes.txt": "Dear,registrar\nhello\n",
    }
    missing_cols = ["first_name", "middle_name", "campus_id"]

    with pytest.warns(LayoutWarning) as caught:
        summary = populate_tables(
            spark, write_files(tmp_path / "in", files), output, FILE_KINDS
        )

    assert values(summary) == [
        (None, "notes.txt", None, 0, 1, ["Dear", "registrar"], []),
        (1, "People.csv", "students", 1, 4, ["Card"], missing_cols),
        (1, "Rooms + keys.csv", "rooms", 1, 1, [], []),
        (2, "People.csv", "students", 2, 2, ["Nr"], missing_cols),
        (2, "Rooms + keys.csv", "rooms", 0, 0, [], []),
        (3, "People.csv", "students", 0, 1, ["nr"], ["student_id", *missing_cols]),
    ]
    students = read_stored_table(spark, output, "students")
    assert TABLES["students"].items() <= dict(students.dtypes).items()
    assert values(
        students, "delivery_id", "line_no", "student_id", "last_name", "campus_id"
    ) == [
        (1, 2, 1, "Roe, Jr", None),
        (2, 2, 1, None, None),
        (2, 3, 1, None, None),
    ]
    assert values(read_stored_table(spark, output, "rooms")) == [
        (1, 2, "037", 1, "Rooms + keys.csv", 2)
    ]
    assert values(read_stored_table(spark, output, "quarantine")) == [
        (None, "notes.txt", 2, "hello", "unmapped_file"),
        (1, "People.csv", 3, "", "blank"),
        (1, "People.csv", 4, '2,"Open,C-2', "broken_quoting"),
        (1, "People.csv", 5, "3,Poe", "wrong_width"),
        (1, "People.csv", 6, "x,Doe,C-4", "bad_id"),
        (1, "Rooms + keys.csv", 3, "214B,2,two", "bad_value"),
        (2, "People.csv", 4, 'N,"Id",Nr', "bad_id"),
        (2, "People.csv", 5, "Lee,,5", "bad_id"),
        (3, "People.csv", 2, "7,Case", "bad_id"),
    ]
    assert [
        str(warning.message) for warning in caught if warning.category is LayoutWarning
    ] == [
        "People.csv: column 'Card' is dropped in 1 file(s)",
        "People.csv: column 'Nr' is dropped in 1 file(s)",
        *(
            f"People.csv: column '{name}' is absent in 3 file(s)"
            for name in sorted(missing_cols)
        ),
        "People.csv: column 'nr' is dropped in 1 file(s)",
        "People.csv: column 'student_id' is absent in 1 file(s)",
        "notes.txt: the name is unmapped in 1 file(s)",
    ]


def test_line_numbers_are_correct_across_partitions_after_restart(
    session_with, tmp_path, output
):
    spark = session_with(
        {
            "spark.sql.files.maxPartitionBytes": 900,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    lines = ["RoomID,BuildingID,Label", *(f"{n},1,R{n}" for n in range(2, 600))]
    folder = write_files(tmp_path / "in", {"7/Rooms + keys.csv": "\n".join(lines)})

    with stopping_at(f"{output}/quarantine"):
        populate_tables(spark, folder, output, FILE_KINDS)
    summary = populate_tables(spark, folder, output, FILE_KINDS)

    assert values(summary, "loaded_rows", "rejected_rows") == [(598, 0)]
    rooms = read_stored_table(spark, output, "rooms")
    assert values(rooms, "room_id", "line_no") == [(n, n) for n in range(2, 600)]


def test_cli_runs_jobs_on_populated_tables(spark, tmp_path, output):
    header = "EnrollmentID,StudentID,CourseOfferingID,GradeID,ActualCredits,When\n"
    files = {
        "1/Seats.csv": f"{header}1,5,6,9,3,2024-01-02 03:04:05\n2,5,7,9,3,\n3,5,8,1,3,soon\n",
        "10/Seats.csv": f"{header}1,5,6,2,3,2024-05-06T07:08\n",
    }
    mapping_path = tmp_path / "mapping.json"
    file_spec = {"table": "enrollments", "headers": {"When": "recorded_at"}}
    mapping_path.write_text(json.dumps({"Seats.csv": file_spec}))
    folder = write_files(tmp_path / "in", files)

    main(["populate", folder, "--mapping", str(mapping_path), "--output", output])
    main(
        [
            "run",
            "finished_entries",
            "--populated",
            output,
            "--output",
            f"{output}/finished",
        ]
    )

    finished = read_stored_table(spark, output, "finished")
    assert values(finished) == [(1, 5, 6, 2, 3, datetime(2024, 5, 6, 7, 8))]
    with pytest.raises(SchemaError, match="students has not been loaded"):
        open_populated_records(spark, output)["students"]


def test_file_spec_rejects_unknown_tables_and_columns():
    with pytest.raises(ValueError, match="not a table"):
        FileKind.usual("pupils")
    with pytest.raises(ValueError, match="has no columns"):
        FileKind("rooms", {"No": "room_no"})
