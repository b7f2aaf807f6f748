"""Build corrupted copies of the sample tables. All injected errors and text are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from rollbook.sources.schemas import TABLES
from tests.support.college import write_table

_EDGE_CASE_TEXTS = (
    "",
    " ",
    "NULL",
    '"',
    ' say "hi", then\\ ',
    "two\nlines",
    "two\r\nlines\r",
    "\ufeffé\U0001f393",
    "\uff21#\t",
)
_EDGE_CASE_LINES = {
    "students.csv": (
        '7,"Al ""Ace""","Doe, Jr.",,c-1',
        '" 007 ", NULL ,"NULL",null,""',
        '7, "padded quote",b,c,d',
        '7,"early"close,b,c,d',
        '7,mid"quote,b,c,d',
        "7,a,b,c,d,",
        "7\n,a,b,c,d",
        "-7,a,b,c,d",
        "\u0667,a,b,c,d",
        f"{'9' * 19},a,b,c,d",
        f"{'9' * 18},\ta ,b\\,#c,\x00",
        '8,"' + 'long ""name"" ' * 5000 + '",b,c,d',
        "   ",
        ",,,,",
    ),
    "terms.csv": (
        "901,Fall,2030,Whole,2030-02-29,2030-12-01",
        "902,Fall,2032,Whole,2032-02-29,",
        "903,Fall,2147483648,Whole,,",
        "904,Fall,02030,Whole,2030-8-1,",
        "9223372036854775807,,,,,",
        "9223372036854775808,,,,,",
    ),
    "grades.csv": (
        "91,A+,4.50",
        "92,X,4.",
        "93,Y,.5",
        "94,Z,1e2",
        "95,Q,NaN",
        "96,R,004",
    ),
    "rooms.csv": ("9001,,007b", "9002,x,1", "9001,1,008B", f"9003,{'1' * 19},1"),
    "unknown.csv": ("1,2", ""),
}


def write_messy_dataset(sample_folder: str, folder: Path) -> str:
    """Copy the sample, injecting nulls, edge-case strings and CSV lines, and heavy key skew."""
    rng = random.Random(11)
    tables = {
        table: pq.read_table(path).to_pylist()
        for table in TABLES
        if (path := Path(sample_folder, f"{table}.parquet")).exists()
    }
    for table, rows in tables.items():
        if table != "extract_lines":
            _corrupt_rows(table, rows, rng)
    _add_hot_keys(tables, rng)
    _add_edge_case_lines(tables["extract_lines"], rng)
    for table, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)


def write_empty_dataset(folder: Path) -> str:
    """Write an empty Parquet file for every table."""
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, [])
    return str(folder)


def _corrupt_rows(table: str, rows: list[dict], rng: random.Random) -> None:
    key, *columns = TABLES[table]
    first_row_by_key: dict[int, dict] = {}
    for row in rows:
        for column in columns:
            if rng.random() < 0.03:
                row[column] = None
            elif (
                TABLES[table][column] == "string"
                and len(rows) > 30
                and rng.random() < 0.08
            ):
                row[column] = rng.choice(_EDGE_CASE_TEXTS)
        row.update(first_row_by_key.setdefault(row[key], row))


def _add_hot_keys(tables: dict[str, list[dict]], rng: random.Random) -> None:
    enrollments = tables["enrollments"]
    next_id = max(row["enrollment_id"] for row in enrollments) + 1
    hot_keys = [
        *[{"student_id": 111}] * 1500,
        *[{"student_id": 112, "offering_id": 200}] * 300,
        *[{"student_id": student_id} for student_id in (113, 114, 115)] * 300,
    ]
    for i, (template, key) in enumerate(
        zip(rng.choices(enrollments, k=len(hot_keys)), hot_keys)
    ):
        enrollments.append({**template, **key, "enrollment_id": next_id + i})
    enrollments += [{**enrollments[-1], "enrollment_id": 1, "grade_id": 4}] * 1500
    for student in rng.sample(tables["students"], 200):
        student["campus_id"] = rng.choice(["pending", " PENDING "])


def _add_edge_case_lines(lines: list[dict], rng: random.Random) -> None:
    hot_key_lines = [
        f"5,{rng.choice(['Ada', 'Ada', 'ada', 'NULL'])},Roe,,C-5" for _ in range(300)
    ]
    files = {
        **_EDGE_CASE_LINES,
        "students.csv": [*_EDGE_CASE_LINES["students.csv"], *hot_key_lines],
    }
    line_id = max(line["line_id"] for line in lines)
    for file_name, texts in files.items():
        for line_no, text in enumerate(["1,a,header,like,data", *texts], start=1):
            line_id += 1
            lines.append(
                dict(
                    zip(
                        TABLES["extract_lines"], (line_id, 99, file_name, line_no, text)
                    )
                )
            )
