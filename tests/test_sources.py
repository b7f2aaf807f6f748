"""Test stored tables, file formats, CSV reading and scratch storage.

All names and deliberately malformed text are synthetic test data.
"""

from __future__ import annotations

import csv
import gzip
import random
import warnings
import zlib
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rollbook.session import MAX_GROUP_ROWS
from rollbook.sources.csv_tables import (
    LayoutWarning,
    conform_table,
    find_layouts,
    read_csv_table,
)
from rollbook.sources.deliveries import FILE_FIELDS, validate_lines, read_delivery_files
from rollbook.sources.first_lines import read_first_lines
from rollbook.sources.folders import Manifest
from rollbook.sources.formats import CSV, FORMATS
from rollbook.sources.literals import literal_table
from rollbook.sources.records import Records, SchemaError
from rollbook.sources.schemas import TABLES
from rollbook.sources.scratch import (
    materialize,
    release,
    get_checkpoint_root,
    temporary_steps,
)
from rollbook.sources.stored import BatchId, StoredTable, overwrite_table
from tests.support.college import values
from tests.support.stops import get_file_mtimes, stopping_at


def generate_edge_case_texts(count: int, alphabet: str) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(count)]


def make_key_value_df(spark, *rows):
    return literal_table(spark, rows, {"key": "string", "value": "int"})


@pytest.mark.parametrize("file_format", FORMATS)
def test_values_round_trip_in_every_format(spark, output, file_format):
    texts = [
        None,
        "NULL",
        "null",
        "\\N",
        *generate_edge_case_texts(3000, 'a", \\#\t\r\n\0\ufeffé\U0001f393'),
    ]
    rows = [(n, text, n / 7, texts[-n]) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "n long, text string, ratio double, last string")

    assert values(overwrite_table(df, output, FORMATS[file_format])) == rows


def test_csv_output_is_readable_by_standard_parser(spark, output):
    rows = list(enumerate(generate_edge_case_texts(500, 'a", \\\r\né')))

    overwrite_table(
        spark.createDataFrame(rows, "n long, text string").coalesce(1), output, CSV
    )

    (path,) = Path(output).rglob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert [
            (int(row["n"]), row["text"]) for row in csv.DictReader(file, strict=True)
        ] == rows


def test_interrupted_write_preserves_previous_table_version(spark, output):
    table = StoredTable(spark, output)
    table.replace(make_key_value_df(spark, ("a", 1)))
    initial_mtimes = get_file_mtimes(output)

    with stopping_at(output, commit=2):
        table.replace(make_key_value_df(spark, ("b", 2)))
    assert values(table.read()) == [("a", 1)]

    table.replace(make_key_value_df(spark, ("c", 3)))
    assert values(table.read()) == [("c", 3)]
    assert initial_mtimes.items() <= get_file_mtimes(output).items()
    assert [Path(name).name for name in table.unused_folders()] == [
        "commit=1",
        "commit=2",
    ]


def test_batch_append_is_idempotent_per_feed(spark, output):
    table = StoredTable(spark, output)

    for value, batch in enumerate(
        [BatchId("a", 0), BatchId("a", 1), BatchId("a", 0), BatchId("b", 0)]
    ):
        table.append(make_key_value_df(spark, (batch.feed, value)), batch)

    assert values(table.read()) == [("a", 0), ("a", 1), ("b", 3)]


def test_partitions_are_replaced_or_emptied_by_value(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "with space", partition_by=["key"])
    table.replace(
        make_key_value_df(
            spark, (None, 1), ("a/b=%c", 2), ("kept", 3), ("[odd]{1}*", 4)
        )
    )

    table.replace_partitions(
        make_key_value_df(spark, (None, 5)), [(None,), ("a/b=%c",)]
    )

    assert values(table.read()) == [(None, 5), ("[odd]{1}*", 4), ("kept", 3)]


def test_compaction_preserves_upserts_and_deletes(spark, output):
    table = StoredTable(spark, output, key=["key"], max_commits=2)
    expected = {}

    for batch in [
        {"a": 1, "b": 2},
        {"a": -1, "c": 3},
        {"b": 4},
        {"a": 5, "c": -1},
        {"d": None},
    ]:
        table.upsert(
            make_key_value_df(spark, *batch.items()), remove_if=col("value") < 0
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value != -1
        }
        assert dict(values(StoredTable(spark, output).read())) == expected
        assert len(table.current_folders()) <= 2

    assert values(
        table.read(matching=make_key_value_df(spark, ("b", 0)).select("key"))
    ) == [("b", 4)]


def test_compacting_small_commits_does_not_rewrite_large_commit(spark, output):
    table = StoredTable(spark, output, key=["id"], max_commits=2)
    table.upsert(spark.range(50_000, numPartitions=1))
    (large_commit_dir,) = table.current_folders()

    for _ in range(2):
        table.upsert(spark.range(10, numPartitions=1), remove_if=col("id") < 4)

    assert table.current_folders()[:-1] == [large_commit_dir]
    assert table.read().count() == 50_000 - 4


def test_manifest_loads_latest_revision(spark, output):
    manifest = Manifest(spark, output)
    assert manifest.load() == (0, {})

    for revision in range(1, 19):
        manifest.save(revision, {"n": revision})
        assert manifest.load() == (revision, {"n": revision})


def test_two_writers_cannot_commit_the_same_revision(spark, output):
    Manifest(spark, output).save(1, {"by": "first"})

    with pytest.raises(FileExistsError):
        Manifest(spark, output).save(1, {"by": "second"})
    assert Manifest(spark, output).load() == (1, {"by": "first"})


def test_scratch_tables_are_written_under_checkpoint_root(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()

    assert get_checkpoint_root(spark).removeprefix("file:") in file


def test_cleanup_deletes_only_scratch_tables(spark, output):
    stored_df = overwrite_table(spark.range(3), output)
    retained_df = materialize(spark.range(2))
    with temporary_steps():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    release(stored_df)

    assert not Path(file.removeprefix("file:")).exists()
    assert (stored_df.count(), retained_df.count()) == (3, 2)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert get_checkpoint_root(session) == "/shared"


def test_delivery_fields_are_parsed_with_any_valid_quoting(spark, college):
    texts = iter(generate_edge_case_texts(1600, 'a", \\#\t\0\ufeff'))
    records = [["1", *(next(texts) for _ in range(4))] for _ in range(400)]

    def quote_field(text: str) -> str:
        needs_quotes = '"' in text or "," in text or len(text) == 2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    college.deliver(
        1, "students.csv", *(",".join(map(quote_field, record)) for record in records)
    )
    lines_df = Records.from_folder(spark, college.save())["extract_lines"]

    validated_rows = values(
        validate_lines(lines_df, "students"), "line_no", "fields", "fault"
    )

    assert [row[1:] for row in validated_rows] == [
        ([text.strip(" ") or None for text in record], None) for record in records
    ]


def test_delivery_line_numbers_are_consecutive_across_partitions(
    session_with, tmp_path
):
    spark = session_with(
        {"spark.sql.files.maxPartitionBytes": 700, MAX_GROUP_ROWS.key: 50}
    )
    files = {
        ("002", "rooms.csv"): ["\ufeffRoomID,BuildingID,Room", "", '1,1,"open'],
        ("10", "buildings.csv"): ["BuildingID,Building", "1,2WEST"],
        ("10", "students.csv"): [
            "\ufeffheader",
            *(f"{n},Ada,Roe,,C-{n}" for n in range(300)),
        ],
    }
    for (delivery, name), lines in files.items():
        (tmp_path / delivery).mkdir(exist_ok=True)
        (tmp_path / delivery / name).write_bytes("\r\n".join(lines).encode())

    lines = read_delivery_files(spark, str(tmp_path))

    assert dict(lines.dtypes) == TABLES["extract_lines"]
    assert [row[1:] for row in values(lines)] == [
        (int(delivery), name, line_no, text)
        for (delivery, name), texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]


@pytest.mark.parametrize(
    ("table", "line", "expected"),
    [
        ("buildings", "1,9WEST", (1, "9WEST")),
        ("rooms", "1,NULL,007B", (1, None, "007B")),
        ("departments", "1,AB,Arts & Books", (1, "AB", "Arts & Books")),
        ("programs", '1,2,"Ink, ""Paper"" "', (1, 2, 'Ink, "Paper"')),
        ("subjects", '1,NULL,INK," Ink"', (1, None, "INK", "Ink")),
        ("grades", "9,In Progress,NULL", (9, "In Progress", None)),
        ("classifications", "1,First, 0 ,29", (1, "First", 0, 29)),
        (
            "terms",
            "1,Fall,2030,,2030-08-01,NULL",
            (1, "Fall", 2030, None, date(2030, 8, 1), None),
        ),
        ("students", "1,Ada,Roe,Q ,C-1", (1, "Ada", "Q", "Roe", "C-1", None, None)),
    ],
)
def test_csv_exports_are_cleaned_and_cast_to_schema(
    spark, tmp_path, table, line, expected
):
    path = tmp_path / "export.csv"
    header = ",".join(name.title().replace("_", "") for name in FILE_FIELDS[table])
    path.write_text(f"\ufeff{header}\n{line}\n", encoding="utf-8")

    df = read_csv_table(spark, str(path), table)

    assert dict(df.dtypes) == TABLES[table]
    assert values(df) == [expected]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "plain.csv": 'student_id,first_name,middle_name,last_name\n1,Ada,Q,"Roe\r\nJr.\\"\n',
        "odd [name] 100%.csv": '\ufeff"StudentLName",Note,StudentID\r\n"Doe,\n""D""",x,2\r\n',
        "own.csv": "Badge,Nr\nC-3,3",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    header_mapping = {"Badge": "campus_id", "nr": "student_id"}

    df = read_csv_table(spark, str(tmp_path), "students", header_mapping)

    assert [row[:5] for row in values(df)] == [
        (1, "Ada", "Q", "Roe\r\nJr.\\", None),
        (2, None, None, 'Doe,\n"D"', None),
        (3, None, None, None, "C-3"),
    ]


def measure_bytes_scanned(df) -> int:
    """Execute a shuffle-free query and return the total size in bytes of the files it scanned."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("filesSize").value() for n in range(scans.size())
    )


def make_building_csv_lines(start_id: int, count: int) -> bytes:
    return "".join(
        f"{n},B{n * 7919 % 10007}\n" for n in range(start_id, start_id + count)
    ).encode()


def test_headers_are_detected_without_full_scan(spark, tmp_path):
    # Each gzip file is deliberately truncated, so a full read would fail.
    compressed = gzip.compress(
        b"BuildingID,Building\n" + make_building_csv_lines(0, 100_000)
    )
    for i in range(40):
        (tmp_path / f"{i}.csv.gz").write_bytes(compressed[: len(compressed) // 4])

    layouts = find_layouts(spark, str(tmp_path))

    assert layouts == [(["BuildingID", "Building"], "\n", [str(tmp_path)], [])]


@pytest.mark.parametrize("departing", [0, 2])
def test_files_are_scanned_once_and_listed_only_for_minority_layouts(
    spark, tmp_path, departing
):
    for i in range(200):
        content = b"BuildingID,Building\n" + make_building_csv_lines(50 * i, 50)
        (tmp_path / f"{i}.csv").write_bytes(b"\xef\xbb\xbf" * (i % 2) + content)
    for i in range(departing):
        (tmp_path / f"odd {i}.csv").write_text(f"Building,BuildingID\nX,-{i + 1}\n")

    majority_layout, *minority_layouts = find_layouts(spark, str(tmp_path))
    df = read_csv_table(spark, str(tmp_path), "buildings")

    assert (
        majority_layout.paths == [str(tmp_path)]
        and len(majority_layout.excluded) == departing
    )
    assert sum(len(layout.paths) for layout in minority_layouts) == departing
    assert measure_bytes_scanned(df) == sum(
        file.stat().st_size for file in tmp_path.iterdir()
    )
    assert values(df, "building_id") == [(n,) for n in range(-departing, 10_000)]


def test_headers_are_detected_for_spark_only_compression_codecs(spark, tmp_path):
    text_with_bom = "\ufeffBuilding,BuildingID\nWEST,1\n"
    (tmp_path / "a.csv.deflate").write_bytes(zlib.compress(text_with_bom.encode()))
    (tmp_path / "b.csv").write_bytes(b"BuildingID,Building\n2,EAST\n")
    (tmp_path / "empty.csv").touch()

    assert values(read_csv_table(spark, str(tmp_path), "buildings")) == [
        (1, "WEST"),
        (2, "EAST"),
    ]
    assert values(read_first_lines(spark, str(tmp_path)), "line", "is_marked") == [
        ("Building,BuildingID", True),
        ("BuildingID,Building", False),
    ]


def test_headerless_files_are_rejected_when_max_layouts_is_exceeded(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.csv").write_bytes(make_building_csv_lines(i, 2))

    with pytest.raises(SchemaError, match="over 2 different headers"):
        read_csv_table(spark, str(tmp_path), "buildings", max_layouts=2)


def test_warns_on_unmapped_or_missing_columns(spark, tmp_path):
    (tmp_path / "rooms.csv").write_text("RoomID,BuildingID,Label\n1,2,214B\n")

    with pytest.warns(LayoutWarning) as caught:
        assert values(read_csv_table(spark, str(tmp_path), "rooms")) == [(1, 2, None)]
    with warnings.catch_warnings(action="error", category=LayoutWarning):
        read_csv_table(spark, str(tmp_path), "rooms", {"Label": "room"})

    assert [
        str(warning.message) for warning in caught if warning.category is LayoutWarning
    ] == [
        "rooms: column 'Label' is unmapped, and so dropped",
        "rooms: column 'room' is absent, and so null",
    ]


def test_csv_is_splittable_when_multi_line_is_disabled(session_with, tmp_path):
    spark = session_with({"spark.sql.files.maxPartitionBytes": 500})
    path = tmp_path / "big.csv"
    lines = ["Building,BuildingID", *(f"B{n},{n}" for n in range(300))]
    path.write_bytes("\r\n".join(lines).encode())

    df = read_csv_table(spark, str(path), "buildings", multi_line=False)

    assert values(df) == [(n, f"B{n}") for n in range(300)]
    assert df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("Any,Header\n1,A\n", "is the key of buildings"),
        ("BuildingID,building_id\n1,1\n", "more than once"),
        ("BuildingID,Building\n1,A,B\n", "MALFORMED"),
    ],
)
def test_rejects_invalid_headers_and_malformed_records(
    spark, tmp_path, text, complaint
):
    (tmp_path / "export.csv").write_text(text)

    with pytest.raises(Exception, match=complaint):
        read_csv_table(spark, str(tmp_path), "buildings").collect()


def test_conform_table_maps_columns_by_header_and_rejects_invalid_input(session_with):
    spark = session_with({"spark.sql.ansi.enabled": "false"})
    schema = dict.fromkeys(["Programs", "Remarks", "\ufeffProgramID"], "string")

    def conform(*row):
        return conform_table(literal_table(spark, [row], schema), "programs")

    assert values(conform(" Ink ", "ignored", "7")) == [(7, None, "Ink")]
    with pytest.raises(
        Exception, match="programs.program_id needs a value of type bigint: seven"
    ):
        conform("Ink", "", "seven").collect()
    with pytest.raises(SchemaError, match="key of terms"):
        conform_table(conform("Ink", "", "7"), "terms")
