"""Populate tables from a folder of CSV files with custom file and header names.

Each file is parsed using its own header, and malformed lines never fail the load. Files are parsed
once, in parallel across input splits, without collecting their names or headers to the driver.
"""

from __future__ import annotations

import operator
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    element_at,
    endswith,
    explode,
    format_string,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    url_decode,
    when,
    xxhash64,
)

from rollbook.functions.csv_text import (
    is_valid_for_type,
    is_well_quoted,
    split_fields,
    split_raw,
)
from rollbook.functions.numbers import zero_if_null
from rollbook.operators.latest import latest_rows
from rollbook.operators.skew import join_salted
from rollbook.plans.semesters import before
from rollbook.sources.csv_tables import HEADER_NAMES, LayoutWarning
from rollbook.sources.deliveries import FILE_FIELDS
from rollbook.sources.first_lines import read_first_lines
from rollbook.sources.records import Records, SchemaError
from rollbook.sources.schemas import TABLES, primary_key
from rollbook.sources.scratch import materialize, temporary_steps
from rollbook.sources.stored import StoredTable, overwrite_table

_LINEAGE_COLUMNS = ["delivery_id", "file_name", "line_no"]
_LARGE_FILE_BYTES = 1 << 27


@dataclass(frozen=True)
class FileKind:
    """The target table and header-to-column mapping for files with a given name."""

    table: str
    headers: Mapping[str, str]

    def __post_init__(self):
        if self.table not in TABLES or self.table == "extract_lines":
            raise ValueError(f"{self.table} is not a table that can be populated")
        if unknown_columns := sorted(
            set(self.headers.values()) - set(TABLES[self.table])
        ):
            raise ValueError(f"{self.table} has no columns {unknown_columns}")

    @classmethod
    def usual(cls, table: str, headers: Mapping[str, str] | None = None) -> FileKind:
        """Build a spec from ``headers`` plus common export aliases: ``room_id``, ``RoomID``, ..."""
        columns = TABLES.get(table, {})
        aliases = {
            name.title().replace("_Id", "ID").replace("_", ""): name for name in columns
        }
        aliases |= {
            header: name for header, name in HEADER_NAMES.items() if name in columns
        }
        return cls(table, {**dict(zip(columns, columns)), **aliases, **(headers or {})})

    @property
    def expected(self) -> list[str]:
        """The columns that a matching file is expected to contain, in delivery order."""
        return list(FILE_FIELDS.get(self.table, TABLES[self.table]))


def populate_tables(
    spark: SparkSession, folder: str, output: str, file_specs: Mapping[str, FileKind]
) -> DataFrame:
    """Load all files under ``folder`` into ``<output>/<table>``, routed by ``file_specs``.

    File and header names must match exactly. If two headers map to one column, the first is used.
    Missing columns are filled with typed nulls. Each row includes its ``file_name``, its ``line_no``
    and a ``delivery_id`` taken from the name of the file's parent folder, if that is numeric.

    Each record is one line. Rejected lines go to ``<output>/quarantine`` with their raw text and
    first ``fault``: ``unmapped_file``, ``blank``, ``broken_quoting``, ``wrong_width``, ``bad_id``
    or ``bad_value``. Warnings are emitted for unmapped files, dropped columns and absent columns.

    Returns the load report in ``<output>/files``, with each file's ``table_name``, ``loaded_rows``,
    ``rejected_rows``, ``dropped_columns`` and ``absent_columns``. The report is written last, and
    rerunning the load overwrites all of these tables.
    """
    if not file_specs:
        raise ValueError("name at least one kind of file")
    tables = sorted({spec.table for spec in file_specs.values()})
    with temporary_steps():
        file_layouts = materialize(
            _resolve_file_layouts(
                read_first_lines(spark, folder, recursive=True), file_specs
            )
        )
        lines = _add_line_numbers(
            materialize(_validate_lines(spark, folder, file_layouts, tables))
        )
        is_valid = col("fault").isNull()
        for table in tables:
            typed_columns = (
                get("values", index).try_cast(data_type).alias(name)
                for index, (name, data_type) in enumerate(TABLES[table].items())
            )
            table_lines = lines.filter(is_valid & (col("table_name") == table))
            overwrite_table(
                table_lines.select(*typed_columns, *_LINEAGE_COLUMNS),
                f"{output}/{table}",
            )
        overwrite_table(
            lines.filter(~is_valid).select(*_LINEAGE_COLUMNS, "raw_line", "fault"),
            f"{output}/quarantine",
        )

        counts = lines.groupBy("file").agg(
            count_if(is_valid).alias("loaded_rows"),
            count_if(~is_valid).alias("rejected_rows"),
        )
        report = file_layouts.join(counts, "file", "left").select(
            "delivery_id",
            "file_name",
            "table_name",
            *(zero_if_null(name).alias(name) for name in counts.columns[1:]),
            "dropped_columns",
            "absent_columns",
        )
        report = overwrite_table(report, f"{output}/files")
    _warn_on_file_problems(report)
    return report


def open_populated_records(spark: SparkSession, output: str) -> Records:
    """Open the loaded tables as a source for any job, keeping the latest row per primary key."""

    def open_table(table: str) -> DataFrame:
        stored = StoredTable(spark, f"{output}/{table}")
        if not stored.exists():
            raise SchemaError(f"{table} has not been loaded into {output}")
        return latest_rows(
            stored.read(), [primary_key(table)], _LINEAGE_COLUMNS
        ).select(*TABLES[table])

    return Records(open_table)


def _resolve_file_layouts(
    header_lines: DataFrame, file_specs: Mapping[str, FileKind]
) -> DataFrame:
    """Derive each file's field count (``width``) and column indexes (``places``) from its header."""

    def get_path_segment(index_from_end: int) -> Column:
        segment = element_at(split("file", "/"), -index_from_end)
        return url_decode(replace(segment, lit("+"), lit("%2B")))

    def spec_to_struct(spec: FileKind) -> Column:
        map_literals = (lit(name) for pair in spec.headers.items() for name in pair)
        return struct(
            lit(spec.table).alias("table"),
            create_map(*map_literals).cast("map<string,string>").alias("meanings"),
            lit(list(TABLES[spec.table])).alias("columns"),
            lit(spec.expected).alias("expected"),
        )

    def get_field_index(column: Column) -> Column:
        return array_position("meant", column).cast("int") - 1

    header = _strip_carriage_return("line")
    file_name = col("file_name")
    matched_spec = coalesce(
        *(
            when(file_name == name, spec_to_struct(spec))
            for name, spec in file_specs.items()
        )
    )
    dropped_columns = F.filter(
        "names", lambda _, i: ~get_field_index(get("meant", i)).eqNullSafe(i)
    )
    absent_columns = F.filter(
        "kind.expected", lambda column: get_field_index(column) < 0
    )
    return (
        header_lines.withColumns(
            {
                "delivery_id": get_path_segment(2).try_cast("long"),
                "file_name": get_path_segment(1),
            }
        )
        .withColumn("kind", matched_spec)
        .withColumn(
            "names", when(is_well_quoted(header), split_raw(header)).otherwise(array())
        )
        .withColumn(
            "meant", transform("names", lambda n: try_element_at("kind.meanings", n))
        )
        .select(
            "file",
            "size",
            "delivery_id",
            "file_name",
            col("kind.table").alias("table_name"),
            size("names").alias("width"),
            transform("kind.columns", get_field_index).alias("places"),
            dropped_columns.alias("dropped_columns"),
            coalesce(absent_columns, array()).alias("absent_columns"),
        )
    )


def _validate_lines(
    spark: SparkSession, folder: str, file_layouts: DataFrame, tables: list[str]
) -> DataFrame:
    """Parse lines into ``values`` in schema order; invalid lines get a ``fault`` and raw text."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        _strip_carriage_return("value").alias("raw_line"),
    )
    is_large = col("size") > _LARGE_FILE_BYTES
    line = col("raw_line")
    value_errors = (
        when(col("table_name") == table, _value_error_code(table)) for table in tables
    )
    error_code = (
        when(col("table_name").isNull(), "unmapped_file")
        .when(trim(line) == "", "blank")
        .when(col("fields").isNull(), "broken_quoting")
        .when(size("fields") != col("width"), "wrong_width")
        .otherwise(coalesce(*value_errors))
    )
    return (
        join_salted(lines, file_layouts, ["file", "size"], is_large, xxhash64("block"))
        .withColumn("fields", when(is_well_quoted(line), split_fields(line)))
        .withColumn("values", transform("places", lambda index: get("fields", index)))
        .withColumn("fault", error_code)
        .withColumn("raw_line", when(col("fault").isNotNull(), line))
        .drop("size", "width", "places", "fields", "dropped_columns", "absent_columns")
    )


def _value_error_code(table: str) -> Column:
    indexed_types = enumerate(TABLES[table].values())
    is_key_valid, *value_checks = (
        is_valid_for_type(get("values", i), data_type) for i, data_type in indexed_types
    )
    return when(get("values", 0).isNull() | ~is_key_valid, "bad_id").when(
        ~reduce(operator.and_, value_checks), "bad_value"
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers using the line counts of preceding splits, and drop header rows."""
    preceding_line_count = F.sum("lines").over(
        before(Window.partitionBy("file").orderBy("block"))
    )
    split_offsets = materialize(
        lines.groupBy("file", "block")
        .agg(count("*").alias("lines"), F.min("place").alias("first"))
        .select(
            "file",
            "block",
            (zero_if_null(preceding_line_count) + 1 - col("first")).alias("shift"),
        )
    )
    with_offsets = lines.join(split_offsets, ["file", "block"])
    return with_offsets.withColumn("line_no", col("place") + col("shift")).filter(
        "line_no > 1"
    )


def _strip_carriage_return(column: str) -> Column:
    return when(
        endswith(column, lit("\r")), left(column, length(column) - 1)
    ).otherwise(col(column))


def _warn_on_file_problems(report: DataFrame) -> None:
    """Emit one warning per file name and problem, with the number of affected files."""
    problems = concat(
        transform(
            "dropped_columns", lambda n: format_string("column '%s' is dropped", n)
        ),
        transform(
            "absent_columns", lambda n: format_string("column '%s' is absent", n)
        ),
    )
    problems = when(
        col("table_name").isNull(), lit(["the name is unmapped"])
    ).otherwise(problems)
    problem_counts = (
        report.select("file_name", explode(problems))
        .groupBy("file_name", "col")
        .count()
    )
    for file_name, problem, file_count in problem_counts.orderBy(
        "file_name", "col"
    ).toLocalIterator():
        warnings.warn(
            f"{file_name}: {problem} in {file_count} file(s)",
            LayoutWarning,
            stacklevel=3,
        )
