"""Layouts, readers and line-level validation for delivered CSV files.

A delivery is a numbered set of files named ``<table>.csv``. Its lines use the ``extract_lines``
schema, whether they were landed in that table or are read directly from the files.
Fields are mapped by position, because header names drift between deliveries.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    trim,
    when,
)

from rollbook.functions.csv_text import (
    BYTE_ORDER_MARK,
    is_valid_for_type,
    is_id,
    is_well_quoted,
    split_fields,
)
from rollbook.operators.groups import OrderedGroups
from rollbook.sources.first_lines import read_first_lines
from rollbook.sources.schemas import TABLES
from rollbook.sources.scratch import materialize

LOOKUP_TABLES = (
    "departments",
    "programs",
    "subjects",
    "terms",
    "grades",
    "classifications",
)

# The fields of each table's file, in order.
FILE_FIELDS = {
    "students": ("student_id", "first_name", "last_name", "middle_name", "campus_id"),
    **{table: tuple(TABLES[table]) for table in ("buildings", "rooms", *LOOKUP_TABLES)},
}

_LINE_IDS_PER_DELIVERY = 10**10


def read_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<delivery_id>/<table>.csv`` as rows of ``extract_lines``.

    Files are scanned once, and large files are split across tasks. A line's id depends only on its
    own delivery, so deliveries can be read separately and merged later.
    """
    pattern = f"{folder}/[0-9]*/*.csv"
    lines = spark.read.text(pattern).select(
        *_file_metadata_columns("_metadata.file_path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("text"),
    )
    lines = materialize(lines)
    numbered_lines = (
        OrderedGroups.of(
            lines, ["delivery_id"], ["file_name", "block", "place_in_block"]
        )
        .running_sums(position=lit(1))
        .totals("file_name", header_position=F.min("position"))
        .rows()
    )
    bom_files = read_first_lines(spark, pattern).filter("is_marked")
    boms = bom_files.select(
        *_file_metadata_columns("file"), lit(BYTE_ORDER_MARK).alias("mark")
    )
    line_no = col("position") - col("header_position") + 1
    return numbered_lines.join(boms, ["delivery_id", "file_name"], "left").select(
        (col("delivery_id") * _LINE_IDS_PER_DELIVERY + col("position")).alias(
            "line_id"
        ),
        "delivery_id",
        "file_name",
        line_no.cast("int").alias("line_no"),
        concat_ws("", when(line_no == 1, col("mark")), "text").alias("raw_line"),
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Parse each line into cleaned ``fields``, with an error code in ``fault`` if it is malformed.

    The code is the first of ``blank``, ``broken_quoting`` and ``wrong_width`` that applies.
    """
    line = col("raw_line")
    width = coalesce(
        *(when(is_file_of(t), len(names)) for t, names in FILE_FIELDS.items())
    )
    return lines.withColumn(
        "fields", when(is_well_quoted(line), split_fields(line))
    ).withColumn(
        "fault",
        when(trim(line) == "", "blank")
        .when(col("fields").isNull(), "broken_quoting")
        .when(~size("fields").eqNullSafe(width), "wrong_width"),
    )


def validate_lines(lines: DataFrame, *tables: str) -> DataFrame:
    """Return the data lines of the tables' files with ``fields`` and, if invalid, a ``fault``.

    The error codes are those of :func:`with_fields`, plus ``bad_id`` and ``bad_value``.
    """
    is_selected = col("file_name").isin([f"{table}.csv" for table in tables])
    value_errors = (when(is_file_of(table), _value_fault(table)) for table in tables)
    return with_fields(lines.filter(is_selected & (col("line_no") > 1))).withColumn(
        "fault", coalesce("fault", *value_errors)
    )


def accepted_rows(validated_lines: DataFrame, table: str) -> DataFrame:
    """Cast a table's valid lines to its schema, preceded by ``line_id`` and ``delivery_id``.

    Columns missing from the file layout are filled with typed nulls.
    """
    fields_by_name = {
        name: _field_at(index) for index, name in enumerate(FILE_FIELDS[table])
    }
    columns = (
        fields_by_name.get(name, lit(None)).try_cast(dtype).alias(name)
        for name, dtype in TABLES[table].items()
    )
    accepted = validated_lines.filter(is_file_of(table) & col("fault").isNull())
    return accepted.select("line_id", "delivery_id", *columns)


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw rejected lines, each with its error code in ``fault``."""
    return validated_lines.filter(col("fault").isNotNull()).select(
        *TABLES["extract_lines"], "fault"
    )


def is_file_of(table: str) -> Column:
    """Return a predicate that matches lines from the table's file."""
    return col("file_name") == f"{table}.csv"


def _value_fault(table: str) -> Column:
    def is_valid(index: int, name: str) -> Column:
        dtype = TABLES[table][name]
        if dtype == "bigint" and table not in LOOKUP_TABLES:
            return _field_at(index).isNull() | is_id(_field_at(index))
        return is_valid_for_type(_field_at(index), dtype)

    key_valid, *others_valid = (
        is_valid(i, name) for i, name in enumerate(FILE_FIELDS[table])
    )
    return when(_field_at(0).isNull() | ~key_valid, "bad_id").when(
        ~reduce(operator.and_, others_valid), "bad_value"
    )


def _field_at(index: int) -> Column:
    return get("fields", index)


def _file_metadata_columns(path_col: str) -> list[Column]:
    folder, name = (
        regexp_extract(path_col, r"/([^/]+)/([^/]+)$", group) for group in (1, 2)
    )
    return [folder.cast("bigint").alias("delivery_id"), name.alias("file_name")]
