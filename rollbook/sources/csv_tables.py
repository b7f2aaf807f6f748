"""Read full-table CSV exports from the student information system.

These readers expect well-formed files and fail fast on any malformed record.
For files that may contain malformed records, use :mod:`rollbook.ingest.population` instead.
"""

from __future__ import annotations

import csv
import re
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit, raise_error, when

from rollbook.functions.csv_text import BYTE_ORDER_MARK, clean_value
from rollbook.sources.first_lines import read_first_lines
from rollbook.sources.records import SchemaError
from rollbook.sources.schemas import TABLES, to_ddl, primary_key
from rollbook.sources.scratch import temporary_steps

# Known headers that differ from their column name by more than case and underscores.
HEADER_NAMES = {
    "StudentFName": "first_name",
    "StudentMName": "middle_name",
    "StudentLName": "last_name",
    "TermsID": "term_id",
    "Programs": "program",
    "Department": "department_code",
    "DepartmentDescription": "department_name",
    "StudentClassificationID": "classification_id",
    "Description": "classification",
    "ClassDescription": "classification",
    "MinCreditHours": "min_credits",
    "MaxCreditHours": "max_credits",
    "CourseOfferingID": "offering_id",
    "ActualCredits": "credits",
    "EmployeeFName": "instructor_first_name",
    "EmployeeLName": "instructor_last_name",
}

_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")


class LayoutWarning(UserWarning):
    """A file or column does not map to the table schemas, or an expected column is missing."""


class CsvLayout(NamedTuple):
    """Files that share a header line: those at ``paths``, except those in ``excluded``."""

    headers: list[str]
    line_end: str
    paths: list[str]
    excluded: list[str]


def read_csv_table(
    spark: SparkSession,
    path: str,
    table: str,
    header_mapping: Mapping[str, str] | None = None,
    multi_line: bool = True,
    max_layouts: int = 1000,
) -> DataFrame:
    """Read CSV files as the named table, using each file's own header; see :func:`conform_table`.

    Quoted fields may contain line breaks, so each file is read by a single task. If there are none,
    ``multi_line=False`` lets Spark split large files across tasks. Apart from header detection, the
    files are scanned once.
    """
    return read_layouts(
        spark, find_layouts(spark, path, max_layouts), table, header_mapping, multi_line
    )


def find_layouts(
    spark: SparkSession, path: str, max_layouts: int = 1000
) -> list[CsvLayout]:
    """Group the files at a path by header line, with the most common layout first.

    That layout references ``path`` itself, so only files with other headers are listed explicitly.
    More than ``max_layouts`` distinct first lines suggests that the files have no headers, and
    raises :class:`SchemaError`.
    """
    with temporary_steps():
        first_lines_df = read_first_lines(spark, path)
        counts_df = (
            first_lines_df.groupBy("line").count().orderBy(desc("count"), "line")
        )
        lines = [line for line, _ in counts_df.take(max_layouts + 1)]
        if len(lines) > max_layouts:
            raise SchemaError(
                f"the files at {path} have over {max_layouts} different headers"
            )
        other_layout_rows = (
            first_lines_df.filter(col("line").isin(lines[1:])).collect()
            if lines[1:]
            else []
        )

    def build_layout(line: str) -> CsvLayout:
        header = next(csv.reader([line])) or [""], (
            "\r\n" if line.endswith("\r") else "\n"
        )
        if line == lines[0]:
            return CsvLayout(
                *header, [path], sorted(row.file for row in other_layout_rows)
            )
        files = sorted(
            unquote(row.file) for row in other_layout_rows if row.line == line
        )
        return CsvLayout(
            *header, [_GLOB_METACHARACTERS.sub(r"\\\g<0>", file) for file in files], []
        )

    return list(map(build_layout, lines))


def read_layouts(
    spark: SparkSession,
    layouts: Sequence[CsvLayout],
    table: str,
    header_mapping: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read the files of each layout and union them into one table."""
    layout_dfs = (
        [spark.createDataFrame([], to_ddl(TABLES[table])).limit(0)]
        if not layouts
        else []
    )
    for layout in layouts:
        fields = {f"field_{index}": "string" for index in range(len(layout.headers))}
        df = spark.read.csv(
            layout.paths,
            schema=to_ddl(fields),
            header=True,
            escape='"',
            charToEscapeQuoteEscaping='"',
            unescapedQuoteHandling="RAISE_ERROR",
            multiLine=multi_line,
            lineSep=layout.line_end,
            mode="FAILFAST",
        )
        if layout.excluded:
            df = df.filter(~col("_metadata.file_path").isin(layout.excluded))
        layout_dfs.append(
            conform_table(
                df.select(*fields).toDF(*layout.headers), table, header_mapping
            )
        )
    return reduce(DataFrame.union, layout_dfs)


def match_headers(
    source_headers: Sequence[str],
    table: str,
    header_mapping: Mapping[str, str] | None = None,
) -> list[str | None]:
    """Map each header to a table column, or to None if there is no match.

    ``header_mapping`` maps custom headers to columns and overrides the defaults. Matching ignores
    case, surrounding whitespace and underscores. Raises :class:`SchemaError` if the primary key is
    missing or a column is matched more than once.
    """
    aliases = {
        **dict(zip(TABLES[table], TABLES[table])),
        **HEADER_NAMES,
        **(header_mapping or {}),
    }
    column_by_header = {
        _normalize_header(header): name
        for header, name in aliases.items()
        if name in TABLES[table]
    }
    columns = [
        column_by_header.get(_normalize_header(header)) for header in source_headers
    ]
    if primary_key(table) not in columns:
        raise SchemaError(f"none of {source_headers} is the key of {table}")
    if duplicates := [name for name in TABLES[table] if columns.count(name) > 1]:
        raise SchemaError(
            f"{source_headers} has {table}.{duplicates[0]} more than once"
        )
    return columns


def misfits(
    source_headers: Sequence[str],
    table: str,
    header_mapping: Mapping[str, str] | None = None,
) -> list[tuple[str, str]]:
    """List schema mismatches: ``unmapped`` headers and ``absent`` table columns."""
    columns = match_headers(source_headers, table, header_mapping)
    return [
        *(
            (header, "unmapped")
            for header, name in zip(source_headers, columns)
            if name is None
        ),
        *((name, "absent") for name in TABLES[table] if name not in columns),
    ]


def conform_table(
    df: DataFrame, table: str, header_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform a DataFrame to the table's schema, mapping columns with :func:`match_headers`.

    Strings are trimmed, and empty strings and the literal ``NULL`` become null. Unknown columns are
    dropped and missing columns become typed nulls; both emit a :class:`LayoutWarning`. A value that
    cannot be cast to its column's type fails the job.
    """
    for column, mismatch in misfits(df.columns, table, header_mapping):
        outcome = "dropped" if mismatch == "unmapped" else "null"
        message = f"{table}: column {column!r} is {mismatch}, and so {outcome}"
        warnings.warn(message, LayoutWarning, stacklevel=2)
    source_columns = {
        name: clean_value(df[index]) if data_type == "string" else df[index]
        for index, (name, (_, data_type)) in enumerate(
            zip(match_headers(df.columns, table, header_mapping), df.dtypes)
        )
    }
    columns = [
        _checked_cast(
            source_columns.get(name, lit(None)), data_type, f"{table}.{name}"
        ).alias(name)
        for name, data_type in TABLES[table].items()
    ]
    return df.select(columns)


def _checked_cast(value: Column, data_type: str, column: str) -> Column:
    cast_value = value.try_cast(data_type)
    error_message = concat(
        lit(f"{column} needs a value of type {data_type}: "), value.cast("string")
    )
    return when(
        value.isNotNull() & cast_value.isNull(), raise_error(error_message)
    ).otherwise(cast_value)


def _normalize_header(header: str) -> str:
    return header.removeprefix(BYTE_ORDER_MARK).strip().replace("_", "").lower()
