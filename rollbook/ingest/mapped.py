"""Load CSV files with custom file names, header names and column orders."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.sources.csv_tables import find_layouts, misfits, read_layouts
from rollbook.sources.literals import literal_table
from rollbook.sources.schemas import TABLES
from rollbook.sources.scratch import scratch_folder
from rollbook.sources.stored import overwrite_table

_COLUMN_MISMATCH_SCHEMA = dict.fromkeys(["source", "column", "problem"], "string")


class LoadResult(NamedTuple):
    """A loaded table and a report of ``unmapped`` or ``absent`` columns for each ``source``."""

    rows: DataFrame
    misfits: DataFrame


def load_csv_sets(
    spark: SparkSession,
    table: str,
    file_sets: Mapping[str, str],
    headers: Mapping[str, str] | None = None,
    output: str | None = None,
    max_layouts: int = 1000,
) -> LoadResult:
    """Load named sets of CSV files as one typed table in ``<output>/<table>``.

    ``file_sets`` maps each set's name, stored in the ``source`` column, to a file, folder or glob
    pattern. ``headers`` maps header names to the table's columns. Each file is parsed using its own
    header, and column mismatches are recorded in ``<output>/misfits``.
    """
    if not file_sets:
        raise ValueError("name at least one set of files")
    if unknown_columns := sorted(set((headers or {}).values()) - set(TABLES[table])):
        raise ValueError(f"{table} has no columns {unknown_columns}")
    output = output or scratch_folder(spark, "mapped-load")
    dfs, mismatches = [], set()
    for name, path in file_sets.items():
        layouts = find_layouts(spark, path, max_layouts)
        dfs.append(
            read_layouts(spark, layouts, table, headers).withColumn("source", lit(name))
        )
        mismatches |= {
            (name, *mismatch)
            for layout in layouts
            for mismatch in misfits(layout.headers, table, headers)
        }
    return LoadResult(
        overwrite_table(reduce(DataFrame.union, dfs), f"{output}/{table}"),
        overwrite_table(
            literal_table(spark, sorted(mismatches), _COLUMN_MISMATCH_SCHEMA),
            f"{output}/misfits",
        ),
    )
