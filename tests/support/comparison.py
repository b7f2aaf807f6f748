"""Compare a job's output with the result of its equivalent SQL query in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.sources.schemas import TABLES


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the DataFrame and query result have the same schema and rows, ignoring row order."""
    expected = run_sql(sql, folder)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual = _sort_table(df.toArrow())
    expected = _sort_table(expected)
    assert actual.num_rows == expected.num_rows
    for name in df.columns:
        if not actual[name].equals(expected[name]):
            for actual_val, expected_val in zip(
                actual[name].to_pylist(), expected[name].to_pylist()
            ):
                assert _is_close(
                    actual_val, expected_val
                ), f"{name} has {actual_val!r} in place of {expected_val!r}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-nested columns, with floats last because their rounding errors may differ."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
