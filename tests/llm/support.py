"""Helpers for small synthetic corpora, and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that could collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id node size copies digest score ids others spans row bucket key kept rank host a.b col1 c`d"
).split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu né ra so tü vi"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def brute_force_components(
    items: Mapping[int, object], has_edge: Callable
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and return each node's degree and the minimum ID in its connected component."""
    neighbors = {node: set() for node in items}
    for a, b in combinations(items, 2):
        if has_edge(items[a], items[b]):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in items}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, asserting unique keys."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def query_duckdb(sql: str, folder: str | Path) -> list[tuple]:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return sorted(connection.sql(sql).fetchall())
