"""Shared operator helpers for tables, ids, word counts and intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from rollbook.sources.scratch import materialize, temporary_steps

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000k",
}


def read_table(
    spark: SparkSession, directory: str | os.PathLike, table: str
) -> DataFrame:
    """Read ``<directory>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{os.fspath(directory)}/{table}.parquet")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep one deterministically chosen row per key.

    The duplicate check reads only the key column. Usually there are no duplicates, so the other
    columns are not shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    record = struct("*")
    return (
        df.groupBy(key)
        .agg(min_by(record, to_json(record)).alias("row"))
        .select("row.*")
    )


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (crc32(col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def uniform(key: str, seed: int) -> Column:
    """Return a pseudorandom number strictly between 0 and 1, determined by the id and seed."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2.0**52


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace; return 0 for null text."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; Spark would otherwise recompute it per iteration."""
    return transform(array(value), lambda bound: func(bound))[0]


def total_bytes(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def settle(df: DataFrame) -> DataFrame:
    """Materialize a step's result in the shared directory and release its shuffle files.

    Later steps read the written table, so a lost executor costs at most the current step. The step
    runs with skew join optimization and small Arrow batches; the session config is then restored.
    """
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key, None) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            conf.set(key, value)
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def settled(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and release its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_steps() as steps:
            settle(compute(*args, **kwargs))
            return steps.pop()

    return wrapper
