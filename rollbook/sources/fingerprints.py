"""Detect whether the inputs of a stored result have changed since it was computed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, lit, unix_millis, xxhash64


def fingerprints(**tables: DataFrame) -> dict[str, str]:
    """Compute a checksum per table in one pass, independent of row order and storage layout."""

    def hash_rows(name: str, df: DataFrame) -> DataFrame:
        return df.select(lit(name).alias("name"), row_hash(df.columns).alias("hash"))

    hashes = reduce(DataFrame.union, (hash_rows(*table) for table in tables.items()))
    checksums = hashes.groupBy("name").agg(concat_ws(":", count("*"), F.sum("hash")))
    return dict.fromkeys(tables, "0") | dict(checksums.collect())


def row_hash(columns: Sequence[str]) -> Column:
    """Return a row hash as a decimal, so it can be summed without overflow."""
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)")


def file_modified_at() -> Column:
    """Return the file modification time in epoch milliseconds. Filtering on it prunes files."""
    return unix_millis("_metadata.file_modification_time")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``written_at`` of current files without opening them."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "length", file_modified_at().alias("written_at"))
