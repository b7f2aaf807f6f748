"""Materialize intermediate results in scratch storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.sources.folders import Folder

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_scratch_dirs: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_tables: ContextVar[list[DataFrame]] = ContextVar("temporary steps")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if _LOCAL_MASTER.fullmatch(spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique shared scratch path that is cleaned up when the application exits."""
    sc = spark.sparkContext
    if sc not in _scratch_dirs:
        _scratch_dirs[sc] = Folder(spark, get_checkpoint_root(spark)).make_temporary(
            "rollbook"
        )
    return f"{_scratch_dirs[sc]}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads them back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, it also gives the
    planner accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    path = f"{folder}/rows"
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return _register_materialized(spark.read.schema(rows.schema).parquet(path), folder)


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so joins and aggregations on it avoid a shuffle.

    Spark keeps bucketing metadata in the catalog, so the table is registered until it is loaded.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    table_name = f"rollbook_step_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    try:
        writer.saveAsTable(table_name, format="parquet", path=f"{folder}/rows")
        return _register_materialized(spark.table(table_name), folder)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _register_materialized(table: DataFrame, folder: str) -> DataFrame:
    _materialized_paths[table] = folder
    _temporary_tables.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialized_paths.pop(table, None):
            Folder(table.sparkSession, folder).remove_temporary()


@contextmanager
def temporary_steps() -> Iterator[list[DataFrame]]:
    """Yield a list tracking the tables this thread materializes; release any left in it on exit."""
    tables: list[DataFrame] = []
    token = _temporary_tables.set(tables)
    try:
        yield tables
    finally:
        _temporary_tables.reset(token)
        release(*tables)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics over the written table."""
    table = materialize(rows)
    metrics_row = table.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).first()
    return table, metrics_row.asDict()
