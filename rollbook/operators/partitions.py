"""Scale shuffle partition counts with input size to keep per-task memory bounded.

Adaptive query execution coalesces partitions by compressed size, down to one per core. Narrow rows
take many times that size in the sorts and hash tables that follow a shuffle. An explicit partition
count is neither coalesced nor limited by ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from rollbook.session import SHUFFLE_PARTITIONS, TASK_BYTES

_RELATION_NODE_TYPES = ("LogicalRelation", "HiveTableRelation", "DataSourceV2Relation")
# A scan task holds one copy of its rows; downstream tasks hold several, in sorts and hash tables.
_TASKS_PER_SCAN_TASK = 8


def repartition_if_large(df: DataFrame, *keys: str, growth: float = 1) -> DataFrame:
    """Repartition by ``keys`` into :func:`task_count` partitions; return small inputs unchanged.

    All rows for a key go to one task, so separate out skewed keys before a sort or a window.
    """
    num_tasks = task_count(df, *keys, growth=growth)
    return df if num_tasks is None else df.repartition(num_tasks, *keys)


def colocate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_if_large`, but also repartition small inputs by ``keys``."""
    num_tasks = task_count(df, *keys)
    return (
        df.repartition(*keys) if num_tasks is None else df.repartition(num_tasks, *keys)
    )


def task_count(df: DataFrame, *keys: str, growth: float = 1) -> int | None:
    """Return a task count of one per ``spark.rollbook.taskBytes`` of the largest source table.

    ``growth`` is the estimated number of rows in ``df`` per source row. A table bucketed by
    ``keys`` keeps its bucket count. Returns None if Spark would already use at least as many tasks,
    or if no size is known.
    """
    tables = [] if df.isStreaming else _source_tables_with_sizes(df)
    if not tables:
        return None
    size_bytes, largest_table = max(tables, key=lambda table: table[0])
    if num_buckets := _bucket_count(largest_table, keys):
        return num_buckets
    spark = df.sparkSession
    num_tasks = math.ceil(size_bytes * growth / TASK_BYTES.get(spark))
    default_tasks = min(
        spark.sparkContext.defaultParallelism, SHUFFLE_PARTITIONS.get(spark)
    )
    return num_tasks if num_tasks > default_tasks else None


def scan_task_count(df: DataFrame) -> int:
    """Return the number of tasks for a scan that feeds :func:`repartition_if_large`.

    A task that writes to over 200 partitions keeps all its rows in memory to sort them, and by
    default Spark uses one task per core until each has 128 MB of compressed input.
    """
    return math.ceil((task_count(df) or 1) / _TASKS_PER_SCAN_TASK)


def _source_tables_with_sizes(df: DataFrame) -> list[tuple[int, JavaObject]]:
    """List the source tables with their sizes, as the planner greatly overestimates join sizes."""
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = [
        table for table in leaf_nodes if table.nodeName() in _RELATION_NODE_TYPES
    ]
    sizes = [int(str(table.stats().sizeInBytes())) for table in relations]
    return [
        (size, table) for size, table in zip(sizes, relations) if size < unknown_size
    ]


def _bucket_count(table: JavaObject, keys: tuple[str, ...]) -> int | None:
    if table.nodeName() != "LogicalRelation" or table.catalogTable().isEmpty():
        return None
    spec = table.catalogTable().get().bucketSpec()
    if spec.isEmpty() or spec.get().bucketColumnNames().mkString(",") != ",".join(keys):
        return None
    return spec.get().numBuckets()
