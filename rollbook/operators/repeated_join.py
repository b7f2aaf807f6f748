"""Repeatedly join a large, static table to per-key values that change on each iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from rollbook.operators.joins import can_broadcast
from rollbook.operators.partitions import task_count
from rollbook.operators.skew import skewed_key_predicate
from rollbook.session import SHUFFLE_PARTITIONS


class RepeatedJoin:
    """Joins a materialized table to lookups with one row per key, shuffling it at most once.

    Small lookups are broadcast. Otherwise the large table is partitioned by key and cached, so only
    the lookup is shuffled; a lost executor's partitions are recomputed from the materialized table.
    Rows with skewed keys are not repartitioned; their few lookup rows are broadcast instead.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._crowded: Column | None = None
        self._partitioned: DataFrame | None = None

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *_exc_info) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner-join the large table with ``lookup``."""
        if can_broadcast(lookup):
            return self._rows.join(broadcast(lookup), self._key)
        if self._partitioned is None:
            self._partition()
        joined = self._partitioned.join(lookup, self._key)
        if self._crowded is None:
            return joined
        skewed_lookup = broadcast(lookup.filter(self._crowded))
        return joined.unionByName(
            self._rows.filter(self._crowded).join(skewed_lookup, self._key)
        )

    def _partition(self) -> None:
        self._crowded = skewed_key_predicate(self._rows, [self._key])
        non_skewed = (
            self._rows if self._crowded is None else self._rows.filter(~self._crowded)
        )
        num_tasks = task_count(non_skewed) or SHUFFLE_PARTITIONS.get(
            non_skewed.sparkSession
        )
        repartitioned = non_skewed.repartition(num_tasks, self._key)
        self._partitioned = repartitioned.sortWithinPartitions(self._key).persist()
