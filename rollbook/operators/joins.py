"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.sources.scratch import materialize


def can_broadcast(*dfs: DataFrame) -> bool:
    """Return whether the DataFrames' total estimated size is within the broadcast threshold."""
    plans = (df._jdf.queryExecution().optimizedPlan() for df in dfs)
    total_bytes = sum(int(str(plan.stats().sizeInBytes())) for plan in plans)
    conf = dfs[0].sparkSession._jsparkSession.sessionState().conf()
    return total_bytes <= conf.autoBroadcastJoinThreshold()


def is_partitioned_by(df: DataFrame, key: str) -> bool:
    """Return whether ``df`` can be grouped by ``key`` without a shuffle, e.g. when bucketed."""
    plan = df.groupBy(key).count()._jdf.queryExecution().executedPlan()
    return "Exchange" not in plan.toString()


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all of its columns.

    Keys that may be too large to broadcast are materialized first. This gives the planner their
    actual size and, if a shuffle is still needed, lets adaptive query execution split a skewed key.
    """
    distinct_keys = keys_df.distinct()
    if not can_broadcast(distinct_keys):
        distinct_keys = materialize(distinct_keys)
    return df.join(distinct_keys, keys_df.columns, "left_semi").select(df.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
