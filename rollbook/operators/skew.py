"""Detect skewed keys and mitigate data skew in joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from rollbook.operators.joins import can_broadcast
from rollbook.operators.partitions import repartition_if_large, task_count
from rollbook.session import MAX_GROUP_ROWS, SHUFFLE_PARTITIONS

# A group outside the largest 10,000 holds under 0.01% of the rows, a reasonable load for one task.
MAX_SKEWED_KEYS = 10_000
_SAMPLED_ROWS_AT_LIMIT = 400
_SALT_BUCKET_COLUMN = "_share"


def skewed_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for groups above ``spark.rollbook.maxGroupRows``, or None if none exist.

    The predicate is never null. Sizes are estimated from a sample of the key columns, which only
    affects a group's execution strategy and never its result.
    """
    group_key = col(keys[0]) if len(keys) == 1 else xxhash64(*keys)
    (skewed_values,) = find_skewed_values(df.select(*keys), [group_key])
    return isin_null_safe(group_key, skewed_values)


def find_skewed_values(df: DataFrame, columns: Sequence[Column]) -> list[list]:
    """List the skewed values of several columns of the same type, in one pass over a sample."""
    max_group_rows = MAX_GROUP_ROWS.get(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_group_rows)
    largest_groups = (
        df.sample(fraction, seed=0)
        .select(posexplode(array(*columns)).alias("grouping", "value"))
        .groupBy("grouping", "value")
        .count()
        .filter(col("count") > max_group_rows * fraction)
        .orderBy(desc("count"))
        .take(MAX_SKEWED_KEYS * len(columns))
    )
    return [
        [row.value for row in largest_groups if row.grouping == i][:MAX_SKEWED_KEYS]
        for i in range(len(columns))
    ]


def isin_null_safe(column: Column, values: Sequence) -> Column | None:
    """Return an ``isin`` predicate that can match null and is never null, or None if no values."""
    if not values:
        return None
    matches = column.isin([value for value in values if value is not None])
    return column.isNull() | matches if None in values else column.isNotNull() & matches


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_skewed: Column,
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup with few rows per key, distributing the rows of skewed keys by ``salt``.

    Both sides are read once. Lookup rows for skewed keys are replicated once per shuffle partition.
    """
    num_tasks = max(task_count(df) or 0, SHUFFLE_PARTITIONS.get(df.sparkSession))
    num_buckets = when(is_skewed, num_tasks).otherwise(1)
    salted = df.withColumn(_SALT_BUCKET_COLUMN, pmod(salt, num_buckets).cast("int"))
    replicated = lookup.withColumn(
        _SALT_BUCKET_COLUMN, explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        repartition_if_large(salted, *keys, _SALT_BUCKET_COLUMN)
        .join(replicated, [*keys, _SALT_BUCKET_COLUMN], how)
        .drop(_SALT_BUCKET_COLUMN)
    )


def join_skew_aware(
    df: DataFrame, lookup: DataFrame, key: str, *, sized_by: DataFrame | None = None
) -> DataFrame:
    """Inner-join a lookup with one row per key, salting skewed keys as needed to keep tasks small.

    ``sized_by`` is a cheaper DataFrame with the same keys, used instead of ``df`` to detect skew.
    """
    if task_count(df) is None or can_broadcast(lookup):
        return df.join(lookup, key)
    is_skewed = skewed_key_predicate(df if sized_by is None else sized_by, [key])
    if is_skewed is None:
        return repartition_if_large(df, key).join(lookup, key)
    return join_salted(df, lookup, [key], is_skewed, xxhash64(*df.columns))


def join_broadcasting_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    is_skewed: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup with one row per key, using a broadcast join for the skewed keys.

    At most ``MAX_SKEWED_KEYS`` lookup rows are broadcast. This reads both sides twice, but unlike
    salting it avoids shuffling rows that are already bucketed by key.
    """
    if is_skewed is None:
        return df.join(lookup, key, how)
    skewed_joined = df.filter(is_skewed).join(
        broadcast(lookup.filter(is_skewed)), key, how
    )
    return df.filter(~is_skewed).join(lookup, key, how).unionByName(skewed_joined)
