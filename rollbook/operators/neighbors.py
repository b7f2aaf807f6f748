"""Count each node's neighbors (other nodes that share a group with it) without enumerating pairs.

A group is stored as a bitset of node IDs, one row per 64-bit word, and a node's neighborhood is the
union of its groups. Small groups are unioned per node. Large groups are unioned once for all nodes
that belong to the same set of large groups, so the cost of a huge group is linear in its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    inline,
    sort_array,
    struct,
)

from rollbook.functions.numbers import bitset_bit, bitset_word, zero_if_null
from rollbook.operators.pairs import PAIRS_PER_ROW, large_groups, join_pairs
from rollbook.operators.partitions import repartition_if_large
from rollbook.sources.scratch import materialize


def count_neighbors(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` and its ``neighbors`` count, given rows of ``keys`` and ``node``."""
    keys = list(keys)
    large_keys = large_groups(members, keys)
    small_groups = (
        members if large_keys is None else members.join(large_keys, keys, "left_anti")
    )
    small_groups = repartition_if_large(small_groups, *keys)
    joined = small_groups.join(_build_bitsets(small_groups, keys), keys)
    bitsets = _union_bitsets(
        repartition_if_large(joined, "node", "word", growth=PAIRS_PER_ROW), "node"
    )
    if large_keys is None:
        counts = bitsets.select("node", bit_count("bits").alias("reached"))
    else:
        counts = _add_large_group_counts(
            bitsets, members.join(large_keys, keys, "left_semi"), keys
        )
    return counts.groupBy("node").agg((F.sum("reached") - 1).alias("neighbors"))


def _add_large_group_counts(
    small_group_bitsets: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Count the members of each node's large groups, plus those only in its small groups."""
    group_set = sort_array(collect_set(struct(*keys))).alias("groups")
    nodes = materialize(members.groupBy("node").agg(group_set))
    combinations = nodes.select("groups").distinct().select("groups", inline("groups"))
    joined = join_pairs(
        materialize(combinations), materialize(_build_bitsets(members, keys)), keys
    )
    shared = materialize(
        _union_bitsets(joined.drop(*keys).toDF("groups", "word", "bits"), "groups")
    )

    sizes = materialize(
        shared.groupBy("groups").agg(F.sum(bit_count("bits")).alias("reached"))
    )
    additional_bits = col("bits").bitwiseAND(bitwise_not(zero_if_null("shared_bits")))
    return (
        small_group_bitsets.join(nodes, "node", "left")
        .join(
            shared.withColumnRenamed("bits", "shared_bits"), ["groups", "word"], "left"
        )
        .select("node", bit_count(additional_bits).alias("reached"))
        .unionByName(nodes.join(sizes, "groups").drop("groups"))
    )


def _build_bitsets(members: DataFrame, keys: list[str]) -> DataFrame:
    bitset_cols = {"word": bitset_word("node"), "bits": bitset_bit(col("node"))}
    return _union_bitsets(members.withColumns(bitset_cols), *keys)


def _union_bitsets(bitsets: DataFrame, *keys: str) -> DataFrame:
    return bitsets.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))
