"""An exact Jaccard similarity join using prefix filtering.

With every set sorted by ascending item frequency, two similar sets must share an item in their
prefixes (Xiao, Wang, Lin and Yu, WWW 2008). Only prefix items are used as join keys, so an item in
nearly every set yields no candidates. Bitmap signatures then prune most candidates within the join
(Sandes, Teodoro and Melo, 2017), and the rest are verified against the full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from rollbook.functions.numbers import bitset_bit, bitset_word
from rollbook.operators.groups import OrderedGroups
from rollbook.operators.pairs import join_pairs
from rollbook.operators.partitions import repartition_if_large
from rollbook.operators.skew import join_skew_aware
from rollbook.sources.scratch import materialize

_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(4)]

# Tolerance that prevents floating-point error from filtering out a valid candidate.
_EPSILON = 1e-6


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` items each and similarity >= ``threshold``.

    ``members`` has distinct rows of ``owner`` and ``item``. The result has one row per pair, with
    ``owner_a`` < ``owner_b``, their ``shared`` item count and their Jaccard ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    item_counts = materialize(
        members.groupBy("item").agg(count("*").alias("popularity"))
    )
    with_counts = join_skew_aware(members, item_counts, "item")
    prefixes = materialize(
        OrderedGroups.of(
            with_counts, ["owner"], ["popularity", "item"], sized_by=members
        )
        .running_sums(place=lit(1))
        .totals(size=count("*"), **_signature_aggregates())
        .rows()
        .withColumn("ahead", col("size") - col("place") + 1)
        .filter((col("size") >= min_size) & _is_in_prefix(threshold))
        .select("item", "owner", "size", "ahead", *_SIGNATURE_COLUMNS)
    )
    # The smaller set must share a larger fraction of its items, so a shorter prefix is enough.
    short_prefixes = prefixes.filter(_is_in_prefix(2 * threshold / (1 + threshold)))
    total_size = col("size_a") + col("size_b")
    min_overlap = total_size * (threshold / (1 + threshold)) - _EPSILON
    hamming_dist = sum(
        bit_count(col(f"{w}_a").bitwiseXOR(col(f"{w}_b"))) for w in _SIGNATURE_COLUMNS
    )
    candidates = materialize(
        join_pairs(short_prefixes, prefixes, ["item"])
        .filter(
            (col("size_a") < col("size_b"))
            | ((col("size_a") == col("size_b")) & (col("owner_a") < col("owner_b")))
        )
        .filter(
            (least("ahead_a", "ahead_b") >= min_overlap)
            & (total_size - hamming_dist >= 2 * min_overlap)
        )
        .select("owner_a", "owner_b", total_size.alias("sizes"))
        .distinct()
    )
    items_a = repartition_if_large(
        members.withColumnRenamed("owner", "owner_a"), "owner_a"
    )
    items_b = repartition_if_large(
        members.withColumnRenamed("owner", "owner_b"), "owner_b", "item"
    )
    return (
        candidates.join(items_a, "owner_a")
        .join(items_b, ["owner_b", "item"], "left_semi")
        .groupBy("owner_a", "owner_b", "sizes")
        .agg(count("*").alias("shared"))
        .select(
            least("owner_a", "owner_b").alias("owner_a"),
            greatest("owner_a", "owner_b").alias("owner_b"),
            "shared",
            (col("shared") / (col("sizes") - col("shared"))).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _is_in_prefix(min_fraction: float) -> Column:
    """Check whether this item and those after it make up at least ``min_fraction`` of the set."""
    return col("ahead") >= col("size") * min_fraction - _EPSILON


def _signature_aggregates() -> dict[str, Column]:
    """Build aggregates that XOR one bit per item; two sets differ in no more bits than items."""
    item_hash = xxhash64("item")
    word_index = pmod(bitset_word(item_hash), lit(len(_SIGNATURE_COLUMNS)))
    return {
        name: bit_xor(when(word_index == i, bitset_bit(item_hash)).otherwise(0))
        for i, name in enumerate(_SIGNATURE_COLUMNS)
    }
