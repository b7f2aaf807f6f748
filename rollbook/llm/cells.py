"""Candidate generation for the Jaccard similarity join, in tiles of bounded size.

Sets are partitioned into cells by the blocking key ``home``, their most frequent prefix shingle,
which co-locates near duplicates. A hot key is salted into several cells, with ``turn`` as the salt.
A tile is a single cell or a pair of cells, ``low`` and ``high``. The prefix index is joined at cell
level, so pairs of sets are never shuffled.

A ``clan`` is a large connected component that is already known. Its members get dedicated cells
and are not compared with each other.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from rollbook.llm.corpus import settle

_SHINGLES_PER_SLOT = 1024
_TILE_COLUMNS = ("low", "high", "cell", "id", "matches", "prefix")


def assign_cells(prefixes: DataFrame, cell_rows: int) -> DataFrame:
    """Assign each set a ``cell``, dropping sets that share no prefix shingle with another set."""
    postings = prefixes.select("id", explode("prefix").alias("token"))
    shared_tokens = settle(postings.groupBy("token").count().filter("count > 1"))
    most_frequent_token = F.max(struct("count", "token"))["token"].alias("home")
    blocking_keys = (
        postings.join(shared_tokens, "token").groupBy("id").agg(most_frequent_token)
    )
    keyed_sets = prefixes.join(blocking_keys, "id").withColumn(
        "clan", lit(None).cast("long")
    )
    return _split_into_cells(keyed_sets, cell_rows)


def reassign_cells_by_component(
    assignments: DataFrame, components: DataFrame, cell_rows: int
) -> DataFrame:
    """Reassign by component the overflow cells of hot keys and all cells sharing their shingles."""
    postings = assignments.select(
        "cell", "turn", explode("prefix").alias("token")
    ).distinct()
    overflow_tokens = postings.filter("turn > 0").select("token").distinct()
    affected_cells = postings.join(overflow_tokens, "token").select("cell").distinct()
    components = settle(components.toDF("id", "clan"))
    large_components = settle(
        components.groupBy("clan").count().filter(col("count") >= cell_rows)
    )
    keyed_sets = (
        assignments.join(affected_cells, "cell")
        .drop("cell", "turn", "turns", "clan")
        .join(components.join(large_components, "clan", "left_semi"), "id", "left")
        .withColumn("home", xxhash64("home", "clan"))
    )
    return _split_into_cells(keyed_sets, cell_rows)


def chain_tiles(assignments: DataFrame) -> DataFrame:
    """Return the sets of the tiles that pair consecutive cells of each hot key."""
    other_cell = xxhash64("home", "other")
    return (
        assignments.withColumn(
            "other", explode(array(col("turn") - 1, col("turn") + 1))
        )
        .filter("other >= 0 AND other < turns")
        .withColumns(
            {"low": least("cell", other_cell), "high": greatest("cell", other_cell)}
        )
        .select(*_TILE_COLUMNS)
    )


def candidate_tiles(assignments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets of each tile that may hold a match, except within a known large component."""
    cell_pairs = settle(
        _candidate_cell_pairs(
            settle(_build_prefix_index(assignments, threshold)), threshold
        )
    )
    same_cell = assignments.filter("clan IS NULL").selectExpr(
        "*", "cell AS low", "cell AS high"
    )
    cross_cell = assignments.join(cell_pairs, "cell").filter(
        arrays_overlap("prefix", "common")
    )
    return same_cell.select(*_TILE_COLUMNS).union(cross_cell.select(*_TILE_COLUMNS))


def _split_into_cells(keyed_sets: DataFrame, cell_rows: int) -> DataFrame:
    keyed_sets = settle(keyed_sets)
    num_salts = ceil(F.sum(ceil(col("size") / _SHINGLES_PER_SLOT)) / cell_rows)
    hot_keys = settle(
        keyed_sets.groupBy("home").agg(num_salts.alias("turns")).filter("turns > 1")
    )
    return settle(
        keyed_sets.join(hot_keys, "home", "left")
        .fillna({"turns": 1})
        .withColumn("turn", pmod(xxhash64("id"), "turns"))
        .withColumn("cell", xxhash64("home", "turn"))
    )


def _build_prefix_index(assignments: DataFrame, threshold: Fraction) -> DataFrame:
    """Aggregate, per shingle and cell, the sets whose prefix contains the shingle.

    ``room`` is the size of the largest set that could match if this were the first shared shingle.
    ``probes`` is false for the component with the most cells for a shingle, avoiding its self-join.
    """
    num, denom = threshold.as_integer_ratio()
    index = (
        assignments.select("*", posexplode("prefix").alias("place", "token"))
        .groupBy("token", "cell", "clan")
        .agg(
            F.min("matches").alias("matches"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.max(expr(f"(shared - place) * {num + denom} div {num} - size")).alias(
                "room"
            ),
        )
    )
    clustered = index.filter("clan IS NOT NULL")
    dominant = clustered.groupBy("token").agg(
        mode("clan", deterministic=True).alias("ruling")
    )
    return index.join(dominant, "token", "left").selectExpr(
        *index.columns, "(clan = ruling) IS NOT TRUE AS probes"
    )


def _candidate_cell_pairs(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of cells that share enough shingles, with one row per ``cell`` of a pair."""
    num, denom = threshold.as_integer_ratio()
    low = least("a.cell", "b.cell")
    high = greatest("a.cell", "b.cell")
    return (
        index.filter("probes")
        .alias("a")
        .join(index.alias("b"), "token")
        .filter("(a.cell < b.cell OR NOT b.probes) AND (a.clan = b.clan) IS NOT TRUE")
        .filter(
            f"a.least * {num} <= b.most * {denom} AND b.least * {num} <= a.most * {denom}"
        )
        .groupBy(low.alias("low"), high.alias("high"))
        .agg(
            collect_list("token").alias("common"),
            F.min(least("a.matches", "b.matches")).alias("asked"),
            bool_or(expr("a.least <= b.room AND b.least <= a.room")).alias("has_room"),
        )
        .filter("has_room AND size(common) >= asked")
        .select("low", "high", "common", explode(array("low", "high")).alias("cell"))
    )
