"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999).

Nodes are hash-partitioned into stripes, and the edges from one stripe to another form a tile. Edges
are bucketed by tile and never reshuffled. Each iteration joins a tile to an array of its source
stripe's scores and sums the contributions per target node, so only those partial sums are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.numbers import zero_if_null
from rollbook.operators.joins import can_broadcast
from rollbook.operators.partitions import task_count
from rollbook.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
    release,
)

_MAX_STRIPE_NODES = 500_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each ``node`` over edges of ``source``, ``target`` and ``weight``; scores sum to 1.

    A dangling node (no outgoing edges) distributes its score evenly among all nodes. Scores are
    materialized every iteration, so a failure repeats only that one. Only the latest are kept.
    """
    input_nodes, counts = materialize_with_metrics(nodes, nodes=count("*"))
    num_tasks = task_count(edges) or nodes.sparkSession.sparkContext.defaultParallelism
    num_stripes = math.ceil(
        max(math.sqrt(num_tasks), counts["nodes"] / _MAX_STRIPE_NODES)
    )
    window = Window.partitionBy(_stripe_id("node", num_stripes)).orderBy("node")
    node_index = materialize(
        input_nodes.select("node", row_number().over(window).alias("place"))
    )
    tiles = _build_edge_tiles(edges, node_index, num_stripes)

    is_dangling = col("outgoing").isNull()
    nodes, node_metrics = materialize_with_metrics(
        _with_outgoing_weights(node_index, tiles, num_stripes),
        dead_ends=count_if(is_dangling),
    )
    release(input_nodes, node_index)
    uniform_score = 1 / max(counts["nodes"], 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    dangling_mass = node_metrics["dead_ends"] * uniform_score

    passthrough_cols = [F.max(name).alias(name) for name in ("place", "outgoing")]
    damped_inflow = damping * zero_if_null(F.sum("inflow"))
    for _ in range(iterations if counts["nodes"] else 0):
        previous_scores = scores
        base_score = (1 - damping + damping * dangling_mass) * uniform_score
        scores, score_metrics = materialize_with_metrics(
            nodes.unionByName(
                _compute_inflows(tiles, scores, num_stripes), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(*passthrough_cols, (base_score + damped_inflow).alias("score")),
            stranded=F.sum(when(is_dangling, col("score"))),
        )
        dangling_mass = score_metrics["stranded"] or 0.0
        release(previous_scores)
    release(tiles)
    return scores.select("node", "score")


def _stripe_id(node_col: str, num_stripes: int) -> Column:
    return pmod(xxhash64(node_col), lit(num_stripes))


def _build_edge_tiles(
    edges: DataFrame, node_index: DataFrame, num_stripes: int
) -> DataFrame:
    """Bucket edges by ``tile``, replacing each source with its index in its stripe (``place``)."""
    sources = node_index.select(
        col("node").alias("source"),
        _stripe_id("node", num_stripes).alias("stripe"),
        "place",
    )
    # Both hints select a hash join, which avoids sorting the much larger edge table.
    sources = sources.hint("broadcast" if can_broadcast(node_index) else "shuffle_hash")
    tile = _stripe_id("target", num_stripes) * num_stripes + col("stripe")
    tiled = edges.join(sources, "source").select(
        tile.alias("tile"), "place", "target", "weight"
    )
    return materialize_bucketed(tiled, "tile", num_stripes**2)


def _with_outgoing_weights(
    node_index: DataFrame, tiles: DataFrame, num_stripes: int
) -> DataFrame:
    outgoing = tiles.groupBy((col("tile") % num_stripes).alias("stripe"), "place").agg(
        F.sum("weight").alias("outgoing")
    )
    striped = node_index.withColumn("stripe", _stripe_id("node", num_stripes))
    return striped.join(outgoing, ["stripe", "place"], "left").drop("stripe")


def _compute_inflows(
    tiles: DataFrame, scores: DataFrame, num_stripes: int
) -> DataFrame:
    """Return the ``inflow`` that each ``node`` receives from each tile."""
    entry = struct("place", (col("score") / col("outgoing")).alias("share"))
    tile_ids = sequence("stripe", lit(num_stripes**2 - 1), lit(num_stripes))
    contributions = (
        scores.filter(col("place").isNotNull())
        .groupBy(_stripe_id("node", num_stripes).alias("stripe"))
        .agg(sort_array(collect_list(entry))["share"].alias("shares"))
        .select(explode(tile_ids).alias("tile"), "shares")
    )
    return (
        tiles.join(contributions.hint("shuffle_hash"), "tile")
        .groupBy("tile", col("target").alias("node"))
        .agg(F.sum(element_at("shares", col("place")) * col("weight")).alias("inflow"))
        .drop("tile")
    )
