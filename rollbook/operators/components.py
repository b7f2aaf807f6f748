"""Connected components by randomized contraction.

Each node is merged into the lowest-hash node among itself and its neighbors. Every iteration
removes a constant fraction of the nodes regardless of topology, so even a long chain takes O(log n)
iterations, each on a smaller graph than the last (Bögeholz, Brand and Todor, ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rollbook.operators.partitions import repartition_if_large
from rollbook.operators.skew import join_skew_aware
from rollbook.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component`` (minimum node ID)."""
    edges = edges.toDF("a", "b")
    leader_mappings = []
    while True:
        # Use each seed twice so that one iteration's leaders absorb their neighbors in the next.
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings) // 2))
        leader_mappings.append(leaders)
        contracted = materialize(_contract_edges(edges, leaders))
        release(edges)
        edges = contracted
        if edges.isEmpty():
            break

    roots = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        leader_to_root = roots.toDF("leader", "root")
        roots = leaders.join(leader_to_root, "leader", "left").select(
            "node", coalesce("root", "leader").alias("leader")
        )
    roots = materialize(roots)
    release(edges, *leader_mappings)
    component_ids = materialize(
        roots.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return roots.join(component_ids, "leader").select("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return (
        repartition_if_large(edges, "a", "b")
        .select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("candidate")
        )
        .groupBy("node")
        .agg(min_by("candidate", hash_node("candidate")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leader_a = join_skew_aware(edges, leaders.toDF("a", "leader_a"), "a")
    return (
        join_skew_aware(
            with_leader_a, leaders.toDF("b", "leader_b"), "b", sized_by=edges
        )
        .filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )
