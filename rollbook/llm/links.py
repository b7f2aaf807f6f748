"""Build connected components from the links found by each task, without shuffling the links.

Each task emits one summary row per linked item: its link count and the minimum id in its local
component. This preserves connectivity, and a clique needs only one row per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rollbook.llm.corpus import settle
from rollbook.operators.components import connected_components

LINK_SUMMARY_SCHEMA = "node long, n_links long, root long"


def summarize_links(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarize links between row indices ``left`` and ``right``, weighting rows by ``copies``."""
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])

    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    left = node_indices[left]
    right = node_indices[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]

    has_links = n_links > 0
    return pa.record_batch(
        {
            "node": ids[has_links],
            "n_links": n_links[has_links],
            "root": nodes[roots[node_indices[has_links]]],
        }
    )


def with_representatives(items: DataFrame) -> DataFrame:
    """Map rows of ``id`` and ``digest`` to the ``node`` that represents their exact duplicates.

    ``node`` is the minimum id with the same digest and ``copies`` is the number of such rows. A row
    with a null digest is its own representative.
    """
    items = settle(items)
    duplicate_groups = settle(
        items.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    defaults = {"node": coalesce("node", "id"), "copies": coalesce("copies", lit(1))}
    return settle(
        items.join(duplicate_groups, "digest", "left")
        .withColumns(defaults)
        .drop("digest")
    )


def components_from_summaries(summaries: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the nodes in a materialized table of link summaries."""
    return connected_components(summaries.filter("node != root").select("node", "root"))


def with_duplicate_groups(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to the output of ``with_representatives``."""
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        members.join(
            settle(link_counts.join(components_from_summaries(summaries), "node")),
            "node",
            "left",
        )
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
        .withColumn("component_id", coalesce("component", "node"))
        .withColumn("kept", col("id") == col("component_id"))
    )
