"""Shard vectors into spatial regions by projected direction and norm.

The regions are the top levels of a kd-tree built from a bounded sample. Their bounding boxes are
then computed over all vectors. A region too large for one shard, for example because of many
duplicate vectors, is split across several.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count, get, size

from rollbook.llm.arrays import sizes_to_bounds, concat_ranges
from rollbook.llm.corpus import settle, uniform
from rollbook.llm.parcels import hash_to_buckets
from rollbook.llm.vectors import as_matrix, rowwise_dot

_MAX_LEVELS = 14
_SAMPLES_PER_REGION = 32
_MIN_ROWS = 2048


@dataclass(frozen=True)
class SplitTree:
    """A complete binary tree of axis-aligned splits, where node n has children 2n and 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, levels: int) -> SplitTree:
        """Build the tree by repeatedly splitting at the median of the highest-variance axis."""
        tree = cls(np.zeros(1 << levels, np.int64), np.zeros(1 << levels))
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node < 1 << levels and len(node_points):
                axis = tree.axes[node] = node_points.std(axis=0).argmax()
                threshold = tree.cuts[node] = np.median(node_points[:, axis])
                is_above = node_points[:, axis] > threshold
                stack += [
                    (2 * node, node_points[~is_above]),
                    (2 * node + 1, node_points[is_above]),
                ]
        return tree

    def regions(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes


@dataclass(frozen=True)
class Regions:
    """The bounding box and shard id range (``bounds``) of each non-empty region.

    A point is a vector's projected direction followed by its log norm.
    """

    lows: np.ndarray
    highs: np.ndarray
    bounds: np.ndarray

    def nearest_shards(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Select a shard in each query's nearest region, breaking ties by largest vector norm."""
        distances = self._gaps(points)
        is_nearest = distances == distances.min(axis=1, keepdims=True)
        return self.shards(
            np.where(is_nearest, self.highs[:, -1], -np.inf).argmax(axis=1), ids
        )

    def shards(self, regions: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self.bounds[regions] + hash_to_buckets(
            ids, np.diff(self.bounds).astype(np.uint64)[regions]
        )

    def open_shards(
        self, points: np.ndarray, min_scores: np.ndarray, quantile: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, shard) pairs that may reach ``min_scores`` under a chi-square test."""
        min_scores = min_scores[:, None]
        best_log_norms = np.where(min_scores > 0, self.highs[:, -1], self.lows[:, -1])
        cosines = min_scores / np.exp(points[:, -1:] + best_log_norms)
        queries, regions = np.nonzero(
            self._gaps(points) <= quantile * (2 - 2 * cosines + 1e-9)
        )
        shard_counts = np.diff(self.bounds)[regions]
        return np.repeat(queries, shard_counts), concat_ranges(
            self.bounds[regions], shard_counts
        )

    def _gaps(self, points: np.ndarray) -> np.ndarray:
        directions = points[:, None, :-1]
        deltas = directions - np.clip(directions, self.lows[:, :-1], self.highs[:, :-1])
        return rowwise_dot(deltas, deltas)


def shard_by_region(
    vectors: DataFrame, shard_numbers: int
) -> tuple[DataFrame, Regions]:
    """Add ``shard`` to a materialised, non-empty table of ``vec_id``, ``dims`` and ``point``."""
    num_rows, num_components, point_dims = vectors.agg(
        count("*"), F.sum("dims"), F.max(size("point"))
    ).first()
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism, num_rows / _MIN_ROWS
    )
    levels = min(
        math.ceil(math.log2(max(num_components / shard_numbers, parallelism, 1))),
        _MAX_LEVELS,
    )
    sampled_vectors = vectors.filter(
        uniform("vec_id", seed=0) < (_SAMPLES_PER_REGION << levels) / num_rows
    )
    sample = (
        sampled_vectors.select("point").toArrow()["point"].combine_chunks().flatten()
    )
    tree = SplitTree.of(sample.to_numpy().reshape(-1, point_dims), levels)

    def assign_region(points: pa.Array) -> pa.Array:
        return pa.array(tree.regions(as_matrix(points)))

    with_region = settle(
        vectors.withColumn("region", arrow_udf(assign_region, "long")("point"))
    )
    box_cols = [
        array(*(agg(get("point", n)) for n in range(point_dims)))
        for agg in (F.min, F.max)
    ]
    region_stats = (
        with_region.groupBy("region")
        .agg(F.sum("dims"), *box_cols)
        .toArrow()
        .sort_by("region")
    )
    nodes, region_sizes, lows, highs = (
        column.combine_chunks() for column in region_stats.columns
    )
    shard_counts = np.maximum(
        np.round(region_sizes.to_numpy() / shard_numbers), 1
    ).astype(np.int64)
    regions = Regions(as_matrix(lows), as_matrix(highs), sizes_to_bounds(shard_counts))

    def assign_shard(region: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(regions.shards(np.searchsorted(nodes, region), ids.to_numpy()))

    return (
        with_region.withColumn(
            "shard", arrow_udf(assign_shard, "long")("region", "vec_id")
        ),
        regions,
    )
