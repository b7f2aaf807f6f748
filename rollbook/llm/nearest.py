"""Approximate nearest neighbour search with stable projections (SRS: Sun et al., VLDB 2014).

Under ``m`` Gaussian projections, a squared distance is multiplied by a chi-square variable with
``m`` degrees of freedom. The search therefore traverses a kd-tree of the projections in order of
projected distance and scores each point exactly. It stops once the next point is far enough away
that, with the given confidence, anything better than the current k-th result was already found.

All vectors are indexed in bounded-size shards, each covering a region of the projected space. A
query probes its nearest shard first, then uses its k-th score to prune the other shards by applying
the same kind of test to their bounding boxes. The vectors are therefore shuffled twice regardless
of the number of queries. An extra coordinate gives all vectors in a shard the same norm, reducing
maximum inner product search to nearest neighbour search (Bachrach et al., RecSys 2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, row_number

from rollbook.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    columns_to_numpy,
    concat_ranges,
    run_bounds,
)
from rollbook.llm.corpus import deduplicate_by_key, settle, settled
from rollbook.llm.regions import Regions, shard_by_region
from rollbook.llm.vectors import as_matrix, is_valid_vector, rowwise_dot

_LEAF_POINTS = 64
_GROWTH_FACTOR = 4
_ROWS_IN_CACHE = 512
_BOXES_PER_BATCH = 1 << 18
_PROBES_PER_BATCH = 4096

# Fraction of the allowed miss probability allocated to shard pruning.
_ROUTING_FRACTION = 0.1

_RESULTS_SCHEMA = "query_id long, vec_id long, score double"
_PROBES_SCHEMA = (
    "vec_id long, embedding array<double>, dims int, floor double, shard long"
)

Batches = Iterator[pa.RecordBatch]


@settled
def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.97,
    projections: int = 12,
    shard_numbers: int = 1 << 21,
    seed: int = 0,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id. Each true
    neighbour is found with probability at least ``confidence``, and there is no other early
    stopping. Each task holds about ``shard_numbers`` vector components and streams the queries.

    Vectors that are null, empty or zero, or have a null or non-finite component, are dropped. A
    query is compared only with vectors of the same dimension, and returns all of them if there are
    fewer than ``k``. Rows with a null id are dropped, the rest are deduplicated by id, and the
    result is empty if either input is empty.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive and confidence strictly between 0 and 1")
    vectors, queries = (
        _with_projections(df, projections, seed) for df in (vectors, queries)
    )
    if vectors.isEmpty():
        return _top_k(
            vectors.sparkSession.createDataFrame([], _RESULTS_SCHEMA).limit(0), k
        )
    sharded, regions = shard_by_region(vectors, shard_numbers)
    search_quantile, routing_quantile = (
        chi_square_quantile(1 - (1 - confidence) * fraction, projections)
        for fraction in (1 - _ROUTING_FRACTION, _ROUTING_FRACTION)
    )

    def search(query_df: DataFrame, stretch: float | None) -> DataFrame:
        probes = query_df.mapInArrow(
            partial(_route_queries, regions, stretch), _PROBES_SCHEMA
        )
        return (
            sharded.select("vec_id", "embedding", "dims", "shard")
            .unionByName(probes, allowMissingColumns=True)
            .withColumn("asks", col("floor").isNotNull())
            .repartitionById(int(regions.bounds[-1]), col("shard").cast("int"))
            .sortWithinPartitions("shard", "dims", "asks", "vec_id")
            .mapInArrow(
                partial(_search_shards, k, search_quantile, projections, seed),
                _RESULTS_SCHEMA,
            )
        )

    initial_results = settle(
        _top_k(search(queries.withColumn("floor", lit(-math.inf)), None), k)
    )
    min_scores = initial_results.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_queries = queries.join(min_scores, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    return _top_k(
        search(bounded_queries, routing_quantile).union(initial_results.drop("rank")), k
    )


def _with_projections(vectors: DataFrame, projections: int, seed: int) -> DataFrame:
    """Deduplicate, drop invalid vectors and add ``point``: the projected direction and log norm."""

    def project(embeddings: pa.Array) -> pa.Array:
        sizes = embeddings.value_lengths().to_numpy()
        points = np.empty((len(sizes), projections + 1))
        for dims in np.unique(sizes):
            matrix = as_matrix(embeddings.filter(sizes == dims))
            norms = np.hypot.reduce(matrix, axis=1, initial=0.0, keepdims=True)
            directions = matrix / norms @ _axes(dims, projections, seed)[:-1]
            points[sizes == dims] = np.hstack([directions, np.log(norms)])
        return RaggedArray(
            points.ravel(), np.arange(len(sizes) + 1) * (projections + 1)
        ).as_lists()

    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    valid_vectors = deduplicate_by_key(vectors, "vec_id").filter(
        is_valid_vector("embedding")
    )
    point = arrow_udf(project, "array<double>")("embedding")
    return settle(
        valid_vectors.withColumns({"dims": F.size("embedding"), "point": point})
    )


def _axes(dims: int, projections: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dims + 1, projections))


def _route_queries(
    regions: Regions, stretch: float | None, batches: Batches
) -> Batches:
    """Route queries to their nearest shard or, given ``stretch``, to all other candidate shards."""
    size = _BOXES_PER_BATCH // len(regions.lows)
    for rows in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        points, (ids, min_scores) = as_matrix(rows["point"]), columns_to_numpy(
            rows, "vec_id", "floor"
        )
        query_indices = np.arange(len(rows))
        shards = regions.nearest_shards(points, ids)
        if stretch is not None:
            query_indices, candidate_shards = regions.open_shards(
                points, min_scores, stretch
            )
            is_unvisited = candidate_shards != shards[query_indices]
            query_indices = query_indices[is_unvisited]
            shards = candidate_shards[is_unvisited]
        rows = rows.select(["vec_id", "embedding", "dims", "floor"])
        for start in range(0, len(query_indices), _PROBES_PER_BATCH):
            chunk = slice(start, start + _PROBES_PER_BATCH)
            yield rows.take(query_indices[chunk]).append_column(
                "shard", pa.array(shards[chunk])
            )


def _search_shards(
    k: int, stretch: float, projections: int, seed: int, batches: Batches
) -> Batches:
    """Build and query an index per shard and dimension. Vectors must precede their queries."""
    keys, index, indexed_key = ("shard", "dims", "asks"), None, None
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_bounds(*columns_to_numpy(batch, *keys)))
    )
    for (*shard_key, is_query), group in groupby(
        runs, lambda rows: [rows[key][0].as_py() for key in keys]
    ):
        if not is_query:
            rows, indexed_key = pa.concat_batches(list(group)), shard_key
            ids = rows["vec_id"].to_numpy()
            matrix = as_matrix(rows["embedding"])
            index = ProjectedIndex(ids, matrix, projections, seed)
        elif shard_key == indexed_key:
            yield from (_query_index(index, queries, k, stretch) for queries in group)


def _query_index(
    index: ProjectedIndex, batch: pa.RecordBatch, k: int, stretch: float
) -> pa.RecordBatch:
    ids, min_scores = columns_to_numpy(batch, "vec_id", "floor")
    queries = zip(ids, as_matrix(batch["embedding"]), min_scores)
    match_ids, scores = zip(
        *(index.search(*query, k, stretch, min_score) for *query, min_score in queries)
    )
    columns = [
        np.repeat(ids, list(map(len, match_ids))),
        np.concatenate(match_ids),
        np.concatenate(scores),
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _top_k(results: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Invert the chi-square CDF by bisection on the incomplete gamma series."""

    def cdf(x: float) -> float:
        powers = degrees / 2 + np.arange(int(x) + 100)
        return sum(
            math.exp(p * math.log(x / 2) - x / 2 - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 2.0 * degrees + 200
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree that splits at the median of the widest axis and stores a bounding box per leaf."""

    def __init__(self, points: np.ndarray):
        leaves = list(self._leaves(points, np.arange(len(points))))
        self._rows = np.concatenate(leaves)
        self._points = points[self._rows]
        self._squares = rowwise_dot(self._points, self._points)
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._starts = sizes_to_bounds(self._sizes)[:-1]
        self._lows = np.minimum.reduceat(self._points, self._starts)
        self._highs = np.maximum.reduceat(self._points, self._starts)

    def _leaves(self, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= _LEAF_POINTS:
            yield rows
            return
        half = len(rows) // 2
        rows = rows[
            np.argpartition(points[rows, np.ptp(points[rows], axis=0).argmax()], half)
        ]
        yield from self._leaves(points, rows[:half])
        yield from self._leaves(points, rows[half:])

    def box_distances(self, query: np.ndarray) -> np.ndarray:
        deltas = query - np.clip(query, self._lows, self._highs)
        return rowwise_dot(deltas, deltas)

    def points_of(
        self, leaves: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in ``leaves`` and their squared distances from ``query``."""
        indices = concat_ranges(self._starts[leaves], self._sizes[leaves])
        points = self._points.take(indices, axis=0)
        return (
            self._rows[indices],
            self._squares[indices] - points @ (2 * query) + query @ query,
        )


class NearestPointTraversal:
    """Best-first kd-tree traversal returning points by distance from a query, in growing batches.

    Leaves are visited in order of bounding box distance. A point is returned only once no unvisited
    leaf could contain a closer one.
    """

    def __init__(self, tree: KdTree, query: np.ndarray):
        self._tree, self._centre = tree, query
        box_distances = tree.box_distances(query)
        self._leaves = np.argsort(box_distances)
        self._gaps = np.append(box_distances[self._leaves], np.inf)
        self._opened, self._lot = 0, _LEAF_POINTS
        self._rows = np.zeros(0, np.int64)
        self._distances = np.zeros(0)

    def next_within(self, radius: float) -> np.ndarray:
        """Return the next batch of rows within a squared ``radius``; empty once exhausted."""
        self._lot *= _GROWTH_FACTOR
        while (
            self._opened < len(self._leaves)
            and (box_distance := self._gaps[self._opened]) <= radius
        ):
            if np.count_nonzero(self._distances < box_distance) > self._lot:
                break
            next_leaves = self._leaves[
                self._opened : _GROWTH_FACTOR * (self._opened + 1)
            ]
            rows, distances = self._tree.points_of(next_leaves, self._centre)
            self._opened += len(next_leaves)
            self._rows = np.concatenate([self._rows, rows])
            self._distances = np.concatenate([self._distances, distances])
        if len(self._rows) > self._lot:
            radius = min(radius, np.partition(self._distances, self._lot)[self._lot])
        is_near = self._distances <= radius
        near = np.flatnonzero(is_near)
        far = np.flatnonzero(~is_near)
        batch, self._rows, self._distances = (
            self._rows[near],
            self._rows[far],
            self._distances[far],
        )
        return batch


class ProjectedIndex:
    """An index over one shard's vectors, backed by a kd-tree of their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
        self._radius = norms.max()
        extra_coord = np.sqrt(1 - (norms / self._radius) ** 2)
        axes = _axes(vectors.shape[1], projections, seed)
        self._axes = axes[:-1]
        self._tree = KdTree(
            vectors / self._radius @ self._axes + np.outer(extra_coord, axes[-1])
        )

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        stretch: float,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors scoring at least ``min_score``.

        ``stretch`` is the chi-square quantile used by the stopping test.
        """
        norm = math.hypot(*query)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        traversal = NearestPointTraversal(self._tree, query / norm @ self._axes)
        max_score = norm * self._radius
        # The tolerance ensures all exact duplicates of the query are considered for tie-breaking.
        while len(
            rows := traversal.next_within(
                stretch * (2 - 2 * min_score / max_score + 1e-12)
            )
        ):
            chunks = np.split(rows, range(_ROWS_IN_CACHE, len(rows), _ROWS_IN_CACHE))
            exact_scores = np.concatenate(
                [rowwise_dot(self._vectors.take(c, 0), query) for c in chunks]
            )
            candidates = np.flatnonzero(exact_scores >= min_score)
            candidates = candidates[self._ids[rows[candidates]] != query_id]
            ids = np.concatenate([ids, self._ids[rows[candidates]]])
            scores = np.concatenate([scores, exact_scores[candidates]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                min_score = scores[-1]
        return ids, scores
