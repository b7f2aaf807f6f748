"""Tests for embedding deduplication and nearest-neighbor search against brute-force references."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.catalog import equivalent_sql
from rollbook.llm import jobs
from rollbook.llm.embedding_dedup import EmbeddingQuantizer, embedding_duplicates
from rollbook.llm.nearest import (
    KdTree,
    NearestPointTraversal,
    ProjectedIndex,
    chi_square_quantile,
    nearest_neighbors,
)
from rollbook.llm.regions import shard_by_region
from tests.llm.support import (
    collect_by_id,
    make_df,
    brute_force_components,
    query_duckdb,
    with_conflicting_columns,
)
from tests.support.college import values

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_rows() -> list[tuple]:
    """Generate clusters near the similarity threshold (one large), plus duplicates and invalid rows."""
    np_rng = np.random.default_rng(1)
    items = []
    for size, dims in [(150, 24), (12, 24), (12, 70), *[(3, 24)] * 20, *[(1, 24)] * 60]:
        members = normalize_vectors(
            np_rng.normal(size=dims)
        ) + 0.14 * normalize_vectors(np_rng.normal(size=(size, dims)))
        members = (members * np_rng.uniform(0.1, 9, (size, 1))).astype(np.float32)
        items += [(vector, int(np_rng.random() < 0.1)) for vector in members.tolist()]
    items += (
        items[:1] * 30
        + [(items[0][0], None)] * 2
        + [(invalid, 0) for invalid in INVALID_EMBEDDINGS * 2]
    )
    return [
        (int(vec_id), *item)
        for vec_id, item in zip(np_rng.permutation(len(items)) - 9, items)
    ]


def is_close(a: tuple, b: tuple) -> bool:
    (x, label), (y, other_label) = a, b
    if (
        label is None
        or label != other_label
        or x in INVALID_EMBEDDINGS
        or y in INVALID_EMBEDDINGS
    ):
        return False
    return (
        len(x) == len(y)
        and normalize_vectors(np.array(x)) @ normalize_vectors(np.array(y)) >= 0.98
    )


@pytest.mark.parametrize("miss_chance", [1e-7, 0])
def test_duplicates_match_brute_force_across_tiles(spark, miss_chance):
    rows = make_clustered_rows()
    df = with_conflicting_columns(
        make_df(spark, [*rows, rows[5], (None, *rows[6][1:])], VECTOR_SCHEMA)
    )

    actual = embedding_duplicates(df, miss_chance=miss_chance, tile_rows=20)

    expected = brute_force_components({row[0]: row[1:] for row in rows}, is_close)
    assert collect_by_id(actual, "n_links", "component_id", "kept") == {
        vec_id: (*group, group[1] == vec_id) for vec_id, group in expected.items()
    }


def test_duplicate_embeddings_job_matches_equivalent_sql(spark, tmp_path):
    df = make_df(spark, make_clustered_rows(), VECTOR_SCHEMA)
    pq.write_table(df.toArrow(), tmp_path / "embeddings.parquet")

    actual = jobs.duplicate_embeddings(spark, str(tmp_path))

    assert values(actual) == query_duckdb(
        equivalent_sql(jobs.duplicate_embeddings), tmp_path
    )


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_cosine_estimates_are_unbiased_and_prune_only_distant_pairs(cosine):
    pair = np.zeros((2, 40))
    pair[0, 0], pair[1, :2] = 1, (cosine, math.sqrt(1 - cosine**2))
    results = []
    for seed in range(600):
        quantizer = EmbeddingQuantizer.for_table(1000, 0.98, 1e-7, seed)
        codes = quantizer.codes(pair)
        results.append(np.concatenate(quantizer.estimates(codes[:1], codes[1:])))
    estimates, margins = np.transpose(results)

    assert estimates.mean() == pytest.approx(
        cosine, abs=4 * estimates.std() / math.sqrt(600)
    )
    candidate_rate = np.mean(estimates + margins >= 0.98)
    assert candidate_rate == 1 if cosine == 0.98 else candidate_rate < 0.05


def test_neighbors_have_exact_scores_and_high_recall_across_shards(spark):
    np_rng = np.random.default_rng(2)
    matrix = (
        np_rng.normal(size=(3000, 16)) * np_rng.uniform(0.5, 2, (3000, 1))
    ).astype(np.float32)
    df = make_df(
        spark, enumerate(matrix.tolist()), "vec_id long, embedding array<float>"
    )
    scores = matrix.astype(np.float64) @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    queries = df.where("vec_id % 20 = 0")

    actual = nearest_neighbors(df, queries, shard_numbers=16_000).toPandas()

    assert len(actual) == 150 * 20
    np.testing.assert_allclose(
        actual.score, scores[actual.query_id, actual.vec_id], rtol=1e-12
    )
    hits = 0
    for query_id, neighbors in actual.sort_values("rank").groupby("query_id"):
        assert (
            list(neighbors["rank"]) == list(range(1, 21))
            and neighbors.score.is_monotonic_decreasing
        )
        hits += len(set(neighbors.vec_id) & set(np.argsort(-scores[query_id])[:20]))
    assert hits / len(actual) >= 0.95


def test_nearest_embeddings_job_meets_recall_target(spark, medium_sample):
    exact_knn_sql = """
        SELECT q.vec_id, v.vec_id FROM embeddings AS q, embeddings AS v
        WHERE q.vec_id % 20 = 0 AND q.vec_id <> v.vec_id
        QUALIFY 20 >= row_number() OVER (
            PARTITION BY q.vec_id ORDER BY list_inner_product(q.embedding, v.embedding) DESC
        )"""

    actual = values(jobs.nearest_embeddings(spark, medium_sample), "query_id", "vec_id")

    expected = query_duckdb(exact_knn_sql, medium_sample)
    assert len(actual) == len(expected)
    assert len(set(actual) & set(expected)) >= 0.9 * len(expected)


@pytest.mark.parametrize("options", [{}, {"shard_numbers": 100}])
def test_neighbors_break_ties_by_id_and_skip_invalid_rows(spark, options):
    rows = [(n, [0.3, 0.7]) for n in range(400)] + list(
        enumerate(INVALID_EMBEDDINGS, start=500)
    )
    rows += [(600, [1.0]), (601, [-2.0]), (601, [-2.0]), (None, [5.0])]
    df = with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )

    actual = nearest_neighbors(
        df, df.where("vec_id = 1 OR vec_id >= 500"), 3, **options
    )

    assert values(actual, "query_id", "rank", "vec_id") == [
        *[(1, rank, vec_id) for rank, vec_id in enumerate([0, 2, 3], start=1)],
        (600, 1, 601),
        (601, 1, 600),
    ]


def test_traversal_returns_each_point_once_in_distance_order():
    points = np.random.default_rng(3).normal(size=(9000, 3))
    distances = ((points - points[0]) ** 2).sum(axis=1)
    traversal = NearestPointTraversal(KdTree(points), points[0])
    batches = []

    while len(batch := traversal.next_within(9.0)):
        batches.append(batch[np.argsort(distances[batch])])

    assert len(batches) > 2
    assert list(np.concatenate(batches)) == list(
        np.argsort(distances)[: np.sum(distances <= 9)]
    )


def test_early_termination_skips_most_of_clustered_index(monkeypatch):
    np_rng = np.random.default_rng(4)
    centroids = np.repeat(np_rng.normal(size=(200, 32)), 40, axis=0)
    matrix = normalize_vectors(centroids + np_rng.normal(0, 0.1, (8000, 32)))
    candidate_batches = []
    next_within = NearestPointTraversal.next_within

    def spy_next_within(traversal: NearestPointTraversal, radius: float) -> np.ndarray:
        candidate_batches.append(next_within(traversal, radius))
        return candidate_batches[-1]

    monkeypatch.setattr(NearestPointTraversal, "next_within", spy_next_within)
    index = ProjectedIndex(np.arange(8000), matrix, projections=12, seed=0)
    neighbor_ids, _ = index.search(0, matrix[0], 20, chi_square_quantile(0.97, 12))

    assert list(neighbor_ids) == list(np.argsort(-matrix @ matrix[0])[1:21])
    assert sum(map(len, candidate_batches)) < 400


def test_queries_prune_most_shards_of_clustered_vectors(spark):
    np_rng = np.random.default_rng(5)
    centroids = np.repeat(np_rng.normal(size=(100, 32)), 60, axis=0)
    matrix = normalize_vectors(centroids + np_rng.normal(0, 0.1, (6000, 32)))
    points = np.pad(matrix @ np_rng.normal(size=(32, 12)), [(0, 0), (0, 1)])
    rows = [(n, 32, point) for n, point in enumerate(points.tolist())]
    vectors = make_df(spark, rows, "vec_id long, dims int, point array<double>")
    scores = matrix[::20] @ matrix.T

    sharded, regions = shard_by_region(vectors, shard_numbers=3000)
    thresholds = np.sort(scores)[:, -20]
    probes = set(
        zip(
            *regions.open_shards(
                points[::20], thresholds, chi_square_quantile(0.997, 12)
            )
        )
    )

    shard_by_id = collect_by_id(sharded, "shard")
    required_probes = {
        (query, shard_by_id[n])
        for query, n in np.argwhere(scores >= thresholds[:, None])
    }
    assert (
        required_probes <= probes
        and len(probes) < 0.1 * len(scores) * regions.bounds[-1]
    )


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(1.959964**2, rel=1e-6)
    assert chi_square_quantile(0.99, 2) == pytest.approx(-2 * math.log(0.01))


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0], 1)], VECTOR_SCHEMA)

    assert embedding_duplicates(empty_df).isEmpty()
    assert (
        nearest_neighbors(empty_df, single_row_df).isEmpty()
        and nearest_neighbors(single_row_df, empty_df).isEmpty()
    )
