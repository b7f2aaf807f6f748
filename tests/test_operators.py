"""Test operators against brute-force results on both the default and large-group code paths."""

from __future__ import annotations

import random
import threading
from collections import Counter, defaultdict
from itertools import combinations, permutations, permutations, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, row_number, when

from rollbook.operators import coloring
from rollbook.operators.bands import classify, define_band_function
from rollbook.operators.coloring import first_fit_colors
from rollbook.operators.components import connected_components
from rollbook.operators.effects import fit_effects
from rollbook.operators.groups import OrderedGroups, with_group_totals
from rollbook.operators.latest import latest_rows
from rollbook.operators.neighbors import count_neighbors
from rollbook.operators.page_rank import page_rank
from rollbook.operators.pairs import frequent_pair_candidates, join_pairs
from rollbook.operators.repeated_join import RepeatedJoin
from rollbook.operators.similar_sets import find_similar_sets
from rollbook.operators.skew import (
    skewed_key_predicate,
    join_broadcasting_skewed,
    join_salted,
)
from rollbook.session import MAX_GROUP_ROWS, PAIR_TILE_ROWS
from rollbook.sources import scratch
from rollbook.sources.records import Records
from rollbook.sources.scratch import materialize
from tests.support.college import values


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(list(rows), schema).coalesce(2))


@pytest.fixture
def rng():
    return random.Random(5)


def test_latest_rows_orders_nulls_first_and_preserves_null_values(spark):
    versions = [(1, None, "a"), (1, 2, None), (1, 1, "c"), (2, None, "d")]
    df = table(spark, versions, "k int, t int, v string")

    assert values(latest_rows(df, ["k"], ["t"])) == [(1, 2, None), (2, None, "d")]


def test_band_bounds_are_inclusive_and_gaps_return_null(spark, college):
    college.add(
        "classifications", classification="Open", min_credits=600, max_credits=None
    )
    college.add(
        "classifications", classification="Debt", min_credits=-(2**31), max_credits=-1
    )
    bands = Records.from_folder(spark, college.save())["classifications"]
    expected = {
        None: None,
        -7.0: "Debt",
        -0.5: None,
        0.0: "Freshman",
        29.0: "Freshman",
        29.5: None,
        30.0: "Sophomore",
        500.0: "Senior",
        500.5: None,
        700.0: None,
        float("inf"): None,
    }
    amounts = table(spark, [(amount,) for amount in expected], "amount double")
    define_band_function(bands.limit(0), "band_of")
    define_band_function(bands, "band_of")

    assert dict(values(classify(amounts, bands, label=col("amount")))) == expected
    assert dict(values(amounts.selectExpr("amount", "band_of(amount)"))) == expected
    grouped = spark.sql(
        """
        SELECT band_of(sum(amount)), count(band_of(sum(amount))) OVER ()
        FROM {amounts} GROUP BY amount HAVING band_of(sum(amount)) = 'Freshman'
        """,
        amounts=amounts,
    )
    assert values(grouped) == [("Freshman", 2)] * 2


def test_overlapping_bands_raise_only_for_ambiguous_values(spark, college):
    college.add(
        "classifications", classification="Overlap", min_credits=25, max_credits=35
    )
    bands = Records.from_folder(spark, college.save())["classifications"]

    assert values(classify(spark.range(24, 25), bands, label=col("id"))) == [
        (24, "Freshman")
    ]
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        classify(spark.range(25, 26), bands, label=col("id")).collect()
    with pytest.raises(ValueError, match="plain SQL name"):
        define_band_function(bands, "two words")


def test_sliced_groups_match_native_window_functions(session_with, rng):
    spark = session_with({MAX_GROUP_ROWS.key: 40})
    sizes = {1: 300, None: 120, 2: 3, 3: 1}
    rows = [
        (
            key,
            i or None,
            rng.choice([None, None, -2, 5]) if i > 70 else None,
            i % 3 or None,
        )
        for key, size in sizes.items()
        for i in range(size)
    ]
    rows = table(
        spark,
        [*rows, *[(1, 1000, 7, 1)] * 400],
        "key int, at int, amount int, kind int",
    )
    window = Window.partitionBy("key").orderBy("at")
    expected = rows.withColumns(
        {
            "number": row_number().over(window),
            "sum": F.sum("amount").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "before": lag("amount").over(window),
            "after": lead("amount").over(window),
        }
    ).withColumn("peak", F.max("sum").over(Window.partitionBy("key", "kind")))

    groups = OrderedGroups.of(rows, ["key"], ["at"])
    actual = (
        groups.running_sums(number=lit(1), sum=col("amount"))
        .previous(before=col("amount"))
        .following(after=col("amount"))
        .totals("kind", peak=F.max("sum"))
    )

    assert values(actual.rows()) == values(expected)
    assert groups.whole.count() == 4
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 200


def test_group_totals_handle_skewed_groups(session_with):
    spark = session_with({MAX_GROUP_ROWS.key: 40})
    df = spark.range(100).select("id", when(col("id") < 3, "few").alias("key"))

    totals = with_group_totals(df, ["key"], {"size": F.count("*"), "id": F.min("id")})

    assert Counter(values(totals, "key", "size", "id")) == {
        ("few", 3, 0): 3,
        (None, 97, 3): 97,
    }
    assert df.filter(skewed_key_predicate(df, ["key"])).count() == 97
    assert skewed_key_predicate(df, ["id"]) is None


def test_skew_aware_joins_match_regular_joins(session_with):
    spark = session_with(
        {MAX_GROUP_ROWS.key: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    keys = [*[1, None, 404] * 20, 2, 3, 405]
    df = table(spark, enumerate(keys), "n int, key long")
    lookup = spark.range(5).selectExpr("id AS key", "-id AS value")

    for how in ("inner", "left"):
        joined = join_broadcasting_skewed(
            df, lookup, "key", skewed_key_predicate(df, ["key"]), how
        )
        assert values(joined) == values(df.join(lookup, "key", how))
    with RepeatedJoin(df, "key") as repeated_join:
        for subset in (lookup, lookup.filter("key > 1")):
            assert values(repeated_join.join(subset)) == values(df.join(subset, "key"))


def test_tiled_join_returns_each_pair_once(session_with):
    spark = session_with({PAIR_TILE_ROWS.key: 4})
    sizes = {1: (30, 11), 2: (2, 3), 3: (1, 20), 4: (9, 0)}
    left, right = (
        table(
            spark,
            [(key, n) for key in sizes for n in range(sizes[key][side])],
            "key int, n int",
        )
        for side in (0, 1)
    )

    assert values(join_pairs(left, right, ["key"])) == [
        (key, *pair)
        for key, (a, b) in sizes.items()
        for pair in product(range(a), range(b))
    ]


@pytest.mark.parametrize("large_groups", [0, 2, 5])
def test_frequent_pairs_are_exact_without_expanding_a_few_large_groups(
    session_with, rng, large_groups
):
    spark = session_with({PAIR_TILE_ROWS.key: 8})
    groups = [rng.sample(range(14), rng.randint(1, 5)) for _ in range(25)]
    groups += [rng.sample(range(80), 50) for _ in range(large_groups)]
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    members = table(spark, rows, "g int, i int")
    items_differ = col("i_a") != col("i_b")

    candidates = values(
        frequent_pair_candidates(members, ["g"], "i", items_differ, 3), "i_a", "i_b"
    )

    def count_frequent(pairs):
        return {pair: count for pair, count in Counter(pairs).items() if count >= 3}

    assert count_frequent(candidates) == count_frequent(
        pair for items in groups for pair in permutations(items, 2)
    )
    assert large_groups >= 3 or len(candidates) < 50 * 49


@pytest.mark.parametrize("tile_rows", [6, 500])
def test_neighbors_are_counted_once_across_small_and_large_groups(
    session_with, rng, tile_rows
):
    spark = session_with({PAIR_TILE_ROWS.key: tile_rows})
    nodes = [*range(-70, 130), 2**63 - 1, -(2**63)]
    groups = [
        set(rng.sample(nodes, size)) for size in [1, 2, 3, 5] * 30 + [20, 90, 150]
    ]
    rows = [(group_id, node) for group_id, group in enumerate(groups) for node in group]

    counts = count_neighbors(table(spark, rows, "g int, node long"), ["g"])

    assert values(counts) == [
        (node, len(set().union(*(group for group in groups if node in group))) - 1)
        for node in sorted(set().union(*groups))
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark, rng):
    chain = rng.sample(range(100, 160), 60)
    star = [(-5, leaf) for leaf in range(20)]
    edges = [*zip(chain, chain[1:]), *star, (70, 70), (81, 80), (80, 81)]

    components = dict(
        values(connected_components(table(spark, edges, "a long, b long")))
    )

    assert components == {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([-5, *range(20)], -5),
        **{70: 70, 80: 80, 81: 80},
    }


@pytest.fixture
def written_steps(monkeypatch):
    """Record the folders of intermediate tables written by the current thread."""
    folders = []
    original_fn = scratch.scratch_folder
    thread = threading.current_thread()

    def scratch_folder_spy(spark, label):
        folder = original_fn(spark, label)
        if threading.current_thread() is thread:
            folders.append(Path(folder.removeprefix("file:")))
        return folder

    monkeypatch.setattr(scratch, "scratch_folder", scratch_folder_spy)
    return folders


@pytest.fixture
def passes(monkeypatch):
    """Record the membership row count of each coloring pass on the current thread."""
    row_counts = []
    original_fn = coloring._seen_in_groups
    thread = threading.current_thread()

    def coloring_pass_spy(memberships):
        if threading.current_thread() is thread:
            row_counts.append(memberships.count())
        return original_fn(memberships)

    monkeypatch.setattr(coloring, "_seen_in_groups", coloring_pass_spy)
    return row_counts


@pytest.mark.parametrize("largest_group", [3, 500])
def test_coloring_is_proper_and_first_fit_in_few_passes(
    spark, rng, passes, largest_group
):
    groups = {
        (part, group): [
            100 * part + node for node in rng.sample(range(30), rng.randint(1, 3))
        ]
        for part, group in product((1, 2), range(25))
    }
    groups[2, 99] = list(range(220, 220 + largest_group))
    rows = [(*key, node) for key, nodes in groups.items() for node in nodes]
    neighbors = defaultdict(set)
    for nodes in groups.values():
        for node in nodes:
            neighbors[node] |= set(nodes) - {node}

    node_colors = values(
        first_fit_colors(table(spark, rows, "part long, group long, node long"))
    )

    assert [node for node, _ in node_colors] == sorted(neighbors)
    for node, color in node_colors:
        neighbor_colors = {
            other_color
            for other, other_color in node_colors
            if other in neighbors[node]
        }
        assert color == min(set(range(1, len(neighbor_colors) + 2)) - neighbor_colors)
    assert len(passes) < 24


def test_final_coloring_passes_process_few_memberships(spark, rng, passes):
    groups = [rng.sample(range(3000), 3) for _ in range(3000)]
    rows = [(1, group, node) for group, nodes in enumerate(groups) for node in nodes]

    colors = dict(
        values(first_fit_colors(table(spark, rows, "part long, group long, node long")))
    )

    neighbor_colors = defaultdict(set)
    for nodes in groups:
        for node, neighbor in permutations(nodes, 2):
            neighbor_colors[node].add(colors[neighbor])
    assert all(
        colors[node] == min(set(range(1, 99)) - used)
        for node, used in neighbor_colors.items()
    )
    assert passes[0] == len(rows) and max(passes[-3:]) < 0.1 * len(rows)


def test_coloring_is_independent_of_execution_strategy(spark, session_with, rng):
    rows = [
        (1, group, node)
        for group in range(40)
        for node in {0, *rng.sample(range(30), 3)}
    ]
    cluster = session_with(
        {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_GROUP_ROWS.key: 10}
    )

    default_colors, cluster_colors = (
        values(
            first_fit_colors(table(session, rows, "part long, group long, node long"))
        )
        for session in (spark, cluster)
    )

    assert default_colors == cluster_colors


def test_iterative_operators_delete_stale_intermediate_tables(spark, written_steps):
    edges = spark.range(6).selectExpr(
        "id AS source", "id * id % 6 AS target", "id AS weight"
    )

    scores = page_rank(
        spark.range(6).toDF("node"), edges.filter("weight > 0"), iterations=8
    )
    effects = fit_effects(
        edges, "source", "target", "weight", penalty=1.0, tolerance=1e-9
    )

    assert (
        len(written_steps) > 14
        and sum(folder.exists() for folder in written_steps) <= 4
    )
    assert scores.count() == effects.rows.count() == 6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    df = spark.range(300).selectExpr(
        "id", "if(id > 40, 1, if(id > 20, id, NULL)) AS key"
    )
    lookup = spark.range(30).selectExpr("id AS key", "-id AS value")

    is_skewed = expr("key <=> 1 OR key IS NULL")
    joined = join_salted(df, lookup, ["key"], is_skewed, col("id"), how)

    assert values(joined) == values(df.join(lookup, "key", how))


def test_page_rank_matches_power_iteration(spark, rng):
    num_nodes, iterations = 9, 4
    weights = np.zeros((num_nodes, num_nodes))
    for source, target in rng.sample(list(product(range(6), range(8))), 15):
        weights[source, target] = rng.randint(1, 5)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        expected = 0.15 / num_nodes + 0.85 * expected @ transitions
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]

    scores = page_rank(
        spark.range(num_nodes).toDF("node"),
        table(spark, edges, "source long, target long, weight long"),
        iterations,
    )

    assert [score for _, score in values(scores)] == pytest.approx(expected, rel=1e-12)


def test_effects_match_dense_ridge_solution(spark, rng):
    num_rows, num_cols, penalty = 25, 6, 5.0
    samples = [
        (rng.randrange(num_rows), rng.randrange(num_cols), rng.randint(0, 8) / 2)
        for _ in range(200)
    ]
    samples += [samples[0]] * 100
    design_matrix = np.zeros((len(samples), num_rows + num_cols))
    for i, (row, column, _) in enumerate(samples):
        design_matrix[i, [row, num_rows + column]] = 1
    outcome = np.array([value for *_, value in samples])
    normal_matrix = design_matrix.T @ design_matrix + penalty * np.eye(
        num_rows + num_cols
    )
    expected = np.linalg.solve(
        normal_matrix, design_matrix.T @ (outcome - outcome.mean())
    )

    observations = table(spark, samples, "r long, c long, v double")
    model = fit_effects(observations, "r", "c", "v", penalty=penalty, tolerance=1e-7)

    fitted = [*values(model.rows, "r", "effect"), *values(model.columns, "c", "effect")]
    assert model.mean == pytest.approx(outcome.mean())
    assert [effect for _, effect in fitted] == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, rng, threshold):
    sets = [{0, *rng.sample(range(1, 16), rng.randint(1, 9))} for _ in range(70)]
    sets += [sets[-1], {0, 1, 2}, {0, 1, 2}, set(range(400)), set(range(200))]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]

    actual = find_similar_sets(
        table(spark, members, "owner long, item long"), threshold, min_size=3
    )

    assert values(actual) == [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= threshold
    ]
