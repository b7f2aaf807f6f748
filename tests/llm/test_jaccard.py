"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction

import pytest

from rollbook.catalog import equivalent_sql
from rollbook.llm import jobs
from rollbook.llm.cells import (
    candidate_tiles,
    chain_tiles,
    reassign_cells_by_component,
    assign_cells,
)
from rollbook.llm.jaccard import adaptive_prefixes, jaccard_groups
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    make_df,
    brute_force_components,
    random_text,
    query_duckdb,
    with_conflicting_columns,
    split_words,
)
from tests.support.college import values


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize(
    ("size", "percent", "cell_rows"), [(3, 90, 16), (5, 80, 512), (1, 50, 4)]
)
def test_groups_and_links_match_brute_force(
    spark, rng, size, percent, cell_rows, count_links
):
    base_text = random_text(rng, 120)
    edit_chain = [random_text(rng, 150)]
    long_text = random_text(rng, 200_000)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(120)),
        *edit_chain,
        *(random_text(rng, rng.randint(1, 9), "a b") for _ in range(120)),
        *(
            f"{random_text(rng, rng.randint(0, 30))} {base_text[:400]}"
            for _ in range(30)
        ),
        *[None, None, "", " \t\n", "One", " oNE\x0b", "É", "é", "a\xa0b"],
        *["x y", "x y z", "x\0", "x"],
        *([long_text, apply_random_edits(rng, long_text, 50)] if size == 3 else []),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    docs = with_conflicting_columns(make_df(spark, [*rows, rows[9], (None, base_text)]))

    actual = jaccard_groups(docs, size, percent / 100, count_links, cell_rows=cell_rows)

    shingle_sets = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    groups = brute_force_components(
        shingle_sets,
        lambda a, b: a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b)),
    )
    assert collect_by_id(actual, "n_shingles", "component_id", "kept") == {
        doc_id: (len(shingle_sets[doc_id]), min_id, min_id == doc_id)
        for doc_id, (_, min_id) in groups.items()
    }
    assert ("n_links" in actual.columns) == count_links
    if count_links:
        assert collect_by_id(actual, "n_links") == {
            doc_id: n for doc_id, (n, _) in groups.items()
        }


def test_candidate_tiles_skip_pairs_in_same_component(spark):
    member_ids, isolated_id = range(600), 600
    rows = [(n, 20, 20, 1, [7, 8, 9]) for n in [*member_ids, isolated_id]]
    prefixes = make_df(
        spark, rows, "id long, size int, shared int, matches int, prefix array<long>"
    )
    components = make_df(
        spark, [(n, 0) for n in member_ids], "node long, component long"
    )

    cell_assignments = assign_cells(prefixes, cell_rows=20)
    candidates = candidate_tiles(
        reassign_cells_by_component(cell_assignments, components, 20), Fraction(9, 10)
    )

    assert set(
        collect_by_id(
            chain_tiles(cell_assignments).groupBy("id").count(), "count"
        ).values()
    ) == {1, 2}
    tile_counts = collect_by_id(candidates.groupBy("id").count(), "count")
    assert tile_counts == dict.fromkeys(member_ids, 1) | {
        isolated_id: 1 + len(member_ids) // 20
    }


def test_adaptive_prefixes_extend_only_while_cost_is_low(spark):
    rare = list(range(100, 120))
    common = list(range(17))
    rows = [(1, rare), (2, rare), (3, [200, 201, 202, *common]), (4, [200, 201, 202])]
    rows += [(n, common) for n in range(5, 300)]
    shingle_sets = make_df(spark, rows, "id long, shingles array<long>")
    shingle_sets = shingle_sets.selectExpr("*", "size(shingles) AS size")

    prefixes = collect_by_id(
        adaptive_prefixes(shingle_sets, Fraction(9, 10), 8), "matches", "prefix"
    )

    assert prefixes[1] == (6, rare[:8])
    assert prefixes[3] == (1, [200, 201, 202])


def test_similar_documents_job_matches_equivalent_sql(spark, small_sample):
    actual = jobs.similar_documents(spark, small_sample)

    assert values(actual) == query_duckdb(
        equivalent_sql(jobs.similar_documents), small_sample
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(make_df(spark, [])).isEmpty()
