"""Tests for suffix trees and keep-first substring deduplication against brute-force references."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rollbook.catalog import equivalent_sql
from rollbook.llm import jobs
from rollbook.llm.substrings import drop_later_repeats, maximal_repeats
from rollbook.llm.suffix_groups import plan_groups, iter_suffixes
from rollbook.llm.suffix_tree import Subtree
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    make_df,
    random_text,
    query_duckdb,
    with_conflicting_columns,
)
from tests.support.college import values


def compute_expected_removals(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[int, int, str]]:
    """Scan windows in order; return each text's word count, removed count and remaining text."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        indent, *parts = re.split(r"([^\x20\x09-\x0D]+)", text or "")
        words, seps, removed = parts[::2], parts[1::2], set()
        for start in range(len(words) - window + 1):
            if (ngram_hash := hash(tuple(words[start : start + window]))) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram_hash)
        remaining = (
            word + sep
            for i, (word, sep) in enumerate(zip(words, seps))
            if i not in removed
        )
        results[doc_id] = len(words), len(removed), indent + "".join(remaining)
    return results


def corpus(rng) -> list[str | None]:
    passage = random_text(rng, 45)
    article = random_text(rng, 300)
    self_repeat = random_text(rng, 25)
    words = random_text(rng, 20).split()
    return [
        *(
            f"{random_text(rng, rng.randint(0, 40))} {passage}\n{random_text(rng, n % 3)}"
            for n in range(60)
        ),
        *(apply_random_edits(rng, article, rng.randint(0, 8)) for _ in range(10)),
        *(random_text(rng, rng.randint(1, 200)) for _ in range(20)),
        *[" ".join(words), "\r\n\t".join(words) + " ", " ".join(words).upper()],
        *[
            " ".join(words[:19]),
            " ".join(words[:10]),
            " ".join(words[10:]),
            "\xa0".join(words),
        ],
        *[
            f"  {self_repeat} | {self_repeat}\v",
            "of " * 400,
            "a b " * 150,
            None,
            "",
            " \n ",
        ],
    ]


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_deep_nodes_group_suffixes_by_common_prefix(depth):
    symbols = (
        np.random.default_rng(depth).integers(0, 3, (400, 6)).astype(np.uint64) << 62
    )
    groups = defaultdict(list)
    for i, row in enumerate(symbols):
        groups[tuple(row[:depth])].append(i)

    tree = Subtree.of(symbols)

    assert symbols[tree.leaves].tolist() == sorted(symbols.tolist())
    nodes = tree.deep_nodes(depth).as_lists().to_pylist()
    assert sorted(map(sorted, nodes)) == sorted(
        ids for ids in groups.values() if len(ids) > 1
    )


@pytest.mark.parametrize("max_prefixes", [1000, 2])
def test_prefixes_are_extended_until_groups_are_balanced(spark, rng, max_prefixes):
    texts = [" ".join(f"of the {rng.random()}" for _ in range(100)) for _ in range(100)]
    batch = pa.record_batch({"doc_id": range(100), "text": texts})

    plan = plan_groups(make_df(spark, enumerate(texts)), 20, 2000, max_prefixes)

    (suffixes,) = iter_suffixes([batch], 20)
    prefixes, still_skewed = plan.prefixes(suffixes)
    assert (plan.shortest, len(plan.crowded)) == (
        (1, 3) if max_prefixes > 2 else (2, 1)
    )
    assert plan.groups in (14, 15) and not len(still_skewed)
    assert max(Counter(prefixes.tolist()).values()) <= 250


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (20, {"group_suffixes": 300}),
        (20, {"group_suffixes": 300, "phrase_words": 1, "max_prefixes": 5, "waves": 1}),
        (3, {"group_suffixes": 2000, "phrase_words": 2, "waves": 2}),
        (1, {}),
    ],
)
def test_drop_later_repeats_matches_brute_force(spark, rng, window, options):
    texts = corpus(rng)
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[75], (None, texts[76])])
    )

    result = drop_later_repeats(docs.repartition(3), window, **options)

    assert collect_by_id(
        result, "n_words", "n_removed", "kept"
    ) == compute_expected_removals(dict(rows), window)


def test_very_long_document_is_searched_without_truncation(spark, rng):
    long_text = " ".join(map(str, range(300_000)))
    texts = dict(
        enumerate(
            [
                long_text,
                f"{random_text(rng, 9)} {long_text[-400_000:]} {long_text[:90]}",
            ]
        )
    )

    result = drop_later_repeats(make_df(spark, texts.items()))

    assert collect_by_id(
        result, "n_words", "n_removed", "kept"
    ) == compute_expected_removals(texts, 20)


def test_maximal_repeat_extends_while_it_matches_its_source(spark):
    texts = ["a b c d e f", "x a b c d e y", "c d e y z", "q r s q r s q r", "a b"]

    assert values(maximal_repeats(make_df(spark, enumerate(texts)), window=3)) == [
        (1, 1, 6, 0, 0),
        (2, 0, 3, 0, 2),
        (2, 1, 4, 1, 4),
        (3, 3, 8, 3, 0),
    ]


def test_first_occurrences_job_matches_equivalent_sql(spark, small_sample):
    expected = query_duckdb(equivalent_sql(jobs.first_occurrences), small_sample)

    assert values(jobs.first_occurrences(spark, small_sample)) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_later_repeats(make_df(spark, [])).isEmpty()
