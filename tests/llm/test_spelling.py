"""Tests for LetterTree and spelling variants against brute force. Misspellings are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.letter_tree import LetterTree, letter_count_vectors, to_code_points
from rollbook.llm.spelling import extract_letter_runs, one_edit_pairs, spelling_variants
from tests.llm.support import collect_by_id, make_df, with_conflicting_columns
from tests.support.college import values


def is_one_edit_apart(a: str, b: str) -> bool:
    pos = len(commonprefix([a, b]))
    return a != b and any(
        a[pos + i :] == b[pos + j :] for i, j in [(0, 1), (1, 0), (1, 1)]
    )


def generate_random_words(rng, count: int, alphabet: str, max_len: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_len)))
            for _ in range(count)
        }
    )


def make_word_occurrences_df(spark, counts: dict):
    return make_df(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


@pytest.mark.parametrize(("extra", "lacking"), [(0, 0), (1, 0), (1, 1)])
def test_range_search_matches_brute_force(rng, extra, lacking):
    words = generate_random_words(rng, 300, "abcdefg", 4)
    vectors = letter_count_vectors(to_code_points(pa.array(words)))
    counts = list(map(Counter, words))
    tree = LetterTree.of(vectors)

    matches = sorted(zip(*tree.search(vectors, extra, lacking)))

    assert matches == sorted(
        {
            (query_idx, tree.leaf_of[candidate_idx])
            for query_idx, query in enumerate(counts)
            for candidate_idx, candidate in enumerate(counts)
            if (query - candidate).total() <= extra
            and (candidate - query).total() <= lacking
        }
    )


def test_widened_tree_maps_any_word_to_one_leaf_and_prunes_most_leaves(rng):
    known, unseen = (
        generate_random_words(rng, 2000, "abcdefghijklm" + extra, 12)
        for extra in ("", "zé日")
    )
    tree = LetterTree.of(
        letter_count_vectors(to_code_points(pa.array(known))), leaf_size=8
    ).widened()
    vectors = letter_count_vectors(to_code_points(pa.array(unseen)))

    assert sorted(tree.search(vectors, 0, 0)[0]) == list(range(len(unseen)))
    assert len(tree.search(vectors, 1, 1)[0]) < 0.1 * len(unseen) * np.sum(
        tree.children < 0
    )


@pytest.mark.parametrize("cell_letters", [200, 1 << 18])
def test_one_edit_pairs_matches_brute_force(spark, rng, cell_letters):
    long_word = "".join(rng.choices("abcdefgh", k=30_000))
    words = {
        *generate_random_words(rng, 500, "abéÉ𝔸", 6),
        *map("".join, permutations("abcdef")),
    }
    words |= {"abcde", "abcdea", "a" * 9, "a" * 10, "a" * 11, "a" * 5 + "!" + "a" * 4}
    words |= {
        long_word,
        long_word[1:],
        long_word[:-1] + "x",
        long_word[:9] + "xx" + long_word[11:],
    }
    word_counts = make_df(
        spark, [(word, len(word)) for word in words], "word string, n long"
    )

    pairs = one_edit_pairs(word_counts.repartition(3), cell_letters).collect()

    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted((pair.word, pair.other))) for pair in pairs) == expected
    assert all(
        (pair.n, pair.other_n) == (len(pair.word), len(pair.other)) for pair in pairs
    )


def test_variants_require_min_frequency_ratio_and_resolve_to_a_root(spark):
    counts = {
        "separate": 3125,
        "seperate": 625,
        "seperete": 125,
        "seprete": 25,
        "sepret": 5,
    }
    counts |= {"colour": 5, "colourz": 25, "colouré": 25, "harbor": 5, "harbour": 24}
    counts |= {"lonely": 7, "lonelz": 4, "lonel": 900, "": 9, None: 9}

    result = spelling_variants(
        with_conflicting_columns(make_word_occurrences_df(spark, counts))
    )

    assert collect_by_id(result, "form", "root", "n", "n_near", "form_n") == {
        "separate": (None, "separate", 3125, 1, None),
        "seperate": ("separate", "separate", 625, 2, 3125),
        "seperete": ("seperate", "separate", 125, 2, 625),
        "seprete": ("seperete", "separate", 25, 2, 125),
        "sepret": ("seprete", "separate", 5, 1, 25),
        "colour": ("colourz", "colourz", 5, 2, 25),
        "colourz": (None, "colourz", 25, 2, None),
        "colouré": (None, "colouré", 25, 2, None),
        "harbor": (None, "harbor", 5, 1, None),
        "harbour": (None, "harbour", 24, 1, None),
        "lonely": (None, "lonely", 7, 0, None),
    }


def test_letter_runs_are_maximal_and_only_ascii_is_lowercased(spark):
    rows = [
        (1, "ÉCOLE d'été, x2yZ ąbc"),
        (2, None),
        (3, ""),
        (None, "ab"),
        (None, "ab"),
    ]

    runs = extract_letter_runs(
        with_conflicting_columns(make_df(spark, rows)), min_letters=2
    )

    assert values(runs) == [
        *[(None, "ab")] * 2,
        (1, "bc"),
        (1, "yz"),
        (1, "École"),
        (1, "été"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert spelling_variants(make_word_occurrences_df(spark, {})).isEmpty()
