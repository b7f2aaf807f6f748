"""Tests for the suffix array and repeated substring removal against brute-force references."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from rollbook.llm import jobs, repeats
from rollbook.llm.repeats import cut_repeats, remove_repeats
from rollbook.llm.suffix_array import SPANS_SCHEMA, SuffixArray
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
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[int, list, bytes]]:
    """Count all byte n-grams and return each text's size, removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hashes_by_doc = {
        doc_id: [
            hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)
        ]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        ngram_hash for hashes in hashes_by_doc.values() for ngram_hash in hashes
    )
    results = {}
    for doc_id, data in encoded.items():
        removed = np.zeros(len(data), bool)
        for pos, ngram_hash in enumerate(hashes_by_doc[doc_id]):
            if counts[ngram_hash] > 1:
                removed[pos : pos + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results[doc_id] = len(data), list(map(tuple, spans.tolist())), remaining
    return results


@pytest.mark.parametrize("depth", [9, 400])
def test_suffixes_are_sorted_and_matched_across_many_blocks_and_buckets(
    spark, rng, depth
):
    base = "".join(rng.choices("ab", k=900))
    texts = [
        base[rng.randrange(300) :][: rng.randrange(390, 700)] + "c" for _ in range(12)
    ]
    texts += [
        "a" * 700,
        "ab" * 333,
        "\0" * 410,
        random_text(rng, 150),
        base[:depth],
        "short",
    ]
    rows = [(n, 0, text.encode(), n) for n, text in enumerate(texts)]
    pieces = make_df(spark, rows, "doc_id long, start long, bytes binary, group long")

    suffixes = SuffixArray(pieces, depth, block_bytes=2000, bucket_rows=150)

    ranked = values(suffixes.ranks(), "rank", "doc_id", "start")
    assert [rows[n][2][pos : pos + depth] for _, n, pos in ranked] == sorted(
        data[pos : pos + depth]
        for _, _, data, _ in rows
        for pos in range(len(data) - depth + 1)
    )
    covered = {
        (n, pos)
        for n, start, end in values(suffixes.repeats())
        for pos in range(start, end)
    }
    assert covered == {
        (n, pos)
        for n, (_, spans, _) in compute_expected_removals(
            dict(enumerate(texts)), depth
        ).items()
        for span in spans
        for pos in range(*span)
    }


@pytest.mark.parametrize(
    ("length", "shrink"), [(400, True), (400, False), (50, True), (8, True)]
)
def test_remove_repeats_matches_brute_force(spark, rng, length, shrink):
    passage = random_text(rng, 100)
    article = random_text(rng, 600)
    self_repeat = random_text(rng, 90)
    exact, too_short, split = (
        rng.randbytes(length).hex()[: length - trim] for trim in (0, 1, 0)
    )
    texts = [
        *(
            f"{random_text(rng, rng.randint(0, 80))} {passage}{random_text(rng, n % 3)}"
            for n in range(30)
        ),
        *(apply_random_edits(rng, article, rng.randint(0, 6)) for _ in range(12)),
        *(random_text(rng, rng.randint(1, 300)) for _ in range(20)),
        *[f"<{exact}>", f"[{exact}]", f"<{too_short}>", f"[{too_short}]"],
        *[split, split[: length // 2], split[length // 2 :]],
        *[
            f"{self_repeat}|{self_repeat}",
            "z" * length,
            "y" * (length + 1),
            "é" * 900,
            None,
            "",
        ],
    ]
    if length == 400 and shrink:
        texts += [f"{rng.randbytes(1_100_000).hex()}{article}", "ab" * 300_000]
    rows = list(enumerate(texts))
    docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[50], (None, texts[51])])
    )

    result = remove_repeats(docs, length, shrink, bucket_rows=20_000)

    assert collect_by_id(
        result, "n_bytes", "spans", "kept"
    ) == compute_expected_removals(dict(rows), length)


def test_pairs_clusters_and_periodic_texts_are_matched_in_multiple_passes(
    spark, rng, monkeypatch
):
    first, second, third = (random_text(rng, 1500) for _ in range(3))
    texts = [
        *[first, first],
        *[
            f"{random_text(rng, 7)}|{second}",
            apply_random_edits(rng, second, 5),
            second[3000:3900],
        ],
        *[f"{third[:3000]}|{third[:3000]}", *[third[4000:6000]] * 5],
        *(
            f"<{period * (size // len(period))}>"
            for period, size in [("of ", 2000), ("no", 401)]
        ),
        *(f"{n}{'spam and ' * (44 + n)}" for n in range(4)),
    ]
    calls, original = [], SuffixArray.repeats
    monkeypatch.setattr(
        SuffixArray, "repeats", lambda self: calls.append(self) or original(self)
    )
    monkeypatch.setattr(repeats, "_LEAST_WAVE_BYTES", sum(map(len, texts)))

    result = remove_repeats(make_df(spark, list(enumerate(texts))))

    assert len(calls) > 1
    assert collect_by_id(
        result, "n_bytes", "spans", "kept"
    ) == compute_expected_removals(dict(enumerate(texts)), 400)


def test_removes_nothing_without_suffix_array_matches(spark, rng, monkeypatch):
    rows = list(enumerate([random_text(rng, 300), "a b c d e f"] * 3))
    monkeypatch.setattr(
        SuffixArray, "repeats", lambda _: make_df(spark, [], SPANS_SCHEMA)
    )

    assert values(cut_repeats(make_df(spark, rows), 400, words=5)) == rows


def test_short_repeated_ngrams_are_removed_at_exact_word_boundaries(spark):
    texts = [
        "x a b c y",
        "a b c",
        "z a b c d",
        "b c d!",
        "a  b c",
        "p q r p q r s",
        "p q",
    ]

    result = cut_repeats(make_df(spark, list(enumerate(texts))), 40, words=3)

    unchanged = {n: texts[n] for n in (3, 4, 6)}
    assert dict(values(result)) == {0: "x  y", 2: "z  d", 5: "  s", **unchanged}


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    passage = "0123456789abcdefghij"
    texts = [f"é{passage}é", f"©{passage}è", passage, None, "", "untouched"]
    rows = [(n, text, -1) for n, text in enumerate(texts)]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, n long")
    )

    result = cut_repeats(docs, 20, recount="n")

    assert result.dtypes == docs.dtypes
    assert values(result, "doc_id", "text", "n", "spans") == [
        (0, "éé", 2, "extra"),
        (1, "©è", 2, "extra"),
        (3, None, -1, "extra"),
        (4, "", -1, "extra"),
        (5, "untouched", -1, "extra"),
    ]


def test_repeated_passages_job_reports_stats_and_hash_of_remaining_text(
    spark, small_sample
):
    expected = compute_expected_removals(
        dict(query_duckdb("SELECT doc_id, text FROM documents", small_sample)), 400
    )

    assert values(jobs.repeated_passages(spark, small_sample)) == [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        + (bool(spans), remaining.decode(errors="replace"))
        for doc_id, (size, spans, remaining) in expected.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_df(spark, [])).isEmpty()
