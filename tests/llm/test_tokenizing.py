"""Tests for tokenization against SentencePiece and brute force. Edge-case texts are synthetic."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from rollbook.llm import jobs
from rollbook.llm.pieces import Vocabulary, default_model_path
from rollbook.llm.segmenter import Segmenter
from rollbook.llm.tokenizing import (
    viterbi_states,
    decode_ids,
    encode_documents,
    max_plus,
)
from tests.llm.support import (
    collect_by_id,
    make_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.college import nulls_first, values

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n",
    " a  b\t\r\n",
    "<s></s><unk><0x41>",
    "\0\U0001f9ff日本語",
    "é" * 70,
]


@pytest.mark.parametrize(
    ("giant_bytes", "chunk_bytes"), [(1 << 15, 1 << 12), (100, 67)]
)
def test_ids_match_sentencepiece_and_round_trip(
    spark, segmenter, rng, giant_bytes, chunk_bytes
):
    parts = [
        *segmenter.vocabulary.pieces(),
        *[" ", "  ", "\n", "\U0001f9ff", "-"] * 2000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choice(parts) * rng.choice([1, 1, 5]) for _ in range(n))
            for n in range(150)
        ),
        *(unit * 700 for unit in ("a", " ", "-", "ab", "\U0001f9ff")),
        random_text(rng, 20_000),
        random_text(rng, 8000).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (None, "no id"), (900, None), *[(901, texts[-1])] * 2]
    docs = with_conflicting_columns(make_df(spark, rows))

    encoded = encode_documents(docs, segmenter, giant_bytes, chunk_bytes, verify=True)

    reference = SentencePieceProcessor(model_file=default_model_path())
    expected = [
        (n, text, None if text is None else reference.encode(text), True)
        for n, text in rows
    ]
    result = encoded.select("doc_id", decode_ids("ids", segmenter), "ids", "round_trip")
    assert values(result) == sorted(expected, key=nulls_first)
    assert set(encoded.columns) == set(docs.columns) - {"text"} | {"round_trip"}


def test_decode_preserves_space_marker_and_skips_invalid_and_control_ids(
    spark, segmenter
):
    with_marker = encode_documents(make_df(spark, [(1, "a▁b ▁")]), segmenter)
    rows = [(2, [1, None, -4, 10**6, 2]), (3, [3 + 0xFF])]
    invalid = make_df(spark, rows, "doc_id long, ids array<int>")

    texts = with_marker.union(invalid).select("doc_id", decode_ids("ids", segmenter))

    assert values(texts) == [(1, "a▁b ▁"), (2, ""), (3, "\ufffd")]


def test_unigram_segmentation_is_optimal_with_and_without_chunking(spark, rng):
    pieces = [
        " ",
        " a",
        *("".join(p) for n in range(1, 5) for p in product("ab", repeat=n)),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    piece_ids = {piece: 256 + i for i, piece in enumerate(pieces)}
    unigram = Segmenter(
        Vocabulary(piece_ids, range(256), [0.0] * 256 + [*scores.values()], True)
    )
    texts = ["".join(rng.choices("aaabbb ", k=size)) for size in range(1, 200, 7)]

    ids_by_doc = collect_by_id(
        encode_documents(make_df(spark, enumerate(texts)), unigram, 30, 9), "ids"
    )

    for doc_id, text in enumerate(texts):
        text, best = f" {text}", [0.0]
        for end in range(1, len(text) + 1):
            best.append(
                max(
                    best[pos] + scores.get(text[pos:end], -np.inf) for pos in range(end)
                )
            )
        tokens = [pieces[piece_id - 256] for piece_id in ids_by_doc[doc_id]]
        assert "".join(tokens) == text
        assert sum(map(scores.get, tokens)) == pytest.approx(best[-1])


def test_viterbi_finds_highest_scoring_state_sequence():
    np_rng = np.random.default_rng(5)
    state_counts = [1, 3, 2, 4, 1, 3, 3, 2]
    matrices = [np_rng.normal(size=shape) for shape in pairwise(state_counts)]

    def score_path(states) -> float:
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(states))
        )

    best_path = max(product(*map(range, state_counts)), key=score_path)
    assert viterbi_states(matrices) == list(best_path)
    assert reduce(max_plus, matrices).max() == pytest.approx(score_path(best_path))


def test_document_pieces_job_round_trips_every_document(spark, medium_sample):
    result = jobs.document_pieces(spark, medium_sample)

    doc_count = spark.read.parquet(f"{medium_sample}/documents.parquet").count()
    assert values(result.groupBy("round_trip").count()) == [(True, doc_count)]


def test_empty_input_returns_no_rows(spark, segmenter):
    assert encode_documents(make_df(spark, []), segmenter).isEmpty()
