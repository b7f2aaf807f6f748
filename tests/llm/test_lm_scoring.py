"""Tests for attention model scoring and training, and the unigram baseline against reference counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rollbook.llm import jobs, lm_scoring
from rollbook.llm.arrays import RaggedArray, sizes_to_bounds
from rollbook.llm.attention import (
    NO_TARGET,
    AttentionModel,
    ModelShape,
    context_windows,
)
from rollbook.llm.lm_scoring import score_texts, train_text_model
from rollbook.llm.pieces import default_model_path
from rollbook.llm.segmenter import Segmenter
from rollbook.llm.tokenizing import encode_locally
from rollbook.llm.word_counts import collect_top_words, count_words, unigram_scores
from tests.llm.support import (
    collect_by_id,
    make_df,
    random_text,
    query_duckdb,
    with_conflicting_columns,
    split_words,
)
from tests.support.college import values

MODEL_SHAPE = ModelShape(width=4, hidden=6, window=5, overlap=2)
END_SYMBOL_ID = 6
BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def make_ragged(sequences: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.array(sum(sequences, []), np.int32),
        sizes_to_bounds([len(ids) for ids in sequences]),
    )


def compute_baseline_scores(texts: dict, train_texts: list) -> dict:
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total()
    results = {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in frequencies
        )
        results[doc_id] = (
            len(frequencies),
            sum(n > 0 for n in frequencies),
            total,
            pytest.approx(score),
        )
    return results


@pytest.fixture
def network() -> AttentionModel:
    model = AttentionModel.from_counts(
        np.arange(1.0, END_SYMBOL_ID + 2), MODEL_SHAPE, seed=0
    )
    return replace(
        model, state=np.random.default_rng(8).normal(0, 0.7, model.state.shape)
    )


def predict_next_symbol_probs(
    network: AttentionModel, context: list[int]
) -> np.ndarray:
    """Return next-symbol probabilities for a single context, without batching, padding or masking."""
    weights = network.weights()
    embedded = weights.embedding[context] + weights.position[: len(context)]
    attention = np.exp(
        embedded @ (embedded[-1] @ weights.query) / math.sqrt(MODEL_SHAPE.width)
    )
    attended = embedded[-1] + attention / attention.sum() @ embedded @ weights.value
    hidden_state = (
        attended + np.maximum(attended @ weights.expand, 0) @ weights.contract
    )
    branch_probs = 1 / (
        1 + np.exp(-weights.fork @ hidden_state - weights.fork_bias[:, 0])
    )
    step_probs = np.stack([1 - branch_probs, branch_probs], axis=1).ravel()[
        network.paths.values
    ]
    return np.multiply.reduceat(step_probs, network.paths.starts)


def test_context_windows_target_each_piece_and_end_symbol_once():
    texts = [list(range(100 * size, 101 * size)) for size in range(14)]

    text_indices, _, targets = context_windows(
        make_ragged(texts), END_SYMBOL_ID, MODEL_SHAPE
    )

    for text_index, ids in enumerate(texts):
        text_targets = targets[text_indices == text_index]
        assert text_targets[text_targets != NO_TARGET].tolist() == [*ids, END_SYMBOL_ID]


def test_batched_scores_match_normalized_unbatched_predictions(network, rng):
    texts = [rng.choices(range(END_SYMBOL_ID), k=size) for size in [*range(12), 700]]

    actual = network.log_probabilities(make_ragged(texts))

    for ids, score in zip(texts, actual):
        sequence = [END_SYMBOL_ID, *ids, END_SYMBOL_ID]
        expected = 0.0
        for position in range(len(ids) + 1):
            start = max(position - MODEL_SHAPE.overlap, 0) // 3 * 3
            probs = predict_next_symbol_probs(network, sequence[start : position + 1])
            assert probs.sum() == pytest.approx(1)
            expected += math.log(probs[sequence[position + 1]])
        assert score == pytest.approx(expected)


@pytest.mark.parametrize("size", range(100, 132, 5))
def test_predictions_use_at_least_32_pieces_of_context(rng, size):
    model = AttentionModel.from_counts(
        np.arange(1.0, END_SYMBOL_ID + 2), ModelShape(), seed=0
    )
    model = replace(
        model, state=np.random.default_rng(8).normal(0, 0.3, model.state.shape)
    )
    prefix = rng.choices(range(END_SYMBOL_ID), k=size)
    filler = rng.choices(range(END_SYMBOL_ID), k=31)
    texts = [[*prefix, cue, *filler, target] for cue in (0, 1) for target in (2, 3)]

    scores = model.log_probabilities(make_ragged(texts))

    assert scores[0] - scores[1] != pytest.approx(scores[2] - scores[3], abs=1e-6)


def test_gradients_match_finite_differences(network, rng):
    texts = make_ragged(
        [rng.choices(range(END_SYMBOL_ID), k=size) for size in (0, 4, 11)]
    )
    gradients = replace(network, state=np.zeros_like(network.state))
    for name, (rows, gradient) in network.gradients(
        *context_windows(texts, END_SYMBOL_ID, MODEL_SHAPE)[1:]
    ).items():
        getattr(gradients.weights(), name)[rows] = gradient

    def loss(perturbation: np.ndarray) -> float:
        return (
            -replace(network, state=network.state + perturbation)
            .log_probabilities(texts)
            .sum()
        )

    steps = 1e-6 * np.eye(gradients.state.shape[1])
    finite_differences = [(loss(step) - loss(-step)) / 2e-6 for step in steps]
    np.testing.assert_allclose(gradients.state[0], finite_differences, atol=1e-5)


def test_training_matches_reference_adagrad(network, rng, monkeypatch):
    monkeypatch.setattr("rollbook.llm.attention._PIECES_PER_STEP", 12)
    texts = make_ragged(
        [rng.choices(range(END_SYMBOL_ID), k=size) for size in (0, 4, 41, 1, 0, 2, 0)]
    )
    _, inputs, targets = context_windows(texts, END_SYMBOL_ID, MODEL_SHAPE)
    network.state[1] = 1
    expected = replace(network, state=network.state.copy())
    weights, accumulators = vars(expected.weights()), vars(expected.weights(row=1))
    for start in range(0, len(inputs), 4):
        gradients = expected.gradients(
            inputs[start : start + 4], targets[start : start + 4]
        )
        for name, (rows, gradient) in gradients.items():
            accumulators[name][rows] += gradient**2
            weights[name][rows] -= 0.2 * gradient / np.sqrt(accumulators[name][rows])

    np.testing.assert_array_equal(
        network.trained_on(inputs, targets, 0.2).state, expected.state
    )


def test_model_learns_word_order_and_scores_edge_cases(spark, segmenter, rng):
    phrases = ["the red fox runs", "a blue bird sings", "one old dog sleeps"]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(300)]
    docs = with_conflicting_columns(make_df(spark, [*enumerate(texts), (None, None)]))
    model = train_text_model(docs, count_words(docs), segmenter)
    ordered = " ".join(rng.choices(phrases, k=20))
    shuffled = " ".join(rng.sample(ordered.split(), 80))
    rows = [
        ordered,
        ordered.upper(),
        shuffled,
        None,
        "",
        f"{ordered} " * 3000,
        "7" * 512_000,
    ]

    actual = score_texts(
        with_conflicting_columns(make_df(spark, enumerate(rows))), model
    )

    _, scores, piece_counts = zip(*values(actual, "doc_id", "score", "n_pieces"))
    assert scores[1] == pytest.approx(scores[0]) and scores[2] < 2 * scores[0] < 0
    assert (
        scores[3] == pytest.approx(scores[4])
        and piece_counts[3] == piece_counts[4] == 1
    )
    assert (
        piece_counts[5] == 3000 * (piece_counts[0] - 1) + 1
        and scores[5] < 1000 * scores[0]
    )
    assert piece_counts[6] == 1 + 512_000 + 1 and math.isfinite(scores[6])


def test_long_word_tokenization_matches_sentencepiece(spark, segmenter, rng):
    long_word = random_text(rng, 1000).replace(" ", "")
    words = [
        long_word,
        "short",
        "-" * 5000,
        "",
        "日本語\U0001f9ff" * 400,
        long_word[:600],
    ]
    docs = make_df(spark, enumerate(words))
    model = train_text_model(docs, count_words(docs), segmenter, cycles=1)

    ids = encode_locally(
        segmenter, RaggedArray.of_strings([word.encode() for word in words])
    )

    expected = SentencePieceProcessor(model_file=default_model_path()).encode(words)
    assert ids.as_lists().to_pylist() == expected
    scores = model.network.log_probabilities(make_ragged(expected)) / math.log(10)
    np.testing.assert_allclose(model.scores(pa.array(words)).field("score"), scores)


def test_training_does_not_deduplicate_texts(spark, segmenter):
    def sum_squared_gradients(copies: int) -> float:
        docs = make_df(spark, enumerate(["the red fox runs"] * copies))
        model = train_text_model(
            docs, count_words(make_df(spark, [])), segmenter, cycles=1
        )
        return (model.network.weights(row=1).fork_bias - 1).sum()

    assert sum_squared_gradients(3) == pytest.approx(
        9 * sum_squared_gradients(1), rel=1e-3
    )


def test_training_uses_every_text_in_large_corpus(spark, segmenter):
    words = "red fox blue bird old dog house tree river stone night bread".split()
    docs = make_df(
        spark, enumerate([*words, *(f"{n}{' the' * 1000}" for n in range(2500))])
    )

    model = train_text_model(docs, count_words(docs), segmenter)

    # A piece's embedding is updated only if a gradient step uses a text containing that piece.
    network = model.network
    initial_network = AttentionModel.from_counts(
        np.ones(len(network.paths)), network.shape, seed=0
    )
    is_updated = (
        network.weights().embedding != initial_network.weights().embedding
    ).any(axis=1)
    pieces = segmenter.encode(RaggedArray.of_strings([word.encode() for word in words]))
    assert is_updated[pieces.values].all()


class CountingSegmenter(Segmenter):
    """Segmenter that counts how often the word "fox" is encoded across all processes."""

    def __init__(self, vocabulary, encodings):
        super().__init__(vocabulary)
        self.encodings = encodings

    def encode(self, texts: RaggedArray) -> RaggedArray:
        self.encodings.add(texts.as_binary().to_pylist().count(b"fox"))
        return super().encode(texts)


def test_training_reuses_cached_encodings_for_common_words(spark, segmenter):
    encode_count = spark.sparkContext.accumulator(0)
    counting_segmenter = CountingSegmenter(segmenter.vocabulary, encode_count)
    docs = make_df(spark, [(n, f"fox {n}") for n in range(40)]).coalesce(2)

    train_text_model(docs, count_words(docs), counting_segmenter, cycles=2)

    # Encoded once to count its pieces and once for the cached encoding shared by all tasks.
    assert encode_count.value == 2


def test_task_emits_one_delta_per_weight_across_shards(rng):
    network = AttentionModel.from_counts(
        np.arange(1.0, END_SYMBOL_ID + 2), MODEL_SHAPE, seed=0
    )
    texts = [bytes(rng.choices(range(END_SYMBOL_ID), k=50)) for _ in range(8)]
    rows = pa.record_batch({"text": texts, "key": 1000 * np.arange(8)})
    pieces_by_byte = make_ragged([[piece] for piece in range(END_SYMBOL_ID)])
    encoder_stub = SimpleNamespace(value=lambda chunk: (chunk, pieces_by_byte))
    (shards,) = lm_scoring._shard_windows(
        encoder_stub, END_SYMBOL_ID, MODEL_SHAPE, 3, [rows]
    )

    def compute_deltas(shard_batch: pa.RecordBatch) -> np.ndarray:
        updates = pa.concat_batches(
            list(lm_scoring._train_shards(network, 0.2, [shard_batch]))
        )
        assert len(updates) == len(updates["place"].unique()) > 0
        return np.bincount(updates["place"], updates["change"], network.state.size)

    np.testing.assert_array_equal(
        compute_deltas(shards), sum(compute_deltas(shards[n:][:1]) for n in range(3))
    )


@pytest.mark.parametrize("common_words", [0, 5, 10_000])
def test_baseline_scores_are_independent_of_lookup_strategy(spark, rng, common_words):
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += [None, "", "Ba\x0cBA É é", "x" * 9999]
    rows = list(enumerate(texts))
    docs = with_conflicting_columns(make_df(spark, [*rows, rows[0], (None, "lost")]))

    actual = unigram_scores(docs, count_words(make_df(spark, rows[::2])), common_words)

    assert collect_by_id(actual, *BASELINE_COLUMNS) == compute_baseline_scores(
        dict(rows), texts[::2]
    )


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, b""), (2, b"a"), (3, b"abc"), (9, b"abcd")]
)
def test_collect_top_words_respects_limit_and_skips_long_words(spark, limit, expected):
    word_counts = {b"a": 50, b"b": 7, b"c": 7, b"d": 1, b"e" * 65: 900}

    actual = collect_top_words(
        make_df(spark, word_counts.items(), "word binary, uses long"), limit
    )

    assert b"".join(sorted(actual["word"].to_pylist())) == expected


def test_likelihood_job_trains_only_on_training_folds(spark, small_sample):
    texts = dict(query_duckdb("SELECT doc_id, text FROM documents", small_sample))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}

    actual = jobs.document_likelihoods(spark, small_sample)

    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    assert collect_by_id(actual, *BASELINE_COLUMNS) == compute_baseline_scores(
        texts, train_texts
    )
    assert collect_by_id(actual, "held_out") == held_out
    assert actual.filter("NOT score BETWEEN -10 * n_pieces AND 0").isEmpty()


def test_empty_training_set_gives_uniform_piece_probabilities(spark, segmenter):
    empty_df = make_df(spark, [])
    single_row_df = make_df(spark, [(1, "the")])
    counts = count_words(empty_df)
    model = train_text_model(empty_df, counts, segmenter)

    assert score_texts(single_row_df, model).first().score == pytest.approx(
        -2 * math.log10(32_001)
    )
    assert collect_by_id(unigram_scores(single_row_df, counts), *BASELINE_COLUMNS) == {
        1: (2, 0, 0, 0.0)
    }
    assert (
        score_texts(empty_df, model).isEmpty()
        and unigram_scores(empty_df, counts).isEmpty()
    )
