"""Identify languages with segmentation-marginalised unigram models.

Each language has its own piece probabilities over a shared, fixed vocabulary. The likelihood of a
text is the sum over all its segmentations, computed with the forward algorithm, and the
probabilities are fitted by expectation maximisation (EM) over the same lattices. Pieces never cross
word boundaries, so each distinct word in a batch is scored once. Very long words are processed in
chunks, accounting for every piece that crosses a chunk boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, get, lit, struct, when

from rollbook.llm.arrays import RaggedArray
from rollbook.llm.corpus import settle, uniform
from rollbook.llm.outline import CHUNK_BYTES, CondensedLattice
from rollbook.llm.pieces import (
    LATTICE_BYTES,
    Lattice,
    Vocabulary,
    split_into_words,
    with_leading_space,
)
from rollbook.llm.words import TEXT_BYTES_PER_BATCH, dictionary_encode_words

UNDETERMINED = "und"

_LANGUAGES_PER_BATCH = 8


@dataclass(frozen=True)
class LanguageModels:
    """Log probabilities by piece and language, with log priors from the label frequencies."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return log-likelihoods by text and language, marginalised over all segmentations."""
        words, word_ids = _extract_words(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(
            0, len(self.languages) if len(words) else 0, _LANGUAGES_PER_BATCH
        ):
            weights = self.log_probabilities[
                :, start : start + _LANGUAGES_PER_BATCH
            ].copy()
            chunks = words.portions(LATTICE_BYTES)
            word_scores = np.concatenate(
                [self._word_likelihoods(chunk, weights) for chunk in chunks]
            )
            for language, scores in enumerate(word_scores.T.copy(), start):
                totals[:, language] = word_ids.sums(scores[word_ids.values])
        return totals

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its posterior probability."""
        chunks = RaggedArray.of_bytes(texts).portions(TEXT_BYTES_PER_BATCH)
        log_joint = (
            np.concatenate([self.log_likelihoods(chunk) for chunk in chunks])
            + self.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, posterior], ["language", "posterior"]
        )

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute expected piece counts per language from word counts (the E-step)."""
        for batch in batches:
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                rows = batch.filter(languages == language)
                weights = self.log_probabilities[:, language].astype(np.float64)
                word_counts = rows["uses"].to_numpy()
                piece_counts = np.zeros(len(weights))
                for words in RaggedArray.of_bytes(rows["word"]).portions(LATTICE_BYTES):
                    piece_counts += self._piece_counts(
                        words, weights, word_counts[: len(words)]
                    )
                    word_counts = word_counts[len(words) :]
                seen_pieces = np.flatnonzero(piece_counts)
                columns = [
                    np.full(len(seen_pieces), language),
                    seen_pieces,
                    piece_counts[seen_pieces],
                ]
                yield pa.record_batch(columns, ["language", "piece", "expected"])

    def _word_likelihoods(self, words: RaggedArray, weights: np.ndarray) -> np.ndarray:
        if words.sizes.max() < 2 * CHUNK_BYTES:
            lattice = self.vocabulary.lattice(words)
        else:
            condensed = CondensedLattice(self.vocabulary, words)
            lattice = condensed.lattice
            weights = _append_segment_weights(condensed, weights)
        return _forward(lattice, weights)[lattice.lasts]

    def _piece_counts(
        self, words: RaggedArray, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        if words.sizes.max() < 2 * CHUNK_BYTES:
            lattice = self.vocabulary.lattice(words)
            return _expected_counts(lattice, weights, lattice.lasts, word_counts)
        condensed = CondensedLattice(self.vocabulary, words)
        top_level = condensed.lattice
        counts = _expected_counts(
            top_level,
            _append_segment_weights(condensed, weights),
            top_level.lasts,
            word_counts,
        )
        counts, segment_counts = np.split(counts, [len(weights)])
        for lattice, segments, end_nodes in condensed.stretches():
            counts += _expected_counts(
                lattice, weights, end_nodes, segment_counts[segments]
            )
        return counts


def train_language_models(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = 2000,
    iterations: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 500,
) -> LanguageModels:
    """Fit piece probabilities to rows of ``text`` and ``lang``; rows with a null are skipped.

    Languages with more than ``texts_per_language`` texts are downsampled by hash to about that
    many. Texts are deduplicated and never truncated. Training starts from uniform probabilities and
    runs exactly ``iterations`` EM steps, each adding ``smoothing`` to every piece's expected count.
    Every task holds a piece-by-language matrix, so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled_docs = labelled_docs.select("text", "lang").dropna()
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    piece_counts = np.ones((len(vocabulary), len(doc_counts)))

    def build_models() -> LanguageModels:
        log_priors = np.log(
            np.array(list(doc_counts.values())) / sum(doc_counts.values())
        )
        log_probabilities = np.log(piece_counts / piece_counts.sum(axis=0)).astype(
            np.float32
        )
        return LanguageModels(
            vocabulary, list(doc_counts), log_priors, log_probabilities
        )

    if not doc_counts:
        return build_models()
    language = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    sample_rate = get(
        lit([texts_per_language / count for count in doc_counts.values()]),
        col("language"),
    )
    word_counts = settle(
        labelled_docs.withColumn("language", language)
        .filter(uniform("text", seed=0) < sample_rate)
        .distinct()
        .mapInArrow(_count_words, "language int, word binary, uses long")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    for _ in range(iterations):
        expected_counts = (
            word_counts.mapInArrow(
                build_models().expected_counts,
                "language int, piece long, expected double",
            )
            .groupBy("piece", "language")
            .sum("expected")
        )
        piece, language, total = (
            column.to_numpy() for column in expected_counts.toArrow().columns
        )
        piece_counts = np.full(piece_counts.shape, smoothing)
        piece_counts[piece, language] += total
    return build_models()


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score``, predicted from each row's full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if
    ``models`` has no languages. Ties are broken by language name. Rows are classified independently
    and are not deduplicated. Existing ``lang_pred`` and ``score`` columns are overwritten; other
    columns are preserved. Empty input returns no rows.
    """
    undetermined = struct(
        lit(UNDETERMINED).alias("language"), lit(0.0).alias("posterior")
    )
    prediction = undetermined
    if models.languages:
        identify_udf = arrow_udf(models.identify, "language string, posterior double")
        prediction = when(col("text").rlike(r"\p{L}"), identify_udf("text")).otherwise(
            undetermined
        )
    return docs.withColumn("lang_pred", prediction).withColumns(
        {"lang_pred": col("lang_pred.language"), "score": col("lang_pred.posterior")}
    )


def _extract_words(texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    return dictionary_encode_words(*split_into_words(with_leading_space(texts)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            texts = RaggedArray.of_bytes(batch["text"].filter(languages == language))
            for chunk in texts.portions(TEXT_BYTES_PER_BATCH):
                words, word_ids = _extract_words(chunk)
                counts = np.bincount(word_ids.values)
                columns = [np.full(len(words), language), words.as_binary(), counts]
                yield pa.record_batch(columns, ["language", "word", "uses"])


def _forward(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Return each node's forward log probability, marginalised over all paths that reach it."""
    log_alpha = np.full((lattice.nodes, *weights.shape[1:]), -np.inf)
    log_alpha[lattice.firsts] = 0.0
    for sources, targets, pieces in lattice.steps():
        incoming_scores = log_alpha.take(sources, axis=0) + weights.take(pieces, axis=0)
        log_alpha[targets] = np.logaddexp(
            log_alpha.take(targets, axis=0), incoming_scores
        )
    return log_alpha


def _append_segment_weights(
    condensed: CondensedLattice, weights: np.ndarray
) -> np.ndarray:
    """Append the log probability of each segment to the piece weights."""
    segment_weights = np.empty((len(condensed), *weights.shape[1:]))
    for lattice, segments, end_nodes in condensed.stretches():
        segment_weights[segments] = _forward(lattice, weights)[end_nodes]
    return np.concatenate([weights, segment_weights])


def _expected_counts(
    lattice: Lattice, weights: np.ndarray, end_nodes: np.ndarray, end_counts: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts by forward-backward, weighting ``end_nodes`` by ``end_counts``."""
    log_alpha = _forward(lattice, weights)
    end_counts = np.bincount(end_nodes, end_counts, lattice.nodes)
    log_beta = np.full(lattice.nodes, -np.inf)
    active_ends = np.flatnonzero(end_counts)
    log_beta[active_ends] = np.log(end_counts[active_ends]) - log_alpha[active_ends]
    for sources, targets, pieces in lattice.steps(backwards=True):
        np.logaddexp.at(log_beta, sources, log_beta[targets] + weights[pieces])
    edge_counts = np.exp(
        log_alpha[lattice.sources] + weights[lattice.pieces] + log_beta[lattice.targets]
    )
    return np.bincount(lattice.pieces, edge_counts, len(weights))
