"""Score toxicity with a bag of subword embeddings and a linear softmax (Joulin et al., 2017).

A word is a bag of character n-grams, and a text is the mean of their embeddings. The embeddings
and the softmax are trained jointly. A misspelling unseen in training still shares n-grams, and
therefore embeddings, with the original word.

Abuse is often a few words in a long text, which mean pooling dilutes, while rare harmless n-grams
make it easy to overfit. Every n-gram in the examples has an embedding, but its learning rate
depends on how strongly it is associated with the label across all examples.

The examples stay on the executors, in size-bounded shards that each fit the model. The mean and the
output layer are both linear, so each shard returns one log-odds value per hash bucket, and these
are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from rollbook.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    iter_groups,
    portions,
    run_bounds,
    splitmix64,
    stable_argsort,
)
from rollbook.llm.corpus import deduplicate_by_key, settle, total_bytes
from rollbook.llm.words import dictionary_encode_words, extract_runs, gather_and_flatten
from rollbook.llm.workers import with_memory_release
from rollbook.sources.scratch import temporary_steps

_BUCKET_BITS = 22
_BIAS = -1
_GRAM_LENGTHS = range(3, 7)
_TEXT_BYTES_PER_BATCH = 1 << 22
_WORD_BYTES_PER_BATCH = 1 << 17

# Padding n-grams added to every bag, so a single n-gram cannot dominate a very short text.
_PADDING = 256

# Log-likelihood ratio that about one n-gram in a million reaches by chance.
_EVIDENCE_THRESHOLD = 12
_LEARNING_RATE = 0.2

# Only the difference between the clean and toxic logits matters.
_CLASS_SIGNS = np.array([-1, 1], np.float32)

# Letters, digits, symbols commonly substituted for letters, and all non-ASCII bytes.
_IS_WORD_BYTE = np.array(
    [b > 127 or chr(b) in f"{ascii_letters}{digits}@$*" for b in range(256)]
)


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic-class log ``odds`` of each hash bucket seen in training, plus a bias."""

    buckets: np.ndarray
    odds: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is toxic, or 0 if null or without words.

        Each row is scored independently, including duplicates, and no other column is read.
        """
        return arrow_udf(self.probabilities, "double")(text)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        log_odds = np.zeros(1 << _BUCKET_BITS, np.float32)
        log_odds[self.buckets] = self.odds
        scores = []
        for text_batch in RaggedArray.of_bytes(texts).portions(_TEXT_BYTES_PER_BATCH):
            vocab, word_ids = _tokenize(text_batch)
            word_stats = [np.zeros((2, 0))]
            for ngrams in map(_hash_ngrams, vocab.portions(_WORD_BYTES_PER_BATCH)):
                word_stats.append(
                    [
                        ngrams.sums(log_odds[ngrams.values].astype(np.float64)),
                        ngrams.sizes,
                    ]
                )
            total, count = (
                word_ids.sums(row[word_ids.values])
                for row in np.concatenate(word_stats, axis=1)
            )
            logit = total / (count + _PADDING) + self.bias
            scores.append(np.exp(-np.logaddexp(0, -logit)) * (count > 0))
        return pa.array(np.concatenate(scores))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    dimensions: int = 8,
    epochs: int = 200,
    shard_bytes: int = 1 << 23,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model to the ``text`` of documents whose ``toxic`` value in ``labels`` is 1 or 0.

    At most ``max_examples`` whole documents are sampled per class by a hash of ``doc_id``, and the
    classes are weighted equally. A task holds the distinct words of about ``shard_bytes`` of text.
    The driver holds at most two numbers for each of the 2**22 buckets, regardless of text length.

    Null IDs and labels are skipped, rows are deduplicated by ID, conflicting labels resolve to
    toxic, and other columns are ignored. With no examples, every text with words scores 0.5; with
    only one class, scores are biased toward that class.
    """
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    examples = examples.withColumn("toxic", col("toxic").cast("long"))
    with temporary_steps():
        examples = deduplicate_by_key(settle(examples.hint("rebalance")), "doc_id")
        n_shards = total_bytes(examples, "text") // shard_bytes + 1
        fit = partial(
            _fit_shards,
            *_collect_by_bucket(_bucket_learning_rates(examples)),
            dimensions,
            epochs,
            seed,
        )
        buckets, log_odds = _collect_by_bucket(
            examples.withColumn(
                "shard", pmod(xxhash64(lit(seed), "doc_id"), lit(n_shards))
            )
            .repartition(n_shards, "shard")
            .sortWithinPartitions("shard", "doc_id")
            .mapInArrow(
                with_memory_release(fit), "bucket int, odds float, weight float"
            )
            .groupBy("bucket")
            .agg(F.sum(col("odds") * col("weight")) / F.sum("weight"))
        )
    return ToxicityModel(buckets[1:], log_odds[1:], float(log_odds[:1].sum()))


def _collect_by_bucket(bucket_values: DataFrame) -> list[np.ndarray]:
    """Collect a (bucket, value) DataFrame as two arrays sorted by bucket."""
    downcast = bucket_values.toDF("bucket", "number").selectExpr(
        "int(bucket) AS bucket", "float(number)"
    )
    return [
        column.to_numpy() for column in downcast.toArrow().sort_by("bucket").columns
    ]


def _tokenize(texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    return dictionary_encode_words(*extract_runs(texts, _IS_WORD_BYTE[texts.values]))


def _hash_ngrams(words: RaggedArray) -> RaggedArray:
    """Hash the character n-grams of each word, lowercased and wrapped in boundary markers."""
    delimited = (
        np.insert(words.values, words.bounds, ord(" "))
        .tobytes()
        .decode(errors="replace")
    )
    padded = delimited.lower() + " " * _GRAM_LENGTHS[-1]
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    is_boundary = code_points == ord(" ")
    count = len(code_points) - _GRAM_LENGTHS[-1]
    hashes = np.zeros(count, np.uint64)
    within_word = np.ones(count, bool)
    buckets, valid = [], []
    for length in range(1, _GRAM_LENGTHS[-1] + 1):
        hashes = splitmix64(hashes + code_points[length - 1 :][:count])
        if length > 2:
            within_word = within_word & ~is_boundary[length - 2 :][:count]
        if length in _GRAM_LENGTHS:
            buckets.append((hashes >> (64 - _BUCKET_BITS)).astype(np.int32))
            valid.append(within_word)
    bounds = sizes_to_bounds(np.sum(valid, axis=0))[np.flatnonzero(is_boundary[:count])]
    return RaggedArray(np.stack(buckets, axis=1)[np.stack(valid, axis=1)], bounds)


def _text_bucket_pairs(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, bucket) pairs. A long text is passed alone and hashed in batches."""
    vocab, word_ids = _tokenize(texts)
    if len(texts) > 1:
        ngrams = gather_and_flatten(word_ids, _hash_ngrams(vocab))
        pair_keys = np.sort(ngrams.owners() << _BUCKET_BITS | ngrams.values)
        return np.divmod(pair_keys[run_bounds(pair_keys)[:-1]], 1 << _BUCKET_BITS)
    is_present = np.zeros((1, 1 << _BUCKET_BITS), bool)
    for word_batch in vocab.portions(_WORD_BYTES_PER_BATCH):
        is_present[0, _hash_ngrams(word_batch).values] = True
    return np.nonzero(is_present)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(2 << _BUCKET_BITS, np.int32)
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        toxic = batch["toxic"].to_numpy()
        for rows in portions(texts.sizes, 4 * _WORD_BYTES_PER_BATCH):
            text_idx, bucket = _text_bucket_pairs(texts[rows])
            np.add.at(doc_freqs, 2 * bucket + toxic[rows][text_idx], np.int32(1))
    clean, toxic = doc_freqs[::2], doc_freqs[1::2]
    seen = np.flatnonzero(clean | toxic)
    yield pa.record_batch({"bucket": seen, "clean": clean[seen], "toxic": toxic[seen]})


def _bucket_learning_rates(examples: DataFrame) -> DataFrame:
    """Scale each bucket's learning rate by the significance and strength of its label association.

    Significance is the log-likelihood ratio against independence. Strength is the log ratio of
    the fractions of toxic and clean texts that contain the bucket.
    """
    is_toxic = col("toxic") == 1
    n_clean, n_toxic = examples.agg(count_if(~is_toxic), count_if(is_toxic)).first()

    def entropy(clean: Column, toxic: Column) -> Column:
        terms = (
            when(n > 0, n * log((clean + toxic) / n)).otherwise(0)
            for n in (clean, toxic)
        )
        return sum(terms)

    clean, toxic = F.sum("clean"), F.sum("toxic")
    split_entropy = entropy(clean, toxic) + entropy(n_clean - clean, n_toxic - toxic)
    evidence = entropy(lit(n_clean), lit(n_toxic)) - split_entropy
    log_ratio = log((toxic + 0.5) / (clean + 0.5) * (n_clean + 1) / (n_toxic + 1))
    learning_rate = (
        _LEARNING_RATE
        * least(evidence / _EVIDENCE_THRESHOLD, lit(1.0)) ** 4
        * log_ratio**2
    )
    doc_freqs = examples.mapInArrow(
        with_memory_release(_count_document_frequencies),
        "bucket long, clean int, toxic int",
    )
    return doc_freqs.groupBy("bucket").agg(learning_rate)


def _fit_shards(
    buckets: np.ndarray,
    paces: np.ndarray,
    dimensions: int,
    epochs: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit each shard, weighting a bucket's log odds by its summed relative frequency there."""
    for shard in iter_groups(batches, "shard"):
        bags = NgramBags(RaggedArray.of_bytes(shard["text"]))
        labels = shard["toxic"].to_numpy()
        network = SoftmaxNetwork.untrained(len(bags.buckets), dimensions, seed)
        network.fit(bags, labels, paces[np.searchsorted(buckets, bags.buckets)], epochs)
        weights = bags.by_bucket(np.ones(len(labels), np.float32))
        yield pa.record_batch(
            {
                "bucket": np.append(bags.buckets, _BIAS).astype(np.int32),
                "odds": np.append(network.odds(), network.bias @ _CLASS_SIGNS),
                "weight": np.append(weights, np.float32(len(labels))),
            }
        )


class NgramBags:
    """A sparse matrix of the fraction of each text's n-grams that hash to each of ``buckets``.

    It is factored into text-by-word and word-by-bucket matrices, so a word's n-grams are stored
    only once. Words with the same n-gram count form dense blocks, with one column per word.
    """

    def __init__(self, texts: RaggedArray):
        vocab, word_ids = _tokenize(texts)
        pair_keys, counts = np.unique(
            word_ids.owners() << 32 | word_ids.values, return_counts=True
        )
        text_idx, word_idx = np.divmod(pair_keys, 1 << 32)
        term_freqs = RaggedArray(
            counts, sizes_to_bounds(np.bincount(text_idx, minlength=len(texts)))
        )
        ngrams = RaggedArray.joined(
            [word_ids[:0], *map(_hash_ngrams, vocab.portions(_WORD_BYTES_PER_BATCH))]
        )
        self.buckets = buckets = np.flatnonzero(np.bincount(ngrams.values))
        self._texts = RaggedArray(word_idx, term_freqs.bounds)
        self._n_words = len(vocab)
        totals = (
            term_freqs.sums(term_freqs.values * ngrams.sizes[self._texts.values])
            + _PADDING
        )
        self._shares = (term_freqs.values / np.repeat(totals, term_freqs.sizes)).astype(
            np.float32
        )
        index_by_bucket = np.zeros(1 << _BUCKET_BITS, np.intp)
        index_by_bucket[buckets] = np.arange(len(buckets))
        order = stable_argsort(ngrams.sizes)
        self._blocks = []
        for start, stop in pairwise(run_bounds(ngrams.sizes[order])):
            block = index_by_bucket[ngrams.take(order[start:stop]).values].reshape(
                stop - start, -1
            )
            self._blocks.append((order[start:stop], block.T.copy()))

    def by_text(self, per_bucket: np.ndarray) -> np.ndarray:
        """Average per-bucket values over the n-grams of each text."""
        per_word = np.empty(self._n_words, np.float32)
        for word_ids, block in self._blocks:
            per_word[word_ids] = per_bucket.take(block).sum(axis=0)
        return self._texts.sums(per_word.take(self._texts.values) * self._shares)

    def by_bucket(self, per_text: np.ndarray) -> np.ndarray:
        """Distribute per-text values over their n-gram buckets (the transpose of ``by_text``)."""
        per_word, totals = (
            np.zeros(n, np.float32) for n in (self._n_words, len(self.buckets))
        )
        np.add.at(
            per_word,
            self._texts.values,
            per_text.repeat(self._texts.sizes) * self._shares,
        )
        for word_ids, block in self._blocks:
            np.add.at(totals, block.ravel(), np.tile(per_word[word_ids], len(block)))
        return totals


class SoftmaxNetwork(NamedTuple):
    """An embedding per n-gram bucket, and a softmax layer over the clean and toxic classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, buckets: int, dimensions: int, seed: int) -> SoftmaxNetwork:
        output = np.random.default_rng(seed).standard_normal(
            (dimensions, 2), np.float32
        )
        vectors = np.zeros((buckets, dimensions), np.float32, order="F")
        return cls(vectors, output, np.zeros(2, np.float32))

    def odds(self) -> np.ndarray:
        return self.vectors @ (self.output @ _CLASS_SIGNS)

    def slopes(self, bags: NgramBags, labels: np.ndarray) -> list[np.ndarray]:
        """Return cross-entropy gradients for each bucket's log odds, the output layer and the bias.

        An embedding's gradient is its log-odds gradient times ``output @ [-1, 1]``.
        """
        logit = bags.by_text(self.odds()) + self.bias @ _CLASS_SIGNS
        errors = (np.exp(-np.logaddexp(0, -logit)) - labels) / np.bincount(labels)[
            labels
        ]
        bucket_grads = bags.by_bucket(errors.astype(np.float32))
        return [
            bucket_grads,
            np.outer(bucket_grads @ self.vectors, _CLASS_SIGNS),
            float(errors.sum()) * _CLASS_SIGNS,
        ]

    def fit(
        self, bags: NgramBags, labels: np.ndarray, paces: np.ndarray, epochs: int
    ) -> None:
        """Train all parameters jointly with Adam, using ``paces`` as per-bucket learning rates.

        The components of an embedding share their moment estimates.
        """
        first_moments, second_moments = (
            [0 * grad for grad in self.slopes(bags, labels)] for _ in range(2)
        )
        for epoch in range(1, epochs + 1):
            step_scale = (
                (1 - (epoch - 1) / epochs) * (1 - 0.99**epoch) ** 0.5 / (1 - 0.9**epoch)
            )
            updates = []
            for grad, m, v in zip(
                self.slopes(bags, labels), first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                updates.append(step_scale * m / (np.sqrt(v) + 1e-9))
            self.vectors[:] -= np.outer(
                np.sign(self.output @ _CLASS_SIGNS), paces * updates[0]
            ).T
            self.output[:] -= _LEARNING_RATE / 4 * updates[1]
            self.bias[:] -= _LEARNING_RATE / 4 * updates[2]
