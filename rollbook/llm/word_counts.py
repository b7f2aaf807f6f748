"""Exact corpus word counts and a baseline unigram score with add-one smoothing.

Words are split on ASCII whitespace and ASCII-lowercased. Every text, including a null one, also
has one end-of-text token, which is counted as the empty word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from rollbook.llm.arrays import RaggedArray, sizes_to_bounds, portions
from rollbook.llm.corpus import deduplicate_by_key, settle
from rollbook.llm.words import (
    TEXT_BYTES_PER_BATCH,
    dictionary_encode_words,
    split_lowercase_words,
)
from rollbook.llm.workers import with_memory_release

MAX_COMMON_WORDS = 1 << 18

_MAX_COMMON_WORD_BYTES = 64
_BINS_PER_DOUBLING = 16


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` in the ``text`` column, as bytes, with its count in ``uses``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in RaggedArray.of_bytes(batch["text"]).portions(
                TEXT_BYTES_PER_BATCH
            ):
                vocab, token_ids = _tokenize(texts)
                yield pa.record_batch(
                    {"word": vocab.as_binary(), "uses": np.bincount(token_ids.values)}
                )

    partial_counts = docs.select("text").mapInArrow(
        with_memory_release(count_partition), "word binary, uses long"
    )
    return settle(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))


def collect_top_words(counts: DataFrame, limit: int = MAX_COMMON_WORDS) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, keeping the table size bounded.

    The cutoff comes from a histogram, since a top-k would send ``limit`` words from every task to
    a single task.
    """
    short_words = counts.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    frequency_bin = floor(log2("uses") * _BINS_PER_DOUBLING)
    for bin_index, bin_size in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (limit := limit - bin_size) < 0:
            short_words = short_words.filter(frequency_bin > bin_index)
            break
    return short_words.toArrow().combine_chunks()


def unigram_scores(
    docs: DataFrame, counts: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score each full ``text`` using add-one smoothed ``counts``; other columns are ignored.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens found in ``counts``), ``train_tokens`` and
    ``base_score``, a log10 probability. Up to ``max_common_words`` of the most frequent words are
    looked up map-side. Only the rest are joined, which avoids skew from hot keys. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by it. Empty input returns no rows.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("uses"), lit(0)), count("*")
    ).first()
    log_denominator = np.log10(total_tokens + vocab_size + 1)
    common_scores = settle(
        docs.mapInArrow(
            with_memory_release(
                partial(
                    _score_common_words, collect_top_words(counts, max_common_words)
                )
            ),
            "doc_id long, n_tokens long, n_known long, gain double, rare array<binary>",
        )
    )
    rare_scores = (
        common_scores.select("doc_id", explode("rare").alias("word"))
        .join(counts, "word")
        .select("doc_id", lit(0), lit(1), log10(col("uses") + 1))
    )
    return settle(
        common_scores.drop("rare")
        .union(rare_scores)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (F.sum("gain") - F.sum("n_tokens") * log_denominator).alias("base_score"),
        )
    )


def _tokenize(texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the vocabulary and each text's token IDs, both ending with the end-of-text token."""
    vocab, token_ids = dictionary_encode_words(*split_lowercase_words(texts))
    terminated_ids = np.insert(token_ids.values, token_ids.bounds[1:], len(vocab))
    return (
        RaggedArray(vocab.values, np.append(vocab.bounds, vocab.bounds[-1])),
        RaggedArray(terminated_ids, sizes_to_bounds(token_ids.sizes + 1)),
    )


def _score_common_words(
    common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    log_counts = np.append(np.log10(common["uses"].to_numpy() + 1), 0.0)
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        for row_slice in portions(texts.sizes, TEXT_BYTES_PER_BATCH):
            vocab, token_ids = _tokenize(texts[row_slice])
            vocab = vocab.as_binary()
            common_indices = (
                pc.index_in(vocab, common["word"])
                .fill_null(-1)
                .to_numpy()[token_ids.values]
            )
            is_rare = common_indices < 0
            rare_bounds = sizes_to_bounds(is_rare)[token_ids.bounds]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": token_ids.sizes,
                    "n_known": token_ids.sizes - np.diff(rare_bounds),
                    "gain": token_ids.sums(log_counts[common_indices]),
                    "rare": pa.ListArray.from_arrays(
                        rare_bounds.astype(np.int32),
                        vocab.take(token_ids.values[is_rare]),
                    ),
                }
            )
