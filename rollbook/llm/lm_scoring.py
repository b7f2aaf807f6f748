"""Distributed training of the attention model, and scoring of full texts.

Each text is encoded as the subword pieces of its words, with A-Z lowercased, followed by an
end-of-sequence (EOS) token.

Training uses local SGD with model averaging: each fixed-size shard trains a copy of the model,
Spark averages the updates, and the next cycle continues on new texts. Each cycle builds its own
context windows and releases them when it ends, so at most one cycle's windows are on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from rollbook.llm.arrays import RaggedArray, iter_groups, portions, splitmix64
from rollbook.llm.attention import (
    NO_TARGET,
    AttentionModel,
    ModelShape,
    context_windows,
)
from rollbook.llm.corpus import settle
from rollbook.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack_records,
    build_records,
    unpack_records,
)
from rollbook.llm.segmenter import Segmenter
from rollbook.llm.tokenizing import encode_locally
from rollbook.llm.word_counts import collect_top_words
from rollbook.llm.words import (
    TEXT_BYTES_PER_BATCH,
    dictionary_encode_words,
    split_lowercase_words,
    gather_and_flatten,
)
from rollbook.llm.workers import with_memory_release
from rollbook.sources.scratch import release

_WORDS_PER_BATCH = 1 << 17
_SHARD_PIECES = 1 << 18


@dataclass(frozen=True)
class TextModel:
    """A trained attention model, its segmenter, and precomputed encodings of common words."""

    segmenter: Segmenter
    network: AttentionModel
    common_words: pa.Array
    common_spellings: RaggedArray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's log10 probability and the number of pieces scored, including EOS."""
        scores, counts = [], []
        for text_chunk in RaggedArray.of_bytes(texts).portions(TEXT_BYTES_PER_BATCH):
            word_ids, encodings = _encode_words(
                self.segmenter, self.common_words, self.common_spellings, text_chunk
            )
            for word_chunk in word_ids.portions(_WORDS_PER_BATCH):
                piece_ids = gather_and_flatten(word_chunk, encodings)
                scores.append(self.network.log_probabilities(piece_ids) / np.log(10))
                counts.append(piece_ids.sizes + 1)
        columns = [np.concatenate(scores), np.concatenate(counts)]
        return pa.StructArray.from_arrays(columns, ["score", "n_pieces"])


def train_text_model(
    docs: DataFrame,
    word_counts: DataFrame,
    segmenter: Segmenter,
    shape: ModelShape = ModelShape(),
    cycles: int = 4,
    rate: float = 0.2,
    seed: int = 0,
) -> TextModel:
    """Train a model on the ``text`` column, given its word frequencies in ``word_counts``.

    The output tree and its biases are initialized from the piece counts of all texts. Training uses
    the full text of every row, including duplicates; ``doc_id``, if present, distributes duplicates
    across shards. With no training texts, all pieces are equally likely.
    """
    piece_counts = _piece_counts(word_counts, segmenter)
    network = AttentionModel.from_counts(piece_counts + 1, shape, seed)
    n_shards = int(piece_counts.sum() / cycles / _SHARD_PIECES) + 1
    texts = docs.select(
        "text", xxhash64("text", *({"doc_id"} & set(docs.columns))).alias("key")
    )
    common_words = collect_top_words(word_counts)["word"].combine_chunks()
    encodings = encode_locally(segmenter, RaggedArray.of_bytes(common_words))
    # Broadcast the encodings once; in the task closure they would be stored again for every cycle.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        partial(_encode_words, segmenter, common_words, encodings)
    )
    shard_fn = with_memory_release(
        partial(_shard_windows, encoder_broadcast, network.boundary, shape, n_shards)
    )
    for cycle in range(cycles):
        windows = texts.filter(pmod("key", lit(cycles)) == cycle).mapInArrow(
            shard_fn, PACKED_RECORDS_SCHEMA
        )
        sharded_windows = windows.repartition("bucket").sortWithinPartitions("bucket")
        train_fn = with_memory_release(partial(_train_shards, network, rate))
        deltas = sharded_windows.mapInArrow(train_fn, "place long, change double")
        total_deltas = settle(
            deltas.groupBy("place").agg(F.sum("change").alias("change"))
        )
        param_indices, delta_sums = (
            column.to_numpy() for column in total_deltas.toArrow().columns
        )
        release(total_deltas)
        network = replace(network, state=network.state.copy())
        network.state.ravel()[param_indices] += delta_sums / n_shards
    encoder_broadcast.destroy()
    return TextModel(segmenter, network, common_words, encodings)


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add the log10 probability ``score`` and piece count ``n_pieces`` of each full ``text``.

    Both include the EOS token, and a null or empty text is scored as EOS alone. Rows are scored
    independently and are not deduplicated. Existing ``score`` and ``n_pieces`` columns are
    overwritten; other columns are preserved. Empty input returns no rows.
    """
    score_udf = arrow_udf(model.scores, "score double, n_pieces long")
    return docs.withColumn("score", score_udf("text")).withColumns(
        {"score": col("score.score"), "n_pieces": col("score.n_pieces")}
    )


def _encode_words(
    segmenter: Segmenter,
    common_words: pa.Array,
    common_spellings: RaggedArray,
    texts: RaggedArray,
) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's word ids and the encodings they index, reusing those of common words."""
    words, word_ids = dictionary_encode_words(*split_lowercase_words(texts))
    encoding_indices = (
        pc.index_in(words.as_binary(), common_words).fill_null(-1).to_numpy().copy()
    )
    rare_ids = np.flatnonzero(encoding_indices < 0)
    encoding_indices[rare_ids] = len(common_words) + np.arange(len(rare_ids))
    encodings = [common_spellings, encode_locally(segmenter, words.take(rare_ids))]
    return RaggedArray(
        encoding_indices.take(word_ids.values), word_ids.bounds
    ), RaggedArray.joined(encodings)


def _piece_counts(word_counts: DataFrame, segmenter: Segmenter) -> np.ndarray:
    """Count pieces by encoding each distinct word once; the last entry is the EOS count."""
    vocab_size = len(segmenter.vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1)
        for batch in batches:
            piece_ids = encode_locally(segmenter, RaggedArray.of_bytes(batch["word"]))
            frequencies = batch["uses"].to_numpy()
            counts += np.bincount(
                piece_ids.values,
                np.repeat(frequencies, piece_ids.sizes),
                vocab_size + 1,
            )
            counts[vocab_size] += frequencies[piece_ids.sizes == 0].sum()
        seen_pieces = np.flatnonzero(counts)
        yield pa.record_batch({"piece": seen_pieces, "uses": counts[seen_pieces]})

    partial_counts = word_counts.mapInArrow(
        with_memory_release(count_partition), "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").sum("uses").toArrow()
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), vocab_size + 1
    )


def _window_dtype(shape: ModelShape, boundary: int) -> np.dtype:
    """Return the record dtype used to shuffle a context window.

    Targets are the inputs shifted by one, so a single id sequence and a mask encode both.
    """
    ids_field = ("ids", np.min_scalar_type(boundary), (shape.window + 1,))
    return np.dtype(
        [("key", "u8"), ids_field, ("scored", "u1", (-(-shape.window // 8),))]
    )


def _shard_windows(
    spell: Broadcast[Callable[[RaggedArray], tuple[RaggedArray, RaggedArray]]],
    boundary: int,
    shape: ModelShape,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each window to a shard deterministically, by hashing its text's key and its position."""
    window_dtype = _window_dtype(shape, boundary)
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        text_keys = batch["key"].to_numpy()
        encoded_chunks = map(spell.value, texts.portions(TEXT_BYTES_PER_BATCH))
        piece_ids = RaggedArray.joined(
            [
                gather_and_flatten(word_ids, encodings)
                for word_ids, encodings in encoded_chunks
            ]
        )
        for rows in portions(texts.sizes, TEXT_BYTES_PER_BATCH // 4):
            text_indices, inputs, targets = context_windows(
                piece_ids[rows], boundary, shape
            )
            positions = np.arange(len(text_indices)) - np.searchsorted(
                text_indices, text_indices
            )
            keys = splitmix64(
                (text_keys[rows][text_indices] + positions).astype(np.uint64)
            )
            sequences = np.hstack([inputs, np.maximum(targets[:, -1:], 0)])
            target_mask = np.packbits(targets != NO_TARGET, axis=1)
            windows = build_records(
                window_dtype, len(keys), key=keys, ids=sequences, scored=target_mask
            )
            yield pack_records(keys % buckets, windows)


def _train_shards(
    network: AttentionModel, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the network on each shard in a partition and yield the summed parameter deltas."""
    deltas = np.zeros(network.state.size)
    for shard in iter_groups(batches, "bucket"):
        windows = unpack_records(shard, _window_dtype(network.shape, network.boundary))
        windows = windows.take(np.argsort(windows["key"]))
        piece_ids = windows["ids"].astype(np.int32)
        target_mask = np.unpackbits(
            windows["scored"], axis=1, count=network.shape.window
        )
        trained = network.trained_on(
            piece_ids[:, :-1], np.where(target_mask, piece_ids[:, 1:], NO_TARGET), rate
        )
        deltas += (trained.state - network.state).ravel()
    param_indices = np.flatnonzero(deltas)
    yield pa.record_batch({"place": param_indices, "change": deltas[param_indices]})
