"""SentencePiece encoding using a max-plus parallel scan, and decoding.

An encoding is a best path through the lattice of pieces. A regular document is encoded as a single
chunk without a shuffle. An oversized one is split at fixed offsets, every few thousand bytes:

1. Each chunk, on any executor, yields a transfer matrix of best path weights from its entry states
   to its exit states. A state is the piece that spans the chunk boundary.
2. Max-plus products are associative, so a document's matrices are multiplied in a tree reduction,
   and the down-sweep resolves the state at every boundary.
3. Each chunk is backtraced between its two states, independently of the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from rollbook.llm.arrays import RaggedArray, iter_groups, portions, run_bounds
from rollbook.llm.corpus import settle, settled
from rollbook.llm.segmenter import Segmenter, BoundaryState
from rollbook.llm.words import TEXT_BYTES_PER_BATCH
from rollbook.llm.workers import with_memory_release

_CHUNKS_SCHEMA = "digest binary, number int, before binary, body binary, after binary"
_TRANSFERS_SCHEMA = "digest binary, number int, body binary, exits array<array<int>>, matrix array<double>"
_CROSSINGS_SCHEMA = "digest binary, number int, entry array<int>, exit array<int>"
_CHUNKS_PER_BATCH = 512
_IDS_PER_BATCH = 1 << 17

BatchIterator = Iterator[pa.RecordBatch]


def encode_documents(
    docs: DataFrame,
    segmenter: Segmenter,
    max_unchunked_bytes: int = 1 << 15,
    chunk_bytes: int = 1 << 12,
    verify: bool = False,
) -> DataFrame:
    """Replace the ``text`` column with ``ids``, its piece IDs, without BOS or EOS tokens.

    The IDs match the SentencePiece library, except that a literal U+2581 is encoded as bytes rather
    than treated as a space, so every text decodes losslessly. Texts over ``max_unchunked_bytes``
    are encoded in chunks, once per distinct text. Ties between unigram segmentations are broken
    deterministically. With ``verify``, the IDs are also decoded, and ``round_trip`` records whether
    the result matches the text.

    Null text yields null and empty text yields no IDs. Each row is encoded independently, including
    duplicates. Other columns are preserved unless their names collide with the added columns. An
    empty DataFrame yields no rows.
    """
    if not 2 * segmenter.reach <= chunk_bytes <= max_unchunked_bytes:
        raise ValueError(
            f"chunk_bytes must be from {2 * segmenter.reach} to giant_bytes"
        )
    added_fields = StructType.fromDDL(
        "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    )
    # Alias passthrough columns by position, since their names can be arbitrary.
    docs = docs.drop(*added_fields.names)
    aliases = [
        name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    name_by_alias = {
        alias: name for alias, name in zip(aliases, docs.columns) if name != "text"
    }
    packed = docs.toDF(*aliases).select(
        struct(lit(0), *name_by_alias).alias("others"), "text"
    )
    is_oversized = coalesce(octet_length("text") > max_unchunked_bytes, lit(False))

    schema = StructType([packed.schema["others"], *added_fields])
    encode_unchunked = with_memory_release(
        partial(_encode_unchunked, segmenter, verify)
    )
    regular = packed.filter(~is_oversized).mapInArrow(encode_unchunked, schema)
    oversized = packed.filter(is_oversized).withColumn("digest", _digest("text"))
    distinct = oversized.select("digest", "text").dropDuplicates(["digest"])
    oversized = oversized.join(
        _encode_in_chunks(distinct, segmenter, chunk_bytes, verify), "digest"
    )
    encoded = regular.unionByName(oversized.select(schema.names))
    passthrough_cols = (
        col("others")[alias].alias(name) for alias, name in name_by_alias.items()
    )
    return encoded.select(*passthrough_cols, *added_fields.names)


def encode_locally(
    segmenter: Segmenter, texts: RaggedArray, chunk_bytes: int = 256
) -> RaggedArray:
    """Encode texts in-process. Long texts use the same scan, vectorized across all chunks."""
    chunk_bytes = max(chunk_bytes, 2 * segmenter.reach)
    is_long = texts.sizes >= 2 * chunk_bytes
    if not is_long.any():
        return segmenter.encode(texts)
    short_idx = np.flatnonzero(~is_long)
    long_idx = np.flatnonzero(is_long)
    long_texts = pa.record_batch(
        {"digest": long_idx, "text": texts.take(long_idx).as_binary()}
    )
    chunks = pa.concat_batches(
        list(_split_into_chunks(chunk_bytes, segmenter.reach, [long_texts]))
    )
    boundary_states = pa.concat_batches(
        list(_scan(segmenter.start, _compute_transfer_matrices(segmenter, [chunks])))
    )
    paths = _backtrace(
        segmenter, [boundary_states.append_column("body", chunks["body"])]
    )
    ids = RaggedArray.joined([RaggedArray.of_lists(batch["ids"]) for batch in paths])
    ids = RaggedArray(ids.values, ids.bounds[run_bounds(chunks["digest"].to_numpy())])
    all_ids = RaggedArray.joined([segmenter.encode(texts.take(short_idx)), ids])
    return all_ids.take(np.argsort(np.append(short_idx, long_idx)))


def decode_ids(ids: Column | str, segmenter: Segmenter) -> Column:
    """Decode a column of piece IDs to text.

    Null input yields null. Control, null and out-of-vocabulary IDs are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        parts = RaggedArray.of_lists(id_lists).portions(_IDS_PER_BATCH)
        texts = pa.concat_arrays(
            [pa.array(segmenter.decode(part), pa.string()) for part in parts]
        )
        return (
            pc.if_else(id_lists.is_valid(), texts, None)
            if id_lists.null_count
            else texts
        )

    return arrow_udf(decode, "string")(ids)


def count_pieces(ids: Column | str) -> Column:
    """Count the pieces in a column of IDs, returning 0 for null."""
    return coalesce(array_size(ids), lit(0)).cast("long")


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def viterbi_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state before each matrix and after the last, on the best path from state 0."""
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = viterbi_states([reduce(max_plus, pair) for pair in pairs])
    states = outer_states[:1]
    for pair, (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        if len(pair) == 2:
            states.append(int((pair[0][entry_state] + pair[1][:, exit_state]).argmax()))
        states.append(exit_state)
    return states


def _encode_unchunked(
    segmenter: Segmenter, verify: bool, batches: BatchIterator
) -> BatchIterator:
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        for text_slice in portions(texts.sizes, TEXT_BYTES_PER_BATCH):
            all_ids = segmenter.encode(texts[text_slice])
            for output_slice in portions(all_ids.sizes, _IDS_PER_BATCH):
                ids = all_ids[output_slice]
                docs = batch[text_slice][output_slice]
                columns = {
                    "others": docs["others"],
                    "ids": ids.as_lists(docs["text"].is_null()),
                }
                if verify:
                    decoded = pa.array(segmenter.decode(ids))
                    columns["round_trip"] = pc.equal(decoded, docs["text"]).fill_null(
                        True
                    )
                yield pa.record_batch(columns)


@settled
def _encode_in_chunks(
    texts: DataFrame, segmenter: Segmenter, chunk_bytes: int, verify: bool
) -> DataFrame:
    chunks = settle(
        texts.mapInArrow(
            partial(_split_into_chunks, chunk_bytes, segmenter.reach), _CHUNKS_SCHEMA
        )
        .repartition("digest", "number")
        .mapInArrow(partial(_compute_transfer_matrices, segmenter), _TRANSFERS_SCHEMA)
    )
    boundary_states = (
        chunks.drop("body")
        .repartition("digest")
        .sortWithinPartitions("digest", "number")
        .mapInArrow(partial(_scan, segmenter.start), _CROSSINGS_SCHEMA)
    )
    sorted_chunks = sort_array(collect_list(struct("number", "ids")))
    encoded = (
        chunks.select("digest", "number", "body")
        .join(boundary_states, ["digest", "number"])
        .mapInArrow(
            partial(_backtrace, segmenter), "digest binary, number int, ids array<int>"
        )
        .repartition("digest")
        .groupBy("digest")
        .agg(flatten(sorted_chunks["ids"]).alias("ids"))
    )
    if not verify:
        return encoded
    return encoded.withColumn(
        "round_trip", _digest(decode_ids("ids", segmenter)) == col("digest")
    )


def _digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256))


def _split_into_chunks(
    chunk_bytes: int, reach: int, batches: BatchIterator
) -> BatchIterator:
    """Split texts into chunks with surrounding context. The last chunk includes the remainder."""
    for batch in batches:
        for digest, text in zip(batch["digest"], batch["text"].cast(pa.binary())):
            data = b" " + text.as_py()
            spans = list(
                pairwise(
                    [*range(0, len(data) - chunk_bytes + 1, chunk_bytes), len(data)]
                )
            )
            for offset in range(0, len(spans), _CHUNKS_PER_BATCH):
                batch_spans = spans[offset : offset + _CHUNKS_PER_BATCH]
                yield pa.record_batch(
                    {
                        "digest": pa.repeat(digest, len(batch_spans)),
                        "number": np.arange(
                            offset, offset + len(batch_spans), dtype=np.int32
                        ),
                        "before": [
                            data[max(start - reach, 0) : start]
                            for start, _ in batch_spans
                        ],
                        "body": [data[start:stop] for start, stop in batch_spans],
                        "after": [data[stop : stop + reach] for _, stop in batch_spans],
                    }
                )


def _compute_transfer_matrices(
    segmenter: Segmenter, batches: BatchIterator
) -> BatchIterator:
    for batch in _slice_batches(batches):
        chunks = list(
            zip(*(batch[name].to_pylist() for name in ("before", "body", "after")))
        )
        # Deduplicate: a long run of one character has many states but few distinct chunks.
        index_by_chunk = {chunk: i for i, chunk in enumerate(dict.fromkeys(chunks))}
        reach = segmenter.reach
        entries = segmenter.states(
            [(before, body[:reach]) for before, body, _ in index_by_chunk]
        )
        exits = segmenter.states(
            [(body[-reach:], after) for _, body, after in index_by_chunk]
        )
        matrices = segmenter.transfers(
            [body for _, body, _ in index_by_chunk], entries, exits
        )
        inverse = [index_by_chunk[chunk] for chunk in chunks]
        yield (
            batch.select(["digest", "number", "body"])
            .append_column(
                "exits", pa.array(exits, pa.list_(pa.list_(pa.int32()))).take(inverse)
            )
            .append_column(
                "matrix",
                pa.array([matrix.ravel() for matrix in matrices]).take(inverse),
            )
        )


def _scan(start: BoundaryState, batches: BatchIterator) -> BatchIterator:
    for group in iter_groups(batches, "digest"):
        widths = group["exits"].value_lengths().to_numpy()
        weights = RaggedArray.of_lists(group["matrix"])
        flat_matrices = np.split(weights.values, weights.bounds[1:-1])
        best_path = viterbi_states(
            [matrix.reshape(-1, width) for matrix, width in zip(flat_matrices, widths)]
        )
        exits = (
            group["exits"].flatten().take(np.cumsum(widths) - widths + best_path[1:])
        )
        entries = pa.concat_arrays([pa.array([start], exits.type), exits[:-1]])
        chunk_keys = group.select(["digest", "number"])
        yield chunk_keys.append_column("entry", entries).append_column("exit", exits)


def _backtrace(segmenter: Segmenter, batches: BatchIterator) -> BatchIterator:
    for batch in _slice_batches(batches):
        entries, exits = (
            [BoundaryState(*s) for s in batch[name].to_pylist()]
            for name in ("entry", "exit")
        )
        ids = segmenter.backtrace(batch["body"].to_pylist(), entries, exits)
        yield batch.select(["digest", "number"]).append_column("ids", ids.as_lists())


def _slice_batches(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for offset in range(0, len(batch), _CHUNKS_PER_BATCH):
            yield batch.slice(offset, _CHUNKS_PER_BATCH)
