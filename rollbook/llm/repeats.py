"""Remove every long string that occurs more than once in a corpus, found with a suffix array.

Sorting a suffix moves dozens of bytes, so two lossless steps first shrink what has to be sorted:

1. A string cannot repeat if it contains a stretch that occurs once. Stretches picked by their
   content are counted over the whole corpus, and only the text between unique ones goes on.
2. That text is cut into overlapping pieces by content: every string has a landmark, its stretch
   with the least hash, and neighbours with the same landmark form a piece. Equal strings have equal
   landmarks. Of equal pieces two are sorted, and the others take over what is matched in those.

Neither step removes anything by itself: each removed byte lies in a match of adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    uint64_windows,
    portions,
    concat_ranges,
    run_bounds,
    splitmix64,
    window_hashes,
)
from rollbook.llm.corpus import (
    bind_once,
    deduplicate_by_key,
    settle,
    settled,
    total_bytes,
)
from rollbook.llm.parcels import (
    deliver,
    pack_records,
    build_records,
    hash_to_buckets,
    unpack_records,
)
from rollbook.llm.representatives import GROUP_BYTES, find_matched_spans, merge_spans
from rollbook.llm.sample_sort import argsort_keys
from rollbook.llm.singletons import BUCKET_RECORDS, Features, report_singletons
from rollbook.llm.suffix_array import BUCKET_ROWS, SuffixArray
from rollbook.llm.words import non_whitespace_mask, extract_runs

_BYTES_PER_BATCH = 1 << 19
_LEAST_WAVE_BYTES = 1 << 25
_MINIMIZER_BYTES = 32
_POSITION_BITS = 24
_END_OF_TEXT = 1 << 40
_INVALID_UTF8_BYTE = b"\xff"


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    shrink: bool = True,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Reads ``doc_id`` and UTF-8 ``text``; other columns are ignored. All occurrences are removed, even
    if they overlap or share a document; substrings never cross documents. Returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` as byte offsets, and the ``kept`` bytes.
    ``shrink=False`` sorts every suffix of the corpus, with the same result. A task sorts about
    ``bucket_rows`` suffixes at a time, and a sort has at most 2**20 such buckets.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are
    dropped, the rest are deduplicated by id, and an empty input returns no rows.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id")
    return docs.join(
        _repeated_spans(docs, length, shrink, bucket_rows), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _remove_spans(coalesce("text", lit("")), col("spans")).alias("kept"),
    )


def cut_repeats(
    docs: DataFrame,
    length: int,
    recount: str | None = None,
    words: int | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove duplicate substrings as in :func:`remove_repeats`, preserving all input columns.

    If ``words`` is given, repeated runs of that many words are also removed, regardless of byte
    length. Multi-byte characters are never split. Documents whose text is entirely removed are
    dropped, and in shortened ones the ``recount`` column is set to the new character count.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    doc_spans = _repeated_spans(
        docs, length, shrink=True, bucket_rows=bucket_rows, words=words
    )
    text = col("docs.text")
    spans = col("found.spans")
    deduped_text = _remove_spans(text, _align_to_char_boundaries(text, spans)).cast(
        "string"
    )
    row = struct("docs.*").withField("text", deduped_text)
    rows = (
        docs.alias("docs")
        .join(doc_spans.alias("found"), "doc_id", "left")
        .select(row.alias("row"), spans.isNotNull().alias("is_cut"))
        .filter("NOT is_cut OR row.text != ''")
    )
    if recount in docs.columns:
        char_count = when(col("is_cut"), F.length("row.text")).otherwise(
            col("row")[recount]
        )
        rows = rows.withColumn("row", col("row").withField(recount, char_count))
    return rows.select("row.*")


@settled
def _repeated_spans(
    docs: DataFrame,
    length: int,
    shrink: bool,
    bucket_rows: int,
    words: int | None = None,
) -> DataFrame:
    """Return the sorted, maximal repeated ``spans`` of each document that has any."""
    if not 8 <= length <= GROUP_BYTES:
        raise ValueError(f"length must be from 8 to {GROUP_BYTES} bytes")
    if words is not None and words < 1:
        raise ValueError("words must be at least 1")
    docs = docs.select(col("doc_id").cast("long"), "text")
    if shrink:
        corpus_bytes = total_bytes(docs, "text")
        candidates = docs.join(
            settle(_candidate_ranges(docs, length, corpus_bytes)), "doc_id", "left"
        )
        pieces = _build_pieces(candidates, length).withColumn(
            "end", col("start") + octet_length("bytes")
        )
        if words:
            pieces = pieces.unionByName(_pad_short_runs(docs, words, length))
        # A sort needs about eight times its input size in scratch space.
        spans = find_matched_spans(
            pieces, length, max(corpus_bytes // 3, _LEAST_WAVE_BYTES), bucket_rows
        )
    else:
        pieces = _build_pieces(docs.withColumn("open", lit(None)), length)
        pieces = settle(pieces.withColumn("group", xxhash64("doc_id", "start")))
        spans = SuffixArray(pieces, length, bucket_rows=bucket_rows).repeats()
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merge_spans(spans).groupBy("doc_id").agg(sorted_spans.alias("spans"))


def _pad_short_runs(docs: DataFrame, words: int, length: int) -> DataFrame:
    """Pad each run of ``words`` words shorter than ``length`` bytes into a piece of that length."""
    runs = docs.mapInArrow(
        partial(_extract_short_runs, words, length),
        "doc_id long, start long, end long, bytes binary",
    )
    padded = rpad("bytes", length, lit(_INVALID_UTF8_BYTE))
    return runs.withColumns({"landmark": xxhash64("bytes"), "bytes": padded})


def _extract_short_runs(
    words: int, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        texts = RaggedArray.of_bytes(batch["text"])
        for rows in portions(texts.sizes, _BYTES_PER_BATCH):
            data = texts[rows].values
            bounds = texts[rows].bounds
            word_mask = non_whitespace_mask(data)
            positions, doc_bounds = extract_runs(
                RaggedArray(np.arange(len(data), dtype=np.int32), bounds), word_mask
            )
            counts = np.maximum(np.diff(doc_bounds) - words + 1, 0)
            first_words, doc_idx = concat_ranges(doc_bounds[:-1], counts), np.repeat(
                np.arange(len(counts)), counts
            )
            starts = positions.values[positions.bounds[first_words]]
            sizes = (
                positions.values[positions.bounds[first_words + words] - 1] + 1 - starts
            )
            doc_idx, starts, sizes = (
                values[sizes < length] for values in (doc_idx, starts, sizes)
            )
            for chunk in portions(sizes, _BYTES_PER_BATCH):
                offsets = starts[chunk] - bounds[doc_idx[chunk]]
                runs = RaggedArray.of_slices(
                    data, starts[chunk], sizes[chunk]
                ).as_binary()
                columns = [
                    ids[rows][doc_idx[chunk]],
                    offsets,
                    offsets + sizes[chunk],
                    runs,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "end", "bytes"])


def _candidate_ranges(docs: DataFrame, length: int, corpus_bytes: int) -> DataFrame:
    """For documents with unique anchors, list ranges of at least ``length`` bytes containing none."""
    anchor_bytes = 8 * max(1, length // 32)
    spacing = max(2, length // 12)
    expected_anchors = corpus_bytes // spacing
    fields = [("offset", "u4"), ("doc_id", "i8")]

    def extract_anchors(ids: np.ndarray, texts: RaggedArray) -> Iterator[Features]:
        for chunk_start in range(0, len(texts.values), 4 * _BYTES_PER_BATCH):
            windows = uint64_windows(
                texts.values[
                    chunk_start : chunk_start + 4 * _BYTES_PER_BATCH + anchor_bytes
                ]
            )
            is_anchor = (
                windows[: 4 * _BYTES_PER_BATCH] * np.uint64(0x9E3779B97F4A7C15)
                < 2**64 // spacing
            )
            positions = np.flatnonzero(is_anchor) + chunk_start
            doc_idx = np.searchsorted(texts.bounds, positions, "right") - 1
            in_bounds = positions + anchor_bytes <= texts.bounds[doc_idx + 1]
            positions = positions[in_bounds]
            doc_idx = doc_idx[in_bounds]
            hashes = np.zeros(len(positions), np.uint64)
            for step in range(0, anchor_bytes, 8):
                hashes = splitmix64(hashes + windows[positions - chunk_start + step])
            yield hashes, {
                "doc_id": ids[doc_idx],
                "offset": positions - texts.bounds[doc_idx],
            }

    def partition_by_doc(unique_anchors: np.ndarray) -> pa.RecordBatch:
        ids = unique_anchors["doc_id"]
        offsets = unique_anchors["offset"]
        records = build_records(np.dtype(fields), len(ids), doc_id=ids, offset=offsets)
        return pack_records(
            hash_to_buckets(ids, expected_anchors // BUCKET_RECORDS + 1), records
        )

    def find_gaps(_: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        anchors = unpack_records(rows, np.dtype(fields))
        anchors = anchors.take(
            argsort_keys([anchors["doc_id"].astype(np.uint64), anchors["offset"]])[0]
        )
        bounds = run_bounds(anchors["doc_id"])
        offsets = anchors["offset"].astype(np.int64)
        starts = np.insert(offsets + 1, bounds[:-1], 0)
        ends = np.insert(offsets + anchor_bytes - 1, bounds[1:], _END_OF_TEXT)
        is_candidate = ends - starts >= length
        endpoints = np.stack([starts[is_candidate], ends[is_candidate]], axis=1).ravel()
        doc_ranges = RaggedArray(
            endpoints,
            2 * sizes_to_bounds(is_candidate)[bounds + np.arange(len(bounds))],
        )
        ids = anchors["doc_id"][bounds[:-1]]
        yield pa.record_batch({"doc_id": ids, "open": doc_ranges.as_lists()})

    unique_anchors = report_singletons(
        docs, extract_anchors, fields, expected_anchors, partition_by_doc
    )
    return deliver(unique_anchors, find_gaps, "doc_id long, open array<long>")


def _build_pieces(docs: DataFrame, length: int) -> DataFrame:
    """Split the candidate ranges in ``open``, or the whole text if it is null, into pieces.

    Each ``length``-byte window of a range falls in exactly one piece.
    """
    return docs.withColumn("open", coalesce("open", lit([0, _END_OF_TEXT]))).mapInArrow(
        partial(_split_into_pieces, length),
        "doc_id long, start long, landmark long, bytes binary",
    )


def _split_into_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        endpoints = RaggedArray.of_lists(batch["open"])
        doc_idx = endpoints.owners()[::2]
        starts = endpoints.values[::2]
        window_counts = (
            np.minimum(endpoints.values[1::2], texts.sizes[doc_idx])
            - starts
            - length
            + 1
        )
        segment_counts = -(-np.maximum(window_counts, 0) // _BYTES_PER_BATCH)
        segment_offsets = concat_ranges(0, segment_counts) * _BYTES_PER_BATCH
        doc_idx = np.repeat(doc_idx, segment_counts)
        starts = np.repeat(starts, segment_counts) + segment_offsets
        sizes = (
            np.minimum(
                np.repeat(window_counts, segment_counts) - segment_offsets,
                _BYTES_PER_BATCH,
            )
            + length
            - 1
        )
        ids = batch["doc_id"].to_numpy()[doc_idx]
        positions = texts.bounds[doc_idx] + starts
        for chunk in portions(sizes, _BYTES_PER_BATCH):
            segments = RaggedArray.of_slices(
                texts.values, positions[chunk], sizes[chunk]
            )
            segment_idx, offsets, minimizers, pieces = _split_by_minimizer(
                segments, length
            )
            columns = [
                ids[chunk][segment_idx],
                starts[chunk][segment_idx] + offsets,
                minimizers,
            ]
            yield pa.record_batch(
                [*columns, pieces.as_binary()], ["doc_id", "start", "landmark", "bytes"]
            )


def _split_by_minimizer(
    segments: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, RaggedArray]:
    """Return each piece's segment index, offset within that segment, minimizer and bytes."""
    minimizer_bytes = min(_MINIMIZER_BYTES, max(8, length // 2))
    min_hashes = window_hashes(segments.values, minimizer_bytes) << _POSITION_BITS
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    width = 1
    num_ngrams = length - minimizer_bytes + 1
    while width < num_ngrams:
        step = min(width, num_ngrams - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    window_counts = segments.sizes - length + 1
    positions = concat_ranges(segments.starts, window_counts)
    window_segments = np.repeat(np.arange(len(window_counts)), window_counts)
    runs = run_bounds(min_hashes[positions])
    # Periodic text repeats its minimizer in every period, so several periods are merged per piece.
    # The first stays separate, which guarantees that a minimizer with a single piece has no repeat.
    run_starts, sizes = runs[:-1], np.diff(runs)
    period_counts = np.diff(
        run_bounds(
            window_segments[run_starts],
            min_hashes[positions[run_starts]] >> _POSITION_BITS,
            sizes,
        )
    )
    runs = runs[
        np.append(
            concat_ranges(-1, period_counts).clip(0) % (num_ngrams // sizes) == 0, True
        )
    ]
    piece_starts = positions[runs[:-1]]
    segment_idx = window_segments[runs[:-1]]
    pieces = RaggedArray.of_slices(
        segments.values, piece_starts, np.diff(runs) + length - 1
    )
    minimizers = (min_hashes[piece_starts] >> _POSITION_BITS).astype(np.int64)
    return segment_idx, piece_starts - segments.bounds[segment_idx], minimizers, pieces


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside the sorted ``spans``, or all bytes if ``spans`` is null."""
    data = text.cast("binary")
    starts = concat(lit([0]), spans["end"])
    ends = concat(spans["start"], array(octet_length(text)))

    def concat_gaps(text_bytes: Column) -> Column:
        parts = zip_with(
            starts, ends, lambda start, end: substr(text_bytes, start + 1, end - start)
        )
        # Spark concatenates strings byte for byte, even if they contain partial characters.
        return array_join(parts.cast("array<string>"), "").cast("binary")

    return when(spans.isNull(), data).otherwise(bind_once(data, concat_gaps))


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink spans so that they start and end on UTF-8 character boundaries."""

    def align_spans(data: Column) -> Column:
        def find_boundary(offset: Column, direction: int) -> Column:
            positions = [offset + direction * step for step in range(4)]
            continuation_flags = (
                substr(data, pos + 1, lit(1)).between(b"\x80", b"\xbf")
                for pos in positions
            )
            return coalesce(
                *(when(~flag, pos) for flag, pos in zip(continuation_flags, positions)),
                offset,
            )

        return transform(
            spans,
            lambda span: struct(
                find_boundary(span["start"], 1).alias("start"),
                find_boundary(span["end"], -1).alias("end"),
            ),
        )

    return when(spans.isNotNull(), bind_once(text.cast("binary"), align_spans))
