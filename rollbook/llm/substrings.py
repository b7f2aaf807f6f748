"""Remove the later occurrences of long word sequences, found with prefix-partitioned suffix trees.

1. Variable-length prefixes partition all suffixes of the corpus into groups that fit in memory.
2. Each group builds its subtree down to the window length. An internal node at that depth is a
   repeated window, and each of its later leaves is linked to the earliest one.
3. Links at consecutive positions in both texts are merged into maximal repeats.

Edges are labelled with phrases of a few words, each stored as a 64-bit fingerprint, so about 30
bytes are shuffled per suffix. Two distinct phrases at the same node collide with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, collect_list, flatten, struct

from rollbook.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    columns_to_numpy,
    portions,
    run_bounds,
)
from rollbook.llm.corpus import deduplicate_by_key, settle, settled
from rollbook.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    deliver,
    pack_records,
    build_records,
    hash_to_buckets,
    unpack_records,
)
from rollbook.llm.suffix_groups import PrefixPlan, plan_groups, iter_suffixes
from rollbook.llm.suffix_tree import Subtree
from rollbook.llm.words import non_whitespace_mask
from rollbook.llm.workers import with_memory_release

_BYTES_PER_BATCH = 1 << 22
_LINK_DTYPE = np.dtype(
    [("start", "u4"), ("doc_id", "i8"), ("source_start", "u4"), ("source_id", "i8")]
)
_REPEATS_SCHEMA = "doc_id long, start long, end long, source_id long, source_start long"

Batches = Iterator[pa.RecordBatch]


def drop_later_repeats(docs: DataFrame, window: int = 20, **options: int) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts at an earlier position.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining text as ``kept``. Each word is
    removed with its trailing whitespace; all other whitespace is preserved. Windows are matched
    against the input, not the text left after removal. A null text is treated as empty. See
    :func:`maximal_repeats` for the options and edge cases.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    span_bounds = flatten(collect_list(array("start", "end"))).alias("edges")
    repeats_by_doc = settle(
        maximal_repeats(docs, window, **options).groupBy("doc_id").agg(span_bounds)
    )
    return docs.join(repeats_by_doc, "doc_id", "left").mapInArrow(
        with_memory_release(_remove_repeated_words),
        "doc_id long, n_words long, n_removed long, kept string",
    )


@settled
def maximal_repeats(
    docs: DataFrame,
    window: int = 20,
    phrase_words: int = 7,
    group_suffixes: int = 1 << 20,
    max_prefixes: int = 1 << 20,
    waves: int = 4,
) -> DataFrame:
    """Return the maximal spans whose windows all first occur consecutively in one earlier span.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are split on ASCII whitespace
    and compared exactly. Earlier means in a document with a lower id or at a lower offset in the
    same one, overlaps included; windows never cross documents. Returns ``doc_id``, the word offsets
    ``start`` and ``end``, and the ``source_id`` and ``source_start`` of the first occurrence.

    The parameters after ``window`` do not affect the result. ``phrase_words=1`` builds the tree
    word by word. The groups are built in ``waves`` passes, each of which reads the texts and frees
    its shuffle files.

    Null texts and texts shorter than a window have no repeats, and texts of any length are searched
    in full. Rows with a null id are dropped, and the rest are deduplicated by id. Empty input
    returns no rows.
    """
    if min(window, phrase_words, group_suffixes, waves) < 1:
        raise ValueError(
            "window, phrase_words, group_suffixes and waves must be positive"
        )
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    plan = plan_groups(docs, window, group_suffixes, max_prefixes)
    waves = min(waves, plan.groups)
    links = [
        settle(_link_repeats(docs, plan, phrase_words, wave, waves))
        for wave in range(waves)
    ]
    if plan.has_crowded_windows:
        links.append(_link_frequent_prefixes(docs, plan))
    return deliver(
        reduce(DataFrame.union, links), partial(_merge_links, window), _REPEATS_SCHEMA
    )


def _link_repeats(
    docs: DataFrame, plan: PrefixPlan, phrase_words: int, wave: int, waves: int
) -> DataFrame:
    """Link each repeated window to its first occurrence, for the groups assigned to one wave."""
    phrases = list(pairwise([*range(0, plan.depth, phrase_words), plan.depth]))
    suffix_dtype = np.dtype(
        [("symbols", "u8", (len(phrases),)), ("start", "u4"), ("doc_id", "i8")]
    )

    def partition_suffixes(batches: Batches) -> Batches:
        for suffixes in iter_suffixes(batches, plan.depth):
            prefixes, frequent = plan.prefixes(suffixes)
            groups = ((prefixes >> 32) * np.uint64(plan.groups) >> 32).astype(np.uint32)
            in_wave = groups % waves == wave
            in_wave[frequent] = False
            selected = suffixes.take(np.flatnonzero(in_wave))
            records = build_records(
                suffix_dtype,
                len(selected),
                start=selected.starts,
                doc_id=selected.doc_ids,
            )
            for level, phrase in enumerate(phrases):
                records["symbols"][:, level] = selected.fingerprints(*phrase)
            yield pack_records(groups[in_wave], records)

    def build_links(_: int, rows: pa.RecordBatch) -> Batches:
        records = unpack_records(rows, suffix_dtype)
        nodes = Subtree.of(records["symbols"]).deep_nodes(len(phrases))
        ids = records["doc_id"][nodes.values]
        starts = records["start"][nodes.values]
        first_id = _min_per_node(nodes, ids)
        first_start = _min_per_node(nodes, np.where(ids == first_id, starts, 2**32 - 1))
        yield _route_links_to_documents(plan.groups, starts, ids, first_start, first_id)

    return deliver(
        docs.mapInArrow(with_memory_release(partition_suffixes), PACKED_RECORDS_SCHEMA),
        build_links,
        PACKED_RECORDS_SCHEMA,
    )


def _link_frequent_prefixes(docs: DataFrame, plan: PrefixPlan) -> DataFrame:
    """Link frequent window-length prefixes to their first occurrence.

    Each such prefix is already a node at window depth, so no subtree is needed.
    """

    def extract_leaves(batches: Batches) -> Batches:
        for suffixes in iter_suffixes(batches, plan.depth):
            prefixes, frequent = plan.prefixes(suffixes)
            leaves = suffixes.take(frequent)
            nodes = prefixes[frequent].view(np.int64)
            yield pa.record_batch(
                {"node": nodes, "id": leaves.doc_ids, "start": leaves.starts}
            )

    def route_links(batches: Batches) -> Batches:
        return (
            _route_links_to_documents(
                plan.groups, *columns_to_numpy(batch, *_LINK_DTYPE.names)
            )
            for batch in batches
        )

    leaves = settle(
        docs.mapInArrow(
            with_memory_release(extract_leaves), "node long, id long, start long"
        )
    )
    first_occurrences = leaves.groupBy("node").agg(
        F.min(struct("id", "start")).alias("first")
    )
    # Safe to broadcast: there is at most one row per prefix in the plan.
    links = leaves.join(broadcast(first_occurrences), "node")
    links = links.select("start", "id", "first.start", "first.id").toDF(
        *_LINK_DTYPE.names
    )
    return links.mapInArrow(route_links, PACKED_RECORDS_SCHEMA)


def _route_links_to_documents(num_buckets: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Hash-partition links by document, dropping the self-links of first occurrences."""
    links = build_records(
        _LINK_DTYPE, len(columns[0]), **dict(zip(_LINK_DTYPE.names, columns))
    )
    is_repeat = (links["doc_id"] != links["source_id"]) | (
        links["start"] != links["source_start"]
    )
    links = links.compress(is_repeat)
    return pack_records(hash_to_buckets(links["doc_id"], num_buckets), links)


def _min_per_node(nodes: RaggedArray, values: np.ndarray) -> np.ndarray:
    return np.repeat(np.minimum.reduceat(values, nodes.starts), nodes.sizes)


def _merge_links(window: int, _: int, rows: pa.RecordBatch) -> Batches:
    links = unpack_records(rows, _LINK_DTYPE)
    links = links.take(np.lexsort((links["start"], links["doc_id"])))
    starts, ids, source_starts, source_ids = (
        links[name].astype(np.int64) for name in _LINK_DTYPE.names
    )
    runs = run_bounds(
        ids, source_ids, starts - np.arange(len(ids)), starts - source_starts
    )
    run_starts = runs[:-1]
    ends = starts[runs[1:] - 1] + window
    columns = [
        ids[run_starts],
        starts[run_starts],
        ends,
        source_ids[run_starts],
        source_starts[run_starts],
    ]
    yield pa.record_batch(
        columns, ["doc_id", "start", "end", "source_id", "source_start"]
    )


def _remove_repeated_words(batches: Batches) -> Batches:
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        span_bounds = RaggedArray.of_lists(batch["edges"])
        for rows in portions(texts.sizes, _BYTES_PER_BATCH):
            n_words, n_removed, cleaned_texts = _remove_word_ranges(
                texts[rows], span_bounds[rows]
            )
            columns = [
                batch["doc_id"][rows],
                n_words,
                n_removed,
                cleaned_texts.as_binary().view(pa.utf8()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept"])


def _remove_word_ranges(
    texts: RaggedArray, span_bounds: RaggedArray
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Remove each text's word ranges, given as alternating starts and ends. Ranges may overlap."""
    in_word = non_whitespace_mask(texts.values)
    after_boundary = np.insert(~in_word, 0, True)
    after_boundary[texts.bounds] = True
    starts = np.flatnonzero(in_word & after_boundary[:-1])
    words = RaggedArray(starts, np.searchsorted(starts, texts.bounds))

    positions = span_bounds.values + words.bounds[span_bounds.owners()]
    start_counts, end_counts = (
        np.bincount(positions[side::2], minlength=len(starts) + 1) for side in (0, 1)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    stops = np.minimum(
        np.append(starts, len(in_word))[1:], texts.bounds[1:][words.owners()]
    )
    removal_bounds = np.stack([starts[is_removed], stops[is_removed]], axis=1).ravel()
    segment_sizes = np.diff(removal_bounds, prepend=0, append=len(in_word))
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    sizes = texts.sizes - words.sums((stops - starts) * is_removed)
    cleaned_texts = RaggedArray(texts.values[keep_mask], sizes_to_bounds(sizes))
    return words.sizes, words.sums(is_removed.astype(np.int64)), cleaned_texts
