"""Partition a corpus's word suffixes by variable-length prefix into groups that fit in memory.

This is the vertical partitioning of ERA (Mansour et al., VLDB 2011). A rare first word is a
sufficient prefix. A hot prefix, one shared by too many suffixes, is extended word by word until it
is no longer hot, and many infrequent prefixes share a group. Suffixes with the same prefix are
therefore always co-located.

Prefix frequencies are estimated from a sample of the suffixes, which only affects group assignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from rollbook.llm.arrays import RaggedArray, portions, splitmix64
from rollbook.llm.corpus import settle
from rollbook.llm.words import non_whitespace_mask, extract_runs, hash_words
from rollbook.llm.workers import with_memory_release
from rollbook.sources.scratch import release

_BYTES_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 1 << 18
_PREFIXES_PER_GROUP = 8
_SAMPLES_PER_PREFIX = 32


@dataclass(frozen=True)
class Suffixes:
    """Suffixes as indices (``places``) into hashed words, with document IDs and word offsets."""

    words: np.ndarray
    places: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def take(self, indices: np.ndarray) -> Suffixes:
        return Suffixes(
            self.words,
            self.places[indices],
            self.doc_ids[indices],
            self.starts[indices],
        )

    def fingerprints(
        self, first: int, stop: int, before: np.ndarray | int = 0
    ) -> np.ndarray:
        """Hash each suffix's words from ``first`` to ``stop``, seeded with the hash ``before``."""
        for depth in range(first, stop):
            before = splitmix64(self.words[depth:].take(self.places) + before)
        return before


def iter_suffixes(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[Suffixes]:
    """Yield all suffixes of at least ``depth`` words in batches of bounded size."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        texts = RaggedArray.of_bytes(batch["text"])
        for rows in portions(texts.sizes, _BYTES_PER_BATCH):
            words, bounds = extract_runs(
                texts[rows], non_whitespace_mask(texts[rows].values)
            )
            for offset in range(0, len(words), _WORDS_PER_BATCH):
                chunk_bounds = np.clip(bounds, offset, offset + _WORDS_PER_BATCH)
                doc_idx = np.repeat(
                    np.arange(len(chunk_bounds) - 1), np.diff(chunk_bounds)
                )
                positions = np.flatnonzero(
                    np.arange(offset, chunk_bounds[-1]) + depth <= bounds[1:][doc_idx]
                )
                doc_idx = doc_idx[positions]
                hashes = hash_words(words[offset : offset + _WORDS_PER_BATCH + depth])
                yield Suffixes(
                    hashes,
                    positions,
                    doc_ids[rows][doc_idx],
                    offset + positions - bounds[doc_idx],
                )


@dataclass(frozen=True)
class PrefixPlan:
    """Prefixes span ``shortest`` to ``depth`` words and are extended while hot (in ``crowded``)."""

    shortest: int
    depth: int
    crowded: np.ndarray
    groups: int
    has_crowded_windows: bool

    def prefixes(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash, and the indices of those still hot at full length."""
        prefixes = suffixes.fingerprints(0, self.shortest)
        hot_idx = np.flatnonzero(self._is_crowded(prefixes))
        for length in range(self.shortest, self.depth):
            extended = suffixes.take(hot_idx).fingerprints(
                length, length + 1, prefixes[hot_idx]
            )
            prefixes[hot_idx] = extended
            hot_idx = hot_idx[self._is_crowded(extended)]
        return prefixes, hot_idx

    def _is_crowded(self, prefixes: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.zeros(len(prefixes), bool)
        return (
            self.crowded.take(np.searchsorted(self.crowded, prefixes), mode="clip")
            == prefixes
        )


def plan_groups(
    docs: DataFrame, depth: int, suffixes_per_group: int, max_prefixes: int
) -> PrefixPlan:
    """Find the hot prefixes of all lengths in one pass.

    At most ``max_prefixes`` are kept. If there are more, the minimum prefix length is raised so
    that the omitted ones are never looked up.
    """
    rate = min(1.0, _SAMPLES_PER_PREFIX * _PREFIXES_PER_GROUP / suffixes_per_group)
    sampled = docs.mapInArrow(
        with_memory_release(partial(_sample_prefixes, depth, rate)),
        "words long, prefix long",
    )
    sizes = settle(
        sampled.groupBy("words", "prefix").agg((F.count("*") / rate).alias("size"))
    )
    is_hot = col("size") > suffixes_per_group / _PREFIXES_PER_GROUP
    stats_by_length = (
        sizes.groupBy("words").agg(count_if(is_hot), F.sum("size")).collect()
    )

    min_length, n_hot = depth, 0
    for length, count, _ in sorted(stats_by_length, reverse=True):
        if (n_hot := n_hot + count) <= max_prefixes:
            min_length = length
    candidates = sizes.filter(is_hot & (col("words") >= min_length))
    hot_prefixes = (
        candidates.orderBy(desc("size"), "prefix").limit(max_prefixes).toArrow()
    )
    release(sizes)
    return PrefixPlan(
        min_length,
        depth,
        np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64)),
        math.ceil(
            max((total for *_, total in stats_by_length), default=1)
            / suffixes_per_group
        ),
        depth in hot_prefixes["words"].to_numpy(),
    )


def _sample_prefixes(
    depth: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample suffixes by a hash of their position and yield their prefixes of every length."""
    for suffixes in iter_suffixes(batches, depth):
        doc_ids = suffixes.doc_ids.view(np.uint64)
        starts = suffixes.starts.view(np.uint64)
        hashes = splitmix64(splitmix64(doc_ids) + starts)
        sampled = suffixes.take(np.flatnonzero(hashes <= rate * 2.0**64))
        prefixes = [0]
        for length in range(depth):
            prefixes.append(sampled.fingerprints(length, length + 1, prefixes[-1]))
        yield pa.record_batch(
            {
                "words": np.repeat(np.arange(1, depth + 1), len(sampled)),
                "prefix": np.concatenate(prefixes[1:]).view(np.int64),
            }
        )
