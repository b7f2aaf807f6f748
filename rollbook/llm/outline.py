"""A two-level lattice for very long words that preserves every path.

A lattice is processed one byte at a time, vectorised across words, so a single very long word has
no parallelism. Such words are split into chunks of a few hundred bytes. A path crosses each chunk
boundary with one piece, and the segment between two such pieces is short enough to process like an
ordinary word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rollbook.llm.arrays import (
    RaggedArray,
    portions,
    concat_ranges,
    run_bounds,
    stable_argsort,
)
from rollbook.llm.pieces import LATTICE_BYTES, Lattice, Vocabulary
from rollbook.llm.words import dictionary_encode_words

CHUNK_BYTES = 256

_LANE_BYTES_PER_BATCH = 1 << 21


class CondensedLattice:
    """A ``lattice`` of boundary-crossing pieces and segments. Segment ids follow the piece ids."""

    def __init__(self, vocabulary: Vocabulary, words: RaggedArray):
        self._vocabulary = vocabulary
        self._text = words.values
        max_piece_bytes = vocabulary.reach
        chunk_bytes = max(CHUNK_BYTES, 2 * max_piece_bytes)
        word_indices = np.arange(len(words))
        start_nodes = words.starts + word_indices
        end_nodes = words.bounds[1:] + word_indices
        split_counts = np.maximum(words.sizes // chunk_bytes - 1, 0)
        split_to_word = np.repeat(word_indices, split_counts)
        splits = (
            start_nodes[split_to_word] + concat_ranges(1, split_counts) * chunk_bytes
        )

        spans = splits - split_to_word - max_piece_bytes, np.full_like(
            splits, 2 * max_piece_bytes
        )
        contexts = RaggedArray.of_slices(self._text, *spans)
        split_indices, pieces, bytes_before, bytes_after = vocabulary.crossings(
            contexts, max_piece_bytes
        )
        crossing_starts = splits[split_indices] - bytes_before
        crossing_ends = splits[split_indices] + bytes_after

        # A lane is the byte range from one entry node of a chunk through all of its exit nodes.
        entries = np.union1d(start_nodes, crossing_ends)
        exits = np.union1d(end_nodes, crossing_starts)
        chunks = np.searchsorted(np.union1d(start_nodes, splits), entries, "right") - 1
        first_exit = np.searchsorted(exits, entries)
        stop_exit = np.searchsorted(
            exits, np.union1d(splits, end_nodes)[chunks], "right"
        )
        self._lane_starts = entries - np.searchsorted(end_nodes, entries)
        self._lane_sizes = exits[stop_exit - 1] - entries
        lane_exits = RaggedArray.of_slices(exits, first_exit, stop_exit - first_exit)
        segment_starts = entries[lane_exits.owners()]
        self._stretches = RaggedArray(
            lane_exits.values - segment_starts, lane_exits.bounds
        )

        sources = np.append(crossing_starts, segment_starts)
        targets = np.append(crossing_ends, lane_exits.values)
        offsets = sources - start_nodes[np.searchsorted(end_nodes, sources)]
        order = stable_argsort(offsets)
        nodes = np.union1d(entries, exits)
        self.lattice = Lattice(
            *(
                np.searchsorted(nodes, n)
                for n in (start_nodes, end_nodes, sources[order], targets[order])
            ),
            np.append(pieces, len(vocabulary) + np.arange(len(self)))[order],
            run_bounds(offsets[order]),
        )

    def __len__(self) -> int:
        return len(self._stretches.values)

    def stretches(self) -> Iterator[tuple[Lattice, np.ndarray, np.ndarray]]:
        """Yield (piece-level lattice, segment indices, end nodes) for each batch of segments."""
        for batch in portions(self._lane_sizes, _LANE_BYTES_PER_BATCH):
            lanes = RaggedArray.of_slices(
                self._text, self._lane_starts[batch], self._lane_sizes[batch]
            )
            lanes, lane_codes = dictionary_encode_words(
                lanes, np.array([0, len(lanes)])
            )
            sizes = self._stretches[batch]
            first_segment = self._stretches.bounds[batch.start]
            lane_ids = lane_codes.values[sizes.owners()]
            for sub_batch in portions(lanes.sizes, LATTICE_BYTES):
                lattice = self._vocabulary.lattice(lanes[sub_batch])
                segments = np.flatnonzero(
                    (lane_ids >= sub_batch.start) & (lane_ids < sub_batch.stop)
                )
                end_nodes = (
                    lattice.firsts[lane_ids[segments] - sub_batch.start]
                    + sizes.values[segments]
                )
                yield lattice, first_segment + segments, end_nodes
