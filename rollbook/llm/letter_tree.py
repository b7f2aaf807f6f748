"""A k-d tree over the letter count vectors of words.

Letters are bucketed into 32 dimensions by code point, and counts are capped at four. Neither step
can increase an L1 distance, so range searches have no false negatives. Counts are unary-encoded
with four bits per dimension. A bounding box is then the bitwise AND and OR of its vectors, and the
distance to it is a popcount.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import RaggedArray, sizes_to_bounds, run_bounds, stable_argsort

_AXES = 32
_LEVELS = 4
_BITS = _AXES * _LEVELS


def to_code_points(words: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each word."""
    text = RaggedArray.of_bytes(words).values.tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return RaggedArray(code_points, sizes_to_bounds(pc.utf8_length(words).to_numpy()))


def letter_count_vectors(words: RaggedArray) -> np.ndarray:
    """Return each word's letter counts, packed into a row of two 64-bit integers."""
    counts = np.bincount(
        words.owners() * _AXES + words.values % _AXES, None, len(words) * _AXES
    )
    return _pack_bits((counts[:, None] > np.arange(_LEVELS)).reshape(-1, _BITS))


@dataclass(frozen=True)
class LetterTree:
    """A k-d tree storing each node's bounding box, split bit and left child (-1 for a leaf).

    The right child follows the left and has the split bit set. ``leaf_of`` maps each indexed vector
    to its leaf.
    """

    lows: np.ndarray
    highs: np.ndarray
    planes: np.ndarray
    children: np.ndarray
    leaf_of: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, leaf_size: int = 1) -> LetterTree:
        """Build the tree one level at a time, choosing the most balanced split for each node."""
        node_ids = np.zeros(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        levels, n_nodes = [], 1
        while len(rows):
            node_vectors = RaggedArray(vectors[rows], run_bounds(node_ids[rows]))
            bits = np.unpackbits(node_vectors.values.view(np.uint8), axis=1)
            right_sizes = np.add.reduceat(bits, node_vectors.starts, dtype=np.int32)
            min_child_sizes = np.minimum(
                right_sizes, node_vectors.sizes.astype(np.int32)[:, None] - right_sizes
            )
            planes = min_child_sizes.argmax(axis=1)
            should_split = min_child_sizes.any(axis=1) & (
                node_vectors.sizes > leaf_size
            )
            children = np.where(
                should_split, n_nodes + 2 * (np.cumsum(should_split) - 1), -1
            )
            bbox = (
                op.reduceat(node_vectors.values, node_vectors.starts)
                for op in (np.bitwise_and, np.bitwise_or)
            )
            levels.append((*bbox, planes, children))
            n_nodes += 2 * np.count_nonzero(should_split)

            active = np.flatnonzero(np.repeat(should_split, node_vectors.sizes))
            rows = rows[active]
            parents = node_vectors.owners()[active]
            node_ids[rows] = children[parents] + bits[active, planes[parents]]
            rows = rows[stable_argsort(node_ids[rows])]
        return cls(*map(np.concatenate, zip(*levels)), node_ids)

    def widened(self) -> LetterTree:
        """Expand bounding boxes to the splitting planes, so any vector falls in exactly one leaf."""
        lows = np.zeros_like(self.lows)
        highs = ~np.zeros_like(self.highs)
        masks = _pack_bits(np.eye(_BITS, dtype=bool))
        for node in np.flatnonzero(self.children >= 0):
            child = self.children[node]
            mask = masks[self.planes[node]]
            lows[child], lows[child + 1] = lows[node], lows[node] | mask
            highs[child], highs[child + 1] = highs[node] & ~mask, highs[node]
        return replace(self, lows=lows, highs=highs, leaf_of=self.leaf_of[:0])

    def search(
        self, vectors: np.ndarray, extra: int, lacking: int
    ) -> tuple[np.ndarray, ...]:
        """Run a range search and return parallel arrays of query indices and matching leaves.

        A leaf matches if the query is at most ``extra`` letters above its bounding box and at most
        ``lacking`` letters below it.
        """
        query_ids = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        matches = [(query_ids[:0], nodes[:0])]
        while len(query_ids):
            queries = vectors.take(query_ids, axis=0)
            n_extra = _bit_counts(queries & ~self.highs.take(nodes, axis=0))
            n_missing = _bit_counts(self.lows.take(nodes, axis=0) & ~queries)
            in_range = (n_extra <= extra) & (n_missing <= lacking)
            children = self.children[nodes]
            leaf_hits = np.flatnonzero(in_range & (children < 0))
            active = np.flatnonzero(in_range & (children >= 0))
            matches.append((query_ids[leaf_hits], nodes[leaf_hits]))
            query_ids = np.tile(query_ids[active], 2)
            left_children = children[active]
            nodes = np.append(left_children, left_children + 1)
        return tuple(map(np.concatenate, zip(*matches)))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _bit_counts(vectors: np.ndarray) -> np.ndarray:
    return np.add(*np.bitwise_count(vectors).T)
