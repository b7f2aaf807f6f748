"""Build a prefix trie of conversations from their sorted, padded matrix of turn IDs.

In a sorted matrix, the conversations that share a node are consecutive rows. A row starts a node at
every depth from the first column in which it differs from the previous row, and ``reduceat`` over
those starts aggregates all nodes at once. Columns are processed in bands, each with only the rows
long enough to reach it, so one very long conversation does not inflate the padding of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import RaggedArray, sizes_to_bounds

_PADDING = -1
_BAND_COLUMNS = 1024


@dataclass(frozen=True)
class Trie:
    """A prefix trie. ``routes`` holds each conversation's node path; other arrays are per node.

    ``turn`` is the flat index of the node's last turn, in the first conversation that contains the
    node. The root is node 0 and its parent is -1.
    """

    routes: RaggedArray
    turn: np.ndarray
    depth: np.ndarray
    parent: np.ndarray
    n_convs: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved: np.ndarray

    @classmethod
    def of(
        cls, paths: RaggedArray, turn_sizes: np.ndarray, band_cells: int = 1 << 21
    ) -> Trie:
        """Build the trie from turn ID lists and turn sizes. Each list must start with the root ID."""
        turn_idx, is_start = map(
            np.concatenate, zip(*_iter_node_starts(paths, band_cells))
        )
        starts = np.flatnonzero(is_start)
        conv_idx = paths.owners()
        node_by_turn = np.empty(len(turn_idx), np.int64)
        node_by_turn[turn_idx] = np.cumsum(is_start) - 1
        node_turn = np.minimum.reduceat(turn_idx, starts)
        depth = node_turn - paths.bounds[conv_idx[node_turn]]
        parent = np.where(depth > 0, node_by_turn[node_turn - 1], -1)
        n_children = np.bincount(parent[1:], minlength=len(node_turn))

        def sum_subtrees(per_turn: np.ndarray) -> np.ndarray:
            prefix_sums = sizes_to_bounds(per_turn)
            suffix_sums = prefix_sums[paths.bounds[1:][conv_idx]] - prefix_sums[:-1]
            return np.add.reduceat(suffix_sums[turn_idx], starts)

        is_leaf = np.zeros(len(turn_idx), bool)
        duplicate_sizes = turn_sizes.astype(np.int64)
        is_leaf[node_turn], duplicate_sizes[node_turn] = n_children == 0, 0
        n_convs = np.diff(starts, append=len(turn_idx))
        totals = (
            n_convs,
            n_children,
            sum_subtrees(is_leaf),
            sum_subtrees(duplicate_sizes),
        )
        return cls(
            RaggedArray(node_by_turn, paths.bounds), node_turn, depth, parent, *totals
        )


def _iter_node_starts(
    paths: RaggedArray, band_cells: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat turn indices by depth, then sort order, with a mask of those that start a node."""
    rows = np.arange(len(paths))
    prefix_nodes = np.zeros(len(paths), np.int64)
    depth = 0
    lengths = paths.sizes
    while len(rows):
        remaining = lengths[rows] - depth
        width = min(remaining.max(), max(band_cells // len(rows), 1), _BAND_COLUMNS)
        turn_idx = paths.bounds[rows, None] + depth + np.arange(width)
        is_valid = np.arange(width) < remaining[:, None]
        # A row's current node represents all the columns before this band.
        ids = np.where(is_valid, paths.values.take(turn_idx, mode="clip"), _PADDING)
        matrix = np.column_stack([prefix_nodes, ids])
        order = np.lexsort(matrix.T[::-1])
        matrix = matrix[order]
        turn_idx = turn_idx[order]
        is_valid = is_valid[order]

        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        is_start = np.logical_or.accumulate(changed, axis=1)[:, 1:]
        yield turn_idx.T[is_valid.T], is_start.T[is_valid.T]
        has_more = remaining[order] > width
        rows = rows[order][has_more]
        prefix_nodes = np.cumsum(is_start[:, -1])[has_more]
        depth = depth + width
