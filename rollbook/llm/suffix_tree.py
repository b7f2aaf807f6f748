"""The suffix subtree under a set of prefixes, truncated at a fixed depth."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import RaggedArray, run_start_mask, stable_argsort


@dataclass(frozen=True)
class Subtree:
    """Sorted ``leaves`` and their longest common prefix (LCP) array, ``forks``.

    Together they define the compacted tree: an internal node is a maximal run of leaves in which
    every adjacent pair has an LCP of at least the node's depth.
    """

    leaves: np.ndarray
    forks: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> Subtree:
        """Build the tree over the rows of ``symbols`` top-down, one level at a time.

        A suffix that no longer shares an edge becomes a leaf, and its remaining symbols are skipped.
        """
        leaves = np.arange(len(symbols))
        lcp = np.zeros(len(symbols), np.int32)
        active = np.arange(len(symbols))
        for depth, column in enumerate(symbols.T):
            nodes = np.cumsum(lcp[active] < depth)
            labels = column[leaves[active]]
            order = np.argsort(labels)
            order = order[stable_argsort(nodes[order])]
            leaves[active] = leaves[active[order]]
            same_edge = ~run_start_mask(nodes, labels[order])
            lcp[active[same_edge]] = depth + 1
            active = active[same_edge | np.roll(same_edge, -1)]
        return cls(leaves, lcp)

    def deep_nodes(self, depth: int) -> RaggedArray:
        """Return the leaves of each topmost internal node at ``depth`` (must be > 0) or deeper."""
        matches_prev = self.forks >= depth
        leaf_idx = np.flatnonzero(matches_prev | np.roll(matches_prev, -1))
        return RaggedArray(
            self.leaves[leaf_idx],
            np.append(np.flatnonzero(~matches_prev[leaf_idx]), len(leaf_idx)),
        )
