"""Byte-pair encoding expressed as a compatibility check on adjacent pieces.

A piece sequence is the greedy BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text: the first merge across a boundary would also occur in that pair alone. The
encoding is therefore the unique lattice path on which all adjacent pieces are compatible, and a
best-path search finds it without applying merges to the text.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from rollbook.llm.pieces import Vocabulary

_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 20


class MergeRules:
    """Checks whether two pieces can be adjacent by replaying their merge histories."""

    def __init__(self, vocabulary: Vocabulary):
        piece_ids = vocabulary.pieces()
        ranks = np.unique(-vocabulary.scores, return_inverse=True)[1].tolist()
        # Reserve an extra id for the start of a text. Like a byte piece, it never merges.
        self._ids = len(vocabulary) + 1
        self.reachable = np.ones(len(vocabulary), bool)
        histories = [
            [(_NO_MERGE_RANK, piece_id, piece_id)] for piece_id in range(self._ids)
        ]
        pair_ranks = {self._ids**2: _NO_MERGE_RANK}
        for piece, piece_id in piece_ids.items():
            histories[piece_id], self.reachable[piece_id] = _replay_merges(
                piece, piece_ids, ranks
            )
            for i in range(1, len(piece)):
                if piece[:i] in piece_ids and piece[i:] in piece_ids:
                    pair_ranks[
                        piece_ids[piece[:i]] * self._ids + piece_ids[piece[i:]]
                    ] = ranks[piece_id]

        self._history_starts = np.cumsum([0, *map(len, histories)])
        steps = np.array([step for history in histories for step in history], np.int32)
        self._next_rank, self._leftmost, self._rightmost = steps.T.copy()
        self._joined_pairs, self._join_ranks = np.array(
            sorted(pair_ranks.items())
        ).T.copy()
        self._memo = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_memo": None}

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each concatenated pair as the same two pieces."""
        if self._memo is None:
            self._memo = np.full(1 << _CACHE_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * self._ids + right
        slots = (pair_keys * 0x5851F42D4C957F2D >> 32) & ((1 << _CACHE_BITS) - 1)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << 1 | self._replay(*np.divmod(new_keys, self._ids))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges by rank, leftmost first on ties; check that none crosses the boundary."""
        is_compatible = np.ones(len(left), bool)
        pairs, left, right = np.arange(len(left)), *self._history_starts[[left, right]]
        while len(pairs):
            boundary_keys = (
                self._rightmost[left].astype(np.int64) * self._ids
                + self._leftmost[right]
            )
            idx = np.searchsorted(self._joined_pairs, boundary_keys)
            boundary_rank = np.where(
                self._joined_pairs[idx] == boundary_keys,
                self._join_ranks[idx],
                _NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible


def _replay_merges(
    piece: str, piece_ids: dict[str, int], ranks: list[int]
) -> tuple[list[tuple[int, int, int]], bool]:
    """Run BPE on a piece's characters and return its merge history and whether it is reachable.

    Each history entry is (next merge rank, leftmost id, rightmost id) before that merge. A piece is
    reachable if the merges produce it; an unreachable piece never appears in an encoding.
    """
    parts, history = list(piece), []
    while True:
        merged_ids = (piece_ids.get(left + right) for left, right in pairwise(parts))
        merges = [
            (ranks[piece_id], i)
            for i, piece_id in enumerate(merged_ids)
            if piece_id is not None
        ]
        rank, i = min(merges, default=(_NO_MERGE_RANK, 0))
        history.append(
            (
                rank,
                piece_ids.get(parts[0], len(ranks)),
                piece_ids.get(parts[-1], len(ranks)),
            )
        )
        if not merges:
            return history, len(parts) == 1
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
