"""Viterbi (max-plus) segmentation over the piece lattice, for whole texts and for chunks."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import RaggedArray, sizes_to_bounds
from rollbook.llm.merges import MergeRules
from rollbook.llm.pieces import (
    LATTICE_BYTES,
    Lattice,
    Vocabulary,
    split_into_words,
    with_leading_space,
    word_start_mask,
)
from rollbook.llm.words import dictionary_encode_words, gather_and_flatten


class BoundaryState(NamedTuple):
    """The piece containing the last byte before a chunk boundary, and its byte count on each side."""

    piece: int
    before: int
    after: int


class Segmenter:
    """Encodes and decodes batches of texts.

    For a unigram model, an edge's weight is its piece's score. For a BPE model, it is 0 if the piece
    is compatible with the previous one and -inf otherwise, which leaves only the greedy merge path.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.reach = vocabulary.reach
        self.start = BoundaryState(len(vocabulary), 0, 0)
        self._merges = None if vocabulary.is_unigram else MergeRules(vocabulary)
        self._weights = (
            np.where(self._merges.reachable, 0.0, -np.inf)
            if self._merges
            else vocabulary.scores
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the piece ids of UTF-8 texts."""
        return self._encode_words(with_leading_space(texts))

    def decode(self, ids: RaggedArray) -> list[str]:
        """Invert :meth:`encode`. Control ids produce no text, and invalid UTF-8 becomes U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.vocabulary))
        ids = RaggedArray(
            ids.values[in_vocab].astype(np.int32), sizes_to_bounds(in_vocab)[ids.bounds]
        )
        texts = (
            gather_and_flatten(ids, self.vocabulary.spellings).as_binary().to_pylist()
        )
        return [text.removeprefix(b" ").decode(errors="replace") for text in texts]

    def states(
        self, contexts: Sequence[tuple[bytes, bytes]]
    ) -> list[list[BoundaryState]]:
        """List the states at each boundary, given ``reach`` bytes on either side where available."""
        windows = RaggedArray.of_strings([before + after for before, after in contexts])
        edges = self.vocabulary.crossings(
            windows, [len(before) for before, _ in contexts]
        )
        states = [[] if before else [self.start] for before, _ in contexts]
        for boundary_idx, *state in sorted(edges.T.tolist()):
            states[boundary_idx].append(BoundaryState(*state))
        return states

    def transfers(
        self,
        chunks: Sequence[bytes],
        entries: list[list[BoundaryState]],
        exits: list[list[BoundaryState]],
    ) -> list[np.ndarray]:
        """Return each chunk's transfer matrix of best path weights from entry to exit states.

        Complete words in the middle of a chunk add a constant to every weight, so they are skipped.
        """
        trimmed_chunks = [self._outline(chunk) for chunk in chunks]
        chunk_entries = [
            (chunk_idx, state)
            for chunk_idx, states in enumerate(entries)
            for state in states
        ]
        texts = RaggedArray.of_strings(
            [
                trimmed_chunks[chunk_idx][state.after :]
                for chunk_idx, state in chunk_entries
            ]
        )
        weights, offset = [], 0
        for batch in texts.portions(LATTICE_BYTES):
            batch_entries, offset = chunk_entries[
                offset : offset + len(batch)
            ], offset + len(batch)
            lattice, best_weights, last_pieces = self._sweep(
                batch, np.array([state.piece for _, state in batch_entries])
            )
            pieces, bytes_before, _ = np.array(
                [state for chunk_idx, _ in batch_entries for state in exits[chunk_idx]]
            ).T
            nodes = (
                np.repeat(
                    lattice.lasts,
                    [len(exits[chunk_idx]) for chunk_idx, _ in batch_entries],
                )
                - bytes_before
            )
            allowed = self._may_follow(last_pieces[nodes], pieces)
            weights.append(
                np.where(allowed, best_weights[nodes] + self._weights[pieces], -np.inf)
            )
        shapes = [
            (len(entry_states), len(exit_states))
            for entry_states, exit_states in zip(entries, exits)
        ]
        flat_matrices = np.split(
            np.concatenate(weights), np.cumsum(np.prod(shapes, axis=1))[:-1]
        )
        return [matrix.reshape(shape) for matrix, shape in zip(flat_matrices, shapes)]

    def backtrace(
        self,
        chunks: list[bytes],
        entries: list[BoundaryState],
        exits: list[BoundaryState],
    ) -> RaggedArray:
        """Return each chunk's pieces after its entry state, up to and including its exit state."""
        first_words, remainders = [], []
        for chunk, entry_state, exit_state in zip(chunks, entries, exits):
            interior = chunk[entry_state.after : len(chunk) - exit_state.before]
            first_word_end = _word_bounds(interior)[1]
            first_words.append(interior[:first_word_end])
            remainders.append(interior[first_word_end:])
        prev_pieces = np.array([state.piece for state in entries])
        parts = [
            self._best_paths(RaggedArray.of_strings(first_words), prev_pieces),
            self._encode_words(RaggedArray.of_strings(remainders)),
            RaggedArray(
                np.array([state.piece for state in exits], np.int32),
                np.arange(len(exits) + 1),
            ),
        ]
        chunk_order = np.arange(3 * len(chunks)).reshape(3, -1).T.ravel()
        return gather_and_flatten(
            RaggedArray(chunk_order, 3 * np.arange(len(chunks) + 1)),
            RaggedArray.joined(parts),
        )

    def _outline(self, chunk: bytes) -> bytes:
        bounds = _word_bounds(chunk)
        bounds = bounds[(bounds >= self.reach) & (bounds <= len(chunk) - self.reach)]
        return chunk[: bounds[0]] + chunk[bounds[-1] :] if len(bounds) else chunk

    def _encode_words(self, texts: RaggedArray) -> RaggedArray:
        words, word_ids = dictionary_encode_words(*split_into_words(texts))
        return gather_and_flatten(
            word_ids, self._best_paths(words, np.full(len(words), self.start.piece))
        )

    def _may_follow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            self._merges.fit(prev_pieces, pieces)
            if self._merges
            else np.ones(len(pieces), bool)
        )

    def _sweep(
        self, words: RaggedArray, prev_pieces: np.ndarray
    ) -> tuple[Lattice, np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass to find each node's best weight and incoming piece."""
        lattice = self.vocabulary.lattice(words)
        best_weights = np.full(lattice.nodes, -np.inf)
        last_pieces = np.full(lattice.nodes, self.start.piece, np.int32)
        best_weights[lattice.firsts], last_pieces[lattice.firsts] = 0.0, prev_pieces
        for sources, targets, pieces in lattice.steps():
            weights = best_weights[sources] + self._weights.take(pieces)
            improved = np.flatnonzero(weights > best_weights[targets])
            improved = improved[
                self._may_follow(last_pieces[sources[improved]], pieces[improved])
            ]
            updated_nodes = targets[improved]
            best_weights[updated_nodes], last_pieces[updated_nodes] = (
                weights[improved],
                pieces[improved],
            )
        return lattice, best_weights, last_pieces

    def _best_paths(self, words: RaggedArray, prev_pieces: np.ndarray) -> RaggedArray:
        paths = [RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int64))]
        offset = 0
        piece_sizes = self.vocabulary.spellings.sizes
        for batch in words.portions(LATTICE_BYTES):
            lattice, _, last_pieces = self._sweep(
                batch, prev_pieces[offset : offset + len(batch)]
            )
            offset += len(batch)
            on_path = np.zeros(lattice.nodes, bool)
            nodes, start_nodes = lattice.lasts, lattice.firsts
            while len(nodes):
                active = nodes > start_nodes
                nodes = nodes[active]
                start_nodes = start_nodes[active]
                on_path[nodes] = True
                nodes = nodes - piece_sizes[last_pieces[nodes]]
            bounds = sizes_to_bounds(on_path)[np.append(lattice.firsts, lattice.nodes)]
            paths.append(RaggedArray(last_pieces[on_path], bounds))
        return RaggedArray.joined(paths)


@cache
def load_segmenter(path: str | os.PathLike | None = None) -> Segmenter:
    """Load a SentencePiece model file, by default the one in ``TOKENIZER_DIR``."""
    return Segmenter(Vocabulary.load(path))


def _word_bounds(text: bytes) -> np.ndarray:
    word_starts = np.flatnonzero(word_start_mask(np.frombuffer(text, np.uint8)))
    return np.concatenate([[0], word_starts, [len(text)]])
