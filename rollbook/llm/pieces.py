"""A fixed SentencePiece vocabulary and the lattice of all word segmentations it allows."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from rollbook.llm.arrays import RaggedArray, sizes_to_bounds, run_bounds, stable_argsort

DEFAULT_MODEL = "piece_bpe_32k.model"
LATTICE_BYTES = 1 << 17

_SPACE = ord(" ")
_SPACE_MARK = "▁"


def default_model_path() -> str:
    """Return the path of the default model under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def with_leading_space(texts: RaggedArray) -> RaggedArray:
    """Prepend a space to each non-empty text so its first word is encoded like the rest."""
    is_nonempty = texts.sizes > 0
    values = np.insert(texts.values, texts.starts[is_nonempty], _SPACE)
    return RaggedArray(values, texts.bounds + sizes_to_bounds(is_nonempty))


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space that follows a non-space byte. No piece crosses these boundaries."""
    is_space = data == _SPACE
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = is_space[1:] & ~is_space[:-1]
    return starts


def split_into_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split texts before each run of spaces; return the words and each text's word offsets."""
    starts = word_start_mask(texts.values)
    starts[texts.bounds] = True
    bounds = np.flatnonzero(starts)
    return RaggedArray(texts.values, bounds), np.searchsorted(bounds, texts.bounds)


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of words: nodes are byte positions, edges are pieces.

    Word w has the nodes ``firsts[w]`` to ``lasts[w]``. Edges are sorted by start offset within
    their word, and edges in the same step have distinct target nodes.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    step_bounds: np.ndarray

    @property
    def nodes(self) -> int:
        return int(self.lasts.max(initial=-1)) + 1

    def steps(
        self, backwards: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sources, targets and pieces, advancing all words by one byte at a time."""
        steps = list(pairwise(self.step_bounds.tolist()))
        for start, stop in reversed(steps) if backwards else steps:
            yield self.sources[start:stop], self.targets[start:stop], self.pieces[
                start:stop
            ]


class Vocabulary:
    """Pieces and their scores, plus 256 byte-fallback pieces for out-of-vocabulary characters."""

    def __init__(
        self,
        pieces: Mapping[str, int],
        byte_ids: Sequence[int],
        scores: Sequence[float],
        is_unigram: bool,
    ):
        self.scores = np.array(scores, np.float64)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.is_unigram = is_unigram

        piece_bytes = [b""] * len(scores)
        for piece, piece_id in pieces.items():
            if " " in piece.lstrip(" "):
                raise ValueError(f"the piece {piece!r} reaches across words")
            piece_bytes[piece_id] = piece.encode()
        self._build_trie(
            {piece_bytes[piece_id]: piece_id for piece_id in pieces.values()}
        )
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self.spellings = RaggedArray.of_strings(piece_bytes)
        self.reach = max(4, int(self.spellings.sizes.max()))
        self._is_character = np.zeros(len(scores), bool)
        self._is_character[
            [piece_id for piece, piece_id in pieces.items() if len(piece) == 1]
        ] = True

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Load a BPE or unigram model. It must have byte fallback and must not normalise text."""
        model = SentencePieceProcessor(
            model_file=os.fspath(path or default_model_path())
        )
        ids = range(model.get_piece_size())
        byte_ids = [piece_id for piece_id in ids if model.is_byte(piece_id)]
        probe = " Ａ  é\n"
        if len(byte_ids) != 256 or model.normalize(probe) != f" {probe}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, piece, *special_flags in zip(
                ids,
                model.id_to_piece(list(ids)),
                *(check(list(ids)) for check in special_checks),
            )
            if not any(special_flags)
        }
        return cls(pieces, byte_ids, model.get_score(list(ids)), _is_unigram(model))

    def __len__(self) -> int:
        return len(self.scores)

    def pieces(self) -> dict[str, int]:
        """Return a piece-to-id mapping, excluding byte and control pieces."""
        fallback_ids = set(self.byte_ids.tolist())
        indexed_pieces = enumerate(self.spellings.as_binary().to_pylist())
        return {
            text.decode(): i
            for i, text in indexed_pieces
            if text and i not in fallback_ids
        }

    def _build_trie(self, piece_ids: Mapping[bytes, int]) -> None:
        """Build a double-array trie, where a node's child for a byte is ``base[node] + byte``."""
        children = defaultdict(set)
        for piece in piece_ids:
            for end, byte in enumerate(piece):
                children[piece[:end]].add(byte)
        size = 2 * 256 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in children.values()
        )
        self._base = np.zeros(size, np.int32)
        self._parent, self._piece = np.full(size, -1, np.int32), np.full(
            size, -1, np.int32
        )
        nodes, next_free = {b"": 0}, 256
        for prefix, next_bytes in children.items():
            base = self._base[nodes[prefix]] = next_free - min(next_bytes)
            next_free = base + max(next_bytes) + 1
            for byte in next_bytes:
                nodes[prefix + bytes([byte])] = base + byte
                self._parent[base + byte] = nodes[prefix]
        self._piece[[nodes[piece] for piece in piece_ids]] = list(piece_ids.values())

    def lattice(self, words: RaggedArray) -> Lattice:
        """Build the lattice with a vectorised trie traversal from every byte offset."""
        data, byte_to_word = words.values, words.owners()
        is_known_char = np.zeros(len(data), bool)
        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        depth = 0
        remaining_bytes = words.bounds[1:][byte_to_word] - starts
        while len(starts):
            children = self._base.take(nodes) + data[depth:][starts]
            depth += 1
            matched = np.flatnonzero(self._parent.take(children) == nodes)
            starts, nodes = starts[matched], children[matched]
            pieces = self._piece.take(nodes)
            terminals = np.flatnonzero(pieces >= 0)
            piece_starts = starts[terminals]
            pieces = pieces[terminals]
            edges.append((piece_starts, piece_starts + depth, pieces))
            char_starts = piece_starts[self._is_character.take(pieces)]
            is_known_char[char_starts + np.arange(depth)[:, None]] = True
            active = np.flatnonzero(remaining_bytes[starts] > depth)
            starts, nodes = starts[active], nodes[active]
        unknown = np.flatnonzero(~is_known_char)
        edges.append((unknown, unknown + 1, self.byte_ids[data[unknown]]))

        starts, ends, pieces = (np.concatenate(column) for column in zip(*edges))
        edge_to_word = byte_to_word[starts]
        offsets = starts - words.bounds[edge_to_word]
        order = stable_argsort(offsets)
        word_indices = np.arange(len(words))
        return Lattice(
            words.starts + word_indices,
            words.bounds[1:] + word_indices,
            (starts + edge_to_word)[order],
            (ends + edge_to_word)[order],
            pieces[order],
            run_bounds(offsets[order]),
        )

    def crossings(
        self, contexts: RaggedArray, split_offsets: np.ndarray | int
    ) -> np.ndarray:
        """Find the pieces covering the last byte before the split offset in each context.

        Each context extends ``reach`` bytes on either side of its split, where available. Returns
        four rows: context index, piece id, bytes before the split and bytes after the split.
        """
        lattice = self.lattice(contexts)
        context_indices = np.searchsorted(lattice.firsts, lattice.sources, "right") - 1
        splits = (lattice.firsts + split_offsets)[context_indices]
        edges = np.stack(
            [
                context_indices,
                lattice.pieces,
                splits - lattice.sources,
                lattice.targets - splits,
            ]
        )
        return edges[:, (edges[2] > 0) & (edges[3] >= 0)]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
