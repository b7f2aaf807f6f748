"""The block of suffix sort input held by one task, at each recursion level.

Level 0 is the text. Each subsequent level samples the positions that are not multiples of three,
so level k has 2**k interleaved strings whose positions are 3**k bytes apart. They are stored in
row-major order: the position after ``i`` is ``i + 2**k``. A symbol covers two positions of text, so
a triple consists of the symbols at row offsets 0, 2 and 4.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    RaggedArray,
    columns_to_numpy,
    uint64_windows,
    concat_ranges,
)
from rollbook.llm.parcels import build_records

BLOCKS_SCHEMA = "bucket long, block binary"

# Symbols at levels 0 and 1 (two and six bytes) fit in an integer and need no lexicographic naming.
PACKED_LEVELS = 2

_PIECE_DTYPE = np.dtype(
    [(name, "i8") for name in ("doc_id", "start", "offset", "size", "step")]
)
_HEADER_FORMAT = "<4q"


def symbol_bytes(level: int) -> int:
    return 2 * 3**level


@dataclass(frozen=True)
class Block:
    """Concatenated pieces, with their text or lexicographic names and the next level's ranks."""

    number: int
    pieces: np.ndarray
    content: np.ndarray
    sample_ranks: np.ndarray

    @classmethod
    def of_pieces(cls, number: int, batch: pa.RecordBatch, period: int) -> Block:
        """Concatenate pieces and pad to whole periods. Sorting by group improves compression."""
        batch = batch.sort_by("group")
        text = RaggedArray.of_bytes(batch["bytes"])
        columns = {name: batch[name].to_numpy() for name in ("doc_id", "start", "step")}
        pieces = build_records(
            _PIECE_DTYPE, len(text), offset=text.starts, size=text.sizes, **columns
        )
        padding = _padded_length(pieces, period) - len(text.values)
        return cls(
            number, pieces, np.pad(text.values, (0, padding)), np.zeros(0, np.uint8)
        )

    @classmethod
    def load(cls, batch: pa.RecordBatch) -> Block:
        """Deserialize the single non-null block in a bucket's rows."""
        payload = batch["block"].drop_null()[0].as_py()
        piece_bytes, content_bytes, symbol_size, rank_size = struct.unpack_from(
            _HEADER_FORMAT, payload
        )
        arrays = np.frombuffer(
            payload, np.uint8, offset=struct.calcsize(_HEADER_FORMAT)
        )
        pieces, content, ranks = np.split(
            arrays, [piece_bytes, piece_bytes + content_bytes]
        )
        content = content.view(f"u{symbol_size}")
        ranks = ranks.view(f"u{rank_size}")
        return cls(
            batch["bucket"][0].as_py(), pieces.view(_PIECE_DTYPE), content, ranks
        )

    def as_row(self) -> pa.RecordBatch:
        pieces, content, ranks = arrays = self.pieces, self.content, self.sample_ranks
        sizes = pieces.nbytes, content.nbytes, content.itemsize, ranks.itemsize
        payload = b"".join([struct.pack(_HEADER_FORMAT, *sizes), *arrays])
        return pa.record_batch({"bucket": [self.number], "block": [payload]})

    def symbols(self, level: int) -> np.ndarray:
        if level >= PACKED_LEVELS:
            return self.content
        if level:
            return take_sampled(
                uint64_windows(self.content) >> (64 - 8 * symbol_bytes(level)), 0
            )
        pairs = self.content.astype(np.uint16) << 8
        pairs[:-1] |= self.content[1:]
        return pairs

    def needed(self, level: int, depth: int, period: int) -> np.ndarray:
        """Return a mask of the positions needed to rank suffixes of at least ``depth`` bytes."""
        mask = np.zeros(_padded_length(self.pieces, period), bool)
        counts = np.maximum((self.pieces["size"] - depth) // self.pieces["step"] + 1, 0)
        offsets, steps = (
            np.repeat(self.pieces[name], counts) for name in ("offset", "step")
        )
        mask[offsets + concat_ranges(0, counts) * steps] = True
        for prior_level in range(level):
            stride = 2**prior_level
            mask = take_sampled(
                mask | np.roll(mask, stride) | np.roll(mask, 2 * stride), prior_level
            )
        return mask

    def origins(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map text positions to their document IDs and byte offsets within those documents."""
        pieces = self.pieces[
            np.searchsorted(self.pieces["offset"], positions, "right") - 1
        ]
        return pieces["doc_id"].copy(), pieces["start"] + positions - pieces["offset"]


def _padded_length(pieces: np.ndarray, period: int) -> int:
    return (int(pieces["size"].sum()) // period + 2) * period


def take_sampled(values: np.ndarray, level: int) -> np.ndarray:
    """Return the values at the positions sampled for the next level."""
    return _sampled_rows(values, level).copy().view(values.dtype)


def scatter_sampled(values: np.ndarray, level: int) -> np.ndarray:
    """Scatter the next level's values back to the sampled positions, zero-filling the rest."""
    restored = np.zeros(len(values) // 2 * 3, values.dtype)
    rows = _sampled_rows(restored, level)
    rows[:] = values.view(rows.dtype)
    return restored


def _sampled_rows(values: np.ndarray, level: int) -> np.ndarray:
    """View the last two of every three rows as one item; numpy is slow to copy short rows."""
    row_bytes = values.itemsize * 2**level
    return values.view([("skipped", f"V{row_bytes}"), ("kept", f"V{2 * row_bytes}")])[
        "kept"
    ]


def look_ahead(values: np.ndarray, n_rows: int, level: int) -> np.ndarray:
    """Return the value ``n_rows`` rows after each position; arbitrary past the end of a piece."""
    return np.roll(values, -n_rows * 2**level)
