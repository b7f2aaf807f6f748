"""NumPy and Arrow helpers for vectorized processing of texts and groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total size at most ``limit``; a larger item gets its own."""
    bounds = sizes_to_bounds(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort integers stably, using the narrowest dtype so that small ranges get a radix sort."""
    if not len(keys):
        return np.zeros(0, np.int64)
    keys = keys - keys.min()
    return np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """View the 8 bytes at each offset as a big-endian uint64, preserving lexicographic order."""
    padded = np.concatenate([data.astype(np.uint8, copy=False), np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` bytes (at least 8) by combining shorter ones pairwise.

    Only the initial 8-byte windows go through SplitMix64. Each round multiplies the left hash by
    a round-specific odd factor before adding the right hash.
    """
    hashes = splitmix64(uint64_windows(data)[: max(len(data) - 7, 0)].astype(np.uint64))
    window_size = 8
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = hashes[:-step] * (
            splitmix64(np.array([window_size], np.uint64)) << 3 | 3
        )
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return hashes ^ (hashes >> 32)


@dataclass(frozen=True)
class RaggedArray:
    """Lists or byte strings stored contiguously: item i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """View an Arrow string or binary array as bytes, treating nulls as empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_strings(cls, strings: Sequence[bytes]) -> RaggedArray:
        sizes = np.fromiter(map(len, strings), np.int64)
        return cls(np.frombuffer(b"".join(strings), np.uint8), sizes_to_bounds(sizes))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """View an Arrow array of numeric lists, treating null lists as empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)
        )

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> RaggedArray:
        return cls(values[concat_ranges(starts, sizes)], sizes_to_bounds(sizes))

    @classmethod
    def joined(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls(
            values, sizes_to_bounds(np.concatenate([part.sizes for part in parts]))
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, item_slice: slice) -> RaggedArray:
        start, stop, _ = item_slice.indices(len(self))
        bounds = self.bounds[start : stop + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent item index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.bounds[indices]
        return RaggedArray.of_slices(
            self.values, starts, self.bounds[1:][indices] - starts
        )

    def portions(self, limit: int) -> Iterator[RaggedArray]:
        """Yield chunks of whole items with at most ``limit`` values, unless one item has more."""
        return (self[item_slice] for item_slice in portions(self.sizes, limit))

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return the per-item sums of ``addends``, which has one entry per value."""
        sums = np.zeros((len(self), *addends.shape[1:]), addends.dtype)
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(addends, self.starts[is_nonempty])
        return sums

    def as_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def as_lists(self, null_mask: pa.Array | None = None) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values, mask=null_mask
        )


def columns_to_numpy(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``keys`` so that no group spans a batch boundary."""
    buffered: list[pa.RecordBatch] = []
    current_key = None
    for batch in filter(len, batches):
        key_columns = columns_to_numpy(batch, *keys)
        last_key = [column[-1] for column in key_columns]
        if last_key != current_key:
            last_group_start = run_bounds(*key_columns)[-2]
            if buffered or last_group_start:
                yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
            current_key = last_key
            batch = batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group from batches sorted by ``keys``."""
    for batch in align_batches_to_groups(batches, *keys):
        for start, stop in pairwise(run_bounds(*columns_to_numpy(batch, *keys))):
            yield batch[start:stop]
