"""Utilities for a distributed sample sort on composite unsigned integer keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from rollbook.llm.arrays import RaggedArray, uint64_windows, run_start_mask

KEY_SAMPLE_SCHEMA = "key binary"
MAX_BUCKETS = 1 << 20

_SAMPLES_PER_BUCKET = 32
_HEADROOM = 8


def argsort_keys(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return stable lexicographic sort indices and a mask of where each key starts in that order.

    A key's leading bits and row number are packed into one integer and sorted, which is several
    times faster than an argsort. Each later pass breaks ties using as many further bits as fit
    alongside the current rank.
    """
    row_idx = np.arange(len(columns[0]), dtype=np.uint64)
    row_bits = _max_bit_length(row_idx)
    remaining = [(column, _max_bit_length(column)) for column in reversed(columns)]
    packed = (
        _extend_prefixes(np.zeros_like(row_idx), 64 - row_bits, remaining, slice(None))
        << row_bits
        | row_idx
    )
    packed.sort()
    order = (packed & (2**row_bits - 1)).view(np.int64)
    is_run_start = run_start_mask(packed >> row_bits)
    while remaining and not is_run_start.all():
        ranks = np.cumsum(is_run_start, dtype=np.uint64)
        refined = _extend_prefixes(
            ranks, 64 - _max_bit_length(ranks[-1:]), remaining, order
        )
        tiebreak_order = np.argsort(refined, kind="stable")
        order = order.take(tiebreak_order)
        is_run_start = run_start_mask(refined.take(tiebreak_order))
    return order, is_run_start


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _extend_prefixes(
    prefixes: np.ndarray,
    free_bits: int,
    remaining: list[tuple[np.ndarray, int]],
    order: np.ndarray | slice,
) -> np.ndarray:
    """Append up to ``free_bits`` bits to the prefixes, consuming a stack of (column, bits left)."""
    while remaining and free_bits:
        column, bits = remaining.pop()
        consumed_bits = min(bits, free_bits)
        digits = column >> (bits - consumed_bits)
        digits &= 2**consumed_bits - 1
        prefixes <<= consumed_bits
        prefixes |= digits[order]
        free_bits -= consumed_bits
        if consumed_bits < bits:
            remaining.append((column, bits - consumed_bits))
    return prefixes


def sample_keys(
    columns: Sequence[np.ndarray], bucket_rows: float, seed: int
) -> pa.RecordBatch:
    """Sample enough keys to choose splitters for buckets of about ``bucket_rows`` rows."""
    random_values = np.random.default_rng(seed).random(len(columns[0]), np.float32)
    sample_idx = np.flatnonzero(random_values < _SAMPLES_PER_BUCKET / bucket_rows)
    keys = _encode_sortable_keys([column[sample_idx] for column in columns])
    bounds = np.arange(len(keys) + 1) * keys.itemsize
    return pa.record_batch(
        {"key": RaggedArray(keys.view(np.uint8), bounds).as_binary()}
    )


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioner that reserves ranks per bucket, so buckets can be ranked independently."""

    splitters: np.ndarray
    capacity: int
    _sorted_parts: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_sample(cls, sample: DataFrame, bucket_rows: int) -> KeyRanges:
        is_splitter = monotonically_increasing_id() % _SAMPLES_PER_BUCKET == 0
        splitter_rows = (
            sample.orderBy("key").withColumn("cuts", is_splitter).filter("cuts")
        )
        splitters = splitter_rows.limit(MAX_BUCKETS).toArrow()["key"].to_pylist()
        if len(splitters) == MAX_BUCKETS:
            raise ValueError(
                f"the sort needs over {MAX_BUCKETS} buckets; raise bucket_rows"
            )
        capacity = _HEADROOM * max(bucket_rows, 3 * _SAMPLES_PER_BUCKET)
        return cls(np.unique(np.array(splitters, bytes)), capacity)

    @property
    def rank_type(self) -> np.dtype:
        return np.min_scalar_type((len(self.splitters) + 1) * self.capacity)

    def buckets(
        self, columns: Sequence[np.ndarray], byte_offset: int = 0
    ) -> np.ndarray:
        """Return each key's bucket, comparing against the splitter bytes from ``byte_offset`` on."""
        keys = _encode_sortable_keys(columns)
        if not len(self.splitters):
            return np.zeros(len(keys), np.int64)
        byte_range = byte_offset, byte_offset + keys.itemsize
        if byte_range not in self._sorted_parts:
            splitter_bytes = self.splitters.view(np.uint8).reshape(
                len(self.splitters), -1
            )
            subkeys = (
                splitter_bytes[:, slice(*byte_range)].copy().view(keys.dtype).ravel()
            )
            self._sorted_parts[byte_range] = _to_search_keys(
                np.sort(subkeys, kind="stable")
            )
        return np.searchsorted(self._sorted_parts[byte_range], _to_search_keys(keys))

    def ranks(self, bucket: int, positions: np.ndarray) -> np.ndarray:
        """Convert positions within a bucket to globally ordered ranks."""
        if positions.max(initial=0) >= self.capacity:
            raise OverflowError(f"bucket {bucket} holds over {self.capacity} keys")
        return (bucket * self.capacity + positions).astype(self.rank_type)


def _encode_sortable_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode keys as big-endian byte strings that preserve sort order."""
    dtypes = [column.dtype.newbyteorder(">") for column in columns]
    keys = np.rec.fromarrays(columns, formats=dtypes)
    return np.asarray(keys).view(f"S{keys.itemsize}")


def _to_search_keys(keys: np.ndarray) -> np.ndarray:
    """Convert encoded keys of up to eight bytes to integers, which compare much faster."""
    if keys.itemsize > 8:
        return keys
    return uint64_windows(keys.view(np.uint8))[:: keys.itemsize] >> (
        64 - 8 * keys.itemsize
    )
