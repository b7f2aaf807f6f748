"""Tests for the array operations used in suffix sorting against NumPy references."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.arrays import run_start_mask, window_hashes
from rollbook.llm.sample_sort import KeyRanges, argsort_keys
from rollbook.llm.suffix_blocks import Block, take_sampled, scatter_sampled


@pytest.mark.parametrize("rows", [0, 1, 2, 1024, 1025])
@pytest.mark.parametrize(
    "widths", [(0,), (64,), (16, 0, 32), (48, 48, 48), (64, 64), (7,) * 12]
)
def test_argsort_keys_is_stable_and_uses_all_bits(rng, rows, widths):
    def make_column(bits: int) -> np.ndarray:
        max_value = 2**bits - 1
        cleared_bits = [
            rng.choice([0, 0, 1 << rng.randrange(bits + 1)]) for _ in range(rows)
        ]
        return np.array(
            [max_value & ~bit for bit in cleared_bits], np.min_scalar_type(max_value)
        )

    columns = [make_column(bits) for bits in widths]

    order, run_starts = argsort_keys(columns)

    assert order.tolist() == np.lexsort(columns[::-1]).tolist()
    assert (
        run_starts.tolist()
        == run_start_mask(*(values[order] for values in columns)).tolist()
    )


@pytest.mark.parametrize(
    ("widths", "passes"), [((16, 32), 0), ((32,) * 3, 1), ((48,) * 3, 2)]
)
def test_argsort_runs_only_for_bits_that_overflow_one_integer(
    monkeypatch, widths, passes
):
    np_rng = np.random.default_rng(0)
    columns = [
        np.tile(np_rng.integers(2**bits, size=500, dtype=np.uint64), 2)
        for bits in widths
    ]
    calls, argsort = [], np.argsort
    monkeypatch.setattr(
        np, "argsort", lambda keys, **kw: calls.append(1) or argsort(keys, **kw)
    )

    argsort_keys(columns)

    assert len(calls) == passes


@pytest.mark.parametrize("rows", [0, 200])
@pytest.mark.parametrize("sizes", [(1,), (4,), (2, 4), (4, 4), (8, 4)])
def test_bucket_assignment_matches_bisect_left_on_splitters(rng, rows, sizes):
    keys = [
        [rng.choice([0, 1, 2, 256**size // 2]) for size in sizes]
        for _ in range(rows + 5)
    ]
    splitters, keys = sorted(keys[:5]), keys[5:]
    encoded = [
        b"".join(n.to_bytes(size, "big") for n, size in zip(s, sizes))
        for s in splitters
    ]
    columns = [
        np.array([key[i] for key in keys], f"u{size}") for i, size in enumerate(sizes)
    ]

    buckets = KeyRanges(np.array(encoded), capacity=rows).buckets(columns)

    assert buckets.tolist() == [bisect_left(splitters, key) for key in keys]


@pytest.mark.parametrize("kind", ["?", "u1", "u4", "u8"])
@pytest.mark.parametrize("level", range(4))
def test_sampling_skips_every_third_row_and_scatter_restores_positions(kind, level):
    values = (np.arange(96) % 7).astype(kind)
    sample_mask = np.arange(96) // 2**level % 3 > 0

    assert take_sampled(values, level).tolist() == values[sample_mask].tolist()
    assert (
        scatter_sampled(values[sample_mask], level).tolist()
        == (values * sample_mask).tolist()
    )


@pytest.mark.parametrize("ranks", [np.zeros(0, "u1"), np.array([2**40, 1, 7], "u8")])
def test_block_serialization_round_trips(ranks):
    pieces = {
        "doc_id": [-4],
        "start": [9],
        "step": [1],
        "group": [0],
        "bytes": [b"\xffab"],
    }
    block = replace(
        Block.of_pieces(5, pa.record_batch(pieces), period=3), sample_ranks=ranks
    )

    loaded = Block.load(block.as_row())

    assert loaded.number == 5
    for name in ("pieces", "content", "sample_ranks"):
        np.testing.assert_array_equal(
            getattr(loaded, name), getattr(block, name), strict=True
        )
    assert loaded.symbols(0).tolist() == [0xFF61, 0x6162, 0x6200, *[0] * 6]


@pytest.mark.parametrize("length", [8, 9, 32, 400])
def test_window_hashes_match_iff_windows_are_equal(rng, length):
    data = bytes(rng.choices(b"ab", [60, 1], k=3000)) * 2

    hashes = window_hashes(np.frombuffer(data, np.uint8), length).tolist()

    windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
