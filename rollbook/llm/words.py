"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    uint64_windows,
    concat_ranges,
    splitmix64,
)

TEXT_BYTES_PER_BATCH = 1 << 23

_OCCURRENCES_PER_BATCH = 1 << 16
_ALL_BITS = np.uint64(2**64 - 1)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & (data - ord("\t") > 4)


def split_lowercase_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    data = texts.values
    lowercased = data | ((data - ord("A") < 26).view(np.uint8) << 5)
    return extract_runs(
        RaggedArray(lowercased, texts.bounds), non_whitespace_mask(data)
    )


def extract_runs(
    texts: RaggedArray, mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the maximal runs of bytes selected by ``mask``, and the bounds of each text's runs."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[texts.bounds] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    sizes = np.flatnonzero(mask & ~is_continuation[1:]) + 1 - starts
    return RaggedArray(texts.values[mask], sizes_to_bounds(sizes)), np.searchsorted(
        starts, texts.bounds
    )


def dictionary_encode_words(
    words: RaggedArray, text_bounds: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Return the vocabulary of distinct words, and each text as a list of indices into it."""
    encoded = words.as_binary().dictionary_encode()
    return RaggedArray.of_bytes(encoded.dictionary), RaggedArray(
        encoded.indices.to_numpy(), text_bounds
    )


def gather_and_flatten(indices: RaggedArray, lookup: RaggedArray) -> RaggedArray:
    """For each list of indices, concatenate the corresponding entries of ``lookup``."""
    parts = [lookup[:0]]
    for batch in indices.portions(_OCCURRENCES_PER_BATCH):
        gathered = lookup.take(batch.values)
        parts.append(RaggedArray(gathered.values, gathered.bounds[batch.bounds]))
    return RaggedArray.joined(parts)


def hash_words(words: RaggedArray) -> np.ndarray:
    """Hash each word to 64 bits, eight bytes at a time."""
    sizes = words.sizes
    chunk_counts = (sizes + 7) >> 3
    offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = np.repeat(sizes, chunk_counts) - offsets
    chunks = uint64_windows(words.values)[
        np.repeat(words.starts, chunk_counts) + offsets
    ]
    chunks = chunks & (
        _ALL_BITS << (np.maximum(8 - remaining_bytes, 0) << 3).astype(np.uint64)
    )
    chunk_hashes = splitmix64(splitmix64(chunks) + remaining_bytes.astype(np.uint64))
    return RaggedArray(chunk_hashes, sizes_to_bounds(chunk_counts)).sums(chunk_hashes)
