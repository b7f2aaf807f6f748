"""Find the hashed features that occur exactly once in a corpus.

Hash collisions can only make a unique feature look duplicated. Every reported feature is therefore
guaranteed to be unique, which lets deduplication skip most text without missing a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import RaggedArray
from rollbook.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    deliver,
    pack_records,
    build_records,
    unpack_records,
)
from rollbook.llm.sample_sort import argsort_keys
from rollbook.llm.workers import with_memory_release

BUCKET_RECORDS = 1 << 20

Features = tuple[np.ndarray, dict[str, np.ndarray]]


def report_singletons(
    docs: DataFrame,
    extract_features: Callable[[np.ndarray, RaggedArray], Iterable[Features]],
    fields: list[tuple[str, str]],
    expected_features: int,
    pack_output: Callable[[np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Return the records of all unique features, packed by ``pack_output``.

    ``extract_features`` maps ids and texts to batches of 64-bit hashes with values for ``fields``.
    A hash repeated within a batch is shuffled once, flagged as shared, so hot keys cause no skew.
    """
    record_dtype = np.dtype([("key", "u4"), *fields, ("shared", "?")])
    num_buckets = expected_features // BUCKET_RECORDS + 1

    def partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            texts = RaggedArray.of_bytes(batch["text"])
            for hashes, values in extract_features(ids, texts):
                is_first, is_unique = _first_and_unique_masks(hashes)
                records = build_records(
                    record_dtype, len(hashes), key=hashes, shared=~is_unique, **values
                )
                yield pack_records(
                    (hashes[is_first] >> 32) % num_buckets, records.compress(is_first)
                )

    def select_singletons(_: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        records = unpack_records(rows, record_dtype)
        _, is_unique = _first_and_unique_masks(np.ascontiguousarray(records["key"]))
        yield pack_output(records.compress(is_unique & ~records["shared"]))

    return deliver(
        docs.select("doc_id", "text").mapInArrow(
            with_memory_release(partition_features), PACKED_RECORDS_SCHEMA
        ),
        select_singletons,
        PACKED_RECORDS_SCHEMA,
    )


def _first_and_unique_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each key and for keys that occur exactly once."""
    order, is_run_start = argsort_keys([keys])
    is_first = np.empty_like(is_run_start)
    is_unique = np.empty_like(is_run_start)
    is_first[order], is_unique[order] = is_run_start, is_run_start & np.roll(
        is_run_start, -1
    )
    return is_first, is_unique
