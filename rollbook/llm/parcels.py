"""Shuffle small fixed-size records in bulk.

A Spark row costs several times as much as a 12-byte record. Each task therefore packs its records
for a bucket into one binary value, and each bucket is unpacked as one NumPy array. Callers must
choose enough buckets to keep the bucket size bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    RaggedArray,
    iter_groups,
    run_bounds,
    splitmix64,
    stable_argsort,
)
from rollbook.llm.workers import with_memory_release

PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"


def build_records(kind: np.dtype, count: int, **fields: np.ndarray | int) -> np.ndarray:
    """Build ``count`` records from column arrays or scalars. Unspecified fields are zero."""
    records = np.zeros(count, kind)
    for name, values in fields.items():
        records[name] = values
    return records


def hash_to_buckets(ids: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash-partition ids evenly across buckets, regardless of patterns in the ids."""
    return (splitmix64(ids.astype(np.uint64)) % num_buckets).astype(np.int64)


def pack_records(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one binary value per non-empty bucket."""
    order = stable_argsort(buckets)
    buckets = buckets[order]
    bounds = run_bounds(buckets)
    payloads = RaggedArray(
        records.take(order).view(np.uint8), bounds * records.itemsize
    )
    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]].astype(np.int64),
            "parcel": payloads.as_binary(),
        }
    )


def unpack_records(batch: pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    """Unpack a bucket's binary values into records, in no guaranteed order."""
    return RaggedArray.of_bytes(batch["parcel"]).values.view(kind)


def deliver(
    packed_records: DataFrame,
    process_bucket: Callable[[int, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle rows by ``bucket`` and call ``process_bucket`` with each bucket's id and rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_groups(batches, "bucket"):
            yield from process_bucket(rows["bucket"][0].as_py(), rows)

    partitioned = packed_records.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(with_memory_release(process_partition), schema)
