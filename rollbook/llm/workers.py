"""Release unused Python worker memory between tasks.

Spark reuses its workers, and their allocators retain freed memory. Without an explicit release, a
worker stays at its peak memory usage through all subsequent stages.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_memory_release(func: ArrowMapFunction) -> ArrowMapFunction:
    """Wrap a ``mapInArrow`` function to return freed memory to the OS when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper
