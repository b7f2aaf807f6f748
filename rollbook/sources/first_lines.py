"""Read the first line of every file at a path on the executors, avoiding a full scan."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    octet_length,
    when,
)

from rollbook.functions.csv_text import BYTE_ORDER_MARK
from rollbook.sources.scratch import materialize, release

# Hadoop URI schemes mapped to their Arrow equivalents, and codecs that only Hadoop can read.
_ARROW_SCHEMES = {"s3a": "s3"}
_HADOOP_CODECS = (".deflate", ".lz4", ".snappy")

_FIRST_LINES_SCHEMA = "file string, size long, line string, is_marked boolean"


def read_first_lines(
    spark: SparkSession, path: str, recursive: bool = False
) -> DataFrame:
    """Return each non-empty ``file`` as a URI, with its ``size`` and first ``line``.

    The line feed is stripped, but a carriage return is kept. ``is_marked`` flags a leading
    byte-order mark (BOM). Tasks open the files with Arrow and read only the first line. If Arrow
    cannot access or decompress one of them, this falls back to a full scan with the text reader.
    """
    reader = spark.read.option("recursiveFileLookup", recursive)
    file_cols = [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
    ]
    files = (
        reader.format("binaryFile").load(path).filter("length > 0").select(file_cols)
    )
    first_lines = materialize(
        files.mapInArrow(_append_first_lines, _FIRST_LINES_SCHEMA)
    )
    if first_lines.filter("line IS NULL").isEmpty():
        return first_lines
    release(first_lines)
    line_order = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    # The text reader strips the BOM, so infer it when a file is larger than its lines and newlines.
    has_bom = col("size") > F.sum(octet_length("value") + 1)
    return materialize(
        reader.text(path, lineSep="\n")
        .select(*file_cols, "value", line_order.alias("place"))
        .groupBy("file", "size")
        .agg(min_by("value", "place").alias("line"), has_bom.alias("is_marked"))
    )


def _append_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_filesystem = cache(_open_filesystem)
    for batch in batches:
        lines = [
            _read_first_line(uri, get_filesystem) for uri in batch["file"].to_pylist()
        ]
        lines = pa.array(lines, pa.string())
        batch = batch.append_column("line", pc.utf8_ltrim(lines, BYTE_ORDER_MARK))
        yield batch.append_column("is_marked", pc.starts_with(lines, BYTE_ORDER_MARK))


def _open_filesystem(scheme: str, host: str) -> tuple[FileSystem | None, str]:
    try:
        return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")
    except (OSError, pa.ArrowException):
        return None, ""


def _read_first_line(uri: str, get_filesystem: Callable) -> str | None:
    scheme, host, path, *_ = urlsplit(uri)
    fs, root = get_filesystem(scheme, host)
    if fs is None or path.endswith(_HADOOP_CODECS):
        return None
    try:
        with io.BufferedReader(
            fs.open_input_stream(root.rstrip("/") + unquote(path))
        ) as stream:
            return stream.readline().removesuffix(b"\n").decode(errors="replace")
    except OSError:
        return None
