"""Result tables with atomic commits.

Existing files are immutable. Each write goes to a new ``commit=N`` folder, and then a new manifest
revision lists the folders that make up the table. A job that fails midway therefore leaves the
previous version readable, and nothing under a caller's path is ever deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rollbook.operators.joins import semi_join
from rollbook.operators.latest import latest_rows
from rollbook.sources.folders import Folder, Manifest
from rollbook.sources.formats import FORMATS, PARQUET, FileFormat

_COMMIT_COLUMN = "commit"
_TOMBSTONE_COLUMN = "is_removed"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase within each feed."""

    feed: str
    number: int = 0


class StoredTable:
    """A single-writer table stored in a folder. Reading requires only the path.

    A table with a ``key`` supports merge-on-read upserts, whose cost depends only on batch size.
    Reads deduplicate by key, keeping the row with the highest ``precedence`` values and breaking
    ties by latest commit. Recent commits are compacted once there are more than ``max_commits``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        *,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        max_commits: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._manifest = Manifest(spark, self._folder / "_manifest")
        self._layout = {
            "format": file_format.name,
            "key": [*key],
            "precedence": [*precedence],
        }
        self._partition_by = partition_by
        self._max_commits = max_commits

    def exists(self) -> bool:
        return bool(self._state())

    def notes(self) -> dict[str, Any]:
        """Return the user metadata stored with the latest commit."""
        return self._state().get("notes", {})

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on its (key) columns."""
        state = self._state()
        if not state:
            raise FileNotFoundError(f"no table has been stored in {self._folder.path}")
        rows = self._scan(state, state["folders"])
        if matching is not None:
            rows = semi_join(rows, matching)
        if state["key"]:
            rows = _resolve_upserts(rows, state) if len(state["folders"]) > 1 else rows
            rows = rows.filter(~col(_TOMBSTONE_COLUMN))
        return rows.drop(_COMMIT_COLUMN, _TOMBSTONE_COLUMN)

    def current_folders(self) -> list[str]:
        """List the data folders of the current snapshot."""
        return [self._folder / name for name in self._state().get("folders", [])]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned commits, for a retention job to delete between writes."""
        in_use = {name.partition("/")[0] for name in self._state().get("folders", [])}
        commits = {
            name
            for name in self._folder.names()
            if name.startswith(f"{_COMMIT_COLUMN}=")
        }
        return [self._folder / name for name in sorted(commits - in_use)]

    def replace(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table with ``rows``, storing ``notes`` as metadata in the same commit."""
        self._commit(rows, None, lambda folder: False, notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[Sequence], notes: dict | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the others unchanged."""
        replaced = {
            tuple(
                _NULL_PARTITION if value in (None, "") else str(value)
                for value in values
            )
            for values in partitions
        }
        self._commit(
            rows, None, lambda folder: _partition_values(folder) not in replaced, notes
        )

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append ``rows`` to the table."""
        state = self._commit(rows, batch_id, keeps=lambda folder: True)
        if len(state["folders"]) > self._max_commits and not self._partition_by:
            self._fold_recent(state)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        *,
        remove_if: Column | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``remove_if`` are deletes."""
        if not self._layout["key"]:
            raise ValueError("only a table opened with a key takes upserts")
        if remove_if is not None:
            rows = rows.withColumn(_TOMBSTONE_COLUMN, remove_if.eqNullSafe(True))
        self.append(rows, batch_id)

    def _fold_recent(self, state: dict) -> None:
        """Compact recent commits into one.

        To limit write amplification, skip leading commits larger than all later ones combined.
        """
        recent = list(state["folders"])
        sizes = {name: self._folder.size_of(name) for name in recent}
        while len(recent) > 2 and sizes[recent[0]] > sum(
            sizes[name] for name in recent[1:]
        ):
            del recent[0]
        rows = self._scan(state, recent)
        if state["key"]:
            rows = _resolve_upserts(rows, state)
            if recent == state["folders"]:
                rows = rows.filter(~col(_TOMBSTONE_COLUMN))
        self._commit(
            rows.drop(_COMMIT_COLUMN), None, keeps=lambda folder: folder not in recent
        )

    def _commit(
        self,
        rows: DataFrame,
        batch_id: BatchId | None,
        keeps: Callable[[str], bool],
        notes: dict | None = None,
    ) -> dict:
        revision, state = self._manifest.load()
        if batch_id and _is_applied(state, batch_id):
            return state
        if self._layout["key"] and _TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        # Skip commit numbers taken by orphaned folders from interrupted writes.
        commit_number = state.get("commit", 0) + 1
        while self._folder.has(f"{_COMMIT_COLUMN}={commit_number}"):
            commit_number += 1
        new_folders = self._write_files(rows, f"{_COMMIT_COLUMN}={commit_number}")
        state = {
            **self._layout,
            "commit": commit_number,
            "schema": rows.schema.toNullable().jsonValue(),
            "folders": [*filter(keeps, state.get("folders", [])), *new_folders],
            "applied": state.get("applied", {})
            | ({batch_id.feed: batch_id.number} if batch_id else {}),
            "notes": notes or {},
        }
        self._manifest.save(revision + 1, state)
        return state

    def _write_files(self, rows: DataFrame, folder: str) -> list[str]:
        file_format = FORMATS[self._layout["format"]]
        writer = rows.write.format(file_format.name).options(
            **file_format.write_options
        )
        writer.partitionBy(*self._partition_by).save(self._folder / folder)
        folders = [folder]
        for _ in self._partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._folder.names(parent)
            ]
        return folders

    def _scan(self, state: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).add(_COMMIT_COLUMN, "long")
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        file_format = FORMATS[state["format"]]
        reader = self._spark.read.format(file_format.name).schema(schema)
        reader = reader.options(basePath=self._folder.path, **file_format.read_options)
        return reader.load([self._folder / name for name in folders]).select(
            schema.names
        )

    def _state(self) -> dict:
        return self._manifest.load()[1]


def overwrite_table(
    rows: DataFrame,
    path: str | os.PathLike,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    table = StoredTable(
        rows.sparkSession, path, partition_by=partition_by, file_format=file_format
    )
    table.replace(rows)
    return table.read()


def _resolve_upserts(rows: DataFrame, state: dict) -> DataFrame:
    return latest_rows(rows, state["key"], [*state["precedence"], _COMMIT_COLUMN])


def _is_applied(state: dict, batch_id: BatchId) -> bool:
    return batch_id.number <= state.get("applied", {}).get(batch_id.feed, -1)


def _partition_values(folder: str) -> tuple[str, ...]:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )
