"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(os.fspath(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = ".") -> Iterator[str]:
        """Yield the entry names in a subfolder, if it exists, skipping hidden and marker files."""
        if not self.has(subfolder):
            return
        entries = self._files.listStatusIterator(self._entry(subfolder))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        with self.draft_of(name) as staging_path:
            with closing(
                self._files.create(self._hadoop_path(staging_path), False)
            ) as stream:
                stream.write(text.encode())

    @contextmanager
    def draft_of(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, renamed on success to ``name``, which must not exist."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield self / staging_name
        self.rename(staging_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry, creating parent folders as needed. The destination must not exist."""
        self._files.mkdirs(self._entry(dst).getParent())
        if self.has(dst) or not self._files.rename(self._entry(src), self._entry(dst)):
            raise FileExistsError(f"{self / dst} was written by someone else")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self / name

    def remove_temporary(self) -> None:
        """Recursively delete this folder now instead of at exit. The caller must have created it."""
        self._files.delete(self._entry("."), True)

    def _entry(self, name: str):
        return self._hadoop_path(self / name)


class Manifest:
    """A small JSON document with atomic updates: each revision is a new numbered file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def load(self) -> tuple[int, dict[str, Any]]:
        """Return the latest revision's number and content, or ``(0, {})`` if there is none."""
        # Revisions are consecutive, so exponential search finds the latest in O(log n) lookups.
        upper = 1
        while not self._lacks(upper):
            upper *= 2
        latest = bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._lacks) - 1
        return latest, (
            json.loads(self._folder.read_text(_revision_file_name(latest)))
            if latest
            else {}
        )

    def save(self, revision: int, content: dict[str, Any]) -> None:
        """Write the next revision; fail if another writer has already committed that number."""
        self._folder.create_text(
            _revision_file_name(revision), json.dumps(content, indent=1)
        )

    def _lacks(self, revision: int) -> bool:
        return not self._folder.has(_revision_file_name(revision))


def _revision_file_name(revision: int) -> str:
    return f"{revision:010d}.json"
