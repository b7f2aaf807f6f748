"""Helpers for injecting job failures and checking which files a job reads or modifies."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from rollbook.sources.folders import Folder


@contextmanager
def stopping_at(table: str, commit: int = 1) -> Iterator[None]:
    """Inject and expect a failure between writing and committing the table at the given path."""
    create_text = Folder.create_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"{table}/_manifest")
            and int(Path(name).stem) == commit
        ):
            raise InterruptedError("stopped by the test")
        create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", fail_on_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def unreadable(*paths: str | Path) -> Iterator[None]:
    """Temporarily zero out the Parquet files at the given paths so that any read fails."""
    files = [
        file for path in map(Path, paths) for file in [path, *path.rglob("*.parquet")]
    ]
    contents = {file: file.read_bytes() for file in files if file.is_file()}

    def write_preserving_mtime(file: Path, content: bytes) -> None:
        mtime_ns = file.stat().st_mtime_ns
        file.write_bytes(content)
        os.utime(file, ns=(mtime_ns, mtime_ns))

    for file, content in contents.items():
        write_preserving_mtime(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            write_preserving_mtime(file, content)


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map every file under a folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
