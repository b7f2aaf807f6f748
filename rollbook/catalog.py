"""Job registry and lookup of each job's reference SQL."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from rollbook import (
    analytics,
    curriculum,
    ingest,
    listings,
    models,
    quality,
    reports,
    standing,
    streaming,
)

Job = Callable[..., DataFrame]

PACKAGES = (
    reports,
    standing,
    ingest,
    quality,
    analytics,
    curriculum,
    models,
    streaming,
    listings,
)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default parameters, or None if it has none.

    The queries favor readability over performance. Tests check each job's output against its query.
    """
    package = job.__module__.rpartition(".")[0]
    sql_path = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
