"""Replay a stored table as a series of incoming files to backfill an incremental job."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from rollbook.session import BACKFILL_BATCHES, FILES_PER_BATCH
from rollbook.sources.fingerprints import fingerprints
from rollbook.sources.folders import Folder
from rollbook.sources.scratch import materialize_with_metrics, temporary_steps

_MIN_FILES_PER_BATCH = 4


@dataclass(frozen=True)
class FileGroup:
    """A named group of Parquet files and its batch size."""

    name: str
    files: list[str]
    files_per_batch: int

    def batches(self) -> list[list[str]]:
        """Split the files into deterministic batches."""
        size = self.files_per_batch
        return [
            self.files[start : start + size]
            for start in range(0, len(self.files), size)
        ]


def stage_replay_files(df: DataFrame, workspace: str) -> list[FileGroup]:
    """Stage exactly the rows of ``df`` under ``<workspace>/arrivals`` and return the file groups.

    File groups are immutable, so a restarted job sees the same files and can resume. Rows added
    since the last run are staged as a new group. Raises ``ValueError`` if previously staged rows
    are missing from the source, because an append-only feed cannot retract them.
    """
    spark = df.sparkSession
    arrivals_dir = Folder(spark, f"{workspace}/arrivals")
    num_batches = BACKFILL_BATCHES.get(spark)
    group_names = sorted(arrivals_dir.names(), key=int)

    def write_file_group(new_df: DataFrame, row_count: int) -> None:
        group_names.append(str(len(group_names) + 1))
        rows_per_file = math.ceil(row_count / (num_batches * _MIN_FILES_PER_BATCH))
        with arrivals_dir.draft_of(group_names[-1]) as staging_path:
            new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_path
            )

    def get_file_group(name: str) -> FileGroup:
        files = [
            arrivals_dir / f"{name}/{file}" for file in sorted(arrivals_dir.names(name))
        ]
        files_per_batch = min(
            math.ceil(len(files) / num_batches), FILES_PER_BATCH.get(spark)
        )
        return FileGroup(f"backfill-{name}", files, max(files_per_batch, 1))

    if not group_names:
        write_file_group(df, df.count())
        return [get_file_group(group_names[0])]
    staged_df = spark.read.schema(df.schema).parquet(
        *(arrivals_dir / name for name in group_names)
    )
    if len(set(fingerprints(now=df, before=staged_df).values())) > 1:
        with temporary_steps():
            write_file_group(*_find_new_rows(df, staged_df, workspace))
    return [get_file_group(name) for name in group_names]


def arrivals_glob(workspace: str) -> str:
    """Return a glob matching a workspace's committed file groups, including any added later."""
    return f"{workspace}/arrivals/[0-9]*"


def _find_new_rows(
    df: DataFrame, staged_df: DataFrame, workspace: str
) -> tuple[DataFrame, int]:
    signed_df = df.withColumn("gain", lit(1)).union(
        staged_df.withColumn("gain", lit(-1))
    )
    changes_df, metrics = materialize_with_metrics(
        signed_df.groupBy(df.columns)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0"),
        least=F.min("gain"),
        count=F.sum("gain"),
    )
    if (metrics["least"] or 0) < 0:
        raise ValueError(
            f"the source lacks rows that {workspace} has taken in; use a new folder"
        )
    copy_index = explode(sequence(lit(1), "gain"))
    return changes_df.withColumn("gain", copy_index).drop("gain"), metrics["count"] or 0
