"""Helpers to read a table's incoming files as a stream and run a stateful query over it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import FILES_PER_BATCH, clone_session
from rollbook.sources.arrivals import arrivals_glob, stage_replay_files
from rollbook.sources.folders import Folder
from rollbook.sources.records import Records
from rollbook.sources.schemas import TABLES, to_ddl
from rollbook.sources.scratch import materialize, temporary_steps
from rollbook.sources.stored import BatchId

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def read_input_stream(
    spark: SparkSession, records: Records, table: str, output: str, inbox: str | None
) -> DataFrame:
    """Stream the files in ``inbox``, or the source table's new rows if no inbox is given.

    The query always includes both the backfill and inbox sources. They share one checkpoint and
    state, so a job can switch between them across runs.
    """
    if Folder(spark, output).has("progress"):
        raise ValueError(
            f"{output} holds the state of a version before 0.3; use a new folder"
        )
    session = clone_session(spark, _STATE_STORE_SETTINGS)
    files_per_batch = FILES_PER_BATCH.get(spark)

    def read_parquet_stream(path: str, max_files: int) -> DataFrame:
        reader = session.readStream.schema(to_ddl(TABLES[table]))
        return reader.options(
            maxFilesPerTrigger=max_files, maxFileAge=_UNLIMITED_FILE_AGE
        ).parquet(path)

    backfill_files_per_batch = (
        files_per_batch
        if inbox
        else stage_replay_files(records[table], output)[-1].files_per_batch
    )
    backfill = read_parquet_stream(arrivals_glob(output), backfill_files_per_batch)
    return backfill.union(
        read_parquet_stream(inbox or f"{output}/no-inbox/*", files_per_batch)
    )


def run_until_caught_up(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, BatchId], None], output: str
) -> None:
    """Process all available input, passing each micro-batch's updated rows to ``write_batch``.

    On restart, Spark restores the state and replays the uncommitted batch with the same ID.
    ``write_batch`` passes the :class:`BatchId` to each write to keep it idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Evaluating the batch commits the state, so materialize it in full exactly once.
        with temporary_steps():
            write_batch(materialize(batch_df), BatchId("feed", batch_number))

    spark = stream_df.sparkSession
    checkpoint = Folder(spark, f"{output}/checkpoint")
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any(checkpoint.names("commits")):
        # No input has arrived yet; write an empty batch to initialize the output table schemas.
        write_batch(
            spark.createDataFrame([], stream_df.schema).limit(0), BatchId("empty")
        )
