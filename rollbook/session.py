"""SparkSession setup and the settings that limit per-task workload."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark setting with its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# These settings affect the execution plan, not the result. None of them drops or limits rows.
MAX_GROUP_ROWS = IntSetting("spark.rollbook.maxGroupRows", 50_000)
PAIR_TILE_ROWS = IntSetting("spark.rollbook.pairTileRows", 500)
TASK_BYTES = IntSetting("spark.rollbook.taskBytes", 4 * 2**20)
FILES_PER_BATCH = IntSetting("spark.rollbook.filesPerBatch", 1000)
BACKFILL_BATCHES = IntSetting("spark.rollbook.backfillBatches", 3)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Most jobs group by their join key, and by default AQE skips skew handling for such joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow a shuffled hash join when the dimension fits, to avoid sorting the enrollments.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("rollbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the configuration of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session
