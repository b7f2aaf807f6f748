"""Loading and schema validation of the input tables shared by all jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rollbook.session import clone_session
from rollbook.sources.literals import literal_table
from rollbook.sources.schemas import TABLES, to_ddl

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


class SchemaError(ValueError):
    """An input table is missing or does not match its declared schema."""


class Records:
    """Lazily loaded academic tables, accessed by name as in ``records["students"]``."""

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        folder: str | os.PathLike | None = None,
    ):
        self._open_table = cache(load_table)
        self._folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def optional(self, table: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it is missing."""
        try:
            return self[table]
        except (AnalysisException, SchemaError) as error:
            if (
                isinstance(error, AnalysisException)
                and error.getCondition() not in _NOT_FOUND_ERRORS
            ):
                raise
        return literal_table(SparkSession.active(), [], TABLES[table]).limit(0)

    def divided(
        self,
        table: str,
        min_partitions: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read a table in roughly ``min_partitions`` or more partitions and apply ``transform``.

        File metadata columns are only available inside ``transform``. Only folder sources are
        split; catalog tables and DataFrames keep their existing partitioning.
        """
        df = transform(self[table])
        spark = df.sparkSession
        default_partitions = int(
            spark.conf.get(_MIN_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        if self._folder is None or min_partitions <= default_partitions:
            return df
        # A scan uses the config of the session that created it; cloning leaves the caller's intact.
        reader = Records.from_folder(
            clone_session(spark, {_MIN_PARTITIONS_KEY: str(min_partitions)}),
            self._folder,
        )
        # The union's empty side is optimized away, but keeps the result in the caller's session.
        return df.limit(0).unionByName(transform(reader[table]))

    def replacing(self, **overrides: DataFrame) -> Records:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Records(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Records:
        """Read ``<folder>/<table>.parquet``, a file or a folder, with the declared schema."""
        return cls(
            lambda table: spark.read.schema(to_ddl(TABLES[table])).parquet(
                table_path(folder, table)
            ),
            folder,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Records:
        """Read the tables of a catalog database, preserving their bucketing and statistics."""
        return cls(
            lambda table: spark.table(f"{database}.{table}").select(*TABLES[table])
        )

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Records:
        """Wrap the given DataFrames. Only the tables that a job reads are required."""

        def load_table(table: str) -> DataFrame:
            if table not in frames:
                raise SchemaError(f"no DataFrame was given for {table}")
            return frames[table].select(*TABLES[table])

        return cls(load_table)


Source = str | os.PathLike | Records


def open_records(spark: SparkSession, source: Source) -> Records:
    """Resolve a job's source argument to a :class:`Records` instance."""
    return source if isinstance(source, Records) else Records.from_folder(spark, source)


def validate_tables(spark: SparkSession, source: Source, tables: Iterable[str]) -> None:
    """Check tables against their declared schemas; raise :class:`SchemaError` listing all errors.

    Reading with a declared schema silently fills missing columns with nulls, so this checks the
    schema stored in the files.
    """
    errors = []
    for table in tables:
        try:
            actual_types = dict(_read_raw_table(spark, source, table).dtypes)
        except (AnalysisException, SchemaError) as error:
            errors.append(f"{table} cannot be read: {str(error).splitlines()[0]}")
            continue
        for column, dtype in TABLES[table].items():
            if column not in actual_types:
                errors.append(f"{table}.{column} is missing")
            elif actual_types[column] != dtype:
                errors.append(
                    f"{table}.{column} is {actual_types[column]}, expected {dtype}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


def _read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    if isinstance(source, Records):
        return source[table]
    return spark.read.parquet(table_path(source, table))


def table_path(folder: str | os.PathLike, table: str) -> str:
    """Return the path of a table's Parquet file or folder within a source folder."""
    return f"{os.fspath(folder)}/{table}.parquet"
