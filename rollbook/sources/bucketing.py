"""A bucketed table layout that eliminates one of the two large shuffles in most jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollbook.operators.skew import skewed_key_predicate
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import ACADEMIC_TABLES

_BUCKET_KEYS = {
    "enrollments": "offering_id",
    "offerings": "offering_id",
    "students": "student_id",
}


def save_bucketed(
    spark: SparkSession, source: Source, database: str, buckets: int
) -> Records:
    """Copy the academic tables into a catalog database, bucketed on their join keys.

    Enrollments can then be joined to offerings without a shuffle, which pays off when several jobs
    read the same data. Set ``buckets`` to the number of shuffle partitions. Fails if a table
    already exists.
    """
    records = open_records(spark, source)
    for table in ACADEMIC_TABLES:
        df, key = records[table], _BUCKET_KEYS.get(table)
        if key is None:
            df.write.saveAsTable(f"{database}.{table}", "parquet")
            continue
        # One task writes each bucket, but rows with skewed keys stay in their existing partitions.
        is_skewed = skewed_key_predicate(df, [key])
        if is_skewed is None:
            df = df.repartition(buckets, key)
        else:
            df = (
                df.filter(~is_skewed)
                .repartition(buckets, key)
                .unionByName(df.filter(is_skewed))
            )
        df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
            f"{database}.{table}", "parquet"
        )
    return Records.from_catalog(spark, database)
