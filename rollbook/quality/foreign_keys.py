"""Referential integrity checks for null and orphaned foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nvl2,
    struct,
    when,
)

from rollbook.plans.dimensions import (
    ALL_DIMENSIONS,
    enrollment_rows,
    matches_dimensions,
)
from rollbook.reports.inputs import REPORT_DIMENSIONS
from rollbook.sources.literals import literal_table
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import TABLES
from rollbook.sources.scratch import scratch_folder
from rollbook.sources.stored import overwrite_table

# Foreign keys as (child table, column, parent table).
_FOREIGN_KEYS = (
    ("enrollments", "student_id", "students"),
    ("enrollments", "offering_id", "offerings"),
    ("enrollments", "grade_id", "grades"),
    ("offerings", "course_id", "courses"),
    ("offerings", "term_id", "terms"),
    ("offerings", "employee_id", "employees"),
    ("courses", "subject_id", "subjects"),
    ("students", "program_id", "programs"),
    ("programs", "department_id", "departments"),
    ("subjects", "department_id", "departments"),
)


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned values of each of the ten foreign keys.

    Foreign and primary key values are unioned and aggregated together instead of running ten joins,
    so frequent values are pre-aggregated to a count before the shuffle.
    """
    records = open_records(spark, source)
    key_dfs = [
        records[table].selectExpr(
            f"{fk_index} AS link", f"{column} AS value", f"{is_primary_key} AS is_key"
        )
        for fk_index, (child_table, column, parent_table) in enumerate(_FOREIGN_KEYS)
        for table, is_primary_key in ((child_table, False), (parent_table, True))
    ]
    is_null = col("value").isNull()
    is_orphaned = col("value").isNotNull() & ~col("exists")
    counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("link", "value")
        .agg(count_if(~col("is_key")).alias("uses"), bool_or("is_key").alias("exists"))
        .groupBy("link")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(when(is_null, col("uses"))).alias("null_count"),
            F.sum(when(is_orphaned, col("uses"))).alias("dangling_count"),
            count_if(is_orphaned).alias("dangling_values"),
        )
    )
    foreign_keys = literal_table(
        spark,
        [
            (fk_index, table, column)
            for fk_index, (table, column, _) in enumerate(_FOREIGN_KEYS)
        ],
        {"link": "int", "table_name": "string", "column_name": "string"},
    )
    return foreign_keys.join(counts, "link", "left").drop("link").fillna(0)


def quarantine_enrollments(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Split enrollments into accepted and quarantined rows, and list the quarantined ones.

    A single pass writes the full rows to the ``outcome=accepted`` and ``outcome=quarantined``
    partitions of the table at ``output``, so together they always equal the input. ``reason`` is
    the first failed check, and ``copies`` is the number of rows with that enrollment id.
    """
    records = open_records(spark, source)
    required_dimensions = ("student", "offering", "grade", "term", "course")
    reason = coalesce(
        *(
            when(~matches_dimensions(dimension), dimension)
            for dimension in required_dimensions
        ),
        when(col("credits").isNull() | (col("credits") < 0), "credits"),
    )
    validated = (
        enrollment_rows(records, *required_dimensions, how="left")
        .select(*TABLES["enrollments"], reason.alias("reason"))
        .withColumn("outcome", nvl2("reason", lit("quarantined"), lit("accepted")))
    )
    return (
        overwrite_table(
            validated,
            output or scratch_folder(spark, "screened"),
            partition_by=["outcome"],
        )
        .filter(col("outcome") == "quarantined")
        .groupBy("enrollment_id", "student_id", "offering_id", "reason")
        .agg(count("*").alias("copies"))
    )


def report_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the enrollment rows that each of the ten reports keeps or silently drops in its joins."""
    records = open_records(spark, source)
    report_filters = {
        report: matches_dimensions(*dimensions)
        for report, dimensions in REPORT_DIMENSIONS.items()
    }
    report_filters["transcripts"] &= col("student_level").isNotNull()
    report_counts = [
        struct(
            lit(report).alias("report"),
            count_if(is_included).alias("kept_rows"),
            count_if(~is_included).alias("lost_rows"),
        )
        for report, is_included in report_filters.items()
    ]
    enrollments = enrollment_rows(records, *ALL_DIMENSIONS, how="left")
    return enrollments.agg(array(*report_counts).alias("tallies")).select(
        inline("tallies")
    )
