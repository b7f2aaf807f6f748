"""Determine which program requirements apply to a student."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rollbook.sources.records import Records


def with_catalog_dates(records: Records, default_date: date) -> DataFrame:
    """Return the ``catalog_date`` of each student in a known program.

    This is the date the student last declared that program, or ``default_date`` if there is none.
    """
    join_keys = ["student_id", "program_id"]
    latest_declarations = (
        records["program_history"]
        .groupBy(*join_keys)
        .agg(F.max("declared_on").alias("day"))
    )
    return (
        records["students"]
        .join(records["programs"], "program_id", "left_semi")
        .join(latest_declarations, join_keys, "left")
        .select(*join_keys, coalesce("day", lit(default_date)).alias("catalog_date"))
    )


def requirement_options(records: Records) -> DataFrame:
    """Return the course options that have a non-null ``requirement_id``."""
    return records["requirement_courses"].dropna(subset="requirement_id")


def is_option_in_effect() -> Column:
    """Return whether an option was valid on the ``catalog_date``; null bounds are open-ended."""
    catalog_date = col("catalog_date")
    return catalog_date.between(
        coalesce("valid_from", catalog_date), coalesce("valid_to", catalog_date)
    )
