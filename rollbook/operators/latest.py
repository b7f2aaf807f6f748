"""Deduplicate rows by key, keeping the latest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order``, with nulls sorting lowest.

    Using an aggregate rather than a window lets each task reduce a skewed key to one row before
    the shuffle. Ties are broken by the remaining columns, so retries are deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("latest"))
    return latest.select(*keys, "latest.*").select(df.columns)
