"""Look up the class band whose inclusive credit range contains a value.

Bands are defined by rows of ``classification``, ``min_credits`` and ``max_credits``. A value that
is null or matches no band gets a null label. A value that matches multiple bands fails the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

# A value's signed order of magnitude. Exploding each band over the magnitudes it spans gives the
# range lookup an equi-join key, so Spark never compares every row with every band.
_MAGNITUDE_SQL = "signum({0}) * floor(log2(abs(cast({0} AS double)) + 1))"


def classify(df: DataFrame, bands: DataFrame, **values: Column) -> DataFrame:
    """Add a band name column for each keyword argument, e.g. ``standing=F.col("credits")``."""
    indexed_bands = _explode_by_magnitude(bands)
    value = col("_value").outer()
    magnitude = col("_magnitude").outer()
    in_band = (col("band_magnitude") == magnitude) & value.between(
        col("min_credits"), col("max_credits")
    )
    for output_col, value_expr in values.items():
        df = (
            df.withColumn("_value", value_expr)
            .withColumn("_magnitude", expr(_MAGNITUDE_SQL.format("_value")))
            .withColumn(
                output_col,
                indexed_bands.filter(in_band).select("classification").scalar(),
            )
            .drop("_value", "_magnitude")
        )
    return df


def define_band_function(bands: DataFrame, name: str = "class_band") -> None:
    """Create or replace a temporary SQL function ``name(value)`` that looks up a value's band.

    It may be called on aggregates, as in ``HAVING class_band(sum(credits)) = 'Alumni'``.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    _explode_by_magnitude(bands).createOrReplaceTempView(f"{name}_ranges")
    bands.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(amount DOUBLE) RETURNS STRING
        RETURN (
            SELECT classification FROM {name}_ranges
            WHERE band_magnitude = {_MAGNITUDE_SQL.format("amount")}
              AND amount BETWEEN min_credits AND max_credits
        )
        """)


def _explode_by_magnitude(bands: DataFrame) -> DataFrame:
    min_magnitude = expr(_MAGNITUDE_SQL.format("min_credits")).cast("int")
    max_magnitude = expr(_MAGNITUDE_SQL.format("max_credits")).cast("int")
    return bands.select(
        "classification",
        "min_credits",
        "max_credits",
        explode(sequence(min_magnitude, max_magnitude).cast("array<double>")).alias(
            "band_magnitude"
        ),
    )
