"""Build small DataFrames from in-memory literals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from rollbook.sources.schemas import to_ddl


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame from a few rows and a mapping of column names to types.

    Unlike ``createDataFrame``, this needs no Python worker and the planner knows that it is small.
    """
    structs = [
        struct(
            *(
                lit(value).cast(dtype).alias(name)
                for value, (name, dtype) in zip(row, schema.items(), strict=True)
            )
        )
        for row in rows
    ]
    struct_array = array(*structs).cast(f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(struct_array))
