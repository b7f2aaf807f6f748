"""Line count reconciliation for delivered extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, get, when

from rollbook.functions.csv_text import BYTE_ORDER_MARK, is_id
from rollbook.sources.deliveries import with_fields
from rollbook.sources.records import Source, open_records

_LINE_CATEGORIES = ("blank", "broken_quoting", "wrong_width", "bad_id", "well_formed")


def extract_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count each delivered file's lines by validation category before it is loaded.

    Each line after the header falls into exactly one category, so the counts sum to ``data_lines``.
    Values after the id are not validated, and unknown file names always fail the field count check.
    """
    id_category = when(is_id(get("fields", 0)), "well_formed").otherwise("bad_id")
    is_header_with_bom = (col("line_no") == 1) & col("raw_line").startswith(
        BYTE_ORDER_MARK
    )
    return (
        with_fields(open_records(spark, source)["extract_lines"])
        .withColumn(
            "line_class", when(col("line_no") > 1, coalesce("fault", id_category))
        )
        .groupBy("delivery_id", "file_name")
        .agg(
            bool_or(is_header_with_bom).alias("has_bom"),
            count("line_class").alias("data_lines"),
            *(
                count_if(col("line_class") == category).alias(category)
                for category in _LINE_CATEGORIES
            ),
        )
    )
