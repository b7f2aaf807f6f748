"""Load delivered CSV files into typed tables.

Rejected lines go to ``<output>/quarantine`` with their raw text and error code, and never affect
other lines. To load from files, pass ``Records.from_frames(extract_lines=read_delivery_files(...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    posexplode,
    substring_index,
    when,
)

from rollbook.operators.latest import latest_rows
from rollbook.sources.deliveries import (
    FILE_FIELDS,
    LOOKUP_TABLES,
    accepted_rows,
    validate_lines,
    is_file_of,
    rejected_lines,
)
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import primary_key
from rollbook.sources.scratch import materialize, scratch_folder
from rollbook.sources.stored import overwrite_table


def load_students_csv(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load every accepted line of the delivered student files into ``<output>/students``.

    Rows are not deduplicated by student; ``merge_students`` keeps only the latest for each.
    """
    output = output or scratch_folder(spark, "student-load")
    validated = _parse_and_quarantine(open_records(spark, source), output, "students")
    return overwrite_table(
        accepted_rows(validated, "students"), f"{output}/students"
    ).select(
        "delivery_id",
        "student_id",
        "first_name",
        "middle_name",
        "last_name",
        "campus_id",
    )


def load_lookup_csvs(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load the six types of lookup file into ``<output>/<table>`` and return the loaded values.

    The result is unpivoted to one row per accepted line and non-id column, with the value as
    cleaned, uncast text, so that proposed rows for all tables can be reviewed together.
    """
    output = output or scratch_folder(spark, "lookup-load")
    validated = _parse_and_quarantine(
        open_records(spark, source), output, *LOOKUP_TABLES
    )
    for table in LOOKUP_TABLES:
        overwrite_table(accepted_rows(validated, table), f"{output}/{table}")
    field_names = coalesce(
        *(when(is_file_of(t), lit(list(FILE_FIELDS[t]))) for t in LOOKUP_TABLES)
    )
    return (
        validated.filter(col("fault").isNull())
        .select(
            "delivery_id",
            substring_index("file_name", ".", 1).alias("table_name"),
            get("fields", 0).cast("bigint").alias("id"),
            posexplode(map_from_arrays(field_names, "fields")).alias(
                "place", "column_name", "value"
            ),
        )
        .filter(col("place") > 0)
        .drop("place")
    )


def load_room_directory(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load the building and room files, and return each room with its building code.

    Keeps the latest delivered line per room or building. Rooms with an unknown building are kept.
    """
    output = output or scratch_folder(spark, "room-load")
    validated = _parse_and_quarantine(
        open_records(spark, source), output, "buildings", "rooms"
    )

    def load_table(table: str) -> DataFrame:
        latest = latest_rows(
            accepted_rows(validated, table), [primary_key(table)], ["line_id"]
        )
        return overwrite_table(latest, f"{output}/{table}")

    directory = load_table("rooms").join(load_table("buildings"), "building_id", "left")
    return directory.select("room_id", "building_id", "room", "building")


def _parse_and_quarantine(records: Records, output: str, *tables: str) -> DataFrame:
    """Parse and validate the tables' lines once, writing rejected lines to quarantine."""
    validated = materialize(validate_lines(records["extract_lines"], *tables))
    overwrite_table(rejected_lines(validated), f"{output}/quarantine")
    return validated
