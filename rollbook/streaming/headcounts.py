"""Running headcounts per offering, with the time at which each reached a given size.

There are two stateful operators, and neither has state rows that grow with an offering: one row per
seat deduplicates students, and one row per small block of offerings stores their counts and
earliest students.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    shiftright,
    timestamp_add,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollbook.plans.seats import SEAT_KEYS, has_seat

# Timestamps are encoded as epoch microseconds; nulls use this sentinel so that they sort last.
_MAX_TIMESTAMP = 2**63 - 1
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Offerings with adjacent IDs tend to fill at the same time, so process 64 per Python call.
_BLOCK_BITS = 6
_EVENT_COLUMNS = [*SEAT_KEYS, "moment", "added"]

PandasFrameIterator = Iterator[pd.DataFrame]


def running_headcounts(entries: DataFrame, size: int) -> DataFrame:
    """Track each offering's ``student_count`` and the time it reached ``size`` students.

    ``reached`` is the ``size``-th earliest of its students' first recorded timestamps, or null.
    """
    # Unlike timestamp_diff, subtraction does not depend on the session time zone.
    micros = (
        (col("recorded_at") - expr(_EPOCH)).cast("decimal(20, 6)") * 10**6
    ).cast("long")
    seat_events = entries.where(has_seat()).select(
        *SEAT_KEYS, coalesce(micros, lit(_MAX_TIMESTAMP)).alias("moment")
    )
    new_seats = seat_events.dropDuplicates(list(SEAT_KEYS)).withColumn(
        "added", lit(1).cast("long")
    )
    events = new_seats.union(seat_events.withColumn("added", lit(0)))
    # Pre-aggregate within each task before the shuffle, so that no offering becomes a hot key.
    headcounts = (
        events.mapInPandas(
            lambda lots: (_keep_earliest_students(size, pdf) for pdf in lots),
            events.schema,
        )
        .withColumn("block", shiftright("offering_id", _BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            partial(_update_headcount_state, size),
            outputStructType="offering_id long, student_count long, moment long",
            stateStructType=", ".join(f"{name} array<long>" for name in _EVENT_COLUMNS),
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    reached_micros = when(
        col("student_count") >= size, nullif("moment", lit(_MAX_TIMESTAMP))
    )
    reached_at = timestamp_add("MICROSECOND", reached_micros, expr(_EPOCH))
    return headcounts.select(
        "offering_id", "student_count", reached_at.alias("reached")
    )


def _keep_earliest_students(size: int, events: pd.DataFrame) -> pd.DataFrame:
    """Keep each offering's ``size`` earliest students, with its ``added`` total on the first row."""
    total_added = events.groupby("offering_id")["added"].transform("sum")
    students = (
        events.assign(added=total_added)
        .sort_values("moment")
        .drop_duplicates(list(SEAT_KEYS))
    )
    earliest = students.groupby("offering_id").head(size)
    return earliest.assign(
        added=earliest["added"].mask(earliest.duplicated("offering_id"), 0)
    )


def _update_headcount_state(
    size: int, _: tuple, lots: PandasFrameIterator, state: GroupState
) -> PandasFrameIterator:
    state_arrays = state.get if state.exists else [[]] * len(_EVENT_COLUMNS)
    state_pdf, updated_ids = (
        pd.DataFrame(dict(zip(_EVENT_COLUMNS, state_arrays)), dtype="int64"),
        set(),
    )
    for pdf in lots:
        state_pdf = _keep_earliest_students(
            size, pd.concat([state_pdf, pdf[_EVENT_COLUMNS]], ignore_index=True)
        )
        updated_ids.update(pdf["offering_id"])
    state.update(tuple(state_pdf[name].tolist() for name in _EVENT_COLUMNS))
    updated_offerings = state_pdf[state_pdf["offering_id"].isin(updated_ids)].groupby(
        "offering_id", as_index=False
    )
    yield updated_offerings.agg(
        student_count=("added", "sum"), moment=("moment", "max")
    )
