"""Incrementally maintained table of term GPAs."""

from __future__ import annotations

from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, when

from rollbook.functions.grading import is_graded
from rollbook.plans.dimensions import enrollment_rows
from rollbook.plans.seats import SEAT_KEYS
from rollbook.sources.fingerprints import (
    fingerprints,
    list_files,
    row_hash,
    file_modified_at,
)
from rollbook.sources.records import Records, Source, open_records, table_path
from rollbook.sources.scratch import materialize_with_metrics, release, scratch_folder
from rollbook.sources.stored import StoredTable

_STUDENT_TERM_KEY = ["student_id", "term_id"]
_SUM_COLUMNS = ["old_points", "old_rows", "points", "graded_rows"]


class _OldRowsSummary(NamedTuple):
    """Checksum and max ids of the already aggregated rows. Mergeable without rereading them."""

    digest: int
    last_student: int
    last_offering: int

    @classmethod
    def of(cls, df: DataFrame) -> _OldRowsSummary:
        stats = df.agg(
            F.sum(row_hash([*SEAT_KEYS, "grade_id"])), *map(F.max, SEAT_KEYS)
        ).first()
        return cls(*(int(value or 0) for value in stats))

    def plus(self, other: _OldRowsSummary) -> _OldRowsSummary:
        return _OldRowsSummary(
            self.digest + other.digest, *map(max, self[1:], other[1:])
        )


class _EnrollmentFeed:
    """Enrollments with their file modification time as ``written_at`` (0 for non-folder sources)."""

    def __init__(self, spark: SparkSession, source: Source):
        self.records = open_records(spark, source)
        self._files = None
        if isinstance(source, Records):
            self.entries = source["enrollments"].withColumn("written_at", lit(0))
            return
        # Snapshot the file listing first; files written later are picked up by the next refresh.
        self._files = list_files(spark, table_path(source, "enrollments"))
        self._until = self._files.agg(F.max("written_at")).first()[0] or 0
        timestamped_df = self.records["enrollments"].withColumn(
            "written_at", file_modified_at()
        )
        self.entries = timestamped_df.filter(col("written_at") <= self._until)

    def describe_files(self, new_from: int | None) -> dict[str, Any] | None:
        """Return the file listing state. Files written before ``new_from`` have no new rows."""
        if self._files is None:
            return None
        new_from = self._until + 1 if new_from is None else new_from
        return {
            "until": self._until,
            "new_from": new_from,
            "digest": self._digest(self._until),
        }

    def still_has(self, file_state: dict[str, Any] | None) -> bool:
        """Return whether the tracked files are unchanged and all other files are newer."""
        if self._files is None or file_state is None:
            return False
        return file_state["digest"] == self._digest(file_state["until"])

    def _digest(self, until: int) -> str:
        return fingerprints(files=self._files.filter(col("written_at") <= until))[
            "files"
        ]


def refresh_term_gpa(
    spark: SparkSession,
    source: Source,
    *,
    new_since: datetime = datetime(2024, 6, 1),
    output: str | None = None,
) -> DataFrame:
    """Store term GPAs as of the ``new_since`` cutoff, then merge in newer grades for any term.

    ``status`` shows whether the new grades ``added``, ``revised`` or ``kept`` a student's term.
    Rows with a null ``recorded_at`` count as old.

    Aggregates of old rows are stored separately, while those of new rows are recomputed on each
    run. The job can therefore be rerun whenever grades arrive, with the same or a later
    ``new_since``, and overwrites only the term partitions that have new grades. If the old rows
    have changed, it rebuilds the table, so the result always matches a full rebuild.

    For an append-only source folder, files older than the first file with new rows are skipped, and
    late-arriving old rows in appended files are merged in. Any other source is checked in one scan.
    """
    table = stored_term_gpas(spark, output or scratch_folder(spark, "term-gpa"))
    cutoff = new_since.isoformat()
    state = table.notes()
    feed = _EnrollmentFeed(spark, source)
    records = feed.records
    is_new = _is_recorded_since(cutoff)

    pending_df = (
        _get_unaggregated_rows(feed, state)
        if "old" in state and state["moment"] <= cutoff
        else None
    )
    if pending_df is None:
        baseline_df = feed.entries.filter(~is_new)
        pending_df = feed.entries.filter(is_new)
        state = _describe_dependencies(
            records, cutoff, _OldRowsSummary.of(baseline_df)
        ) | {"refreshed": []}
        table.replace(
            _prepare_for_write(_aggregate_points(records, baseline_df, cutoff)),
            notes=state,
        )

    pending_df, pending_metrics = materialize_with_metrics(
        pending_df,
        new_from=F.min(when(is_new, col("written_at"))),
        aged=count_if(~is_new),
    )
    if pending_metrics["aged"]:
        pending_old_summary = _OldRowsSummary.of(pending_df.filter(~is_new))
        state |= _describe_dependencies(
            records, cutoff, pending_old_summary.plus(_OldRowsSummary(*state["old"]))
        )
    increment_df, increment_metrics = materialize_with_metrics(
        _aggregate_points(records, pending_df, cutoff), terms=collect_set("term_id")
    )
    affected_terms = sorted({*increment_metrics["terms"], *state["refreshed"]})
    baseline_columns = {"points": col("old_points"), "graded_rows": col("old_rows")}
    existing_df = table.read().filter(
        col("term_id").isin(affected_terms) & (col("old_rows") > 0)
    )
    merged_df = (
        existing_df.withColumns(baseline_columns)
        .select(increment_df.columns)
        .union(increment_df)
        .groupBy(*_STUDENT_TERM_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    file_state = feed.describe_files(pending_metrics["new_from"])
    new_state = state | {
        "moment": cutoff,
        "refreshed": increment_metrics["terms"],
        "files": file_state,
    }
    table.replace_partitions(
        _prepare_for_write(merged_df),
        [(term,) for term in affected_terms],
        notes=new_state,
    )
    release(pending_df, increment_df)

    status = (
        when(col("old_rows") == col("graded_rows"), "kept")
        .when(col("old_rows") == 0, "added")
        .otherwise("revised")
    )
    return table.read().select(
        *_STUDENT_TERM_KEY, "graded_rows", "gpa", status.alias("status")
    )


def stored_term_gpas(spark: SparkSession, output: str) -> StoredTable:
    """Return the GPA table, partitioned by term, with sums over all rows and over old rows."""
    return StoredTable(spark, output, partition_by=["term_id"])


def _is_recorded_since(cutoff: str) -> Column:
    recorded_at = col("recorded_at")
    return recorded_at.isNotNull() & (recorded_at >= lit(cutoff).cast("timestamp_ntz"))


def _describe_dependencies(
    records: Records, cutoff: str, old_summary: _OldRowsSummary
) -> dict[str, Any]:
    """Fingerprint the inputs that the aggregates of the rows before ``cutoff`` depend on.

    Students, offerings and terms with ids above those the rows reference cannot affect them.
    """
    students = records["students"].filter(col("student_id") <= old_summary.last_student)
    offerings = records["offerings"].filter(
        col("offering_id") <= old_summary.last_offering
    )
    (max_term_id,) = offerings.agg(F.max("term_id")).first()
    lookup_fingerprints = fingerprints(
        students=students.select("student_id"),
        offerings=offerings.select("offering_id", "term_id"),
        terms=records["terms"].select("term_id").filter(col("term_id") <= max_term_id),
        grades=records["grades"].select("grade_id", "quality_point"),
    )
    return {"moment": cutoff, "old": old_summary, "lookups": lookup_fingerprints}


def _get_unaggregated_rows(
    feed: _EnrollmentFeed, state: dict[str, Any]
) -> DataFrame | None:
    """Return the rows missing from the stored old-row aggregates, or None if those are stale."""
    old_summary = _OldRowsSummary(*state["old"])
    was_new = _is_recorded_since(state["moment"])
    if (
        state["lookups"]
        != _describe_dependencies(feed.records, state["moment"], old_summary)["lookups"]
    ):
        return None
    if feed.still_has(file_state := state.get("files")):
        written_at = col("written_at")
        candidates_df = feed.entries.filter(written_at >= file_state["new_from"])
        return candidates_df.filter(was_new | (written_at > file_state["until"]))
    return (
        feed.entries.filter(was_new)
        if _OldRowsSummary.of(feed.entries.filter(~was_new)) == old_summary
        else None
    )


def _aggregate_points(
    records: Records, enrollments_df: DataFrame, cutoff: str
) -> DataFrame:
    records = records.replacing(enrollments=enrollments_df)
    is_old = ~_is_recorded_since(cutoff)
    return (
        enrollment_rows(records, "grade", "term", "student")
        .filter(is_graded())
        .groupBy(*_STUDENT_TERM_KEY)
        .agg(
            F.sum(when(is_old, col("quality_point")).otherwise(0.0)).alias(
                "old_points"
            ),
            count_if(is_old).alias("old_rows"),
            F.sum("quality_point").alias("points"),
            count("*").alias("graded_rows"),
        )
    )


def _prepare_for_write(sums_df: DataFrame) -> DataFrame:
    gpa_df = sums_df.withColumn("gpa", col("points") / col("graded_rows"))
    return gpa_df.hint("rebalance", "term_id")
