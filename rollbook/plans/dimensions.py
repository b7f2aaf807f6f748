"""Join enrollments to only the dimensions that a job requests.

::

    grade
    student  -> program -> home_department
    offering -> term
             -> instructor
             -> course -> subject -> teaching_department

Foreign keys may be null or orphaned, so each inner join also acts as a filter, and jobs
intentionally apply different ones. Requesting a dimension also includes its ancestors.

A branch that is too large to broadcast is denormalized before it is joined to the enrollments.
Enrollments are therefore scanned once and shuffled at most twice, by student and by offering,
regardless of the number of dimensions. Skewed student and offering keys are spread across all
tasks; AQE detects skew by compressed size, so it would miss large numbers of identical rows. The
optimizer pushes filters and column pruning on the result down into the branches.

The task count of the scan and both shuffles scales with the size of the enrollments. Aggregations
and windows on the last join key reuse that join's partitioning.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from rollbook.operators.joins import can_broadcast, is_partitioned_by
from rollbook.operators.partitions import scan_task_count, repartition_if_large
from rollbook.operators.skew import (
    find_skewed_values,
    isin_null_safe,
    join_broadcasting_skewed,
    join_salted,
)
from rollbook.plans.seats import SEAT_KEYS
from rollbook.sources.records import Records


@dataclass(frozen=True)
class _Dimension:
    table: str
    key: str
    parent: str | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)


def _department_dimension(role: str, parent: str) -> _Dimension:
    column_mapping = {
        "department_id": f"{role}_id",
        "department_code": f"{role}_code",
        "department_name": role,
    }
    return _Dimension("departments", f"{role}_id", parent, column_mapping)


_DIMENSIONS = {
    "grade": _Dimension("grades", "grade_id"),
    "offering": _Dimension("offerings", "offering_id"),
    "term": _Dimension("terms", "term_id", "offering"),
    "course": _Dimension("courses", "course_id", "offering"),
    "subject": _Dimension(
        "subjects", "subject_id", "course", {"department_id": "teaching_department_id"}
    ),
    "teaching_department": _department_dimension("teaching_department", "subject"),
    "instructor": _Dimension("employees", "employee_id", "offering"),
    "student": _Dimension("students", "student_id"),
    "program": _Dimension(
        "programs", "program_id", "student", {"department_id": "home_department_id"}
    ),
    "home_department": _department_dimension("home_department", "program"),
}

ALL_DIMENSIONS = tuple(_DIMENSIONS)
LARGE_DIMENSIONS = ("offering", "course", "instructor", "student")

_FOREIGN_KEYS = [
    dimension.key for dimension in _DIMENSIONS.values() if dimension.parent is None
]
_SALT_COLUMN = "_salt"


def enrollment_rows(
    records: Records, *dimensions: str, how: str = "inner"
) -> DataFrame:
    """Return the enrollment rows that match all the dimensions, with the dimensions' columns.

    Branches are joined in the order they are first listed, so list the most selective one first.
    With ``how="left"`` every row is kept; use :func:`matches_dimensions` to check for matches.
    """
    df, star_join = records["enrollments"], _StarJoin(records, dimensions, how)
    large_branch_keys = {
        name: _DIMENSIONS[name].key
        for name in star_join.children(None)
        if not star_join.is_small(name)
    }
    skew_predicates = {
        key: skewed_foreign_key_predicate(records, key, how)
        for key in large_branch_keys.values()
    }
    salted_keys = [
        key
        for key in skew_predicates
        if skew_predicates[key] is not None and not is_partitioned_by(df, key)
    ]
    if large_branch_keys:
        df = records.divided(
            "enrollments",
            scan_task_count(df),
            lambda enrollments: (
                enrollments.withColumn(_SALT_COLUMN, _row_hash(enrollments))
                if salted_keys
                else enrollments
            ),
        )
    for name in star_join.children(None):
        key = large_branch_keys.get(name)
        if key is None:
            df = star_join.join_each(df, name)
        elif key in salted_keys:
            df = join_salted(
                df,
                star_join.branch(name),
                [key],
                skew_predicates[key],
                col(_SALT_COLUMN),
                how,
            )
        elif skew_predicates[key] is None:
            df = repartition_if_large(df, key).join(star_join.branch(name), key, how)
        else:
            df = join_broadcasting_skewed(
                df, star_join.branch(name), key, skew_predicates[key], how
            )
    return df.drop(_SALT_COLUMN) if salted_keys else df


def offering_rows(records: Records, *dimensions: str) -> DataFrame:
    """Inner-join offerings to the given dimensions, including offerings with no enrollments."""
    return _StarJoin(records, dimensions, "inner").branch("offering")


def inner_join_dimensions(
    df: DataFrame, records: Records, *dimensions: str
) -> DataFrame:
    """Inner-join dimensions to data other than stored enrollments, e.g. feeds, seats or aggregates.

    DataFrames that still have both the student and offering keys are joined as in :func:`join_seats`.
    """
    return _StarJoin(records, dimensions, "inner").join_children(df, None)


def left_join_dimensions(
    df: DataFrame, records: Records, *dimensions: str
) -> DataFrame:
    """Like :func:`inner_join_dimensions`, but keep unmatched rows with null dimension columns."""
    return _StarJoin(records, dimensions, "left").join_children(df, None)


def join_lookup_dimensions(
    df: DataFrame, records: Records, *dimensions: str
) -> DataFrame:
    """Like :func:`enrollment_rows`, for rows already left-joined to ``LARGE_DIMENSIONS``."""
    return _StarJoin(records, dimensions, "inner").join_lookups(df)


def join_seats(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    records: Records,
    how: str = "inner",
) -> DataFrame:
    """Join seat or enrollment rows to a lookup whose first join key is the student or offering id.

    Unless the lookup can be broadcast, key values that are skewed in the enrollments are salted.
    """
    skew_predicate = (
        None
        if can_broadcast(lookup)
        else skewed_foreign_key_predicate(records, join_keys[0], how)
    )
    if skew_predicate is None:
        return df.join(lookup, list(join_keys), how)
    return join_salted(
        df, lookup, join_keys, skew_predicate, xxhash64(*df.columns), how
    )


def matches_dimensions(*dimensions: str) -> Column:
    """Return whether a left-joined row matched all the given dimensions; never null."""
    return reduce(
        operator.and_, (col(f"has_{name}").isNotNull() for name in dimensions)
    )


def skewed_foreign_key_predicate(records: Records, key: str, how: str) -> Column | None:
    """Return a predicate for a foreign key's skewed values. Null is included only for left joins."""
    skewed_values = _skewed_foreign_key_values(records)[key]
    return isin_null_safe(
        col(key),
        [value for value in skewed_values if value is not None or how == "left"],
    )


@lru_cache(maxsize=4)
def _skewed_foreign_key_values(records: Records) -> dict[str, list]:
    """Find the skewed values of all enrollment foreign keys together, cached per ``Records``."""
    foreign_keys = records.optional("enrollments").select(_FOREIGN_KEYS)
    return dict(
        zip(
            _FOREIGN_KEYS,
            find_skewed_values(foreign_keys, [col(key) for key in _FOREIGN_KEYS]),
        )
    )


def _row_hash(enrollments: DataFrame) -> Column:
    """Return a hash that is stable across retries and, for file sources, differs for duplicates."""
    try:
        row_index = enrollments.metadataColumn("_metadata")["row_index"]
        enrollments.select(row_index)
    except AnalysisException:
        return xxhash64("enrollment_id")
    return xxhash64("enrollment_id", row_index)


class _StarJoin:
    """Join builder for the dimensions that a job requests."""

    def __init__(self, records: Records, dimensions: Iterable[str], how: str):
        self._records = records
        self._wanted = list(
            dict.fromkeys(step for name in dimensions for step in _join_path(name))
        )
        self._how = how

    def children(self, parent: str | None) -> list[str]:
        return [name for name in self._wanted if _DIMENSIONS[name].parent == parent]

    def is_small(self, root: str) -> bool:
        """Return whether a branch's total size is within the session's broadcast threshold."""
        return can_broadcast(
            *(self._records[_DIMENSIONS[name].table] for name in self._members(root))
        )

    def join_each(self, df: DataFrame, root: str) -> DataFrame:
        """Join a small branch table by table; Spark broadcasts the tables concurrently."""
        for name in self._members(root):
            df = df.join(self._table(name), _DIMENSIONS[name].key, self._how)
        return df

    def join_lookups(self, df: DataFrame) -> DataFrame:
        """Join the fixed-size lookups and require a match in the already joined large dimensions."""
        for name in self._wanted:
            if name in LARGE_DIMENSIONS:
                df = df.filter(matches_dimensions(name))
            else:
                df = df.join(self._table(name), _DIMENSIONS[name].key, self._how)
        return df

    def branch(self, root: str) -> DataFrame:
        """Denormalize a branch into a single table with one row per root key."""
        return self.join_children(self._table(root), root)

    def join_children(self, df: DataFrame, parent: str | None) -> DataFrame:
        for name in self.children(parent):
            key = _DIMENSIONS[name].key
            if self.is_small(name):
                df = self.join_each(df, name)
            elif set(SEAT_KEYS) <= set(df.columns):
                df = join_seats(df, self.branch(name), [key], self._records, self._how)
            else:
                df = df.join(self.branch(name), key, self._how)
        return df

    def _members(self, root: str) -> list[str]:
        return [name for name in self._wanted if root in _join_path(name)]

    def _table(self, name: str) -> DataFrame:
        dimension = _DIMENSIONS[name]
        df = self._records[dimension.table]
        if dimension.renamed:
            df = df.withColumnsRenamed(dimension.renamed)
        return df.withColumn(f"has_{name}", lit(True)) if self._how == "left" else df


def _join_path(name: str) -> list[str]:
    parent = _DIMENSIONS[name].parent
    return [*_join_path(parent), name] if parent else [name]
