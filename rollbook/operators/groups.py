"""Skew-aware window calculations.

A Spark window sends a whole group to one task, and adaptive query execution (AQE) cannot split it.
These operators use a plain window for non-skewed groups and a separate path for skewed ones, where
each task processes only a slice of the group. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rollbook.operators.joins import join_null_safe
from rollbook.operators.partitions import repartition_if_large
from rollbook.operators.skew import skewed_key_predicate
from rollbook.session import SHUFFLE_PARTITIONS
from rollbook.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_TIEBREAKER_COLUMN = "_tie"


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    within: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates to every row, grouped by ``keys`` and any ``within`` columns.

    ``sized_by`` is a cheaper DataFrame with the same keys whose groups are at least as large; it is
    used instead of ``df`` to detect skewed keys.
    """
    is_skewed = skewed_key_predicate(df if sized_by is None else sized_by, keys)
    group_keys = [*keys, *within]
    if is_skewed is None:
        return _totals_by_window(
            repartition_if_large(df, *keys), group_keys, aggregates
        )
    return _totals_by_window(
        repartition_if_large(df.filter(~is_skewed), *keys), group_keys, aggregates
    ).unionByName(_totals_by_join(df.filter(is_skewed), group_keys, aggregates))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, ascending with nulls first.

    ``whole`` holds the non-skewed groups. ``sliced`` holds the skewed groups, range-partitioned
    into slices that are processed in parallel and joined to a one-row summary of preceding slices.
    Chain the calculations, which share one shuffle, and call :meth:`rows` for the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Build ordered groups from ``df``; see :func:`with_group_totals` for ``sized_by``."""
        is_skewed = skewed_key_predicate(df if sized_by is None else sized_by, keys)
        if is_skewed is None:
            return cls(keys, order, repartition_if_large(df, *keys))
        # The tie-breaker lets duplicate rows span slices. Both it and the slice IDs are
        # nondeterministic, so each is materialized before use.
        with_ids = materialize(
            df.filter(is_skewed).withColumn(
                _TIEBREAKER_COLUMN, monotonically_increasing_id()
            )
        )
        num_slices = SHUFFLE_PARTITIONS.get(df.sparkSession)
        partitioned = with_ids.repartitionByRange(
            num_slices, *keys, *order, _TIEBREAKER_COLUMN
        )
        sliced = materialize(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        return cls(
            keys, order, repartition_if_large(df.filter(~is_skewed), *keys), sliced
        )

    def running_sums(self, **exprs: Column) -> OrderedGroups:
        """Add cumulative sums through the current row; null until the first non-null value."""

        def add_running_sums(df: DataFrame, window: WindowSpec) -> DataFrame:
            cumulative = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return df.withColumns(
                {name: F.sum(e).over(cumulative) for name, e in exprs.items()}
            )

        whole = add_running_sums(self.whole, self._within_group())
        if self.sliced is None:
            return replace(self, whole=whole)
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        sliced = self._with_carry(
            {name: F.sum(expr) for name, expr in exprs.items()},
            lambda total: F.sum(total).over(preceding_slices),
        )
        sliced = add_running_sums(sliced, self._within_slice())
        for name in exprs:
            local_sum = col(name)
            offset = col("_carry")[name]
            sliced = sliced.withColumn(
                name, coalesce(local_sum + offset, local_sum, offset)
            )
        return replace(self, whole=whole, sliced=sliced.drop("_carry"))

    def previous(self, **exprs: Column) -> OrderedGroups:
        """Add each expression's value from the previous row (lag); null on a group's first row."""
        return self._adjacent(exprs, lag, max_by)

    def following(self, **exprs: Column) -> OrderedGroups:
        """Add each expression's value from the next row (lead); null on a group's last row."""
        return self._adjacent(exprs, lead, min_by)

    def totals(self, *within: str, **aggregates: Column) -> OrderedGroups:
        """Add aggregates over each group, optionally subdivided by the ``within`` columns."""
        keys = [*self.keys, *within]
        sliced = (
            None
            if self.sliced is None
            else _totals_by_join(self.sliced, keys, aggregates)
        )
        return replace(
            self, whole=_totals_by_window(self.whole, keys, aggregates), sliced=sliced
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Filter rows or add columns between calculations; ``func`` must not drop columns."""
        sliced = None if self.sliced is None else func(self.sliced)
        return replace(self, whole=func(self.whole), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows with the added columns, in no particular order."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(
            self.sliced.drop(_SLICE_COLUMN, _TIEBREAKER_COLUMN)
        )

    def _adjacent(
        self,
        exprs: Mapping[str, Column],
        shift: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        whole = self.whole.withColumns(
            {
                name: shift(expr).over(self._within_group())
                for name, expr in exprs.items()
            }
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        sort_key = struct(*self.order, _TIEBREAKER_COLUMN)
        sliced = self._with_carry(
            {name: boundary_agg(expr, sort_key) for name, expr in exprs.items()},
            lambda boundary_value: shift(boundary_value).over(self._across_slices()),
        )
        window = self._within_slice()
        is_boundary = shift(col(_TIEBREAKER_COLUMN)).over(window).isNull()
        sliced = sliced.withColumns(
            {
                name: when(is_boundary, col("_carry")[name]).otherwise(
                    shift(expr).over(window)
                )
                for name, expr in exprs.items()
            }
        )
        return replace(self, whole=whole, sliced=sliced.drop("_carry"))

    def _with_carry(
        self,
        aggregates: Mapping[str, Column],
        compute_carry: Callable[[Column], Column],
    ) -> DataFrame:
        """Aggregate each slice and add a ``_carry`` struct computed from the other slices."""
        slice_key = [*self.keys, _SLICE_COLUMN]
        summary = self.sliced.groupBy(*slice_key).agg(*_alias_columns(aggregates))
        carry = struct(*(compute_carry(col(name)).alias(name) for name in aggregates))
        # Safe to broadcast: at most one row per skewed key plus one per slice boundary.
        carry_df = broadcast(summary.select(*slice_key, carry.alias("_carry")))
        return join_null_safe(self.sliced, carry_df, slice_key)

    def _within_group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order, _TIEBREAKER_COLUMN
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)


def _totals_by_window(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def _totals_by_join(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    # Materialize the totals so Spark can broadcast them if small, or else split the skewed join.
    totals = materialize(df.groupBy(*keys).agg(*_alias_columns(aggregates)))
    return join_null_safe(df.drop(*aggregates), totals, keys)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
