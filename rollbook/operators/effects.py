"""Two-way ridge regression: ``value = mean + row effect + column effect``.

There is one coefficient per row key and per column key, far too many for MLlib, which keeps its
coefficients in one vector on one machine. Here they are stored as DataFrames. Row effects have a
closed form given the column effects, which leaves a linear system ``A c = b`` in the column effects
alone. It is solved by preconditioned conjugate gradients; each product with ``A`` takes two joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from rollbook.operators.repeated_join import RepeatedJoin
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Effects:
    """A fitted model. Both tables have their key and its ``effect``; ``mean`` is None if empty."""

    mean: float | None
    rows: DataFrame
    columns: DataFrame


def fit_effects(
    df: DataFrame,
    row_key: str,
    col_key: str,
    value_col: str,
    *,
    penalty: float,
    tolerance: float,
) -> Effects:
    """Minimize the squared errors plus ``penalty`` times the sum of all squared effects.

    Every effect is within ``tolerance`` of the exact solution. The column table also has each
    key's ``count`` and ``total`` of values.
    """
    if penalty <= 0:
        raise ValueError("the minimum is only unique with a positive penalty")
    cells, metrics = materialize_with_metrics(
        df.groupBy(col(row_key).alias("row"), col(col_key).alias("column")).agg(
            F.count(value_col).alias("count"), F.sum(value_col).alias("total")
        ),
        mean=try_divide(F.sum("total"), F.sum("count")),
    )
    cells = cells.withColumn(
        "centered", col("total") - col("count") * (metrics["mean"] or 0.0)
    )
    with RepeatedJoin(cells, "row") as by_row, RepeatedJoin(
        cells, "column"
    ) as by_column:
        column_effects = _LinearSystem(cells, by_row, by_column, penalty).solve(
            tolerance
        )
    residual = col("centered") - col("count") * col("effect")
    joined = cells.join(column_effects.select("column", "effect"), "column")
    return Effects(
        metrics["mean"],
        _regularized_row_means(joined, penalty, effect=residual).withColumnRenamed(
            "row", row_key
        ),
        column_effects.select(col("column").alias(col_key), "effect", "count", "total"),
    )


def _regularized_row_means(
    cells: DataFrame, penalty: float, **exprs: Column
) -> DataFrame:
    """Average each expression over a row key's observations, shrunk towards 0 by the penalty."""
    weight = F.sum("count") + penalty
    return cells.groupBy("row").agg(
        *((F.sum(expr) / weight).alias(name) for name, expr in exprs.items())
    )


@dataclass(frozen=True)
class _LinearSystem:
    cells: DataFrame
    by_row: RepeatedJoin
    by_column: RepeatedJoin
    penalty: float

    def solve(self, tolerance: float) -> DataFrame:
        """Iterate until ``effect`` converges and return the state, one row per column key."""
        effect = col("effect")
        residual = col("residual")
        direction = col("direction")
        matvec = col("image")
        weight = col("weight")
        metrics = {
            # A is diagonally dominant by ``slack``, so this bounds the error of every effect.
            "error": F.max(F.abs(residual) / col("slack")),
            "curvature": F.sum(direction * matvec),
            "size": F.sum(residual * residual / weight),
            "overlap": F.sum(residual * matvec / weight),
            "image_size": F.sum(matvec * matvec / weight),
        }
        state = checkpoint = self._start()
        for _ in range(_MAX_ITERATIONS):
            shifts = materialize(self._row_shifts(state))
            state, sums = materialize_with_metrics(
                self._with_image(state, shifts), **metrics
            )
            release(checkpoint, shifts)
            checkpoint = state
            if (sums["error"] or 0.0) <= tolerance:
                return state
            step = sums["size"] / sums["curvature"]
            # Derive the next residual's weighted squared norm from these sums to save a pass.
            next_norm_sq = (
                sums["size"] - 2 * step * sums["overlap"] + step**2 * sums["image_size"]
            )
            state = state.withColumns(
                {
                    "effect": effect + step * direction,
                    "residual": residual - step * matvec,
                }
            ).withColumn(
                "direction", residual / weight + next_norm_sq / sums["size"] * direction
            )
        raise ArithmeticError(
            f"the effects did not come within {tolerance} of the minimum"
        )

    def _start(self) -> DataFrame:
        """Build the initial state, with all effects set to 0 and the residual equal to ``b``."""
        count = col("count")
        row_means = _regularized_row_means(
            self.cells, self.penalty, level=col("centered"), absorbs=count
        )
        row_means = materialize(row_means)
        initial_state = materialize(
            self.by_row.join(row_means)
            .groupBy("column")
            .agg(
                F.sum(count).alias("count"),
                F.sum("total").alias("total"),
                (F.sum(count) + self.penalty).alias("weight"),
                (F.sum(count * (1 - col("absorbs"))) + self.penalty).alias("slack"),
                F.sum(col("centered") - count * col("level")).alias("residual"),
            )
            .withColumns(
                {"effect": lit(0.0), "direction": col("residual") / col("weight")}
            )
        )
        release(row_means)
        return initial_state

    def _row_shifts(self, state: DataFrame) -> DataFrame:
        """Compute the decrease in each row effect when the column effects move by ``direction``."""
        joined = self.by_column.join(state.select("column", "direction"))
        return _regularized_row_means(
            joined, self.penalty, shift=col("count") * col("direction")
        )

    def _with_image(self, state: DataFrame, shifts: DataFrame) -> DataFrame:
        """Set ``image`` to the matrix-vector product of ``A`` and ``direction``."""
        corrections = (
            self.by_row.join(shifts)
            .groupBy("column")
            .agg(F.sum(col("count") * col("shift")).alias("absorbed"))
        )
        matvec = col("weight") * col("direction") - col("absorbed")
        return (
            state.join(corrections, "column")
            .withColumn("image", matvec)
            .drop("absorbed")
        )
