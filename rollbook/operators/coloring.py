"""First-fit graph coloring, where nodes conflict if they share a group.

All nodes are colored speculatively in parallel, then conflicts are resolved iteratively (after
Gebremedhin and Manne, 2000). When nodes in a group share a color, the one that has held it longest
keeps it, with ties broken by a deterministic hash. The k-th node ranked after it takes its own k-th
free color, so even a large group resolves in one iteration. A node also switches to a lower color
if one is free.

A node is final once its color is unchanged and final neighbors hold all lower colors. It takes part
in one more iteration so its neighbors can record its color, then its memberships are excluded from
further shuffles.

The algorithm operates on group memberships and tracks used colors as bitsets, so the conflict edges
are never materialized. The result depends only on the memberships.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    create_map,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from rollbook.functions.numbers import (
    bitset_below,
    bitset_bit,
    bitset_word,
    zero_if_null,
)
from rollbook.operators.partitions import colocate_by_key
from rollbook.operators.repeated_join import RepeatedJoin
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

_GROUP_KEYS = ["part", "group"]
_COLOR_HOLDER_COLUMNS = ["node", "color", "age"]
_OPEN, _FINAL, _GONE = range(3)


def first_fit_colors(memberships: DataFrame) -> DataFrame:
    """Assign each ``node`` the lowest ``color``, from 1, that no other node in its groups has.

    ``memberships`` is a materialized table of distinct ``part``, ``group`` and ``node`` rows. Group
    IDs are scoped to a part. Iteration stops when no color changes. Termination is guaranteed: of
    the nodes still changing, the one with the lowest hash never loses, so its color only decreases.
    """
    initial_state = {
        "color": lit(1),
        "age": lit(0),
        "phase": lit(_OPEN),
        "barred": create_map().cast("map<int,bigint>"),
    }
    state = materialize(
        memberships.select("node").distinct().withColumns(initial_state)
    )
    phase = col("phase")
    with RepeatedJoin(memberships, "node") as membership_join:
        while True:
            previous_state, active_nodes = state, state.filter(phase != _GONE).drop(
                "barred"
            )
            group_colors = _seen_in_groups(membership_join.join(active_nodes))
            inactive_nodes = state.filter(phase != _OPEN).withColumn(
                "phase", lit(_GONE)
            )
            state, metrics = materialize_with_metrics(
                _resolve_conflicts(state.filter(phase == _OPEN), group_colors).union(
                    inactive_nodes
                ),
                youngest=F.min("age"),
            )
            release(previous_state)
            if metrics["youngest"] != 0:
                return state.select("node", "color")


def _seen_in_groups(placed: DataFrame) -> DataFrame:
    """Return each open node's conflict rank and the used and final color bitsets of its groups."""
    # Each window's keys start with the next one's, so all three share one shuffle and one sort.
    priority_order = desc("age"), xxhash64("node")
    conflict_window = Window.partitionBy(*_GROUP_KEYS, "word", "color").orderBy(
        *priority_order
    )
    word_window = Window.partitionBy(*_GROUP_KEYS, "word")
    group_window = Window.partitionBy(*_GROUP_KEYS)
    color_bit = bitset_bit(col("color"))
    is_open = col("phase") == _OPEN
    used_bits, final_bits = (
        bit_or(bit).over(word_window) for bit in (color_bit, when(~is_open, color_bit))
    )
    return (
        colocate_by_key(placed, *_GROUP_KEYS)
        .withColumn("word", bitset_word("color"))
        .withColumn("behind", row_number().over(conflict_window) - 1)
        .withColumns({"bits": used_bits, "fixed": final_bits})
        .withColumn(
            "used", collect_set(struct("word", "bits", "fixed")).over(group_window)
        )
        .filter(is_open)
        .select(*_COLOR_HOLDER_COLUMNS, "behind", inline("used"))
    )


def _resolve_conflicts(nodes: DataFrame, group_colors: DataFrame) -> DataFrame:
    """Return the next state of the open nodes, recording final neighbors' colors in ``barred``."""
    forbidden_colors = nodes.select(
        *_COLOR_HOLDER_COLUMNS, lit(0), explode("barred").alias("word", "bits")
    )
    lower_final_bits = col("fixed").bitwiseAND(bitset_below(col("color"), col("word")))
    neighbor_colors = (
        group_colors.union(forbidden_colors.withColumn("fixed", col("bits")))
        .groupBy(*_COLOR_HOLDER_COLUMNS, "word")
        .agg(
            F.max("behind").alias("behind"),
            *(bit_or(name).alias(name) for name in ("bits", "fixed")),
        )
        .groupBy(*_COLOR_HOLDER_COLUMNS)
        .agg(
            F.max("behind").alias("behind"),
            map_from_entries(collect_list(struct("word", "bits"))).alias("used"),
            map_from_entries(collect_list(struct("word", "fixed"))).alias("barred"),
            F.sum(bit_count("bits")).cast("int").alias("n_used"),
            zero_if_null(F.sum(bit_count(lower_final_bits))).alias("n_below"),
        )
    )

    def is_free(color: Column) -> Column:
        used_bits = zero_if_null(try_element_at("used", bitset_word(color)))
        return used_bits.bitwiseAND(bitset_bit(color)) == 0

    conflict_rank = col("behind")
    color = col("color")
    free_colors = F.filter(sequence(lit(1), col("n_used") + conflict_rank + 1), is_free)
    candidate_color = element_at(free_colors, greatest(conflict_rank, lit(1)))
    is_final = (conflict_rank == 0) & (col("n_below") == color - 1)
    return neighbor_colors.withColumn(
        "next", least(candidate_color, when(conflict_rank == 0, color))
    ).select(
        "node",
        col("next").alias("color"),
        when(col("next") == color, col("age") + 1).otherwise(0).alias("age"),
        when(is_final, _FINAL).otherwise(_OPEN).alias("phase"),
        "barred",
    )
