"""Many-to-many joins inside groups, such as the courses on one student's schedule.

Ordinary groups are tiny, and a plain join is the cheapest way to pair their rows. A group with more
than ``spark.rollbook.pairTileRows`` rows would swamp one task while looking small to adaptive
execution, which only sees a join's input. Such groups are cut into tiles, and none is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rollbook.operators.partitions import repartition_if_large, task_count
from rollbook.session import PAIR_TILE_ROWS, SHUFFLE_PARTITIONS
from rollbook.sources.scratch import materialize

# About how many partners a row has in an ordinary group. It only sizes the shuffles of pairs.
PAIRS_PER_ROW = 4
_SAMPLED_ROWS_PER_TILE = 25


def join_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` with bounded work per task; other columns get the suffixes _a and _b."""
    keys = list(keys)
    a = _add_suffix(left, keys, "a")
    b = _add_suffix(right, keys, "b")
    sides = left.select(*keys, lit(True).alias("is_left")).unionByName(
        right.select(*keys, lit(False).alias("is_left"))
    )
    sample, tile_rows = _sample_for_sizing(sides)
    large = materialize(
        sample.groupBy(*keys)
        .agg(
            (floor(count_if("is_left") / tile_rows) + 1).alias("_tiles_a"),
            (floor(count_if(~col("is_left")) / tile_rows) + 1).alias("_tiles_b"),
        )
        .filter(greatest("_tiles_a", "_tiles_b") > 1)
    )
    if large.isEmpty():
        return _join_small_groups(a, b, keys)
    plain = _join_small_groups(
        a.join(large, keys, "left_anti"), b.join(large, keys, "left_anti"), keys
    )
    cell = [*keys, "_tile_a", "_tile_b"]
    tiled = _replicate_to_tiles(a, large, keys, "a", "b").join(
        _replicate_to_tiles(b, large, keys, "b", "a"), cell
    )
    return plain.unionByName(tiled.drop("_tile_a", "_tile_b"))


def frequent_pair_candidates(
    members: DataFrame,
    keys: Sequence[str],
    item: str,
    condition: Column,
    min_groups: int,
) -> DataFrame:
    """List, per group, the pairs of its items that meet ``condition`` and might be frequent.

    ``members`` has one row per group and ``item``. Every occurrence of a pair that at least
    ``min_groups`` groups hold is listed, so counting and then filtering gives exact results.

    A large group is not expanded into all of its pairs. An item found in fewer than ``min_groups``
    large groups can only be in a frequent pair that some small group holds too, so the pairs of the
    small groups are looked up in the large ones. Only the remaining items are paired, in tiles.
    """
    keys = list(keys)
    large_keys = large_groups(members, keys)
    small = (
        members if large_keys is None else members.join(large_keys, keys, "left_anti")
    )
    pairs = _join_small_groups(
        *(_add_suffix(small, keys, side) for side in "ab"), keys
    ).filter(condition)
    if large_keys is None:
        return repartition_if_large(
            pairs, f"{item}_a", f"{item}_b", growth=PAIRS_PER_ROW
        )

    large = members.join(large_keys, keys, "left_semi")
    common_items = materialize(
        large.groupBy(item).count().filter(col("count") >= min_groups)
    )
    common = materialize(large.join(common_items, item, "left_semi"))
    rare = large.join(common_items, item, "left_anti")
    seen = materialize(pairs.select(f"{item}_a", f"{item}_b").distinct())

    def look_up(side: str, partners: DataFrame, other: str) -> DataFrame:
        found = seen.join(_add_suffix(rare, keys, side), f"{item}_{side}")
        return found.join(
            _add_suffix(partners, keys, other), [*keys, f"{item}_{other}"]
        )

    from_large = (
        join_pairs(common, common, keys)
        .unionByName(look_up("a", large, "b"))
        .unionByName(look_up("b", common, "a"))
    )
    listed = pairs.unionByName(from_large.filter(condition))
    return repartition_if_large(listed, f"{item}_a", f"{item}_b", growth=PAIRS_PER_ROW)


def large_groups(members: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of the groups that are larger than a tile, or None if there are none."""
    sample, tile_rows = _sample_for_sizing(members.select(*keys))
    sizes = sample.groupBy(*keys).count()
    large = materialize(sizes.filter(col("count") > tile_rows).select(*keys))
    return None if large.isEmpty() else large


def _sample_for_sizing(keys: DataFrame) -> tuple[DataFrame, float]:
    """Return a sample and how many of its rows stand for a tile. Sizes only pick the route."""
    tile_rows = PAIR_TILE_ROWS.get(keys.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TILE / tile_rows)
    return keys.sample(fraction, seed=0), tile_rows * fraction


def _join_small_groups(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return repartition_if_large(a, *keys).join(repartition_if_large(b, *keys), keys)


def _add_suffix(rows: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    return rows.toDF(
        *(name if name in keys else f"{name}_{side}" for name in rows.columns)
    )


def _replicate_to_tiles(
    rows: DataFrame, large: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Put each row of a large group in one of its side's tiles, and send it to all facing tiles."""
    tasks = max(task_count(rows) or 0, SHUFFLE_PARTITIONS.get(rows.sparkSession))
    return (
        rows.join(large, keys)
        .select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), col(f"_tiles_{own}")).alias(f"_tile_{own}"),
            explode(sequence(lit(0), col(f"_tiles_{other}") - 1)).alias(
                f"_tile_{other}"
            ),
        )
        .repartition(tasks, *keys, "_tile_a", "_tile_b")
    )
