"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only DataFrame operations.

Each source first contributes as many full epochs as fit its budget. For the remainder, each
document gets an exponential random key divided by its quality, and documents are selected in key
order until the budget is met. This is quality-weighted sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from rollbook.llm.corpus import deduplicate_by_key, settle, uniform, word_count
from rollbook.operators.joins import join_null_safe


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def plan_mix(
    docs: DataFrame,
    weights: Column,
    quality: DataFrame | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. The budget is
    ``share`` of the total word count, allocated by ``weights``, an expression over one row per
    ``source`` with its ``source_size``. Each source is capped at ``max_epochs`` times its size, and
    the excess is redistributed by weight. ``quality`` supplies a relative ``quality`` per document,
    defaulting to 1.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` words, ``copies``
    and ``source``. Documents are never split, so each source's total is within half a document of
    its target. Sampling depends only on the ids and the seed, with ties broken by id.

    A null source is treated as its own source. Null or empty text has size 0. Documents whose
    quality is not a positive number are sampled last within their source. Rows with a null id are
    dropped, the rest are deduplicated by id, and empty input returns no rows.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "source", "text"), "doc_id")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    doc_sizes = settle(_with_quality(doc_sizes, quality))
    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(sqrt(count("*"))).alias("slices"),
        avg("quality").alias("mean_quality"),
    )
    source_stats = settle(
        _with_targets(source_stats.withColumn("weight", weights), share, max_epochs)
    )
    cumulative = _with_cumulative_words(
        join_null_safe(doc_sizes, source_stats, ["source"]), seed
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = col("target") - epochs * col("source_size")
    copies = epochs + (col("words_before") + col("size") / 2 < remaining_budget).cast(
        "long"
    )
    return cumulative.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document according to the plan's ``copies``, preserving all columns."""
    repeated_ids = array_repeat("doc_id", col("copies").cast("int"))
    sampled_ids = plan.select(explode(repeated_ids).alias("doc_id"))
    docs = deduplicate_by_key(docs, "doc_id").alias("docs")
    return docs.join(sampled_ids, "doc_id").select("docs.*")


def _with_quality(docs: DataFrame, quality: DataFrame | None) -> DataFrame:
    if quality is None:
        return docs.withColumn("quality", lit(1.0))
    quality_by_doc = quality.groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("quality")
    )
    score = coalesce("quality", lit(1.0))
    sanitized_score = when((score > 0) & (score < float("inf")), score).otherwise(0.0)
    return docs.join(quality_by_doc, "doc_id", "left").withColumn(
        "quality", sanitized_score
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget across sources. These windows process only one row per source.

    Sources reach their cap in order of capacity per unit weight. For each source, assuming all
    earlier ones are capped gives a candidate rate of words per unit weight for the rest. The actual
    rate is the maximum of these candidates.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * max_epochs
    global_window = Window.partitionBy()
    running_window = global_window.rowsBetween(Window.unboundedPreceding, 0)
    sort_key = struct(weight == 0, try_divide(capacity, weight), "source")
    preceding_capacity = (
        F.sum(capacity).over(running_window.orderBy(sort_key)) - capacity
    )
    # Sort descending because Spark would recompute an unbounded-following frame for every row.
    remaining_weight = F.sum(weight).over(running_window.orderBy(sort_key.desc()))
    budget = F.sum("source_size").over(global_window) * float(share)
    rate = coalesce(F.max("rate").over(global_window), lit(0.0))
    return (
        sources.withColumn(
            "rate", try_divide(budget - preceding_capacity, remaining_weight)
        )
        .withColumn("target", least(capacity.cast("double"), rate * weight))
        .drop("rate", "weight")
    )


def _with_cumulative_words(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``words_before``, the total size of the source's preceding documents in key order.

    A source of n documents is range-partitioned by key into about sqrt(n) even slices. One window
    runs within each slice and another over the slice totals, so no task processes an entire large
    source.
    """
    key = coalesce(
        try_divide(-log(uniform("doc_id", seed)), "quality"), lit(float("inf"))
    )
    quantile = nanvl(1 - exp(-col("key") * col("mean_quality")), lit(1.0))
    # Zero-quality documents have no finite key. Spread them over trailing slices to avoid skew.
    quantile += when(col("quality") == 0, uniform("doc_id", seed)).otherwise(0.0)
    docs = docs.withColumn("key", key).withColumn(
        "slice", floor(quantile * col("slices"))
    )

    def sum_preceding_sizes(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    offsets = settle(
        docs.groupBy("source", "slice")
        .agg(F.sum("size").alias("size"))
        .select(
            "source",
            "slice",
            sum_preceding_sizes(["source"], ["slice"]).alias("offset"),
        )
    )
    offset_in_slice = sum_preceding_sizes(["source", "slice"], ["key", "doc_id"])
    docs = join_null_safe(docs, offsets, ["source", "slice"])
    return docs.withColumn("words_before", col("offset") + offset_in_slice)
