"""Match pieces of text in a suffix array, using at most two representatives per distinct piece.

Identical pieces form a group (the ``kind`` column), and two members are enough to detect a repeat.
Digests only select what is sorted. A span is reported if the suffix array matched it in a
representative, and is then propagated to every member of that group.

- A group with duplicates is represented by its first and last occurrence. Only the first and last
  suffix of each are sorted, because those two substrings cover the piece.
- A unique piece can still share substrings with other groups that have the same minimizer (the
  ``landmark`` column). For each of those groups, every suffix of one occurrence is sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rollbook.llm.corpus import settle, settled, total_bytes
from rollbook.llm.suffix_array import SuffixArray
from rollbook.sources.scratch import release

GROUP_BYTES = 1 << 16


def find_matched_spans(
    pieces: DataFrame, length: int, batch_bytes: int, bucket_rows: int
) -> DataFrame:
    """Return possibly overlapping spans that cover every repeated ``length``-byte substring.

    ``pieces`` has ``doc_id``, ``start``, ``end``, ``bytes`` (one to two times ``length`` in size),
    and a ``landmark`` that is equal for pieces sharing a substring. Bytes past ``end`` are padding.
    Pieces are split by ``landmark`` into sort batches of about ``batch_bytes``, and scratch space
    is released after each batch.
    """
    digest = unhex(substring(sha2("bytes", 256), 1, 32))
    pieces = settle(
        pieces.withColumns({"digest": digest, "size": octet_length("bytes")})
    )
    piece_groups = _select_groups_to_sort(pieces, length)
    representatives = settle(_fetch_representatives(pieces, piece_groups, length))
    members = settle(pieces.select("digest", "doc_id", "start", "end"))
    release(pieces)

    num_batches = total_bytes(representatives, "bytes") // batch_bytes + 1
    batches = (
        representatives.filter(pmod("landmark", num_batches) == i)
        for i in range(num_batches)
    )
    matches = reduce(
        DataFrame.union,
        (_find_matches(batch, length, bucket_rows) for batch in batches),
    )
    release(representatives)

    member_matches = members.join(
        matches.join(piece_groups.select("kind", "digest"), "kind"), "digest"
    )
    start, end = (
        col("start") + col(col_name) for col_name in ("match_start", "match_end")
    )
    return settle(
        member_matches.select(
            "doc_id", start.alias("start"), least(end, "end").alias("end")
        )
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


@settled
def _select_groups_to_sort(pieces: DataFrame, length: int) -> DataFrame:
    """Select the groups of identical pieces that need sorting and assign each an id.

    A group is ``paired`` if it has duplicates not covered by other pairs, and ``undecided`` if its
    minimizer has several groups, at least one of them a singleton. It can be both.
    """
    location = struct("doc_id", "start", "end")
    piece_groups = settle(
        pieces.groupBy("digest", "landmark", "size").agg(
            count("*").alias("copies"),
            F.min(location).alias("first"),
            F.max(location).alias("last"),
        )
    )
    minimizer_stats = settle(
        piece_groups.groupBy("landmark").agg(
            ceil(F.sum("size") / GROUP_BYTES).alias("groups"),
            ((count("*") > 1) & (F.min("copies") == 1)).alias("undecided"),
        )
    )
    salted_key = xxhash64("landmark", pmod(xxhash64("digest"), "groups"))
    return (
        piece_groups.withColumn(
            "paired", (col("copies") > 1) & ~_is_covered_by_pairs(length)
        )
        .join(minimizer_stats, "landmark")
        .filter("paired OR undecided")
        .withColumns({"kind": monotonically_increasing_id(), "group": salted_key})
    )


def _is_covered_by_pairs(length: int) -> Column:
    """Check whether a piece occurs exactly twice and paired groups cover both occurrences.

    Consecutive pieces overlap by ``length - 1`` bytes. A passage shared by two texts is therefore
    covered by its outermost pieces and those with a window starting at a multiple of ``length``.
    """
    start = col("first.start")
    is_padded = expr("first.end - first.start < size")
    stop = start + col("size") - length + 1
    alignment_window = Window.partitionBy(
        "first.doc_id", "last.doc_id", col("last.start") - start, is_padded
    ).orderBy(start)
    is_inner = lag(stop).over(alignment_window).eqNullSafe(start)
    is_inner &= lead(start).over(alignment_window).eqNullSafe(stop)
    return (col("copies") == 2) & is_inner & (start + pmod(-start, length) >= stop)


def _fetch_representatives(
    pieces: DataFrame, piece_groups: DataFrame, length: int
) -> DataFrame:
    """Fetch each representative's bytes from its own occurrence, with its group id as ``doc_id``."""
    endpoint_step = greatest(col("size") - length, lit(1))

    def occurrence_columns(occurrence: str, step: Column) -> list[Column | str]:
        return [
            "kind",
            "group",
            "digest",
            f"{occurrence}.doc_id",
            f"{occurrence}.start",
            step.alias("step"),
        ]

    first_rows = piece_groups.select(
        occurrence_columns("first", when(col("undecided"), 1).otherwise(endpoint_step))
    )
    last_rows = piece_groups.filter("paired").select(
        occurrence_columns("last", endpoint_step)
    )
    representatives = pieces.join(
        first_rows.union(last_rows), ["digest", "doc_id", "start"]
    )
    rekeyed = representatives.withColumns({"doc_id": col("kind"), "start": lit(0)})
    return rekeyed.select("doc_id", "start", "bytes", "step", "group", "landmark")


@settled
def _find_matches(chosen: DataFrame, length: int, bucket_rows: int) -> DataFrame:
    repeats = SuffixArray(chosen, length, bucket_rows=bucket_rows).repeats()
    return merge_spans(repeats).toDF("kind", "match_start", "match_end")
