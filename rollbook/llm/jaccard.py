"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending document frequency. Two sets that meet the threshold must share a
shingle in their prefixes; if each prefix is extended by ``m - 1``, they must share ``m``. Each
document uses the ``m`` with the lowest estimated cost (Wang, Li and Feng, SIGMOD 2012), and a pair
is verified only if its prefix overlap is at least the smaller of its two ``m`` values.

1. Deduplicate identical shingle sets and prune documents whose prefix has only unique shingles.
2. Build prefixes for the remaining documents from exact document frequencies.
3. Partition documents into cells of bounded size. For each cell, and each pair of cells with enough
   prefix overlap, a task counts prefix matches and verifies the candidate pairs.
4. A large cluster of near-duplicates spans many cells. Link these in a chain first, then compare
   only the documents that are still disconnected, so the cluster takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from rollbook.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    iter_groups,
    columns_to_numpy,
    portions,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from rollbook.llm.cells import (
    candidate_tiles,
    chain_tiles,
    reassign_cells_by_component,
    assign_cells,
)
from rollbook.llm.corpus import deduplicate_by_key, settle, settled
from rollbook.llm.links import (
    LINK_SUMMARY_SCHEMA,
    components_from_summaries,
    summarize_links,
    with_duplicate_groups,
    with_representatives,
)
from rollbook.llm.parcels import (
    deliver,
    pack_records,
    build_records,
    hash_to_buckets,
    unpack_records,
)
from rollbook.llm.singletons import BUCKET_RECORDS, Features, report_singletons
from rollbook.llm.words import split_lowercase_words, hash_words

_TEXT_BYTES_PER_BATCH = 1 << 20
_MAX_MATRIX_ENTRIES = 1 << 22


@settled
def jaccard_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    max_matches: int = 8,
    cell_rows: int = 512,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Reads ``doc_id`` and ``text``; other columns are ignored. A shingle is ``words`` consecutive
    words, split on ASCII whitespace with A-Z lowercased, and is compared by a 64-bit hash. A
    shorter text forms one shingle. Returns one row per document with ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in its connected component) and ``kept``. Groups are exact
    regardless of ``max_matches`` and ``cell_rows``. ``count_links`` adds ``n_links``, which
    requires verifying every pair within a cluster of near-duplicates.

    Texts that are null or have no words never match, and long texts are not truncated. Rows with a
    null id are dropped, rows are deduplicated by id, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or min(words, max_matches, cell_rows) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and the counts positive"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    members = with_representatives(
        docs.mapInArrow(
            partial(_describe_sets, words), "id long, size long, digest binary"
        )
    )
    candidates = _filter_by_shared_prefix(docs, members, words, similarity)
    shingles_udf = arrow_udf(lambda texts: _shingle_lists(texts, words), "array<long>")
    sets = settle(
        docs.toDF("id", "text")
        .join(candidates, "id")
        .select("id", "copies", "size", shingles_udf("text").alias("shingles"))
    )
    cell_assignments = assign_cells(
        settle(adaptive_prefixes(sets, similarity, max_matches)), cell_rows
    )

    def find_links(tiles: DataFrame) -> DataFrame:
        return settle(
            tiles.join(sets, "id")
            .repartition("low", "high")
            .sortWithinPartitions("low", "high", "cell")
            .mapInArrow(partial(_verify_tiles, similarity), LINK_SUMMARY_SCHEMA)
        )

    if count_links or cell_assignments.filter("turn > 0").isEmpty():
        links = find_links(candidate_tiles(cell_assignments, similarity))
    else:
        first_cell_tiles = candidate_tiles(
            cell_assignments.filter("turn = 0"), similarity
        )
        links = find_links(first_cell_tiles.union(chain_tiles(cell_assignments)))
        remaining = reassign_cells_by_component(
            cell_assignments, components_from_summaries(links), cell_rows
        )
        links = links.union(find_links(candidate_tiles(remaining, similarity)))
    groups = with_duplicate_groups(members, links).selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links", "kept"
    )
    return groups if count_links else groups.drop("n_links")


def shingle_sets(texts: RaggedArray, words: int) -> RaggedArray:
    """Return each text's distinct shingle hashes, sorted."""
    all_words, bounds = split_lowercase_words(texts)
    lengths = np.diff(bounds)
    padded_bounds = sizes_to_bounds(lengths + words - 1)
    padded = np.zeros(padded_bounds[-1] + words, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], lengths)] = hash_words(all_words)
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(words):
        hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])

    counts = np.maximum(lengths - words + 1, np.minimum(lengths, 1))
    shingles = RaggedArray(
        hashes[concat_ranges(padded_bounds[:-1], counts)], sizes_to_bounds(counts)
    )
    for start, stop in pairwise(shingles.bounds.tolist()):
        shingles.values[start:stop].sort()
    is_first = run_start_mask(shingles.values, shingles.owners())
    return RaggedArray(
        shingles.values[is_first], sizes_to_bounds(is_first)[shingles.bounds]
    )


def _shingle_lists(texts: pa.Array, words: int) -> pa.Array:
    chunk_sets = [
        shingle_sets(chunk, words)
        for chunk in RaggedArray.of_bytes(texts).portions(_TEXT_BYTES_PER_BATCH)
    ]
    sets = RaggedArray.joined(chunk_sets)
    return RaggedArray(sets.values.view(np.int64), sets.bounds).as_lists()


def _describe_sets(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        for rows in portions(texts.sizes, _TEXT_BYTES_PER_BATCH):
            sets = shingle_sets(texts[rows], words)
            digests = [
                (
                    blake2b(sets.values[start:stop], digest_size=16).digest()
                    if stop > start
                    else None
                )
                for start, stop in pairwise(sets.bounds.tolist())
            ]
            columns = [
                batch["doc_id"][rows],
                sets.sizes,
                pa.array(digests, pa.binary()),
            ]
            yield pa.record_batch(columns, ["id", "size", "digest"])


def _min_overlap(similarity: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach ``similarity``."""
    numerator, denominator = similarity.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _filter_by_shared_prefix(
    docs: DataFrame, members: DataFrame, words: int, similarity: Fraction
) -> DataFrame:
    """Keep the representatives that have too few unique shingles to fill their shortest prefix."""
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    count_dtype = np.dtype([("id", "i8"), ("unique", "u4")])

    def extract_features(ids: np.ndarray, texts: RaggedArray) -> Iterator[Features]:
        for rows in portions(texts.sizes, _TEXT_BYTES_PER_BATCH):
            sets = shingle_sets(texts[rows], words)
            yield sets.values, {"id": np.repeat(ids[rows], sets.sizes)}

    def count_singletons(singletons: np.ndarray) -> pa.RecordBatch:
        ids, unique_counts = np.unique(singletons["id"], return_counts=True)
        buckets = hash_to_buckets(ids, total_shingles // BUCKET_RECORDS + 1)
        return pack_records(
            buckets, build_records(count_dtype, len(ids), id=ids, unique=unique_counts)
        )

    def sum_counts(_: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        records = unpack_records(batch, count_dtype)
        ids, id_indices = np.unique(records["id"], return_inverse=True)
        unique_counts = np.bincount(id_indices, records["unique"]).astype(np.int64)
        yield pa.record_batch({"id": ids, "unique": unique_counts})

    partial_counts = report_singletons(
        docs, extract_features, [("id", "i8")], total_shingles, count_singletons
    )
    return settle(
        members.filter("id = node AND size > 0")
        .join(deliver(partial_counts, sum_counts, "id long, unique long"), "id", "left")
        .filter(col("size") - coalesce("unique", lit(0)) >= _min_overlap(similarity))
        .select("id", "copies", "size")
    )


def adaptive_prefixes(
    sets: DataFrame, similarity: Fraction, max_matches: int
) -> DataFrame:
    """Choose each set's ``prefix`` and the number of prefix ``matches`` a candidate must have.

    Probing a prefix costs, for each of its shingles, one step per other set that contains it. At
    most one in ``m`` of those steps can yield a candidate with ``m`` matches, and verifying a
    candidate costs about the size of the set. Shingles unique to a set count towards the prefix
    length but are omitted from ``prefix``; ``shared`` is the number of non-unique shingles.
    """
    postings = sets.select("id", "size", explode("shingles").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    ranked = (
        postings.join(settle(shared_tokens), "token")
        .repartition("id")
        .groupBy("id", "size")
        .agg(sort_array(collect_list(struct("others", "token"))).alias("ranked"))
        .withColumn("shared", size("ranked").cast("long"))
        .withColumn("spare", (col("shared") - _min_overlap(similarity)).cast("int"))
        .filter("spare >= 0")
    )

    def get_prefix(matches: Column) -> Column:
        return F.slice("ranked", 1, col("spare") + matches)

    def estimate_cost(matches: Column) -> Column:
        probe_cost = aggregate(
            get_prefix(matches)["others"], lit(0.0), lambda acc, n: acc + n
        )
        return struct(
            probe_cost * (1 + col("size") / matches), matches.alias("matches")
        )

    match_limit = least(_min_overlap(similarity), lit(max_matches)).cast("int")
    optimal_matches = array_min(
        transform(sequence(lit(1), match_limit), estimate_cost)
    )["matches"]
    return ranked.withColumn("matches", optimal_matches).select(
        "id",
        "size",
        "shared",
        "matches",
        get_prefix(col("matches"))["token"].alias("prefix"),
    )


def _verify_tiles(
    similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "low", "high"):
        ids, copies, matches, cell, low, high = columns_to_numpy(
            tile, "id", "copies", "matches", "cell", "low", "high"
        )
        passes_filter = _intersection_sizes(
            RaggedArray.of_lists(tile["prefix"])
        ) >= np.minimum.outer(matches, matches)
        candidates = np.triu(
            passes_filter & np.logical_and.outer(cell == low, cell == high), 1
        )
        candidate_rows = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
        if len(candidate_rows):
            sets = RaggedArray.of_lists(tile["shingles"]).take(candidate_rows)
            left, right = np.nonzero(candidates[np.ix_(candidate_rows, candidate_rows)])
            intersection = _intersection_sizes(sets)[left, right]
            union = sets.sizes[left] + sets.sizes[right] - intersection
            is_similar = (
                intersection * similarity.denominator >= union * similarity.numerator
            )
            yield summarize_links(
                ids[candidate_rows],
                copies[candidate_rows],
                left[is_similar],
                right[is_similar],
            )


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by multiplying incidence matrices."""
    _, token_ids, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    token_columns = sizes_to_bounds(token_counts > 1)
    is_shared = token_counts[token_ids] > 1
    row = sets.owners()[is_shared]
    column = token_columns[token_ids[is_shared]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    block_width = max(1, min(token_columns[-1], _MAX_MATRIX_ENTRIES // len(sets)))
    for start in range(0, token_columns[-1], block_width):
        in_block = (column >= start) & (column < start + block_width)
        incidence = np.zeros((len(sets), block_width), np.float32)
        incidence[row[in_block], column[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
