"""A conversation prefix trie that measures the savings from training on shared prefixes once.

1. Each conversation is encoded as a path of 128-bit turn digests, so no text is shuffled.
2. Paths are range-partitioned into shards, with the id as a tie-breaker that also spreads heavily
   duplicated paths. Each shard also gets the previous shard's last path, their only overlap.
3. Each shard builds its trie from a padded matrix. Only nodes on an overlap path can span shards.
4. Those boundary nodes are merged by inclusion-exclusion: their counts are summed across shards,
   minus the counts of each overlap's single-path trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    collect_list,
    concat_ws,
    get,
    lead,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from rollbook.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    iter_groups,
    columns_to_numpy,
    stable_argsort,
)
from rollbook.llm.corpus import settle
from rollbook.llm.turn_matrix import Trie
from rollbook.llm.workers import with_memory_release
from rollbook.sources.scratch import release

NODE_KEY = ["conv_id", "depth"]

_DIGEST_BYTES = 16
_NODES_PER_BATCH = 10_000
_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTIAL_NODES_SCHEMA = (
    "shard long, node long, parent long, parent_conv_id long, conv_id long, depth long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends array<long>, prefix binary"
)

Batches = Iterator[pa.RecordBatch]


class PrefixTrie(NamedTuple):
    """The trie's ``nodes`` and the ``members`` ending at each, in sorted chunks of bounded size."""

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Add ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        Chunks are hashed incrementally, so a large node's ids are never all in memory at once.
        """
        ordered = self.ends.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, get("members", 0)
        )
        digests = ordered.select(
            *NODE_KEY, concat_ws(",", F.col("members").cast("array<string>"))
        )
        digests = digests.mapInArrow(
            _digest_member_chunks, "conv_id long, depth long, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, NODE_KEY, "left").fillna(
            {"ends_sha256": empty_digest}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 1 << 18,
) -> PrefixTrie:
    """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, and the conversations that start with it are its
    members. A node is keyed by its minimum member ``conv_id`` and its ``depth``, 0 for the root.
    It has ``parent_conv_id``, ``n_convs``, ``n_children``, and for its subtree ``n_leaves`` and
    ``saved_tokens``: the size of all shared turns beyond their first copy. ``tokens`` computes a
    turn's size from its role and text, and defaults to the byte length of the text.

    Ids in ``conversations`` that have no turns are members of the root. A null ``turn`` sorts
    first. Turns with the same number, including duplicate rows, are all kept and ordered
    deterministically by content. A null role or text is treated as empty, and texts and
    conversations are never truncated. Rows with a null id and extra columns are ignored. An input
    with no conversations produces no nodes.
    """
    tokens = octet_length("text") if tokens is None else tokens
    paths = settle(_build_paths(turns, conversations, tokens))
    num_shards = (paths.agg(F.sum(size("sizes"))).first()[0] or 0) // shard_turns + 1
    sharded = paths.repartitionByRange(num_shards, "path", "conv_id")
    sharded = settle(sharded.withColumn("shard", spark_partition_id()))
    partial_nodes = settle(
        sharded.withColumn("is_overlap", lit(False))
        .unionByName(_shard_overlap_rows(sharded).withColumn("is_overlap", lit(True)))
        .repartition("shard")
        .sortWithinPartitions("shard", "conv_id")
        .mapInArrow(with_memory_release(_build_shards), _PARTIAL_NODES_SCHEMA)
    )
    release(paths, sharded)
    return _merge_partial_nodes(partial_nodes)


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return each conversation's ``path`` and ``sizes``, both starting with a root entry."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    content_hash = sha2(
        concat_ws(":", octet_length(role).cast("string"), role, text), 256
    )
    digest = substring(content_hash, 1, 2 * _DIGEST_BYTES).alias("digest")
    step = struct("turn", digest, coalesce(tokens.cast("long"), lit(0)).alias("size"))
    conv_id = F.col("conv_id").cast("long")
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    grouped = steps.dropna(subset="conv_id").groupBy("conv_id")
    return grouped.agg(sort_array(collect_list("step")).alias("steps")).select(
        "conv_id",
        unhex(concat_ws("", lit("00" * _DIGEST_BYTES), "steps.digest")).alias("path"),
        array_prepend("steps.size", lit(0).cast("long")).alias("sizes"),
    )


def _shard_overlap_rows(sharded: DataFrame) -> DataFrame:
    """Copy each shard's last conversation to the next. The global window covers only shard ids."""
    next_shard = lead("shard").over(Window.orderBy("shard")).alias("next")
    successors = sharded.select("shard").distinct().select("shard", next_shard).dropna()
    last_rows = sharded.groupBy("shard").agg(
        F.max(struct("path", "conv_id", "sizes")).alias("last")
    )
    return last_rows.join(successors, "shard").select(
        "last.*", F.col("next").alias("shard")
    )


def _build_shards(batches: Batches) -> Batches:
    for rows in iter_groups(batches, "shard"):
        ids, is_overlap = columns_to_numpy(rows, "conv_id", "is_overlap")
        digests = RaggedArray.of_bytes(rows["path"]).values
        sizes = RaggedArray.of_lists(rows["sizes"])
        turns = RaggedArray(
            digests, np.arange(0, len(digests) + 1, _DIGEST_BYTES)
        ).as_binary()
        paths = RaggedArray(turns.dictionary_encode().indices.to_numpy(), sizes.bounds)
        trie = Trie.of(paths, sizes.values)
        num_nodes = len(trie.turn)
        min_ids = ids[sizes.owners()[trie.turn]]

        prefixes = np.full(num_nodes, None)
        overlap_counts = np.zeros(num_nodes, np.int64)
        last_row = pc.index(rows["path"], pc.max(rows["path"])).as_py()
        for row in [last_row, *np.flatnonzero(is_overlap)]:
            path_nodes = trie.routes[row : row + 1].values
            prefixes[path_nodes] = _prefix_digests(rows["path"][row].as_py())
            overlap_counts[path_nodes] = is_overlap[row]

        end_nodes = trie.routes.values[trie.routes.bounds[1:] - 1]
        has_overlap_child = overlap_counts - np.bincount(
            end_nodes[is_overlap], minlength=num_nodes
        )
        ids = ids[~is_overlap]
        end_nodes = end_nodes[~is_overlap]
        ends = RaggedArray(
            ids[stable_argsort(end_nodes)],
            sizes_to_bounds(np.bincount(end_nodes, minlength=num_nodes)),
        )
        yield pa.record_batch(
            {
                "shard": np.full(num_nodes, rows["shard"][0].as_py()),
                "node": np.arange(num_nodes),
                "parent": trie.parent,
                "parent_conv_id": pa.array(min_ids[trie.parent], mask=trie.parent < 0),
                "conv_id": min_ids,
                "depth": trie.depth,
                "n_convs": trie.n_convs - overlap_counts,
                "n_children": trie.n_children - has_overlap_child,
                "n_leaves": trie.n_leaves - overlap_counts,
                "saved_tokens": trie.saved,
                "ends": ends.as_lists(),
                "prefix": pa.array(prefixes, pa.binary()),
            }
        )


def _prefix_digests(path: bytes) -> np.ndarray:
    """Hash each prefix of a path, giving node keys that are consistent across shards."""
    hasher, digests = hashlib.sha256(), []
    for start in range(0, len(path), _DIGEST_BYTES):
        hasher.update(path[start : start + _DIGEST_BYTES])
        digests.append(hasher.digest())
    return np.array(digests, object)


def _merge_partial_nodes(partial_nodes: DataFrame) -> PrefixTrie:
    """Rekey boundary nodes and parent references to the minimum member id, and sum their counts."""
    min_id = F.min("conv_id").over(Window.partitionBy("prefix")).alias("least")
    # Keeping one row per shard avoids join skew, even for the root.
    id_mapping = settle(
        partial_nodes.dropna(subset="prefix").select("shard", "node", min_id)
    )
    rekeyed = (
        partial_nodes.join(id_mapping, ["shard", "node"], "left")
        .join(
            id_mapping.toDF("shard", "parent", "parent_least"),
            ["shard", "parent"],
            "left",
        )
        .withColumn("conv_id", coalesce("least", "conv_id"))
        .withColumn("parent_conv_id", coalesce("parent_least", "parent_conv_id"))
    )
    boundary = rekeyed.filter("prefix IS NOT NULL").groupBy(*NODE_KEY, "parent_conv_id")
    boundary = boundary.agg(*(F.sum(column).alias(column) for column in _TOTAL_COLUMNS))
    return PrefixTrie(
        rekeyed.filter("prefix IS NULL").select(boundary.columns).union(boundary),
        rekeyed.filter("size(ends) > 0").select(
            *NODE_KEY, F.col("ends").alias("members")
        ),
    )


def _digest_member_chunks(batches: Batches) -> Batches:
    schema = pa.schema(
        {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    )
    rows = (
        row
        for batch in batches
        for row in zip(*(col.to_pylist() for col in batch.columns))
    )
    digests = []
    for node, node_rows in groupby(rows, key=lambda row: row[:2]):
        hasher = hashlib.sha256()
        for index, (*_, members) in enumerate(node_rows):
            hasher.update((f",{members}" if index else members).encode())
        digests.append((*node, hasher.hexdigest()))
        if len(digests) == _NODES_PER_BATCH:
            yield pa.record_batch(list(zip(*digests)), schema)
            digests = []
    if digests:
        yield pa.record_batch(list(zip(*digests)), schema)
