"""Tests for the conversation trie against a dict-based reference. All chat turns are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import size, split

from rollbook.llm.arrays import RaggedArray, sizes_to_bounds
from rollbook.llm.conversation_trie import build_prefix_trie
from rollbook.llm.turn_matrix import Trie
from tests.llm.support import make_df, with_conflicting_columns
from tests.support.college import values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(path[:-1] for path in ids_by_prefix if path)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for path, conv_ids in ids_by_prefix.items():
        for depth in range(len(path) + 1):
            leaf_counts[path[:depth]] += not child_counts[path]
            saved_bytes[path[:depth]] += (
                (len(conv_ids) - 1) * len(path[-1][1].encode()) if path else 0
            )
    nodes = []
    for path, conv_ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(member)
            for member in conv_ids
            if len(conversations[member]) == len(path)
        )
        parent = ids_by_prefix[path[:-1]][0] if path else None
        totals = len(conv_ids), child_counts[path], leaf_counts[path], saved_bytes[path]
        nodes.append(
            (
                conv_ids[0],
                len(path),
                parent,
                *totals,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes)


def random_branching_conversations(rng, count: int) -> dict[int, list[tuple[str, str]]]:
    choices = [("user", "hi"), ("user", "héllo"), ("bot", "hi"), ("userh", "i")]
    conversations = [
        rng.choices(choices, [6, 2, 1, 1], k=rng.randint(0, 7)) for _ in range(count)
    ]
    long_conv = rng.choices(choices, k=150)
    conversations += [choices[:3]] * (count // 2) + [
        long_conv,
        long_conv[:90],
        long_conv[:120] + choices,
    ]
    return dict(zip(rng.sample(range(-500, 5000), len(conversations)), conversations))


@pytest.mark.parametrize("band_cells", [1, 700, 1 << 21])
def test_matrix_trie_matches_reference_for_any_band_width(rng, band_cells):
    conversations = dict(enumerate(random_branching_conversations(rng, 200).values()))
    turns = [turn for conv in conversations.values() for turn in [("", ""), *conv]]
    ids = np.array([sorted(set(turns)).index(turn) for turn in turns])
    paths = RaggedArray(
        ids, sizes_to_bounds([len(conv) + 1 for conv in conversations.values()])
    )

    trie = Trie.of(
        paths, np.array([len(text.encode()) for _, text in turns]), band_cells
    )

    totals = trie.n_convs, trie.n_children, trie.n_leaves, trie.saved
    actual = sorted(zip(paths.owners()[trie.turn], trie.depth, *totals))
    assert actual == [(*node[:2], *node[3:7]) for node in reference_trie(conversations)]


@pytest.mark.parametrize(("count", "shard_turns"), [(300, 1 << 18), (300, 90), (8, 10)])
def test_merged_shards_match_reference_trie(spark, rng, count, shard_turns):
    conversations = random_branching_conversations(rng, count)
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, conv in conversations.items()
        for i, turn in enumerate(conv)
    ]
    turns = make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    ids = make_df(spark, [(conv_id,) for conv_id in conversations], "conv_id long")

    trie = build_prefix_trie(turns, ids, shard_turns=shard_turns)

    assert values(trie.with_end_digests()) == reference_trie(conversations)
    member_batches = [row.members for row in trie.ends.collect()]
    assert sorted(member for batch in member_batches for member in batch) == sorted(
        conversations
    )
    assert max(map(len, member_batches)) <= shard_turns


def test_handles_nulls_duplicates_and_long_turns(spark):
    long_text = "é" * 500_000
    rows = [
        (1, 5, "a", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", long_text),
    ]
    rows += [(3, 0, "a", "x"), (3, 0, "a", "x"), (None, 0, "a", "lost")]
    ids = make_df(spark, [(4,), (4,), (1,), (None,)], "conv_id long")

    trie = build_prefix_trie(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)),
        with_conflicting_columns(ids),
    )

    shared_turns = [("", ""), ("a", long_text)]
    assert values(trie.with_end_digests()) == reference_trie(
        {1: shared_turns, 2: shared_turns, 3: [("a", "x")] * 2, 4: []}
    )


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(spark):
    rows = [(1, 0, "a", "x y"), (1, 0, "b", "z"), (2, 7, "b", "z"), (2, 7, "a", "x y")]

    trie = build_prefix_trie(
        make_df(spark, rows, TURNS_SCHEMA), tokens=size(split("text", " "))
    )

    assert values(trie.nodes.filter("depth = 0")) == [(1, 0, None, 2, 1, 1, 3)]


def test_empty_input_returns_no_nodes(spark):
    assert (
        build_prefix_trie(make_df(spark, [], TURNS_SCHEMA)).with_end_digests().isEmpty()
    )
