"""Distributed suffix array construction using the difference-cover algorithm DC3.

The steps follow Kärkkäinen, Sanders and Burkhardt (JACM 2006), each implemented as a distributed
sample sort as in Kulla and Sanders (2007):

1. Sort the triples at positions that are not multiples of three, and use their ranks as
   lexicographic names.
2. Recurse on the string of names, which ranks the suffixes at those sampled positions.
3. Merge in the remaining suffixes: at an offset of at most two, any two suffixes are both sampled.
4. Compare the prefixes of suffixes that are adjacent in sorted order.

Only the first ``depth`` bytes of a suffix matter, so the recursion ends once a few names span them.
Ties are then broken by position, which also avoids skew by spreading a frequently repeated passage
over many buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from rollbook.llm.arrays import (
    RaggedArray,
    columns_to_numpy,
    portions,
    concat_ranges,
    run_bounds,
    window_hashes,
)
from rollbook.llm.corpus import settle
from rollbook.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    deliver,
    pack_records,
    build_records,
    unpack_records,
)
from rollbook.llm.sample_sort import (
    KEY_SAMPLE_SCHEMA,
    KeyRanges,
    sample_keys,
    argsort_keys,
)
from rollbook.llm.suffix_blocks import (
    BLOCKS_SCHEMA,
    PACKED_LEVELS,
    Block,
    look_ahead,
    take_sampled,
    symbol_bytes,
    scatter_sampled,
)
from rollbook.sources.scratch import release, temporary_steps

SPANS_SCHEMA = "doc_id long, start long, end long"
BUCKET_ROWS = 1 << 19

_DIRECT_SORT_MAX_NAMES = 8
_EXCERPTS_SCHEMA = "bucket long, place long, doc_id long, start long, bytes binary"


@dataclass(frozen=True)
class _SortPlan:
    """Sort parameters shared by all tasks."""

    depth: int
    last_level: int
    blocks: int
    block_capacity: int
    bucket_rows: int

    @property
    def address_type(self) -> np.dtype:
        return np.min_scalar_type(self.blocks * self.block_capacity)

    def addresses(self, block: Block, positions: np.ndarray) -> np.ndarray:
        return (block.number * self.block_capacity + positions).astype(
            self.address_type
        )

    def locate(self, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split global addresses into block numbers and positions within those blocks."""
        return np.divmod(addresses.astype(np.int64), self.block_capacity)

    def needed(self, block: Block, level: int) -> np.ndarray:
        return block.needed(level, self.depth, 3**self.last_level)


@dataclass(frozen=True)
class _SuffixOrder:
    """The range-partitioned suffixes of a set of blocks, and the function that sorts each bucket."""

    blocks: DataFrame
    parcels: DataFrame
    key_ranges: KeyRanges
    sort: Callable[[pa.RecordBatch], np.ndarray]


class SuffixArray:
    """The suffixes of text pieces with at least ``depth`` bytes, sorted by that many leading bytes.

    ``pieces`` has ``doc_id``, the ``start`` of the piece in that document, its ``bytes`` and a
    ``group``. Each group is processed in one task, so it must be small relative to ``block_bytes``;
    the more content its pieces share, the less data is shuffled. Suffixes never cross piece
    boundaries. The pieces are materialized eagerly and sorted lazily on first use. With an optional
    ``step`` column, only the suffixes of a piece that start at multiples of it are included.
    """

    def __init__(
        self,
        pieces: DataFrame,
        depth: int,
        block_bytes: int = 1 << 19,
        bucket_rows: int = BUCKET_ROWS,
    ):
        if depth < 8:
            raise ValueError("depth must be at least 8 bytes")
        if "step" not in pieces.columns:
            pieces = pieces.withColumn("step", lit(1))
        total_bytes = F.sum(octet_length("bytes")).alias("size")
        num_blocks = (pieces.agg(total_bytes).first()[0] or 0) // block_bytes + 1
        pieces = pieces.withColumn("bucket", pmod(xxhash64("group"), lit(num_blocks)))
        max_block_bytes = (
            pieces.groupBy("bucket").agg(total_bytes).agg(F.max("size")).first()[0] or 0
        )
        last_level = next(
            k for k in count(1) if _DIRECT_SORT_MAX_NAMES * symbol_bytes(k) >= depth
        )
        period = 3**last_level

        self._plan = _SortPlan(
            depth, last_level, num_blocks, max_block_bytes + 2 * period, bucket_rows
        )
        self._text = settle(
            deliver(
                pieces,
                lambda bucket, rows: [Block.of_pieces(bucket, rows, period).as_row()],
                BLOCKS_SCHEMA,
            )
        )

    @cached_property
    def _order(self) -> _SuffixOrder:
        return _sort_suffixes(self._plan, self._text, 0, np.dtype(np.uint16))

    def ranks(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and a ``rank`` that increases in suffix order, with gaps."""
        plan = self._plan
        record_dtype = _rank_record_dtype(self._plan, self._order)

        def resolve_doc_offsets(
            _: int, rows: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            positions, ranks = _ranks_by_position(
                plan, unpack_records(rows, record_dtype)
            )
            ids, starts = Block.load(rows).origins(positions)
            yield pa.record_batch(
                {"doc_id": ids, "start": starts, "rank": ranks.astype(np.int64)}
            )

        ranked = _attach_blocks(_send_ranks(plan, self._order), self._text)
        return deliver(
            ranked, resolve_doc_offsets, "doc_id long, start long, rank long"
        )

    def repeats(self) -> DataFrame:
        """Return possibly overlapping spans that cover every repeated ``depth``-byte substring.

        Such a substring is a common prefix of two adjacent suffixes. A short checksum filters out
        most other adjacent pairs. The remaining candidates are merged into runs of consecutive
        positions and compared byte by byte.
        """
        plan, sort_bucket = self._plan, self._order.sort
        pair_dtype = np.dtype(
            [("here", plan.address_type), ("there", plan.address_type)]
        )

        def find_candidate_pairs(
            _: int, rows: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            suffixes = sort_bucket(rows)
            matches = np.flatnonzero(
                suffixes["checksum"][1:] == suffixes["checksum"][:-1]
            )
            first = suffixes["address"][matches]
            second = suffixes["address"][matches + 1]
            lower = np.minimum(first, second)
            upper = np.maximum(first, second)
            yield pack_records(
                plan.locate(lower)[0],
                build_records(pair_dtype, len(lower), here=lower, there=upper),
            )

        def extract_excerpts(_: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return _build_excerpts(
                plan, Block.load(rows), unpack_records(rows, pair_dtype)
            )

        def compare_excerpts(_: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return _find_equal_spans(
                plan, Block.load(rows), rows.filter(rows["bytes"].is_valid())
            )

        pairs = deliver(
            self._order.parcels, find_candidate_pairs, PACKED_RECORDS_SCHEMA
        )
        excerpts = deliver(
            _attach_blocks(pairs, self._text), extract_excerpts, _EXCERPTS_SCHEMA
        )
        return deliver(
            _attach_blocks(excerpts, self._text), compare_excerpts, SPANS_SCHEMA
        )


def _sort_suffixes(
    plan: _SortPlan, blocks: DataFrame, level: int, symbol_type: np.dtype
) -> _SuffixOrder:
    if level == plan.last_level:
        return _sort_directly(plan, blocks, level, symbol_type)
    if level + 1 < PACKED_LEVELS:
        names, name_type = blocks, np.dtype(np.uint64)
    else:
        names, name_type = _name_triples(plan, blocks, level, symbol_type)
    sample_order = _sort_suffixes(plan, names, level + 1, name_type)
    record_dtype = _rank_record_dtype(plan, sample_order)

    def attach_ranks(_: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, ranks = _ranks_by_position(plan, unpack_records(rows, record_dtype))
        block = replace(Block.load(rows), sample_ranks=ranks)
        if level >= PACKED_LEVELS:
            block = replace(block, content=block.content[plan.needed(block, level)])
        yield block.as_row()

    ranked = settle(
        deliver(
            _attach_blocks(_send_ranks(plan, sample_order), blocks),
            attach_ranks,
            BLOCKS_SCHEMA,
        )
    )
    release(*(df for df in (names, sample_order.blocks) if df is not blocks))
    return _merge_suffixes(
        plan, ranked, level, symbol_type, sample_order.key_ranges.rank_type
    )


def _name_triples(
    plan: _SortPlan, blocks: DataFrame, level: int, symbol_type: np.dtype
) -> tuple[DataFrame, np.dtype]:
    """Build the next level's blocks by shuffling each block's distinct triples to name them by rank."""

    def get_triples(block: Block) -> list[np.ndarray]:
        symbols = block.symbols(level)
        return [
            take_sampled(look_ahead(symbols, offset, level), level)
            for offset in (0, 2, 4)
        ]

    key_ranges = _compute_key_ranges(plan, blocks, get_triples)
    triple_dtype = np.dtype(
        [("triple", symbol_type, 3), ("block", np.min_scalar_type(plan.blocks))]
    )

    def partition_triples(block: Block) -> pa.RecordBatch:
        keys = get_triples(block)
        order, is_new_key = argsort_keys(keys)
        distinct_idx = order.compress(is_new_key)
        keys = [column[distinct_idx] for column in keys]
        records = build_records(
            triple_dtype, len(keys[0]), triple=np.stack(keys, 1), block=block.number
        )
        return pack_records(key_ranges.buckets(keys), records)

    def assign_names(bucket: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        records = unpack_records(rows, triple_dtype)
        order, is_new_key = argsort_keys(records["triple"].T.copy())
        yield pack_records(
            records["block"][order], key_ranges.ranks(bucket, np.cumsum(is_new_key) - 1)
        )

    def encode_block(_: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # Names sort in the same order as their triples, so no address is needed to match them up.
        block = Block.load(rows)
        order, is_new_key = argsort_keys(get_triples(block))
        names = np.empty(len(order), key_ranges.rank_type)
        names[order] = np.sort(unpack_records(rows, names.dtype))[
            np.cumsum(is_new_key) - 1
        ]
        yield replace(block, content=names).as_row()

    names = deliver(
        _map_blocks(blocks, partition_triples, PACKED_RECORDS_SCHEMA),
        assign_names,
        PACKED_RECORDS_SCHEMA,
    )
    return (
        settle(deliver(_attach_blocks(names, blocks), encode_block, BLOCKS_SCHEMA)),
        key_ranges.rank_type,
    )


def _sort_directly(
    plan: _SortPlan, blocks: DataFrame, level: int, symbol_type: np.dtype
) -> _SuffixOrder:
    """Handle the base case: sort by enough symbols to cover the depth, then by address."""
    width = -(-plan.depth // symbol_bytes(level))
    suffix_dtype = np.dtype(
        [("prefix", symbol_type, (width,)), ("address", plan.address_type)]
    )

    def get_sort_keys(block: Block) -> list[np.ndarray]:
        symbols = block.symbols(level)
        positions = np.flatnonzero(plan.needed(block, level))
        keys = [
            look_ahead(symbols, 2 * step, level)[positions] for step in range(width)
        ]
        return [*keys, plan.addresses(block, positions)]

    key_ranges = _compute_key_ranges(plan, blocks, get_sort_keys)

    def partition_suffixes(block: Block) -> pa.RecordBatch:
        *prefix, address = keys = get_sort_keys(block)
        records = build_records(
            suffix_dtype, len(address), prefix=np.stack(prefix, 1), address=address
        )
        return pack_records(key_ranges.buckets(keys), records)

    def sort_bucket(rows: pa.RecordBatch) -> np.ndarray:
        records = unpack_records(rows, suffix_dtype)
        return records.take(
            argsort_keys([*records["prefix"].T.copy(), records["address"]])[0]
        )

    return _SuffixOrder(
        blocks,
        _map_blocks(blocks, partition_suffixes, PACKED_RECORDS_SCHEMA),
        key_ranges,
        sort_bucket,
    )


def _merge_suffixes(
    plan: _SortPlan,
    blocks: DataFrame,
    level: int,
    symbol_type: np.dtype,
    rank_type: np.dtype,
) -> _SuffixOrder:
    """Sort all suffixes of a level, given the ranks of the sampled ones.

    Each suffix record holds the ranks of the two sampled positions among its first three. Splitters
    are drawn from positions 1 mod 3, since any suffix can be compared with those using one rank.
    Blocks of names must already be filtered to the names that start a needed suffix.
    """
    suffix_dtype = np.dtype(
        [
            ("symbol", symbol_type),
            ("near", rank_type),
            ("far", rank_type),
            ("address", plan.address_type),
            ("remainder", "u1"),
            *([] if level else [("checksum", "u2")]),
        ]
    )

    def build_suffix_records(block: Block) -> tuple[np.ndarray, np.ndarray]:
        has_rank = plan.needed(block, level + 1)
        ranks = np.zeros(len(has_rank), rank_type)
        ranks[has_rank] = block.sample_ranks
        ranks = scatter_sampled(ranks, level)
        stride = 2**level
        positions = np.flatnonzero(plan.needed(block, level))
        remainder = positions // stride % 3
        return positions, build_records(
            suffix_dtype,
            len(positions),
            symbol=(
                block.content
                if level >= PACKED_LEVELS
                else block.symbols(level)[positions]
            ),
            near=ranks[positions + stride * (remainder == 0)],
            far=ranks[positions + stride * (2 - (remainder == 1))],
            address=plan.addresses(block, positions),
            remainder=remainder,
        )

    def get_splitter_keys(block: Block) -> list[np.ndarray]:
        _, records = build_suffix_records(block)
        candidates = np.flatnonzero(records["remainder"] == 1)
        return [records[field][candidates] for field in ("near", "symbol", "far")]

    key_ranges = _compute_key_ranges(plan, blocks, get_splitter_keys, share=1 / 3)

    def partition_suffixes(block: Block) -> pa.RecordBatch:
        positions, records = build_suffix_records(block)
        if not level:
            records["checksum"] = window_hashes(block.content, plan.depth)[positions]
        is_unsampled = records["remainder"] == 0
        sample_ranks = records["near"]
        buckets = np.empty(len(records), np.int64)
        buckets[~is_unsampled] = key_ranges.buckets([sample_ranks[~is_unsampled]])
        buckets[is_unsampled] = key_ranges.buckets(
            [records["symbol"][is_unsampled], records["near"][is_unsampled]],
            rank_type.itemsize,
        )
        # Replicate each splitter to the next bucket, so every adjacent pair shares a bucket.
        candidates = np.flatnonzero(records["remainder"] == 1)
        splitters = candidates[
            key_ranges.buckets([sample_ranks[candidates] + 1]) > buckets[candidates]
        ]
        return pack_records(
            np.append(buckets, buckets[splitters] + 1),
            np.append(records, records[splitters]),
        )

    def sort_bucket(rows: pa.RecordBatch) -> np.ndarray:
        return _merge_bucket(unpack_records(rows, suffix_dtype))

    return _SuffixOrder(
        blocks,
        _map_blocks(blocks, partition_suffixes, PACKED_RECORDS_SCHEMA),
        key_ranges,
        sort_bucket,
    )


def _merge_bucket(suffixes: np.ndarray) -> np.ndarray:
    """Sort a bucket by inserting each unsampled suffix after all smaller sampled suffixes."""
    symbol, near_rank, far_rank = (
        np.ascontiguousarray(suffixes[name]) for name in ("symbol", "near", "far")
    )
    unsampled, *sampled = (
        np.flatnonzero(suffixes["remainder"] == value) for value in range(3)
    )
    num_smaller = np.zeros(len(unsampled), np.int64)
    for sampled_group, rank in zip(sampled, (near_rank, far_rank)):
        combined = np.append(unsampled, sampled_group)
        order, _ = argsort_keys(
            [symbol[combined], np.append(rank[unsampled], far_rank[sampled_group])]
        )
        is_unsampled = order < len(unsampled)
        unsampled_order = order[is_unsampled]
        num_smaller[unsampled_order] += np.cumsum(~is_unsampled)[is_unsampled]
    sampled = np.concatenate(sampled)
    sorted_sampled = sampled[argsort_keys([near_rank[sampled]])[0]]
    return suffixes.take(
        np.insert(
            sorted_sampled, num_smaller[unsampled_order], unsampled[unsampled_order]
        )
    )


def _rank_record_dtype(plan: _SortPlan, order: _SuffixOrder) -> np.dtype:
    return np.dtype(
        [("address", plan.address_type), ("rank", order.key_ranges.rank_type)]
    )


def _send_ranks(plan: _SortPlan, order: _SuffixOrder) -> DataFrame:
    """Sort every bucket and route each suffix's rank back to its block."""
    record_dtype = _rank_record_dtype(plan, order)
    key_ranges = order.key_ranges
    sort_bucket = order.sort

    def rank_bucket(bucket: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        address = sort_bucket(rows)["address"]
        ranks = key_ranges.ranks(bucket, np.arange(len(address)))
        blocks, _ = plan.locate(address)
        yield pack_records(
            blocks, build_records(record_dtype, len(ranks), address=address, rank=ranks)
        )

    return deliver(order.parcels, rank_bucket, PACKED_RECORDS_SCHEMA)


def _ranks_by_position(
    plan: _SortPlan, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Order a block's ranks by position, keeping the lower of each splitter's two ranks."""
    _, positions = plan.locate(records["address"])
    sentinel = np.iinfo(records["rank"].dtype).max
    ranks = np.full(plan.block_capacity, sentinel, records["rank"].dtype)
    np.minimum.at(ranks, positions, np.ascontiguousarray(records["rank"]))
    positions = np.flatnonzero(ranks != sentinel)
    return positions, ranks[positions]


def _build_excerpts(
    plan: _SortPlan, block: Block, pairs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Merge pairs at consecutive positions into runs, and route each run's text to the paired block."""
    order, _ = argsort_keys([pairs["there"] - pairs["here"], pairs["here"]])
    _, local_pos = plan.locate(pairs["here"][order])
    target_blocks, target_pos = plan.locate(pairs["there"][order])
    runs = run_bounds(
        target_blocks, target_pos - local_pos, local_pos - np.arange(len(local_pos))
    )
    run_starts = runs[:-1]
    sizes = np.diff(runs) + plan.depth - 1
    for chunk in portions(sizes, plan.block_capacity):
        ids, starts = block.origins(local_pos[run_starts[chunk]])
        text = RaggedArray.of_slices(
            block.content, local_pos[run_starts[chunk]], sizes[chunk]
        )
        columns = [
            target_blocks[run_starts[chunk]],
            target_pos[run_starts[chunk]],
            ids,
            starts,
            text.as_binary(),
        ]
        yield pa.record_batch(columns, ["bucket", "place", "doc_id", "start", "bytes"])


def _find_equal_spans(
    plan: _SortPlan, block: Block, excerpts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Compare excerpts with the block, and emit both spans of each match of at least ``depth`` bytes."""
    texts = RaggedArray.of_bytes(excerpts["bytes"])
    for chunk in portions(texts.sizes, plan.block_capacity):
        text = texts[chunk]
        positions, ids, starts = columns_to_numpy(
            excerpts[chunk], "place", "doc_id", "start"
        )
        excerpt_idx = text.owners()
        local_pos = concat_ranges(positions, text.sizes)
        is_equal = block.content[local_pos] == text.values
        runs = run_bounds(excerpt_idx, is_equal)
        is_match = is_equal[runs[:-1]] & (np.diff(runs) >= plan.depth)
        run_starts = runs[:-1][is_match]
        sizes = np.diff(runs)[is_match]
        excerpt_origins = (
            ids[excerpt_idx[run_starts]],
            (starts - text.starts)[excerpt_idx[run_starts]] + run_starts,
        )
        for doc_ids, span_starts in (
            excerpt_origins,
            block.origins(local_pos[run_starts]),
        ):
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": span_starts, "end": span_starts + sizes}
            )


def _compute_key_ranges(
    plan: _SortPlan,
    blocks: DataFrame,
    key_func: Callable[[Block], list[np.ndarray]],
    share: float = 1.0,
) -> KeyRanges:
    """Compute balanced key ranges from ``key_func``, which covers a ``share`` of the rows to sort."""

    def sample_block(block: Block) -> pa.RecordBatch:
        return sample_keys(key_func(block), plan.bucket_rows * share, block.number)

    # Materialize the sample: sorting reads it twice, and computing it scans all blocks.
    with temporary_steps():
        sample = settle(_map_blocks(blocks, sample_block, KEY_SAMPLE_SCHEMA))
        return KeyRanges.from_sample(sample, plan.bucket_rows)


def _map_blocks(
    blocks: DataFrame, func: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(Block.load(batch[row : row + 1])) for row in range(len(batch))
            )

    return blocks.mapInArrow(process_batches, schema)


def _attach_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Union the blocks with the rows routed to them."""
    return df.unionByName(blocks, allowMissingColumns=True)
