"""Near-duplicate embedding detection, prefiltered with randomised-rotation binary codes.

The codes follow RaBitQ (Gao and Long, SIGMOD 2024). A unit vector is randomly rotated and quantized
to one sign bit per component, with a correction factor: the cosine between the vector and its code.
A code's inner product with another vector, divided by that factor, is an unbiased estimate of their
cosine with a known error. Only pairs whose confidence bound reaches the threshold are recomputed.

1. Exact duplicates are collapsed into one vector with a count.
2. Random-hyperplane LSH bands hash the codes into buckets; oversized buckets are split into tiles.
3. Each tile screens its pairs using only ids and codes, and emits the candidates to verify.
4. Only candidates are joined to their vectors and bands. A pair's exact cosine is computed in the
   first band where it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from rollbook.llm.arrays import (
    RaggedArray,
    columns_to_numpy,
    portions,
    concat_ranges,
    run_bounds,
    align_batches_to_groups,
)
from rollbook.llm.corpus import deduplicate_by_key, settle, settled
from rollbook.llm.links import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    with_duplicate_groups,
    with_representatives,
)
from rollbook.llm.vectors import as_matrix, is_valid_vector, rowwise_dot

_LEVEL_BITS = 4
_MIN_BAND_BITS = 8
_FALSE_CANDIDATES_PER_BUCKET = 64
_VALUES_PER_BATCH = 1 << 21
_TILE_KEY = ("bucket", "low_block", "high_block")


@settled
def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    miss_chance: float = 1e-7,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and equal ``within`` values.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Returns one row per vector with
    ``vec_id``, ``n_links``, ``component_id`` (its connected component's minimum id) and ``kept``.

    No pair below the threshold is linked. A pair at the threshold is missed with probability at
    most ``miss_chance`` at any table size, and closer pairs far less often. With 0, the search is
    exact: all pairs in a scope are compared, tile by tile, in quadratic time.

    A vector has no links if it is null, empty or zero, has a null or non-finite component, or its
    ``within`` is null. Vectors of different dimensions never link. Rows with a null id are dropped,
    duplicate ids count once, and an empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 <= miss_chance < 1):
        raise ValueError(
            "threshold must lie strictly between 0 and 1, and miss_chance from 0 to 1"
        )
    scope = col(within) if within else lit(0)
    vectors = deduplicate_by_key(
        vectors.select(
            col("vec_id").cast("long").alias("id"), "embedding", scope.alias("scope")
        ),
        "id",
    )
    is_valid = is_valid_vector("embedding") & col("scope").isNotNull()
    digest = unhex(sha2(to_json(struct("scope", "embedding")), 256))
    members = with_representatives(
        vectors.select("id", when(is_valid, digest).alias("digest"))
    )
    distinct = vectors.filter(is_valid).join(members.filter("id = node"), "id")

    quantizer = EmbeddingQuantizer.for_table(
        members.count(), threshold, miss_chance, seed
    )
    encode_udf = arrow_udf(quantizer.encode, "code binary, bands array<long>")
    codes = settle(
        distinct.select(
            "id", "copies", "scope", "embedding", size("embedding").alias("dims")
        )
        .withColumn("coded", encode_udf("embedding"))
        .select("id", "copies", "scope", "embedding", "dims", "coded.*")
    )
    tiles = _assign_tiles(codes, tile_rows)
    candidates = settle(
        _partition_by_tile(tiles).mapInArrow(quantizer.screen, tiles.schema)
    )
    candidate_vectors = candidates.join(
        codes.select("id", "copies", "embedding", "bands"), "id"
    )
    groups = with_duplicate_groups(
        members,
        settle(
            _partition_by_tile(candidate_vectors).mapInArrow(
                quantizer.verify, LINK_SUMMARY_SCHEMA
            )
        ),
    )
    return groups.select(col("id").alias("vec_id"), "n_links", "component_id", "kept")


def _assign_tiles(codes: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each code to one bucket per band, splitting hot buckets into pairs of blocks."""
    entries = codes.select(
        "id",
        "dims",
        "code",
        xxhash64("scope").alias("scope"),
        posexplode("bands").alias("band", "side_bits"),
    ).withColumn("bucket", xxhash64("scope", "dims", "band", "side_bits"))
    hot_buckets = settle(
        entries.groupBy("bucket")
        .agg(ceil(count("*") / tile_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    return (
        entries.join(hot_buckets, "bucket", "left")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .select(*_TILE_KEY, "block", "band", "scope", "dims", "id", "code")
    )


def _partition_by_tile(entries: DataFrame) -> DataFrame:
    return entries.repartition(*_TILE_KEY).sortWithinPartitions(
        "dims", *_TILE_KEY, "block"
    )


@dataclass(frozen=True)
class EmbeddingQuantizer:
    """Encodes, screens and verifies embeddings using random projections shared by all tasks."""

    threshold: float
    deviations: float
    band_bits: int
    bands: int
    seed: int

    @classmethod
    def for_table(
        cls, num_rows: int, threshold: float, miss_chance: float, seed: int
    ) -> EmbeddingQuantizer:
        """Scale the band width with the row count and use enough bands to meet ``miss_chance``."""
        if not miss_chance:
            return cls(threshold, math.inf, 0, 1, seed)
        band_bits = max(
            _MIN_BAND_BITS, (num_rows // _FALSE_CANDIDATES_PER_BUCKET).bit_length()
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** band_bits
        log_miss_prob = math.log(miss_chance / 2)
        num_bands = math.ceil(log_miss_prob / math.log1p(-collision_prob))
        return cls(threshold, math.sqrt(-2 * log_miss_prob), band_bits, num_bands, seed)

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's code and its bucket in every band."""
        lengths = vectors.value_lengths().to_numpy()
        parts = []
        for dims in np.unique(lengths):
            unit_vectors = _normalize_rows(vectors.filter(lengths == dims))
            codes = self.codes(unit_vectors)
            bands = self._bands(unit_vectors)
            offsets = np.arange(len(unit_vectors) + 1)
            columns = [
                RaggedArray(codes.view(np.uint8), offsets * codes.itemsize).as_binary(),
                RaggedArray(bands.ravel(), offsets * self.bands).as_lists(),
            ]
            parts.append(pa.StructArray.from_arrays(columns, ["code", "bands"]))
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Quantize unit vectors for both sides of the estimator: sign bits and dithered levels."""
        dims = unit_vectors.shape[1]
        codes = np.zeros(len(unit_vectors), _code_dtype(dims))
        width = 64 * codes["signs"].shape[1]
        rng = np.random.default_rng([self.seed, dims])
        basis, triangular = np.linalg.qr(rng.standard_normal((width, dims)))
        rotated = unit_vectors @ (basis * np.sign(triangular.diagonal())).T
        codes["signs"] = _pack_bits(rotated > 0)
        codes["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(width)

        # Stochastic rounding keeps the estimate unbiased.
        max_abs = np.abs(rotated).max(axis=1, keepdims=True)
        step = 2 * max_abs / (2**_LEVEL_BITS - 1)
        levels = ((rotated + max_abs) / step + rng.random(width)).astype(np.uint8)
        for bit in range(_LEVEL_BITS):
            codes["levels"][:, bit] = _pack_bits(levels >> bit & 1)
        codes["step"] = step[:, 0]
        return codes

    def _bands(self, unit_vectors: np.ndarray) -> np.ndarray:
        dims = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dims, 1])
        sign_bits = (
            unit_vectors @ rng.standard_normal((dims, self.bands * self.band_bits)) > 0
        )
        sign_bits = sign_bits.reshape(len(unit_vectors), self.bands, self.band_bits)
        return sign_bits @ (1 << np.arange(self.band_bits))

    def estimates(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cosine estimates and the margin by which they may underestimate a true match."""
        width = 64 * left["signs"].shape[1]
        hamming = np.bitwise_count(left["signs"][:, None] ^ right["levels"]).sum(axis=2)
        product = (width / 2 - hamming) @ 2.0 ** np.arange(_LEVEL_BITS) * right["step"]
        factor = left["factor"]
        sign_variance = (1 - self.threshold**2) * (1 - factor**2) / (width - 1)
        margin = (
            self.deviations * np.sqrt(sign_variance + right["step"] ** 2 / 4) / factor
        )
        return product / math.sqrt(width) / factor, margin

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the rows in at least one candidate pair that the codes cannot rule out."""
        for batch in _iter_tile_batches(batches):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in self._open_pairs(batch):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute exact cosines for candidate pairs and summarize those that meet the threshold."""
        for batch in _iter_tile_batches(batches):
            unit_vectors = _normalize_rows(batch["embedding"])
            band = batch["band"].to_numpy()
            bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
            for left, right in self._open_pairs(batch):
                is_first_collision = (bands[left] == bands[right]).argmax(
                    axis=1
                ) == band[left]
                left = left[is_first_collision]
                right = right[is_first_collision]
                is_match = (
                    rowwise_dot(unit_vectors[left], unit_vectors[right])
                    >= self.threshold
                )
                yield summarize_links(
                    *columns_to_numpy(batch, "id", "copies"),
                    left[is_match],
                    right[is_match],
                )

    def _open_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        dims = batch["dims"][0].as_py()
        codes = RaggedArray.of_bytes(batch["code"]).values.view(_code_dtype(dims))
        scope = batch["scope"].to_numpy()
        for left, right in _pairs_in_tiles(
            batch, _VALUES_PER_BATCH // max(dims, self.bands)
        ):
            estimate, margin = self.estimates(codes.take(left), codes.take(right))
            is_candidate = (estimate + margin >= self.threshold) & (
                scope[left] == scope[right]
            )
            yield left[is_candidate], right[is_candidate]


def _code_dtype(dims: int) -> np.dtype:
    num_words = -(-dims // 64)
    return np.dtype(
        [
            ("signs", "u8", (num_words,)),
            ("levels", "u8", (_LEVEL_BITS, num_words)),
            ("factor", "f4"),
            ("step", "f4"),
        ]
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = as_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles whose vectors have the same dimension."""
    for batch in align_batches_to_groups(batches, "dims", *_TILE_KEY):
        bounds = run_bounds(*columns_to_numpy(batch, "dims"))
        yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _pairs_in_tiles(
    batch: pa.RecordBatch, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs to screen: within a single-block tile, or across a tile's blocks."""
    bucket, low, high, block = columns_to_numpy(batch, *_TILE_KEY, "block")
    tile_bounds = run_bounds(bucket, low, high)
    block_bounds = run_bounds(bucket, low, high, block)
    indices = np.arange(len(batch))
    starts = np.where(
        low == high, indices + 1, np.repeat(block_bounds[1:], np.diff(block_bounds))
    )
    pair_counts = np.repeat(tile_bounds[1:], np.diff(tile_bounds)) - starts
    for chunk in portions(pair_counts, limit):
        yield np.repeat(indices[chunk], pair_counts[chunk]), concat_ranges(
            starts[chunk], pair_counts[chunk]
        )
