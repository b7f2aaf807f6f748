"""Map spelling variants to their canonical form using range searches over letter counts.

A single edit adds at most one letter and removes at most one, so words at edit distance 1 have
letter-count vectors within L1 distance 2. The vectors are indexed in one k-d tree per word length:

1. The top of the tree is built from a sample and shared by all tasks. Its leaves are cells of
   bounded size. Each word probes the cells in range for its own length and for one letter less.
2. Each cell builds the rest of the tree, down to sets of anagrams, and is searched by its probes.
3. Letter order is verified only for anagrams that share the probe's first or second half, since a
   single edit leaves one half intact. This avoids an all-pairs comparison of large anagram sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from rollbook.llm.arrays import (
    RaggedArray,
    iter_groups,
    columns_to_numpy,
    portions,
    concat_ranges,
    splitmix64,
)
from rollbook.llm.corpus import settle, settled, uniform
from rollbook.llm.letter_tree import LetterTree, letter_count_vectors, to_code_points
from rollbook.llm.workers import with_memory_release
from rollbook.session import SHUFFLE_PARTITIONS

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_SAMPLES_PER_CELL = 64
_MAX_SAMPLES = 1 << 18
_PROBES_PER_INDEXED_WORD = 2
_PROBES_PER_BATCH = 1024
_LETTERS_PER_BATCH = 1 << 20

# A word is indexed in one cell (resident), and probes that cell (neighbour) and others (guest).
_RESIDENT, _NEIGHBOUR, _GUEST = range(3)
_TILE_KEY = ("length", "cell", "share", "lane")
_PROBES_SCHEMA = "word string, n long, length long, cell long, role long"
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"

Batches = Iterator[pa.RecordBatch]


def extract_letter_runs(
    docs: DataFrame, min_letters: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of letters, with A-Z lowercased.

    A null ``text`` yields no rows. Each row, including duplicates, is processed independently and
    in full.
    """
    runs = regexp_extract_all("text", lit(f"{letter}{{{min_letters},}}"), 0)
    run = col("run")
    # translate() is slow, so skip it for runs that are already lowercase, as most are.
    word = when(run == lower(run), run).otherwise(
        translate(run, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


@settled
def spelling_variants(
    uses: DataFrame,
    min_letters: int = 6,
    min_uses: int = 5,
    ratio: float = 5,
    cell_letters: int = 1 << 18,
) -> DataFrame:
    """Count the ``word`` column and map each word to a much more frequent one at edit distance 1.

    Returns the words with at least ``min_letters`` code points and ``min_uses`` occurrences, each
    with its count ``n`` and its number of neighbours at edit distance 1, ``n_near``. ``form`` is
    the most frequent neighbour, with ties broken by code-point order, if its count ``form_n`` is at
    least ``ratio`` times ``n``; otherwise both are null. ``root`` is the end of the chain of
    ``form`` links, which may be the word itself.

    Other columns are ignored, as are null and empty words. Every row, including duplicates, counts
    as an occurrence. Words of any length and script are compared in full. Empty input returns no
    rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    eligible_words = uses.select("word").filter(F.length("word") >= max(min_letters, 1))
    word_counts = eligible_words.groupBy("word").agg(count("*").alias("n"))
    words = settle(word_counts.filter(col("n") >= min_uses))

    def build_edge(word_col: str, other_col: str, other_count_col: str) -> Column:
        candidate = struct(
            (-col(other_count_col)).alias("rarity"), col(other_col).alias("word")
        )
        return struct(col(word_col).alias("word"), candidate.alias("rival"))

    symmetric_edges = array(
        build_edge("word", "other", "other_n"), build_edge("other", "word", "n")
    )
    neighbour_stats = (
        one_edit_pairs(words, cell_letters)
        .select(inline(symmetric_edges))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("rival").alias("rival"))
    )
    form = when(-col("rival.rarity") >= ratio * col("n"), col("rival"))
    word_forms = settle(
        words.join(neighbour_stats, "word", "left")
        .fillna({"n_near": 0})
        .withColumns({"form": form["word"], "form_n": -form["rarity"]})
        .drop("rival")
    )
    root = coalesce("root", "word").alias("root")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def one_edit_pairs(words: DataFrame, cell_letters: int = 1 << 18) -> DataFrame:
    """Return the unique word pairs that differ by one inserted, deleted or substituted code point.

    ``words`` has one row per non-empty ``word``, with a count ``n``. The result has those columns
    plus ``other`` and ``other_n``. Each task indexes about ``cell_letters`` letters at a time.
    """
    route = partial(_route_to_cells, _build_partition_trees(words, cell_letters))
    routed_words = settle(
        words.select("word", "n").mapInArrow(with_memory_release(route), _PROBES_SCHEMA)
    )
    tiles, num_partitions = _assign_tiles(routed_words, cell_letters)
    # Tiles are small but compute-heavy, so set the partition count explicitly, not by data size.
    partitioned_tiles = tiles.repartition(
        num_partitions, *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY)
    return partitioned_tiles.mapInArrow(
        with_memory_release(_search_tiles), _PAIRS_SCHEMA
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling. Counts grow geometrically per link, so chains are short."""
    roots = word_forms.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        next_hops = settle(roots.join(roots.toDF("root", "onward"), "root", "left"))
        roots = next_hops.select("word", coalesce("onward", "root").alias("root"))
        if next_hops.dropna(subset="onward").isEmpty():
            return roots


def _build_partition_trees(
    words: DataFrame, cell_letters: int
) -> dict[int, LetterTree]:
    """Partition each word length's letter-count vectors into cells, using a bounded sample."""

    def vectorize(batches: Batches) -> Batches:
        for batch in batches:
            letters = to_code_points(batch["word"])
            columns = [letters.sizes, *letter_count_vectors(letters).view(np.int64).T]
            yield pa.record_batch(columns, ["length", "first", "second"])

    total_letters = words.agg(F.sum(F.length("word"))).first()[0] or 1
    sample_rate = min(_SAMPLES_PER_CELL / cell_letters, _MAX_SAMPLES / total_letters)
    sampled_words = words.select("word").filter(
        uniform("word", seed=0) < sample_rate * F.length("word")
    )
    sample = sampled_words.mapInArrow(
        vectorize, "length long, first long, second long"
    ).toArrow()
    lengths, *halves = (column.to_numpy() for column in sample.columns)
    vectors = np.stack(halves, axis=1).view(np.uint64)
    samples_per_cell = round(sample_rate * cell_letters)
    return {
        length: LetterTree.of(vectors[lengths == length], samples_per_cell).widened()
        for length in np.unique(lengths).tolist()
    }


def _route_to_cells(tops: dict[int, LetterTree], batches: Batches) -> Batches:
    default_tree = LetterTree.of(np.zeros((1, 2), np.uint64)).widened()
    for batch in batches:
        letters = to_code_points(batch["word"])
        vectors = letter_count_vectors(letters)
        for length in np.unique(letters.sizes).tolist():
            rows = np.flatnonzero(letters.sizes == length)
            tree = tops.get(length, default_tree)
            home_cells = np.empty(len(rows), np.int64)
            home_cells.put(*tree.search(vectors[rows], extra=0, lacking=0))
            # Matches between equal-length words are symmetric, so probe in one direction only.
            probe_idx, cells = tree.search(vectors[rows], extra=1, lacking=1)
            is_later_cell = cells > home_cells[probe_idx]
            longer_idx, shorter_cells = tops.get(length - 1, default_tree).search(
                vectors[rows], 1, 0
            )
            for indices, *route in [
                (rows, length, home_cells, _RESIDENT),
                (rows, length, home_cells, _NEIGHBOUR),
                (rows[probe_idx[is_later_cell]], length, cells[is_later_cell], _GUEST),
                (rows[longer_idx], length - 1, shorter_cells, _GUEST),
            ]:
                columns = [
                    *batch.take(indices).columns,
                    *(np.full(len(indices), value) for value in route),
                ]
                yield pa.record_batch(columns, ["word", "n", "length", "cell", "role"])


def _assign_tiles(routed_words: DataFrame, cell_letters: int) -> tuple[DataFrame, int]:
    """Salt skewed cells, hashing indexed words to a ``share`` and probes to a ``lane``.

    Each side is replicated across the other side's salt values, so every pair shares a tile.
    """
    is_indexed = col("role") == _RESIDENT
    word_length = F.length("word")

    def count_splits(condition: Column, max_letters: int) -> Column:
        return ceil(F.sum(when(condition, word_length)) / max_letters)

    def salt_or_replicate(is_salted: Column, count_col: str) -> Column:
        salt = array(pmod(xxhash64("word"), count_col))
        return explode(
            when(is_salted, salt).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    split_counts = settle(
        routed_words.groupBy("length", "cell")
        .agg(
            count_splits(is_indexed, 2 * cell_letters).alias("shares"),
            count_splits(~is_indexed, _PROBES_PER_INDEXED_WORD * cell_letters).alias(
                "lanes"
            ),
        )
        .dropna()
    )
    tiles = (
        routed_words.join(split_counts, ["length", "cell"])
        .withColumn("share", salt_or_replicate(is_indexed, "shares"))
        .withColumn("lane", salt_or_replicate(~is_indexed, "lanes"))
        .select(*_TILE_KEY, "role", "word", "n")
    )
    num_tiles = split_counts.agg(F.sum(col("shares") * col("lanes"))).first()[0] or 1
    return tiles, min(num_tiles, SHUFFLE_PARTITIONS.get(routed_words.sparkSession))


def _search_tiles(batches: Batches) -> Batches:
    for tile in iter_groups(batches, *_TILE_KEY):
        (roles,), letters = columns_to_numpy(tile, "role"), to_code_points(tile["word"])
        indexed_rows = np.flatnonzero(roles == _RESIDENT)
        words = tile.select(["word", "n"])
        if not len(indexed_rows):
            continue
        index = _CellIndex(letters.take(indexed_rows))
        for role, length_diff in [(_NEIGHBOUR, 0), (_GUEST, 0), (_GUEST, 1)]:
            probe_rows = np.flatnonzero(
                (roles == role) & (letters.sizes == index.length + length_diff)
            )
            for offset in range(0, len(probe_rows), _PROBES_PER_BATCH):
                chunk = probe_rows[offset : offset + _PROBES_PER_BATCH]
                for probe_idx, match_idx in index.near(
                    letters.take(chunk), one_way=role == _NEIGHBOUR
                ):
                    pairs = (
                        words.take(chunk[probe_idx]).columns
                        + words.take(indexed_rows[match_idx]).columns
                    )
                    yield pa.record_batch(pairs, ["word", "n", "other", "other_n"])


class _CellIndex:
    """A k-d tree of equal-length words, with each leaf indexed by the hash of either word half."""

    def __init__(self, words: RaggedArray):
        self.length = int(words.sizes[0])
        self._letters = words.values.reshape(len(words), -1)
        self._tree = LetterTree.of(letter_count_vectors(words))
        keys_by_half = [
            hashes + self._tree.leaf_of.view(np.uint64)
            for hashes in self._halves(self._letters)
        ]
        self._by_half = [(np.sort(keys), np.argsort(keys)) for keys in keys_by_half]

    def near(
        self, words: RaggedArray, one_way: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of probe words and indexed words that are one edit apart.

        All ``words`` must have the same length. With ``one_way``, only matches that sort after
        their probe are included.
        """
        letters = words.values.reshape(len(words), -1)
        length_diff = letters.shape[1] - self.length
        probe_idx, leaves = self._tree.search(
            letter_count_vectors(words), extra=1, lacking=1 - length_diff
        )
        for is_second, (hashes, (keys, rows)) in enumerate(
            zip(self._halves(letters), self._by_half)
        ):
            probe_keys = hashes[probe_idx] + leaves.view(np.uint64)
            starts = np.searchsorted(keys, probe_keys)
            counts = np.searchsorted(keys, probe_keys, "right") - starts
            for chunk in portions(counts, _LETTERS_PER_BATCH // self.length):
                left = np.repeat(probe_idx[chunk], counts[chunk])
                right = rows[concat_ranges(starts[chunk], counts[chunk])]
                positions = _find_edit_positions(letters[left], self._letters[right])
                # Both halves may match, so the edit position decides which one emits the pair.
                matches = np.flatnonzero(
                    (positions >= 0) & ((positions < self.length // 2) == is_second)
                )
                left = left[matches]
                right = right[matches]
                positions = positions[matches]
                if one_way:
                    is_later = (
                        letters[left, positions] < self._letters[right, positions]
                    )
                    left, right = left[is_later], right[is_later]
                yield left, right

    def _halves(self, letters: np.ndarray) -> list[np.ndarray]:
        """Hash a prefix and a suffix of each word, whose lengths sum to the indexed word length."""
        weights = splitmix64(np.arange(1, self.length + 1, dtype=np.uint64))
        middle = self.length // 2
        halves = letters[:, :middle], letters[:, middle - self.length :]
        return [splitmix64(half @ weights[: half.shape[1]]) for half in halves]


def _find_edit_positions(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Return the first differing position of each pair, or -1 if its edit distance is not 1."""
    length = shorter.shape[1]
    is_equal = longer[:, :length] == shorter
    in_common_prefix = np.logical_and.accumulate(is_equal, axis=1)
    if longer.shape[1] == length:
        is_one_edit = is_equal.sum(axis=1) == length - 1
    else:
        is_one_edit = (in_common_prefix | (longer[:, 1:] == shorter)).all(axis=1)
    return np.where(is_one_edit, in_common_prefix.sum(axis=1), -1)
