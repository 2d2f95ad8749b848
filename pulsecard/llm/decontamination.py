"""Detect exact and near-duplicate copies of benchmark items in documents.

For each distinct item length, a sliding window of that many words moves over every document with a
stride of one word. The SimHash of each window is looked up in a multi-index of the items of that
length (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012), and each
item within the Hamming radius is verified by the weighted Jaccard similarity of word shingles.

A window's similarity to any item is bounded above by the fraction of its shingles that occur in the
benchmark. Windows ruled out by this bound are not fingerprinted, which does not affect the results.

The corpus is scanned once and never shuffled. The scan applies the bound using a bitmap of all
benchmark shingles and materializes the few documents that still have a candidate window. Those
documents are then searched against the index in blocks of bounded size.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    log1p,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from pulsecard.llm.arrays import enumerate_runs, from_bits, prefix_sums, to_bits
from pulsecard.llm.batches import map_texts
from pulsecard.llm.rows import row_key, text_of
from pulsecard.llm.words import Tokens, WordOffsets, normalize_text
from pulsecard.operators.joins import broadcast_if_small, join_skewed
from pulsecard.sources.scratch import materialize, temporary_tables

_ITEM_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.int64(), "shingles": pa.list_(pa.int64())}
)
_WINDOW_FIELDS = {
    "first_word": pa.int64(),
    "n_words": pa.int64(),
    "distance": pa.int32(),
    "similarity": pa.float64(),
}

# A denser bitmap only adds prefilter false positives; it does not affect the results.
_BITS_PER_SHINGLE = 256
_MAX_BITMAP_BITS = 2**28

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and index sizing for the leak search.

    Attributes:
        radius: Maximum Hamming distance between the fingerprints of a window and an item.
        min_similarity: Minimum weighted Jaccard similarity; 0.5 means a two-thirds overlap.
        shingle_words: Number of words per shingle.
        hamming_blocks: Number of indexed blocks per fingerprint; does not affect the results.
        block_items, block_words: Maximum items and words per index; do not affect the results.
    """

    radius: int = 14
    min_similarity: float = 0.5
    shingle_words: int = 3
    hamming_blocks: int = 5
    block_items: int = 10_000
    block_words: int = 500_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Each row has the document ID, the ``item_id``, and the best window's ``first_word``,
    ``n_words``, Hamming ``distance`` and ``similarity``. Ties are broken by smallest distance, then
    earliest position. Case and punctuation are ignored. Shingles are weighted by inverse document
    frequency (IDF) across the benchmark items.

    Texts are never truncated, and a text shorter than an item is treated as a single window. Null
    and empty texts never match, and each item from :func:`find_skipped_items` is logged. Null IDs
    are passed through. Duplicate documents are each reported, while duplicate items count once.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    leaks_df = _scan_for_leaks(docs, benchmark, config, doc_id, text)
    return leaks_df.select(col("key.id").alias(doc_id), "item_id", *_WINDOW_FIELDS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that have no match in :func:`find_leaks`, preserving all columns."""
    leak_keys_df = broadcast_if_small(
        _scan_for_leaks(docs, benchmark, config, doc_id, text).select("key")
    )
    return docs.join(
        leak_keys_df, row_key(doc_id, text) == leak_keys_df["key"], "left_anti"
    )


def find_skipped_items(
    benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the ``item_id`` and ``n_words`` of items that are shorter than one shingle.

    The search skips these items because one or two words would match many uncontaminated documents.
    """
    return _select_short_items(_fingerprint_items(benchmark, config.shingle_words))


class HammingIndex:
    """Multi-index for finding all of a group's fingerprints within a Hamming radius of a query.

    Two fingerprints within the radius differ by at most ``radius // blocks`` bits in at least one
    block, so each is indexed under every value within that distance of one of its blocks.
    """

    def __init__(
        self, groups: np.ndarray, fingerprints: np.ndarray, radius: int, blocks: int
    ) -> None:
        if not 3 <= blocks <= 64:
            raise ValueError("a fingerprint is indexed by 3 to 64 blocks")
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(64 * block // blocks for block in range(blocks + 1)):
            flip_masks = np.arange(2 ** (high - low), dtype=np.uint64)
            flip_masks = flip_masks[np.bitwise_count(flip_masks) <= radius // blocks]
            keys = (
                self._keys(groups, fingerprints, low, high)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (low, high, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def near(self, group: int, queries: np.ndarray) -> np.ndarray:
        """Return distinct (distance, query index, fingerprint index) rows, nearest first."""
        matches = []
        for low, high, keys, entries in self._tables:
            query_keys = self._keys(np.array(group), queries, low, high)
            starts = np.searchsorted(keys, query_keys)
            query_idx, offsets = enumerate_runs(
                np.searchsorted(keys, query_keys, "right") - starts
            )
            entry_idx = entries[starts[query_idx] + offsets]
            distances = np.bitwise_count(queries[query_idx] ^ self._prints[entry_idx])
            matches.append(
                np.column_stack([distances, query_idx, entry_idx])[
                    distances <= self._radius
                ]
            )
        return np.unique(np.concatenate(matches), axis=0)

    @staticmethod
    def _keys(
        groups: np.ndarray, fingerprints: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        return (
            groups.astype(np.uint64) << 32 | fingerprints >> low & 2 ** (high - low) - 1
        )


class _BlockScanner:
    """Searches texts for matches against one block of benchmark items."""

    def __init__(
        self, items: list[Row], id_type: pa.DataType, config: LeakSearchConfig
    ) -> None:
        self.result = pa.list_(pa.struct({"item_id": id_type, **_WINDOW_FIELDS}))
        self._search = config
        self._ids = [item.item_id for item in items]
        sizes = np.array([item.size for item in items], np.int64)
        fingerprints = np.array([item.fingerprint for item in items], np.int64).view(
            np.uint64
        )
        self._sizes = np.unique(sizes).tolist()
        self._index = HammingIndex(
            sizes, fingerprints, config.radius, config.hamming_blocks
        )
        self._bounds = prefix_sums(sizes - config.shingle_words + 1)
        self._shingles = np.array(
            [shingle for item in items for shingle in item.shingles], np.int64
        )
        self._weights = np.array([weight for item in items for weight in item.weights])
        self._known = pd.Index(np.unique(self._shingles))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, shingles = _compute_shingles(texts, self._search)
        text_idx = words.owners()
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for item_idx, start, end, distance in self._candidates(words, shingles):
            leaks = best_matches[text_idx[start]]
            best_similarity = leaks[item_idx][-1] if item_idx in leaks else 0.0
            if best_similarity == 1:
                continue
            window = shingles[start : end - self._search.shingle_words + 1]
            similarity = self._similarity(item_idx, window)
            if (
                similarity > best_similarity
                and similarity >= self._search.min_similarity
            ):
                first_word = start - np.searchsorted(text_idx, text_idx[start])
                leaks[item_idx] = (
                    self._ids[item_idx],
                    first_word,
                    end - start,
                    distance,
                    similarity,
                )
        return pa.array([list(leaks.values()) for leaks in best_matches], self.result)

    def _candidates(self, words: Tokens, shingles: np.ndarray) -> Iterator[list[int]]:
        """Yield (item index, start, end, distance) for windows within an item's SimHash radius."""
        is_known = self._known.get_indexer(shingles) >= 0
        windows = list(
            _iter_candidate_windows(words, is_known, self._sizes, self._search)
        )
        coverage_deltas = np.zeros(len(shingles) + 1, np.int32)
        for _, starts, ends in windows:
            coverage_deltas[starts] += 1
            coverage_deltas[ends] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        covered_offsets = prefix_sums(is_covered)
        bit_prefix_sums = prefix_sums(to_bits(words.hashes[is_covered]), np.int32)
        for size, starts, ends in windows:
            fingerprints = _compute_simhashes(
                bit_prefix_sums, covered_offsets[starts], covered_offsets[ends]
            )
            distances, window_idx, item_idx = self._index.near(size, fingerprints).T
            yield from np.column_stack(
                [item_idx, starts[window_idx], ends[window_idx], distances]
            ).tolist()

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        """Return the weighted multiset Jaccard similarity; shingles not in the item have weight 1."""
        item_slice = slice(self._bounds[item_idx], self._bounds[item_idx + 1])
        shingles = self._shingles[item_slice].tolist()
        weights = dict(zip(shingles, self._weights[item_slice].tolist(), strict=True))
        item_counts = Counter(shingles)
        window_counts = Counter(window.tolist())
        overlap = sum(
            weights[key] * count for key, count in (item_counts & window_counts).items()
        )
        return overlap / sum(
            weights.get(key, 1.0) * count
            for key, count in (item_counts | window_counts).items()
        )


def _compute_shingles(
    texts: pa.Array, config: LeakSearchConfig
) -> tuple[Tokens, np.ndarray]:
    """Return the words of the texts and the hash of the shingle starting at each (0 if none)."""
    words = WordOffsets(normalize_text(texts)).tokens()
    hashes, positions = words.runs(config.shingle_words)
    shingles = np.zeros(len(words.hashes), np.int64)
    shingles[positions] = hashes.view(np.int64)
    return words, shingles


def _iter_candidate_windows(
    words: Tokens, is_known: np.ndarray, sizes: list[int], config: LeakSearchConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (item size, starts, ends) for windows with enough benchmark shingles to match."""
    shingle_overlap = config.shingle_words - 1
    min_fraction = config.min_similarity - 1e-9
    known_sums = prefix_sums(is_known, np.int32)
    bounds = prefix_sums(words.counts)
    text_idx = words.owners()
    shingle_counts = words.counts - shingle_overlap
    is_candidate_text = (shingle_counts > 0) & (
        np.diff(known_sums[bounds]) >= min_fraction * shingle_counts
    )
    for size in sizes:
        span = size - shingle_overlap
        n_windows = max(len(is_known) - size + 1, 0)
        is_candidate = known_sums[span : span + n_windows] - known_sums[
            :n_windows
        ] >= int(np.ceil(min_fraction * span))
        starts = np.flatnonzero(is_candidate)
        starts = starts[text_idx[starts] == text_idx[starts + size - 1]]
        short_text_idx = np.flatnonzero(is_candidate_text & (words.counts < size))
        if len(starts) or len(short_text_idx):
            ends = np.concatenate(
                [starts + size, bounds[short_text_idx + 1]], dtype=np.int32
            )
            yield size, np.concatenate(
                [starts, bounds[short_text_idx]], dtype=np.int32
            ), ends


def _scan_for_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig,
    doc_id: str,
    text: str,
) -> DataFrame:
    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    leak_dfs = []
    keyed_df = docs.select(
        row_key(doc_id, text).alias("key"), text_of(text).alias("text")
    )
    with temporary_tables(docs.sparkSession, "suspects") as materialize_temp:
        items_df = materialize_temp(_fingerprint_items(benchmark, config.shingle_words))
        for item in _select_short_items(items_df).toLocalIterator():
            log.warning(
                "benchmark item %s has only %d words, and is not searched for", *item
            )
        items_df = materialize_temp(
            _with_idf_weights(items_df.where(F.size("shingles") > 0))
        )
        candidates_df = materialize_temp(_filter_candidates(keyed_df, items_df, config))
        for block in _iter_item_blocks(items_df, config):
            scanner = _BlockScanner(block, id_type, config)
            leaks_col = map_texts(scanner, scanner.result, col("text"))
            scanned_df = candidates_df.withColumn("leaks", leaks_col)
            leak_dfs.append(
                materialize(scanned_df.select("key", inline("leaks")), "leaks")
            )
    return reduce(DataFrame.union, leak_dfs)


def _filter_candidates(
    df: DataFrame, items_df: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Filter to rows with a candidate window, using a shingle bitmap with no false negatives."""
    sizes, n_shingles = items_df.agg(
        collect_set("size"), F.sum(F.size("shingles"))
    ).first()
    n_bits = min((n_shingles or 1) * _BITS_PER_SHINGLE, _MAX_BITMAP_BITS)
    bitmap_words = (
        items_df.select(explode("shingles").alias("shingle"))
        .groupBy(shiftright(pmod("shingle", lit(n_bits)), 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, shingle & 63)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()

    def has_candidate_window(texts: pa.Array) -> pa.Array:
        words, shingles = _compute_shingles(texts, config)
        is_known = (bitmap[shingles % n_bits >> 6] >> (shingles & 63) & 1 > 0) & (
            shingles != 0
        )
        is_candidate = np.zeros(len(texts), bool)
        text_idx = words.owners()
        for _, starts, _ in _iter_candidate_windows(words, is_known, sizes, config):
            is_candidate[text_idx[starts]] = True
        return pa.array(is_candidate)

    return df.where(map_texts(has_candidate_window, pa.bool_(), col("text")))


def _select_short_items(items_df: DataFrame) -> DataFrame:
    return items_df.where(F.size("shingles") == 0).select(
        "item_id", col("size").alias("n_words")
    )


def _fingerprint_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the word count, SimHash fingerprint and shingles of each distinct item."""

    def compute_features(texts: pa.Array) -> pa.Array:
        words = WordOffsets(normalize_text(texts)).tokens()
        bounds = prefix_sums(words.counts)
        bit_prefix_sums = prefix_sums(to_bits(words.hashes), np.int32)
        fingerprints = _compute_simhashes(
            bit_prefix_sums, bounds[:-1], bounds[1:]
        ).view(np.int64)
        fields = [words.counts, fingerprints, words.shingles(shingle_words).to_arrow()]
        return pa.StructArray.from_arrays(fields, _ITEM_TYPE.names)

    items_df = benchmark.select("item_id", text_of("text").alias("text")).distinct()
    items_df = items_df.withColumn(
        "item", map_texts(compute_features, _ITEM_TYPE, col("text"))
    )
    return items_df.select("item_id", xxhash64("text").alias("digest"), "item.*")


def _with_idf_weights(items_df: DataFrame) -> DataFrame:
    """Add a ``weights`` column with each shingle's IDF across items, normalized to at most 1."""
    n_items = lit(items_df.count())
    weights_df = (
        items_df.select(explode(array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .agg((log1p(n_items / F.count("*")) / log1p(n_items)).alias("weight"))
    )
    key_cols = ["item_id", "digest", "size", "fingerprint"]
    shingles_df = items_df.select(*key_cols, explode("shingles").alias("shingle"))
    weighted_df = (
        join_skewed(shingles_df, weights_df, "shingle")
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(struct("shingle", "weight"))).alias("bag"))
        .withColumns({"shingles": col("bag.shingle"), "weights": col("bag.weight")})
    )
    return weighted_df.drop("bag")


def _iter_item_blocks(
    items_df: DataFrame, config: LeakSearchConfig
) -> Iterator[list[Row]]:
    block, n_words = [], 0
    for item in items_df.toLocalIterator():
        if block and (
            len(block) == config.block_items or n_words + item.size > config.block_words
        ):
            yield block
            block, n_words = [], 0
        block.append(item)
        n_words += item.size
    yield block


def _compute_simhashes(
    bit_prefix_sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    majority_thresholds = ((ends - starts) // 2).astype(np.int32)
    return from_bits(
        bit_prefix_sums[ends] - bit_prefix_sums[starts] > majority_thresholds[:, None]
    )
