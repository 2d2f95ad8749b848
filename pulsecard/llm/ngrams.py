"""N-gram key encoding and shard assignment for the language model.

Common words have compact ids. All other words are rare and are identified by their hash. The key is
``(v, u, w)`` for the trigram ``u v w``, ``(v, 0, w)`` for the bigram ``v w`` and ``(0, 0, w)`` for
the unigram ``w``.

N-grams ending in a common word are range-partitioned by key, so one range has everything needed to
compute ``P(w | u v)``. The ranges cover equal fractions of the text, which spreads a frequent ``v``
across many *context shards*. N-grams ending in a rare word are partitioned by that word into the
*word shards*. No shard therefore stores more followers of a context than there are common words.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from pulsecard.llm import packets
from pulsecard.llm.arrays import prefix_sums
from pulsecard.llm.batches import iter_slices
from pulsecard.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    Tokens,
    WordOffsets,
    normalize_text,
)

# Ids below the text boundary id are not words and are reserved for the model's internal records.
BOUNDARY_ID = 4
FIRST_WORD_ID = 5
FIRST_RARE_ID = 2**61

# Bits per word in a partition key. Rare words are bucketed into the upper half of that range.
_ID_BITS = 20
_FIRST_BUCKET_ID = 2 ** (_ID_BITS - 1)
MAX_COMMON_WORDS = _FIRST_BUCKET_ID - FIRST_WORD_ID

# Key field order for each n-gram order, with unused fields last.
_KEY_FIELD_ORDER = {3: (0, 1, 2), 2: (0, 2, 1), 1: (2, 0, 1)}


@dataclass(frozen=True)
class Layout:
    """The common-word hashes and shard bounds (each shard's first partition key, then the end key)."""

    words: Broadcast[pd.Index]
    bounds: np.ndarray

    @classmethod
    def even(
        cls,
        common_counts: pa.Table,
        n_rare_tokens: int,
        n_texts: int,
        shard_tokens: int,
    ) -> "Layout":
        """Build shards of about ``shard_tokens`` tokens from each common ``word`` and its ``count``."""
        frequencies = np.zeros(2**_ID_BITS)
        frequencies[BOUNDARY_ID] = n_texts + 1
        frequencies[FIRST_WORD_ID : FIRST_WORD_ID + len(common_counts)] = common_counts[
            "count"
        ].to_numpy()
        frequencies[_FIRST_BUCKET_ID:] = n_rare_tokens / _FIRST_BUCKET_ID
        cdf = prefix_sums(frequencies, np.float64)
        n_context_shards = math.ceil(cdf[-1] / shard_tokens)
        cdf /= cdf[-1]

        # Find the ``v`` whose range contains each trigram quantile, then the ``u`` within that range.
        quantiles = np.arange(1, n_context_shards) / n_context_shards
        v = np.searchsorted(cdf, quantiles, "right") - 1
        u = (
            np.searchsorted(cdf[:-1], (quantiles - cdf[v]) / np.diff(cdf)[v], "right")
            - 1
        )
        n_word_shards = n_rare_tokens // shard_tokens + 1
        word_shard_offsets = FIRST_RARE_ID // n_word_shards * np.arange(n_word_shards)
        bounds = [
            [0],
            (v << _ID_BITS | u) << _ID_BITS,
            FIRST_RARE_ID + _floor_partition_keys(word_shard_offsets),
            [2 * FIRST_RARE_ID],
        ]
        words = SparkSession.active().sparkContext.broadcast(
            pd.Index(common_counts["word"].to_numpy())
        )
        return cls(words, np.concatenate(bounds))

    @property
    def first_word_shard(self) -> int:
        """The index of the first word shard. All earlier shards are context shards."""
        return int(np.searchsorted(self.bounds, FIRST_RARE_ID))

    def trigrams(self, texts: pa.Array) -> tuple[packets.Entries, np.ndarray]:
        """Return an entry with count 1 per token and end-of-text marker, and each text's entry count."""
        tokens = tokenize(texts)
        vocab_indices = self.words.value.get_indexer(tokens.hashes.view(np.int64))
        ids = vocab_indices + FIRST_WORD_ID
        ids[vocab_indices < 0] = (
            tokens.hashes[vocab_indices < 0] % FIRST_RARE_ID + FIRST_RARE_ID
        )
        ids = np.insert(ids, np.repeat(prefix_sums(tokens.counts), 2), BOUNDARY_ID)
        is_within_text = np.ones(len(ids) - 2, bool)
        is_within_text[np.cumsum(tokens.counts + 2) - 1] = False
        entries = np.ones((4, is_within_text.sum()), np.int64)
        for field, word_ids in enumerate([ids[1:-1], ids[:-2], ids[2:]]):
            entries[field] = word_ids[is_within_text]
        return entries, tokens.counts + 1

    def shards(self, trigrams: packets.Entries) -> np.ndarray:
        """Return the shard index of each trigram."""
        return (
            np.searchsorted(self.bounds, _compute_partition_keys(trigrams, 3), "right")
            - 1
        )

    def deal(self, entries: packets.Entries, order: int = 3) -> pa.RecordBatch:
        """Partition n-grams into packets, routing each to one shard and keeping shards balanced."""
        return packets.split_by_shard(
            entries,
            _compute_partition_keys(entries, order),
            self.bounds[:-1],
            self.bounds[1:],
        )

    def copy_bigrams(self, bigrams: packets.Entries) -> pa.RecordBatch:
        """Build packets that replicate each bigram to every shard whose trigrams may end in it."""
        lower_bounds = _floor_partition_keys(self.bounds[:-1])
        upper_bounds = -_floor_partition_keys(-self.bounds[1:])
        return packets.split_by_shard(
            bigrams, _compute_partition_keys(bigrams, 3), lower_bounds, upper_bounds
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercased words and runs of punctuation."""
    chunks = [
        WordOffsets(normalize_text(texts[row_slice]), PUNCTUATION_BYTE_CLASSES).tokens()
        for row_slice in iter_slices(texts)
    ]
    return Tokens(
        *map(np.concatenate, zip(*((chunk.hashes, chunk.counts) for chunk in chunks)))
    )


def _compute_partition_keys(entries: packets.Entries, order: int) -> np.ndarray:
    partition_keys = np.zeros(entries.shape[1], np.int64)
    for field in _KEY_FIELD_ORDER[order]:
        ids = entries[field]
        partition_keys <<= _ID_BITS
        partition_keys |= np.where(
            ids < FIRST_RARE_ID, ids, ids // (FIRST_RARE_ID // _FIRST_BUCKET_ID)
        )
    return np.where(entries[2] < FIRST_RARE_ID, partition_keys, entries[2])


def _floor_partition_keys(partition_keys: np.ndarray) -> np.ndarray:
    """Round each partition key down to the first key with the same ``v``."""
    return partition_keys >> 2 * _ID_BITS << 2 * _ID_BITS
