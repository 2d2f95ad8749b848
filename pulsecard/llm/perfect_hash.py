"""A vocabulary stored as sharded minimal perfect hash tables, small enough to broadcast.

Each shard maps its n words onto exactly n slots by hash and displace (Belazzougui et al., "Hash,
Displace, and Compress", 2009): a word's hash selects a bucket, and the bucket's pilot determines
its words' slots. Unknown words also map to a slot, so each slot stores its word for verification.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pulsecard.llm.arrays import splitmix64, prefix_sums
from pulsecard.llm.lexing import as_bytes, iter_equal_runs

NOT_FOUND = -1
LEXICON_BYTES = 48 * 1024 * 1024
SHARD_WORDS = 2048

# Each word stores a pilot and an offset in addition to its characters.
_WORD_OVERHEAD_BYTES = 8
_SPARK_HASH_SEED = 42
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Lexicon:
    """A dense word-to-slot mapping for multiple languages; each language's slots are contiguous.

    Attributes:
        shards: Each language's slice of shard indices. Its shards cover ascending hash ranges.
        least_hashes: The minimum hash in each shard.
        starts: The first slot of each shard, followed by the total number of slots.
        pilots: One pilot value per bucket. A shard has as many buckets as slots.
        words: The word stored in each slot.
        complete: Whether every word in the vocabulary has a slot.
    """

    shards: dict[str, slice]
    least_hashes: np.ndarray
    starts: np.ndarray
    pilots: np.ndarray
    words: pa.StringArray
    complete: bool

    def slots(self, lang: str) -> range:
        """Return the slot range of a language."""
        lang_shards = self.shards.get(lang, slice(0, 0))
        return range(self.starts[lang_shards.start], self.starts[lang_shards.stop])

    def languages(self, slots: np.ndarray) -> pa.StringArray:
        """Return the language of each slot."""
        ends = self.starts[[lang_shards.stop for lang_shards in self.shards.values()]]
        return pa.array(list(self.shards), pa.string()).take(
            np.searchsorted(ends, slots, "right")
        )

    def find(self, lang: str, words: pa.StringArray) -> np.ndarray:
        """Look up each word's slot in a language, returning :data:`NOT_FOUND` for unknown words."""
        if lang not in self.shards:
            return np.full(len(words), NOT_FOUND)
        lang_shards = self.shards[lang]
        hashes = _hashes(words)
        shard = lang_shards.start + np.searchsorted(
            self.least_hashes[lang_shards][1:], hashes, "right"
        )
        start = self.starts[shard]
        size = np.diff(self.starts)[shard]
        slots = start + _slots(
            hashes, self.pilots[start + _hash_to_range(hashes, size)], size
        )
        is_match = pc.equal(self.words.take(slots), words).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, slots, NOT_FOUND)

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast the fields as a dict, so executors do not need this package installed.

        Rebuild the lexicon with ``Lexicon(**broadcast.value)``.
        """
        return spark.sparkContext.broadcast(vars(self))


def build_lexicon(
    vocabulary: DataFrame,
    max_bytes: int = LEXICON_BYTES,
    max_words: int | None = None,
    shard_words: int = SHARD_WORDS,
) -> Lexicon:
    """Build a lexicon of the most frequent words from distinct ``lang``, ``word``, ``count`` rows.

    Sizes are computed before any words are collected, and shards are built on the executors. Words
    beyond the limits are dropped, as is a word whose 64-bit hash is already taken. In that case
    ``complete`` is false, and the caller must handle the remaining words separately.
    """
    freq_bin = floor(log2("count") * _BINS_PER_DOUBLING).alias("grade")
    size = octet_length("word") + octet_length("lang") + _WORD_OVERHEAD_BYTES
    histogram = sorted(
        vocabulary.groupBy(freq_bin).agg(count("*"), F.sum(size)).collect()
    )
    min_bin, total_words, total_bytes = None, 0, 0
    for bin_index, bin_words, bin_bytes in reversed(histogram):
        total_words = total_words + bin_words
        total_bytes = total_bytes + bin_bytes
        if total_bytes <= max_bytes and (max_words is None or total_words <= max_words):
            min_bin = bin_index

    frequent_words = vocabulary.where(freq_bin >= lit(min_bin))
    shard_counts = frequent_words.groupBy("lang").agg(
        ceil(count("*") / shard_words).alias("shards")
    )
    shard = shiftright(shiftrightunsigned(xxhash64("word"), 32) * col("shards"), 32)
    shard_table = (
        frequent_words.join(broadcast(shard_counts), "lang")
        .select("lang", shard.alias("shard"), "word")
        .groupBy("lang", "shard")
        .applyInArrow(
            _build_shard, "lang string, shard long, pilots binary, words array<string>"
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("shard", "ascending")])
    )
    stored_words = pc.list_flatten(shard_table["words"]).combine_chunks()
    starts = prefix_sums(pc.list_value_length(shard_table["words"]).to_numpy())
    return Lexicon(
        shards=dict(iter_equal_runs(shard_table["lang"].combine_chunks())),
        least_hashes=np.minimum.reduceat(_hashes(stored_words), starts[:-1]),
        starts=starts,
        pilots=np.frombuffer(b"".join(as_bytes(shard_table["pilots"])), np.int32),
        words=stored_words,
        complete=len(stored_words) == total_words,
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilot values that map n distinct hashes onto n slots without collisions.

    Buckets are placed largest first, and the search is vectorized over buckets of equal size. A
    singleton bucket needs no search: its pilot is the bitwise complement of a free slot.
    """
    size = len(hashes)
    buckets = _hash_to_range(hashes, size)
    bucket_sizes = np.bincount(buckets, minlength=size)
    hashes_by_bucket = hashes[np.argsort(buckets)]
    offsets = prefix_sums(bucket_sizes)
    pilots = np.zeros(size, np.int32)
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            pilots[pending] += 1
            bucket_hashes = hashes_by_bucket[
                offsets[pending, None] + np.arange(bucket_size)
            ]
            candidate_slots = _slots(bucket_hashes, pilots[pending, None], size)
            slot_counts = (
                np.bincount(candidate_slots.ravel(), minlength=size) + occupied
            )
            collision_free = (slot_counts[candidate_slots] == 1).all(axis=1)
            occupied[candidate_slots[collision_free]] = True
            pending = pending[~collision_free]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _build_shard(rows: pa.Table) -> pa.Table:
    hashes, unique_indices = np.unique(_hashes(rows["word"]), return_index=True)
    pilots = find_pilots(hashes)
    slots = _slots(hashes, pilots[_hash_to_range(hashes, len(hashes))], len(hashes))
    words = rows["word"].take(unique_indices[np.argsort(slots)]).combine_chunks()
    shard = rows.select(["lang", "shard"])[:1].append_column(
        "pilots", [[pilots.tobytes()]]
    )
    return shard.append_column(
        "words", pa.ListArray.from_arrays([0, len(words)], words)
    )


def _hashes(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Hash words identically to Spark's ``xxhash64``, which is used to assign them to shards."""
    hashes = map(xxh64_intdigest, as_bytes(words), repeat(_SPARK_HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(words))


def _hash_to_range(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return (splitmix64(hashes) >> np.uint64(32)).astype(np.int64) * size >> 32


def _slots(
    hashes: np.ndarray, pilots: np.ndarray, size: np.ndarray | int
) -> np.ndarray:
    return np.where(
        pilots < 0,
        ~pilots,
        _hash_to_range(hashes ^ splitmix64(pilots.astype(np.uint64)), size),
    )
