"""Exact counting quotient filters and their distributed merge.

Each key is permuted into a hash of the same width. The hash's high bits (the quotient) are implied
by its position, and all remaining bits are stored as the remainder. Counts are therefore exact,
keys are recoverable, and a filter of n keys saves about log2(n) bits per key (Pandey et al.,
"Squeakr: An Exact and Approximate k-mer Counting System", 2018).

These filters are immutable and bulk-built from sorted hashes, so they need no empty slots: the
k-th occupied quotient maps to the k-th run of remainders.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from pulsecard.llm.arrays import prefix_sums
from pulsecard.llm.lexing import batch_with_constants

FILTER_SCHEMA = "prefix long, filter binary"

# SplitMix64 multipliers. They are odd, so they have a modular inverse at any bit width.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HEADER_DTYPE = np.dtype(("<u4", 5))
_SHARDS_PER_TASK = 4
_MAX_TASKS = 100_000


def permute_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    """Apply an invertible hash to unsigned integers of width ``bits``."""
    for multiplier in _HASH_MULTIPLIERS:
        keys = (keys ^ keys >> (bits + 1) // 2) * np.uint64(multiplier) & 2**bits - 1
    return keys


def unpermute_keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Recover the original keys by inverting :func:`permute_keys`."""
    for multiplier in reversed(_HASH_MULTIPLIERS):
        hashes = hashes * np.uint64(pow(multiplier, -1, 2**bits)) & 2**bits - 1
        hashes ^= hashes >> (bits + 1) // 2
    return hashes


@dataclass(frozen=True)
class Counts:
    """A deserialized filter: sorted, distinct ``hashes`` of width ``bits`` and their counts."""

    hashes: np.ndarray
    counts: np.ndarray
    bits: int

    @classmethod
    def of_keys(cls, keys: np.ndarray, bits: int) -> "Counts":
        """Hash the keys and count the occurrences of each hash."""
        return cls(*np.unique(permute_keys(keys, bits), return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Iterable[bytes]) -> "Counts":
        """Sum filters of equal bit width. The stable sort only has to merge their sorted runs."""
        parts = [cls.from_filter(serialized) for serialized in filters]
        hashes = np.concatenate([part.hashes for part in parts])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        counts = np.concatenate([part.counts for part in parts])[order]
        run_starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        return cls(
            hashes[run_starts], np.add.reduceat(counts, run_starts), parts[0].bits
        )

    def to_filter(self) -> bytes:
        """Serialize with one flag per quotient, two per remainder, and counters for counts > 1."""
        quotient_bits = min(max(len(self.hashes).bit_length() - 1, 1), self.bits)
        remainder_bits = self.bits - quotient_bits
        quotients = (self.hashes >> remainder_bits).astype(np.int64)
        occupied = np.zeros(2**quotient_bits, bool)
        occupied[quotients] = True
        run_ends = np.diff(quotients, append=-1) != 0
        has_counter = self.counts > 1
        counters = self.counts[has_counter]
        counter_bits = int(counters.max(initial=0)).bit_length()
        header = [
            quotient_bits,
            remainder_bits,
            counter_bits,
            len(self.hashes),
            len(counters),
        ]
        return b"".join(
            [
                np.array(header, _HEADER_DTYPE.base),
                np.packbits(np.concatenate([occupied, run_ends, has_counter])),
                *_pack_low_bits(self.hashes, remainder_bits),
                *_pack_low_bits(counters, counter_bits),
            ]
        )

    @classmethod
    def from_filter(cls, serialized: bytes) -> "Counts":
        """Deserialize a filter produced by :meth:`to_filter`."""
        reader = pa.BufferReader(serialized)
        header = np.frombuffer(
            reader.read(_HEADER_DTYPE.itemsize), _HEADER_DTYPE.base
        ).tolist()
        quotient_bits, remainder_bits, counter_bits, num_slots, num_counters = header
        flags = _read_bitmap(reader, 2**quotient_bits + 2 * num_slots).view(bool)
        occupied, run_ends, has_counter = np.split(
            flags, [2**quotient_bits, 2**quotient_bits + num_slots]
        )
        quotients = np.flatnonzero(occupied)[prefix_sums(run_ends)[:-1]].astype(
            np.uint64
        )
        hashes = quotients << remainder_bits | _read_packed_ints(
            reader, num_slots, remainder_bits
        )
        counts = np.ones(num_slots, np.int64)
        counts[has_counter] = _read_packed_ints(reader, num_counters, counter_bits)
        return cls(hashes, counts, quotient_bits + remainder_bits)

    def split(self, prefix_bits: int, parent_prefix: int = 0) -> pa.RecordBatch:
        """Partition into filters by the leading hash bits, appending those to ``parent_prefix``."""
        bits = self.bits - prefix_bits
        prefixes = np.arange(2**prefix_bits + 1, dtype=np.uint64)
        bounds = np.searchsorted(self.hashes >> bits, prefixes)
        used_prefixes = np.flatnonzero(np.diff(bounds))
        runs = [slice(bounds[prefix], bounds[prefix + 1]) for prefix in used_prefixes]
        parts = (
            Counts(self.hashes[run] & 2**bits - 1, self.counts[run], bits)
            for run in runs
        )
        filters = pa.array([part.to_filter() for part in parts], pa.binary())
        return pa.record_batch(
            {"prefix": parent_prefix << prefix_bits | used_prefixes, "filter": filters}
        )


@dataclass(frozen=True)
class ShardedCounter:
    """Distributed counter for keys of width ``bits``, sharded by hash range.

    Each task splits its counts into at most ``2**fan_bits`` filters. With more shards than that,
    the merge runs in levels: each level merges the filters from one group of tasks (a ``lane``) and
    splits the result on a longer prefix. This keeps filters large and limits each task's input to
    roughly one shard's worth of data.
    """

    bits: int
    shard_bits: int
    fan_bits: int = 10
    keys_at_once: int = 2**21

    def filters(self, key_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Convert a stream of keys into :data:`FILTER_SCHEMA` batches. Runs inside a task."""
        buffer: list[np.ndarray] = []
        for batch in key_batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= self.keys_at_once:
                yield self._cut(buffer)
        if buffer:
            yield self._cut(buffer)

    def frequent(self, filters: DataFrame, min_count: int) -> DataFrame:
        """Merge all tasks' filters and return each ``key`` with ``count`` >= ``min_count``."""
        filters = filters.withColumn("lane", spark_partition_id().cast("long"))
        for prefix_bits in range(self.fan_bits, self.shard_bits, self.fan_bits):
            filters = self._merge_level(filters, self.shard_bits - prefix_bits)

        def merge_shard(table: pa.Table) -> pa.Table:
            merged = Counts.merge(table["filter"].to_pylist())
            is_frequent = merged.counts >= min_count
            keys = unpermute_keys(
                merged.hashes[is_frequent] | table["prefix"][0].as_py() << merged.bits,
                self.bits,
            )
            return pa.table(
                {"key": keys.view(np.int64), "count": merged.counts[is_frequent]}
            )

        shards = (
            filters.drop("lane").repartition(self._tasks(), "prefix").groupBy("prefix")
        )
        return shards.applyInArrow(merge_shard, "key long, count long")

    def _cut(self, buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        return Counts.of_keys(keys, self.bits).split(
            min(self.shard_bits, self.fan_bits)
        )

    def _merge_level(self, filters: DataFrame, remaining_bits: int) -> DataFrame:
        def merge_and_split(table: pa.Table) -> pa.Table:
            merged = Counts.merge(table["filter"].to_pylist())
            splits = merged.split(
                min(remaining_bits, self.fan_bits), table["prefix"][0].as_py()
            )
            constants = {"lane": table["lane"][0]}
            return pa.table(
                batch_with_constants(
                    constants, prefix=splits["prefix"], filter=splits["filter"]
                )
            )

        return (
            filters.withColumn("lane", col("lane") % 2**remaining_bits)
            .repartition(self._tasks(), "prefix", "lane")
            .groupBy("prefix", "lane")
            .applyInArrow(merge_and_split, f"lane long, {FILTER_SCHEMA}")
        )

    def _tasks(self) -> int:
        return min(max(2**self.shard_bits // _SHARDS_PER_TASK, 1), _MAX_TASKS)


def _pack_low_bits(values: np.ndarray, bits: int) -> list[bytes]:
    """Pack the low ``bits`` of each value: full bytes first, then one bit plane per extra bit."""
    full_bytes, extra_bits = divmod(bits, 8)
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bit_planes = [
        np.packbits(octets[:, full_bytes] & 1 << bit) for bit in range(extra_bits)
    ]
    return [part.tobytes() for part in (octets[:, :full_bytes], *bit_planes)]


def _read_packed_ints(reader: pa.BufferReader, length: int, bits: int) -> np.ndarray:
    full_bytes, extra_bits = divmod(bits, 8)
    octets = np.zeros((length, 8), np.uint8)
    octets[:, :full_bytes] = np.frombuffer(
        reader.read(length * full_bytes), np.uint8
    ).reshape(length, full_bytes)
    if extra_bits:
        octets[:, full_bytes] = sum(
            _read_bitmap(reader, length) << bit for bit in range(extra_bits)
        )
    return octets.view("<u8")[:, 0]


def _read_bitmap(reader: pa.BufferReader, length: int) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(reader.read((length + 7) // 8), np.uint8), count=length
    )
