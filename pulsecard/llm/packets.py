"""Sparse count tables shuffled as compressed packets, one row per task and key range.

Shuffling one row per n-gram would move many times the size of the corpus. Sorted keys have small
deltas, so a run of keys and their values compresses to a few bytes per entry.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pulsecard.llm.batches import release_memory

SCHEMA = "shard long, packet binary"
BLOCK_ENTRIES = 2**16

# An int64 matrix with one column per entry: three key components followed by a value.
Entries = np.ndarray

# Overflow sentinel for values that need more than four bytes; the full value is stored separately.
_UINT32_MAX = 2**32 - 1
_RADIX = 2**21 + 1


def pack(entries: Entries) -> bytes:
    """Serialize entries into a packet, compressing each byte plane separately.

    A key component is delta-encoded against the previous key if all earlier components are equal.
    """
    is_overflow = entries.view(np.uint64) >= _UINT32_MAX
    encoded = entries.astype("<u4", order="C")
    encoded[is_overflow] = _UINT32_MAX
    same_prefix = True
    for component in encoded[:3]:
        component[1:] -= component[:-1] * same_prefix
        same_prefix = same_prefix & (component[1:] == 0)
    planes = [plane for row in encoded for plane in row.view(np.uint8).reshape(-1, 4).T]
    header = np.array(
        [entries.shape[1], *map(np.count_nonzero, is_overflow[:3])], "<i8"
    )
    blocks = [header, *planes, entries[is_overflow].astype("<i8")]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(block.nbytes for block in blocks)
    )
    chunks = []
    for block in blocks:
        chunks += stream.compress(block.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack(packet: pa.BinaryScalar) -> Entries:
    """Deserialize a packet created by :func:`pack`."""
    return next(unpack_blocks(packet, sys.maxsize))


def unpack_blocks(
    packet: pa.BinaryScalar, size: int = BLOCK_ENTRIES
) -> Iterator[Entries]:
    """Yield the entries in order, in blocks of up to ``size``. Always yields at least one block."""
    payload = np.frombuffer(zstandard.decompress(packet.as_buffer()), np.uint8)
    n_entries, *n_overflow = payload[:32].view("<i8").tolist()
    planes, overflow = np.split(payload[32:], [16 * n_entries])
    planes = planes.reshape(4, 4, n_entries)
    overflow = np.split(overflow.view("<i8"), np.cumsum(n_overflow))

    # Each block's deltas are relative to the last entry of the previous block.
    last_entry = np.zeros((4, 1), "<u4")
    for start in range(0, max(n_entries, 1), size):
        block_planes = planes[..., start : start + size].swapaxes(0, 1)
        block = np.hstack(
            [last_entry, np.stack(list(block_planes), -1).view("<u4")[..., 0]]
        )
        _delta_decode(block)
        last_entry = block[:, -1:]
        entries = block[:, 1:].astype(np.int64)
        for i, row in enumerate(entries):
            indices = np.flatnonzero(row == _UINT32_MAX)
            row[indices], overflow[i] = (
                overflow[i][: len(indices)],
                overflow[i][len(indices) :],
            )
        yield entries


def names(
    first: np.ndarray, second: np.ndarray | int, third: np.ndarray | int
) -> np.ndarray:
    """Combine three key components, each below 2**20 or a hash, into a single integer key.

    Keys with small components preserve their sort order. Other keys collide as rarely as hashes do.
    """
    return (first * _RADIX + second) * _RADIX + third


def split_by_shard(
    entries: Entries,
    partition_keys: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> pa.RecordBatch:
    """Range-partition entries by ``[lower, upper)`` bounds into one row per non-empty shard."""
    order = np.argsort(partition_keys, kind="stable")
    starts, ends = np.searchsorted(
        partition_keys, [lower_bounds, upper_bounds], sorter=order
    )
    shards = np.flatnonzero(ends > starts)
    packets = [
        pack(entries.take(order[starts[shard] : ends[shard]], axis=1))
        for shard in shards
    ]
    return pa.record_batch({"shard": shards, "packet": pa.array(packets, pa.binary())})


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal integers."""
    return np.flatnonzero(np.diff(values, prepend=~values[:1]))


def sum_by_key(entries: Entries) -> Entries:
    """Sum the values of each distinct key, sorted by the combined key from :func:`names`."""
    keys = names(*entries[:3])
    order = np.argsort(keys, kind="stable")
    run_starts = find_run_starts(keys[order])
    sums = np.add.reduceat(entries[3].take(order), run_starts)
    first_indices = order[run_starts]
    del keys, order, run_starts
    result = entries.take(first_indices, axis=1)
    result[3] = sums
    return result


def total(chunks: Iterable[Entries]) -> Entries:
    """Concatenate the chunks and aggregate them with :func:`sum_by_key`."""
    return sum_by_key(np.hstack([np.zeros((4, 0), np.int64), *chunks]))


def aggregate_packets(packets: DataFrame) -> DataFrame:
    """Merge packets into one per shard. Tasks keep running sums rather than buffering all input."""

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, unmerged_size = [total([])], 0
        for batch in batches:
            for entries in map(unpack, batch["packet"]):
                buffered.append(entries)
                unmerged_size += entries.size
                if unmerged_size >= buffered[0].size:
                    buffered = [total(_drain(buffered))]
                    unmerged_size = 0
        packet = pack(total(_drain(buffered)))
        release_memory()
        yield pa.record_batch({"shard": batch["shard"][:1], "packet": [packet]})

    return packets.groupBy("shard").applyInArrow(merge_shard, SCHEMA)


def _delta_decode(encoded: np.ndarray) -> None:
    """Decode delta-encoded keys in place."""
    n_entries = encoded.shape[1]
    is_run_start = np.arange(n_entries) == 0
    for component in encoded[:3]:
        starts = np.flatnonzero(is_run_start)
        cumulative = np.cumsum(component, dtype=np.uint32)
        is_run_start |= component != 0
        component[:] = cumulative - np.repeat(
            (cumulative - component)[starts], np.diff(starts, append=n_entries)
        )


def _drain(chunks: list[Entries]) -> Iterator[Entries]:
    """Pop and yield every array in the list, so each can be freed as soon as it has been copied."""
    while chunks:
        yield chunks.pop()
