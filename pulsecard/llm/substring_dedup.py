"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Duplicates are detected with fixed-length word windows (Lee et al., "Deduplicating Training Data
Makes Language Models Better", 2022). Nearly all windows are unique, so they are prefiltered before
grouping:

1. Each block of documents builds a count-min sketch of its windows, and the sketches are merged.
2. Windows with an estimated count of 2 are candidates, and include all true duplicates. They are
   grouped by a 128-bit fingerprint, and singleton groups are false positives.
3. Each block removes the words covered by its remaining candidate windows.

The documents are materialized once, bucketed by block, and only per-block metadata is sent to
them. No text is shuffled, and no step collects all copies of a passage in one place.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from pulsecard.llm.arrays import splitmix64, prefix_sums, to_list_array
from pulsecard.llm.batches import limit_arrow_batch_size
from pulsecard.llm.count_min import CountMin
from pulsecard.llm.lexing import (
    WHITESPACE,
    TokenizedTexts,
    as_bytes,
    batch_with_constants,
)
from pulsecard.operators.sizes import get_shuffle_partitions
from pulsecard.sources.scratch import materialize, materialize_bucketed

WINDOW_WORDS = 35

_ADDED_COLUMNS_DDL = (
    "n_words long, n_removed long, removed array<struct<start long, end long>>"
)
_ROW_OVERHEAD_BYTES = 64
_TYPICAL_WORD_BYTES = 6
_GROUPS_PER_TASK = 4
_MAX_TASKS = 100_000
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class PrefilterConfig:
    """Tuning options for block size and sketch false-positive rate; neither affects the result.

    Attributes:
        block_bytes: Approximate text size per block. A task needs about 20 times as much memory.
        cells_per_window: Width of each of the sketch's two rows, in cells per window.
    """

    block_bytes: int = 8 * 1024 * 1024
    cells_per_window: float = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    prefilter: PrefilterConfig = PrefilterConfig(),
    *,
    keep_first: bool = False,
    text: str = "text",
) -> DataFrame:
    """Remove the words covered by duplicate windows, keeping every row. By default no copy is kept.

    Words are split on ASCII whitespace and compared without normalization. A window is a duplicate
    if the same word sequence starts anywhere else in the input, including in the same document. A
    passage is removed along with its trailing whitespace, and all other text keeps its layout.

    The result adds ``n_words``, ``n_removed`` and the ``removed`` spans, which are zero-based,
    end-exclusive word offsets. These replace input columns of the same names, and other columns
    pass through. A null text stays null and has zero words. Texts shorter than a window are
    unchanged, and long texts are never truncated. Rows with identical text are duplicates
    regardless of their ids. An empty input produces an empty result.

    Args:
        keep_first: Treat a window as a duplicate only if it also occurs earlier, in the order in
            which Spark reads the rows. The first occurrence of a passage is then kept, except
            where a later occurrence overlaps it.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_DDL)
    limit_arrow_batch_size(spark)
    columns = [name for name in docs.columns if name.lower() not in added_schema.names]
    passthrough_cols = [
        docs[_quote_identifier(name)] for name in columns if name != text
    ]
    rows = docs.select(
        make_valid_utf8(col(text).cast("string")).alias("text"),
        *(column.alias(f"other_{i}") for i, column in enumerate(passthrough_cols)),
    )
    (total_bytes,) = rows.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()
    blocks = _materialize_in_blocks(rows, total_bytes or 0, prefilter.block_bytes)
    count_min = CountMin.sized_for(
        (total_bytes or 0) // _TYPICAL_WORD_BYTES,
        get_shuffle_partitions(spark),
        prefilter.cells_per_window,
    )
    texts = blocks.select("block", "place", "text")
    markers = materialize(_marks(texts, window, count_min, keep_first), "repeats")

    def deduplicate_block(block: pa.Table, block_markers: pa.Table) -> pa.Table:
        return _cut(
            block.sort_by("place").drop_columns(["block", "place"]),
            block_markers,
            window,
        )

    deduped = blocks.groupBy("block").cogroup(markers.groupBy("block"))
    deduped = deduped.applyInArrow(
        deduplicate_block,
        StructType([*blocks.drop("block", "place").schema, *added_schema]),
    )
    renamed = deduped.toDF(
        text, *(name for name in columns if name != text), *added_schema.names
    )
    return renamed.select(*map(_quote_identifier, columns), *added_schema.names)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _materialize_in_blocks(
    rows: DataFrame, total_bytes: int, block_bytes: int
) -> DataFrame:
    """Materialize rows with a ``block`` id per roughly ``block_bytes`` and a ``place`` sort key."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            cumulative_bytes = bytes_seen + prefix_sums(
                sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES
            )
            offsets = cumulative_bytes[:-1]
            bytes_seen = cumulative_bytes[-1]
            batch = batch.append_column(
                "block", pa.array(first_block + offsets // block_bytes)
            )
            yield batch.append_column("place", pa.array(offsets))

    schema = StructType([*rows.schema, *StructType.fromDDL("block long, place long")])
    num_buckets = math.ceil(total_bytes / block_bytes / _GROUPS_PER_TASK)
    num_buckets = max(
        num_buckets, 2 * rows.sparkSession.sparkContext.defaultParallelism
    )
    return materialize_bucketed(
        rows.mapInArrow(assign_blocks, schema), "block", num_buckets, "blocks"
    )


def _marks(
    blocks: DataFrame, window: int, count_min: CountMin, keep_first: bool
) -> DataFrame:
    """Return marker rows for each block's runs of candidate windows and its false positives.

    A run covers ``suspects`` consecutive windows starting at ``first``; a false positive has
    ``suspects`` set to 0. A window is identified by the block-level index of its first word. With
    ``keep_first``, first occurrences are reported in the same way as false positives.
    """

    def build_sketch(block: pa.Table) -> pa.Table:
        cells = count_min.sketch(_BlockWindows(block, window).fingerprints(0))
        return cells.add_column(0, "block", pa.repeat(block["block"][0], len(cells)))

    def find_candidates(block: pa.Table, merged_sketch: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, window)
        block_key = {"block": block["block"][0]}
        high = windows.fingerprints(0)
        is_candidate = count_min.may_repeat(high, merged_sketch)
        high, low = (
            half[is_candidate].view(np.int64)
            for half in (high, windows.fingerprints(1))
        )
        starts = windows.starts[is_candidate]
        window_rows = batch_with_constants(
            block_key, first=starts, suspects=np.zeros_like(starts), high=high, low=low
        )
        run_offsets = np.flatnonzero(np.diff(starts, prepend=-2) > 1)
        starts, run_lengths = starts[run_offsets], np.diff(
            run_offsets, append=len(starts)
        )
        # Key each run by its position so that, like a false positive, it forms a singleton group.
        run_keys = {
            "high": pa.repeat(block_key["block"], len(run_offsets)),
            "low": starts,
        }
        run_rows = batch_with_constants(
            block_key, first=starts, suspects=run_lengths, **run_keys
        )
        return pa.Table.from_batches([window_rows, run_rows])

    def merge_sketches(sketches: pa.Table) -> pa.Table:
        return count_min.merge(sketches)

    sketch_schema = "block long, shard long, cells binary"
    merged_sketches = (
        blocks.groupBy("block")
        .applyInArrow(build_sketch, sketch_schema)
        .repartition(
            min(math.ceil(count_min.shards / _GROUPS_PER_TASK), _MAX_TASKS), "shard"
        )
        .groupBy("shard")
        .applyInArrow(merge_sketches, sketch_schema)
    )
    by_fingerprint = (
        blocks.groupBy("block")
        .cogroup(merged_sketches.groupBy("block"))
        .applyInArrow(
            find_candidates,
            "block long, first long, suspects long, high long, low long",
        )
        .groupBy("high", "low", "suspects")
    )
    if keep_first:
        earliest = by_fingerprint.agg(F.min(struct("block", "first")).alias("earliest"))
        return earliest.select("earliest.*", "suspects")
    return (
        by_fingerprint.agg(
            count("*").alias("copies"),
            *(F.max(name).alias(name) for name in ("block", "first")),
        )
        .where(col("copies") == 1)
        .select("block", "first", "suspects")
    )


class _BlockWindows:
    """A block's windows that do not cross a text boundary; ``starts`` indexes their first words."""

    def __init__(self, block: pa.Table, length: int) -> None:
        words = TokenizedTexts(block.sort_by("place")["text"].fill_null(""), WHITESPACE)
        digests = b"".join(map(xxh3_128_digest, as_bytes(words.spellings)))
        self._digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        self._codes, self._length = words.codes, length
        end_text_ids = words.owners()[length - 1 :]
        self.starts = np.flatnonzero(
            words.first_words[end_text_ids] <= np.arange(len(end_text_ids))
        )

    def fingerprints(self, half: int) -> np.ndarray:
        """Compute one of two independent 64-bit hashes of each window by prefix doubling."""
        hashes = self._digests[:, half][self._codes]
        width = 1
        while step := min(width, self._length - width):
            hashes = splitmix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
            width = width + step
        return hashes[self.starts]


def _cut(block: pa.Table, markers: pa.Table, window: int) -> pa.Table:
    words = TokenizedTexts(block["text"].fill_null(""), WHITESPACE)
    run_starts = markers["first"].to_numpy()
    run_lengths = markers["suspects"].to_numpy()
    deltas = np.zeros(len(words) + 1, np.int8)
    np.add.at(deltas, run_starts, 1)
    np.add.at(deltas, run_starts + run_lengths, -1)
    is_duplicate = np.cumsum(deltas, dtype=np.int8)
    is_duplicate[run_starts[run_lengths == 0]] = 0
    duplicates = np.flatnonzero(is_duplicate)

    # Merge overlapping or adjacent windows within the same text into one span.
    text_ids = np.searchsorted(words.first_words, duplicates, "right") - 1
    is_span_start = (np.diff(text_ids, prepend=-1) > 0) | (
        np.diff(duplicates, prepend=0) > window
    )
    text_ids = text_ids[is_span_start]
    starts = duplicates[is_span_start]
    ends = duplicates[np.roll(is_span_start, -1)] + window
    span_counts = np.bincount(text_ids, minlength=len(block))
    offsets = words.first_words[text_ids]
    removed = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )

    text_ends = words.text_starts[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.content))[ends], text_ends[text_ids]
    )
    boundaries = np.concatenate(
        [words.text_starts[:-1], words.starts[starts], span_byte_ends, text_ends]
    )
    buffers = pa.py_buffer(np.sort(boundaries).astype(np.int32)), pa.py_buffer(
        words.content
    )
    kept_segments = pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)[::2]
    texts = pc.if_else(
        block["text"].is_null(),
        None,
        pc.binary_join(to_list_array(kept_segments, span_counts + 1), ""),
    )
    return (
        block.set_column(0, "text", texts)
        .append_column("n_words", [np.diff(words.first_words)])
        .append_column(
            "n_removed", [np.diff(prefix_sums(ends - starts)[prefix_sums(span_counts)])]
        )
        .append_column("removed", to_list_array(removed, span_counts))
    )
