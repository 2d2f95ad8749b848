"""A distributed count-min sketch, sized to the corpus, for detecting possible duplicate hashes.

Each hash increments one cell in every row of the sketch. Its estimated count is the minimum of
those cells, which never underestimates (Cormode and Muthukrishnan, "An Improved Data Stream
Summary", 2005). Cells saturate at 2.

A low false positive rate requires several cells per hash, so the full sketch cannot fit in a single
task. Each corpus block therefore writes its own sparse sketch, split into shards of consecutive
cells. Each task merges one shard across all blocks and reports which of each block's cells are
saturated.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsecard.llm.arrays import splitmix64, prefix_sums

# Sparse cell indices are delta-encoded as varints: seven bits per byte, low bits first.
_VARINT_SHIFTS = np.arange(0, 28, 7, dtype=np.uint32)
_CONTINUATION_BIT = 128


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``depth`` rows of ``width`` cells, in shards of ``shard_cells`` cells."""

    depth: int
    width: int
    shard_cells: int

    @classmethod
    def sized_for(
        cls, num_hashes: int, min_shards: int, cells_per_hash: float, depth: int = 2
    ) -> "CountMin":
        """Size a sketch for a false positive rate of about one in ``cells_per_hash ** depth``."""
        width = math.ceil(num_hashes * cells_per_hash) + 1
        return cls(depth, width, min(math.ceil(depth * width / min_shards), 2**25))

    @property
    def shards(self) -> int:
        """The number of shards."""
        return math.ceil(self.depth * self.width / self.shard_cells)

    def sketch(self, hashes: np.ndarray) -> pa.Table:
        """Build one block's sketch as ``cells`` per ``shard``, listing saturated cells twice."""
        cells = np.concatenate(
            [np.sort(self._cells(hashes, row)) for row in range(self.depth)]
        )
        cells = np.concatenate([cells[:2], cells[2:][cells[2:] != cells[:-2]]])
        shard_ids, encoded = _encode_varints(*np.divmod(cells, self.shard_cells))
        return pa.table({"shard": shard_ids, "cells": encoded})

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum one shard across all blocks and keep each block's cells whose total reaches 2."""
        row_indices, cells = _decode_varints(sketches["cells"])
        unique_cells, counts = np.unique(cells, return_counts=True)
        merged = np.zeros(self.shard_cells, np.uint8)
        merged[unique_cells] = np.minimum(counts, 2)
        is_saturated = merged[cells] == 2
        matched_rows, encoded = _encode_varints(
            row_indices[is_saturated], cells[is_saturated]
        )
        return (
            sketches.drop_columns("cells")
            .take(matched_rows)
            .append_column("cells", encoded)
        )

    def may_repeat(self, hashes: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Return a mask of a block's hashes with an estimated count of 2, given its merged rows."""
        row_indices, cells = _decode_varints(merged["cells"])
        saturated_cells = pa.array(
            merged["shard"].to_numpy()[row_indices] * self.shard_cells + cells
        )
        is_candidate = np.ones(len(hashes), bool)
        for row in range(self.depth):
            is_candidate[is_candidate] = pc.is_in(
                self._cells(hashes[is_candidate], row), saturated_cells
            )
        return is_candidate

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return (splitmix64(hashes + row) % self.width).view(np.int64) + row * self.width


def _encode_varints(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the distinct ``group_ids`` and each group's values as delta-encoded varints.

    Values must be below 2**28 and in ascending order within each group.
    """
    group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    deltas = np.diff(values, prepend=0).astype(np.uint32)
    deltas[group_starts] = values[group_starts]
    varint_bytes, is_used = np.zeros((2, len(deltas), len(_VARINT_SHIFTS)), np.uint8)
    is_used[:, 0] = True
    for byte_index, shift in enumerate(_VARINT_SHIFTS):
        shifted = deltas >> shift
        varint_bytes[:, byte_index] = shifted & _CONTINUATION_BIT - 1 | (
            shifted >= _CONTINUATION_BIT
        ) * np.uint8(_CONTINUATION_BIT)
        is_used[:, byte_index] |= shifted > 0
    data = varint_bytes[is_used.view(bool)]
    varint_starts = np.append(0, np.flatnonzero(data < _CONTINUATION_BIT) + 1)
    offsets = varint_starts[np.append(group_starts, len(deltas))].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return group_ids[group_starts], pa.Array.from_buffers(
        pa.binary(), len(group_starts), buffers
    )


def _decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded varints into parallel arrays of row indices and values."""
    data = np.frombuffer(b"".join(encoded.to_numpy()), np.uint8)
    varint_starts = np.append(0, np.flatnonzero(data < _CONTINUATION_BIT) + 1)
    deltas = np.zeros(len(varint_starts) - 1, np.int64)
    pending = np.arange(len(varint_starts) - 1)
    for byte_index, shift in enumerate(_VARINT_SHIFTS):
        varint_bytes = data[varint_starts[pending] + byte_index]
        deltas[pending] += (varint_bytes & _CONTINUATION_BIT - 1).astype(
            np.int64
        ) << shift
        pending = pending[varint_bytes >= _CONTINUATION_BIT]
    row_starts = np.searchsorted(
        varint_starts, prefix_sums(pc.binary_length(encoded).to_numpy())
    )
    row_indices = np.repeat(np.arange(len(encoded)), np.diff(row_starts))
    delta_sums = prefix_sums(deltas)
    return row_indices, (delta_sums[1:] - delta_sums[row_starts][row_indices]).astype(
        np.int32
    )
