"""Small NumPy routines that the operators' tasks share."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 generator's step."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sums of the first 0, 1, 2 ... rows; ``totals[b] - totals[a]`` sums ``values[a:b]``."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), dtype)
    np.cumsum(values, axis=0, dtype=dtype, out=totals[1:])
    return totals


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths laid end to end: each element's run, and its place in the run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - prefix_sums(lengths)[runs]


def to_bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each 64-bit integer, lowest bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """The inverse of :func:`to_bits`."""
    return np.packbits(bits, bitorder="little").view(np.uint64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive Arrow lists."""
    return pa.ListArray.from_arrays(prefix_sums(lengths, np.int32), values)


class UnionFind:
    """Disjoint sets of the numbers below ``size``, each named for its least member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Unite the sets of ``left[i]`` and ``right[i]``, for every ``i``."""
        while len(left):
            left = self._roots_of(left)
            right = self._roots_of(right)
            apart = left != right
            left, right = left[apart], right[apart]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self) -> np.ndarray:
        """The name of every number's set."""
        return self._roots_of(np.arange(len(self._parents)))

    def _roots_of(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while not np.array_equal(above := self._parents[roots], roots):
            self._parents[nodes] = roots = above
        return roots
