"""Group near-duplicate vectors into classes to count similarity edges without enumerating pairs.

The members of a class lie within half the threshold angle of one point, so they all match each
other. By the triangle inequality, a vector matches every member if its angle to the centroid is
below the threshold minus the class radius, and none if it is above the threshold plus the radius.
Members are compared individually only between these two bounds.
"""

import math
from collections.abc import Iterator

import numpy as np

_PIVOT_BATCH_SIZE = 64
_MEMBER_BATCH_SIZE = 4096
_MIN_CLASS_SIZE = 8

# Parallel (query, start, end) arrays: each query matches the members in the range [start, end).
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def cluster_by_pivots(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Label each vector with the index of its class's first member; most classes are singletons.

    Expects unit vectors in random order, so that a pivot soon falls in any large cluster. The
    search stops when a batch of pivots assigns too few vectors. Missed clusters only cost extra
    pairwise comparisons.
    """
    labels = np.arange(len(vectors))
    unassigned = np.ones(len(vectors), bool)
    min_member_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    for start in range(0, len(vectors), _PIVOT_BATCH_SIZE):
        pivots = vectors[start : start + _PIVOT_BATCH_SIZE]
        num_unassigned_before = unassigned.sum()
        for is_match in pivots @ vectors.T >= min_cosine:
            neighbours = np.flatnonzero(is_match & unassigned)
            if len(neighbours) >= _MIN_CLASS_SIZE:
                members = neighbours[
                    vectors[neighbours] @ unit(vectors[neighbours].sum(axis=0))
                    >= min_member_cosine
                ]
                labels[members], unassigned[members] = members[:1], False
        if num_unassigned_before - unassigned.sum() < _PIVOT_BATCH_SIZE:
            break
    return labels


class Classes:
    """Double-precision unit vectors, stored contiguously by class at the offsets in ``starts``.

    Attributes:
        reach: For each class, the single-precision cosine similarity to its centroid below which
            no member can match.
    """

    def __init__(
        self, vectors: np.ndarray, starts: np.ndarray, min_cosine: float
    ) -> None:
        self.vectors = vectors
        self.starts = starts
        self._min_cosine = min_cosine
        self.ends = np.append(starts[1:], len(vectors))
        self.centres = unit(np.add.reduceat(vectors, starts))
        self.of_members = np.repeat(np.arange(len(starts)), self.ends - starts)
        min_member_cosines = np.minimum.reduceat(
            np.vecdot(vectors, self.centres[self.of_members]), starts
        )
        radii = np.arccos(np.minimum(min_member_cosines, 1))
        max_angle = math.acos(min_cosine)
        # Upper bound on the rounding error of a single-precision dot product.
        tolerance = 1e-5 + vectors.shape[1] * float(np.finfo(np.float32).eps)
        self.reach = np.cos(np.minimum(max_angle + radii, math.pi)) - tolerance
        self._sure = np.cos(np.maximum(max_angle - radii, 0)) + tolerance

    def verify(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        class_ids: np.ndarray,
        cosines: np.ndarray,
    ) -> Iterator[Edges]:
        """Yield the true edges for candidate (query, class) pairs, given their centroid cosines."""
        matches_all = cosines >= self._sure[class_ids]
        yield query_ids[matches_all], self.starts[class_ids[matches_all]], self.ends[
            class_ids[matches_all]
        ]
        query_ids = query_ids[~matches_all]
        class_ids = class_ids[~matches_all]
        for class_id in np.unique(class_ids):
            class_query_ids = query_ids[class_ids == class_id]
            for start in range(
                self.starts[class_id], self.ends[class_id], _MEMBER_BATCH_SIZE
            ):
                members = self.vectors[
                    start : min(start + _MEMBER_BATCH_SIZE, self.ends[class_id])
                ]
                rows, member_offsets = np.nonzero(
                    queries[class_query_ids] @ members.T >= self._min_cosine
                )
                yield class_query_ids[
                    rows
                ], start + member_offsets, start + member_offsets + 1
