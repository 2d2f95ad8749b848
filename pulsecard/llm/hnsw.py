"""Hierarchical navigable small world (HNSW) graph over the unit vectors of one shard.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). The vectors must be in random order, because each
layer is a prefix of the layer below. Searches run in batches of hundreds of queries, with one
vectorized step per hop, and nodes are also inserted in batches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pulsecard.llm.arrays import enumerate_runs, prefix_sums

NO_NODE = -1
QUERY_BATCH_SIZE = 256

_NODE_BATCH_SIZE = 4096

# Each beam slot packs the distance, the node ID and an "expanded" flag into one integer.
_EMPTY_SLOT = 2**63 - 1


@dataclass(frozen=True)
class Graph:
    """HNSW graph holding float32 unit vectors and each layer's adjacency lists, top layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph with up to ``degree`` neighbours per node (double in the bottom layer)."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        graph = cls(vectors.astype(np.float32), [])
        n_inserted = 1
        for size in reversed(layer_sizes):
            layer = np.full(
                (size, degree * (2 if size == len(vectors) else 1)), NO_NODE, np.int32
            )
            if graph.layers:
                layer[:n_inserted, :degree] = graph.layers[-1]
            graph.layers.append(layer)
            while n_inserted < size:
                new_nodes = np.arange(
                    n_inserted, min(n_inserted + min(n_inserted // 4 + 1, 1024), size)
                )
                graph._insert(new_nodes, degree, beam)
                n_inserted += len(new_nodes)
        # Pruning can disconnect nodes, so add a ring that lets a wide enough beam reach them all.
        ring = np.roll(np.arange(n_inserted, dtype=np.int32), -1)[:, None]
        ring[(layer == ring).any(axis=1)] = NO_NODE
        graph.layers[-1] = np.hstack([layer, ring])
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest nodes and their cosines, nearest first."""
        slots = np.empty((len(queries), beam), np.int64)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[start : start + QUERY_BATCH_SIZE].astype(np.float32)
            entry_points = np.zeros((len(batch), 1), np.int64)
            for layer in self.layers[:-1]:
                entry_points = _decode_node_ids(
                    self._walk(batch, entry_points, layer, 1)
                )
            slots[start : start + len(batch)] = self._walk(
                batch, entry_points, self.layers[-1], beam
            )
        cosines = 1 - (slots >> 32).astype(np.int32).view(np.float32)
        return _decode_node_ids(slots), np.where(slots == _EMPTY_SLOT, -np.inf, cosines)

    def within(
        self, queries: np.ndarray, beam: int, min_cosines: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run a range search, yielding batches of distinct (query index, node, cosine) matches.

        A node matches if the cosine is at least its threshold in ``min_cosines``. Beam search finds
        the initial matches. The rest, which can be arbitrarily many, are found by a breadth-first
        traversal of each match's incoming and outgoing edges until no new matches appear.
        """
        offsets, adjacency = self._undirected()
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            nodes, cosines = self.search(
                queries[start : start + QUERY_BATCH_SIZE], beam
            )
            is_match = cosines >= min_cosines[nodes]
            matched_queries = start + np.flatnonzero(is_match.any(axis=1))
            query_batch = queries[matched_queries].astype(np.float32)
            queue = np.unique(nodes[is_match])
            visited = np.zeros(len(self.vectors) + 1, bool)
            visited[queue] = visited[NO_NODE] = True
            while len(queue):
                node_batch, queue = np.split(queue, [_NODE_BATCH_SIZE])
                cosines = query_batch @ self.vectors[node_batch].T
                is_match = cosines >= min_cosines[node_batch]
                query_idx, node_idx = np.nonzero(is_match)
                yield matched_queries[query_idx], node_batch[node_idx], cosines[
                    is_match
                ]
                matched_nodes = node_batch[is_match.any(axis=0)]
                source_idx, edge_idx = enumerate_runs(
                    offsets[matched_nodes + 1] - offsets[matched_nodes]
                )
                neighbours = adjacency[offsets[matched_nodes][source_idx] + edge_idx]
                queue = np.append(queue, np.unique(neighbours[~visited[neighbours]]))
                visited[neighbours] = True

    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bottom layer as an undirected graph in CSR format (offsets, neighbours).

        Reverse edges are needed because many nodes in a dense cluster have no incoming edge.
        """
        sources, edge_idx = np.nonzero(self.layers[-1] != NO_NODE)
        targets = self.layers[-1][sources, edge_idx]
        all_sources = np.append(sources, targets)
        all_targets = np.append(targets, sources)
        offsets = prefix_sums(np.bincount(all_sources, minlength=len(self.vectors)))
        return offsets, all_targets[np.argsort(all_sources)].astype(np.int32)

    def _walk(
        self, queries: np.ndarray, frontier: np.ndarray, layer: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a best-first search of one layer until every node in each beam has been expanded."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        active = np.arange(len(queries))
        while len(active):
            cosines = (self.vectors.take(frontier, axis=0) @ queries[active, :, None])[
                :, :, 0
            ]
            slots = (
                np.maximum(1 - cosines, 0).view(np.int32).astype(np.int64) << 32
                | frontier << 1
            )
            slots[visited[active[:, None], frontier]] = _EMPTY_SLOT
            visited[active[:, None], frontier] = True
            beams[active] = best = np.sort(np.hstack([beams[active], slots]))[:, :beam]
            nearest_unexpanded = (best & 1).argmin(axis=1)
            has_unexpanded = beams[active, nearest_unexpanded] & 1 == 0
            active = active[has_unexpanded]
            nearest_unexpanded = nearest_unexpanded[has_unexpanded]
            frontier = layer[_decode_node_ids(beams[active, nearest_unexpanded])]
            beams[active, nearest_unexpanded] |= 1
        return beams

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        layer = self.layers[-1]
        vectors = self.vectors[new_nodes]
        # Nodes in the same batch are not yet reachable in the graph, so compare them directly.
        batch_cosines = np.where(
            np.tri(len(new_nodes), k=-1, dtype=bool), vectors @ vectors.T, -np.inf
        )
        batch_neighbours = new_nodes[np.argsort(-batch_cosines, axis=1)[:, :degree]]
        batch_neighbours[batch_neighbours >= new_nodes[:, None]] = NO_NODE
        selected = self._diverse(
            new_nodes,
            np.hstack([self.search(vectors, beam)[0], batch_neighbours]),
            degree,
        )
        layer[new_nodes, :degree] = selected

        sources = new_nodes[np.nonzero(selected != NO_NODE)[0]]
        targets = selected[selected != NO_NODE]
        order = np.lexsort(
            [-np.vecdot(self.vectors[sources], self.vectors[targets]), targets]
        )
        targets, counts = np.unique(targets, return_counts=True)
        row, rank = enumerate_runs(counts)
        incoming = np.full((len(targets), degree), NO_NODE)
        incoming[row[rank < degree], rank[rank < degree]] = sources[order][
            rank < degree
        ]
        max_degree = layer.shape[1]
        merged = -np.sort(-np.hstack([layer[targets], incoming]))
        layer[targets] = merged[:, :max_degree]
        overflow_idx = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        layer[targets[overflow_idx]] = self._diverse(
            targets[overflow_idx], merged[overflow_idx], max_degree
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Apply the HNSW neighbour selection heuristic.

        Candidates are considered nearest first, and one is pruned if it is closer to an already
        selected neighbour than to the node.
        """
        selected = np.empty((len(nodes), max_neighbours), np.int32)
        for start in range(0, len(nodes), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            cosines = (
                self.vectors[candidates[batch]] @ self.vectors[nodes[batch], :, None]
            )[:, :, 0]
            order = np.argsort(-cosines, axis=1)
            ranked = np.take_along_axis(candidates[batch], order, axis=1)
            ranked_vectors = self.vectors[ranked]
            occludes = (
                ranked_vectors @ ranked_vectors.mT
                > np.take_along_axis(cosines, order, axis=1)[:, None, :]
            )
            keep_mask = ranked != NO_NODE
            for rank in range(ranked.shape[1]):
                keep_mask[:, rank + 1 :] &= ~(
                    keep_mask[:, rank, None] & occludes[:, rank, rank + 1 :]
                )
            keep_order = np.argsort(~keep_mask, axis=1, kind="stable")[
                :, :max_neighbours
            ]
            selected[batch] = np.take_along_axis(
                np.where(keep_mask, ranked, NO_NODE), keep_order, axis=1
            )
        return selected


def _decode_node_ids(slots: np.ndarray) -> np.ndarray:
    return np.where(slots == _EMPTY_SLOT, NO_NODE, slots >> 1 & 2**31 - 1)
