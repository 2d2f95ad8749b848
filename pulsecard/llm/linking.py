"""Clustering of near-duplicate pairs into connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulsecard.llm.arrays import UnionFind
from pulsecard.operators.components import connected_components
from pulsecard.sources.scratch import temporary_tables

EDGES_PER_TASK = 1_000_000


def components(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each linked ``node`` and its ``component``, given an edge list of two integer columns.

    Each task first contracts a bounded chunk of edges into star graphs, which eliminates most
    iterations of the distributed algorithm.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer: list[np.ndarray] = []
        for batch in batches:
            edge_buffer.append(np.column_stack(batch.columns))
            if sum(map(len, edge_buffer)) >= links_per_task:
                yield _contract_to_stars(np.concatenate(edge_buffer))
                edge_buffer.clear()
        if edge_buffer:
            yield _contract_to_stars(np.concatenate(edge_buffer))

    with temporary_tables(edges.sparkSession, "links") as persist:
        edges = persist(edges.toDF("node", "root").where(col("node") != col("root")))
        coalesced_edges = edges.coalesce(math.ceil(edges.count() / links_per_task) or 1)
        return connected_components(
            coalesced_edges.mapInArrow(contract_partition, "node long, root long")
        )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(*endpoint_indices.reshape(-1, 2).T)
    return pa.record_batch({"node": nodes, "root": nodes[union_find.roots()]})
