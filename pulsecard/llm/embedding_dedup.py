"""Detect near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated and the rest are hash-partitioned into shards, so even a very
large group of near-duplicates causes no skew. Each shard groups such vectors into clusters
(``Classes``), builds a graph over the clusters and singletons, and checks it against brute-force
search, doubling the beam width until the recall target is met. For each pair of shards, one task
queries the graph of one shard with the vectors of the other. A verified edge counts for both
endpoints, and the task emits one row per linked vector rather than one per pair.

Every vector is searched against every shard, so the cost grows with the number of vectors times the
number of shards. Make the shards as large as task memory allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from pulsecard.llm.arrays import UnionFind, prefix_sums
from pulsecard.llm.hnsw import Graph
from pulsecard.llm.linking import components
from pulsecard.llm.rows import deterministic_sample
from pulsecard.llm.vector_classes import Classes, Edges, cluster_by_pivots, unit
from pulsecard.operators.joins import broadcast_if_small, join_skewed
from pulsecard.sources.scratch import materialize

_INDEX_SCHEMA = (
    "dimension int, shard int, hash long, rehash long, copies long, vector array<double>,"
    " node long, place long, neighbours array<array<int>>, beam long, recall double"
)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold and index parameters for the near-duplicate search.

    Attributes:
        min_recall: Minimum recall that each shard must reach on the audit queries.
        audit_queries: Size of each of the two audit query sets: vectors sampled from the table, and
            synthetic points just within the similarity threshold of the shard's own vectors.
        shard_bytes: Approximate maximum shard size; a task needs about ten times as much memory.
        min_shards: Minimum number of shards.
        degree, build_beam, first_beam: Edges per graph node, beam width during construction, and
            initial beam width for search.
    """

    min_cosine: float = 0.9
    min_recall: float = 0.98
    audit_queries: int = 400
    shard_bytes: int = 32 * 1024 * 1024
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 16


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: GraphSearchConfig = GraphSearchConfig(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the ID, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    ``n_links`` counts the other rows found with a cosine similarity of at least ``min_cosine``.
    ``component_id`` is the smallest ID in the row's connected component, and the row with that ID
    is kept. Vectors that are null, empty or all zero, or that contain null or non-finite values,
    never match; neither do vectors of different dimensions. Duplicate rows match each other. A row
    with a null ID is matched as usual, but kept only if every ID in its component is null. Other
    columns are ignored, and empty input produces an empty result.
    """
    index_df = build_index(embeddings, config, vec_id=vec_id, vector=vector)
    matches_df = materialize(
        _search_all_shards(index_df, config.min_cosine), "vector-links"
    )
    linked_df = (
        matches_df.unionByName(
            components(matches_df.select("node", "root")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("hash", "rehash")),
            F.sum("n_links").alias("n_links"),
            coalesce(F.max("component"), "node").alias("component"),
        )
    )
    linked_df = broadcast_if_small(materialize(linked_df, "linked-vectors"))
    df = _hash_vectors(embeddings, vec_id, vector).drop("vector")
    df = join_skewed(df, linked_df, "hash", "left", within=["rehash"])
    df = materialize(df.select("id", "n_links", "component"), "vector-groups")
    min_ids_df = df.groupBy("component").agg(F.min("id").alias("least"))
    component_id = coalesce("least", "id")
    return join_skewed(df, broadcast_if_small(min_ids_df), "component", "left").select(
        col("id").alias(vec_id),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def build_index(
    embeddings: DataFrame,
    config: GraphSearchConfig = GraphSearchConfig(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Build the sharded HNSW index, with one row per distinct valid vector.

    Each row has the vector's position in its shard (``place``) and the shard's ``beam`` and
    ``recall``. The first vector of each cluster stores the cluster's ``neighbours``. Recall is null
    if no audit query had any true neighbours.
    """
    distinct_df = (
        _hash_vectors(embeddings, vec_id, vector)
        .where(col("hash").isNotNull())
        .groupBy("hash", "rehash")
        .agg(count("*").alias("copies"), any_value("vector").alias("vector"))
    )
    # Node IDs are stable once materialized. They only identify vectors and never determine order.
    distinct_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    (total_bytes,) = distinct_df.agg(
        F.sum(8 * (size("vector") + config.degree))
    ).first()
    n_shards = max(
        config.min_shards, math.ceil((total_bytes or 0) / config.shard_bytes)
    )
    sample_df = deterministic_sample(distinct_df.select("vector"), config.audit_queries)
    sample_vectors = [row.vector for row in sample_df.collect()]

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("hash", "ascending"), ("rehash", "ascending")])
        vectors = unit(_to_matrix(rows["vector"]))
        cluster_ids = cluster_by_pivots(vectors, config.min_cosine)
        order = np.argsort(cluster_ids, kind="stable")
        clusters = Classes(
            vectors[order],
            np.flatnonzero(cluster_ids[order] == order),
            config.min_cosine,
        )
        graph = Graph.build(clusters.centres, config.degree, config.build_beam)
        dimension = vectors.shape[1]
        queries = np.reshape(
            [vec for vec in sample_vectors if len(vec) == dimension], (-1, dimension)
        )
        beam, recall = _tune_beam_width(clusters, graph, unit(queries), config)
        neighbours = [None] * len(rows)
        for node, start in enumerate(clusters.starts):
            neighbours[start] = [
                layer[node] for layer in graph.layers[::-1] if node < len(layer)
            ]
        return (
            rows.take(order)
            .append_column("place", [np.arange(len(rows))])
            .append_column("neighbours", pa.array(neighbours))
            .append_column("beam", pa.repeat(beam, len(rows)))
            .append_column(
                "recall", pa.repeat(pa.scalar(recall, pa.float64()), len(rows))
            )
        )

    sharded_df = distinct_df.select(
        size("vector").alias("dimension"),
        pmod("hash", lit(n_shards)).cast("int").alias("shard"),
        "*",
    )
    return materialize(
        sharded_df.groupBy("dimension", "shard").applyInArrow(
            build_shard, _INDEX_SCHEMA
        ),
        "graphs",
    )


@dataclass(frozen=True)
class _Shard:
    """A shard's clusters, the HNSW graph over their centres, and the search beam width."""

    classes: Classes
    graph: Graph
    beam: int

    @classmethod
    def load(cls, rows: pa.Table, min_cosine: float) -> "_Shard":
        cluster_starts = np.flatnonzero(rows["neighbours"].is_valid())
        clusters = Classes(unit(_to_matrix(rows["vector"])), cluster_starts, min_cosine)
        neighbours = rows["neighbours"].take(cluster_starts).combine_chunks()
        offsets = neighbours.offsets.to_numpy()[:-1]
        layer_counts = neighbours.value_lengths().to_numpy()
        levels = reversed(range(layer_counts[0]))
        layers = [
            _to_matrix(neighbours.values.take(offsets[layer_counts > level] + level))
            for level in levels
        ]
        graph = Graph(clusters.centres.astype(np.float32), layers)
        return cls(clusters, graph, rows["beam"][0].as_py())

    def links(self, queries: np.ndarray) -> Iterator[Edges]:
        """Search the graph with the given unit vectors and yield the verified edges."""
        for candidates in self.graph.within(queries, self.beam, self.classes.reach):
            yield from self.classes.verify(queries, *candidates)


def _hash_vectors(embeddings: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Return each row's ``id``, ``vector``, ``hash`` (null if invalid) and independent ``rehash``.

    Two hashes are needed because a single 64-bit hash would collide among billions of vectors.
    """
    values = col(vector).cast("array<double>")
    is_valid = forall(values, lambda x: F.abs(x) < math.inf) & exists(
        values, lambda x: x != 0
    )
    return embeddings.select(
        col(vec_id).alias("id"),
        values.alias("vector"),
        when(is_valid, xxhash64(values)).alias("hash"),
        xxhash64(lit("rehash"), values).alias("rehash"),
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _tune_beam_width(
    clusters: Classes,
    graph: Graph,
    sample_queries: np.ndarray,
    config: GraphSearchConfig,
) -> tuple[int, float | None]:
    """Double the beam width until it meets the recall target, and return the width and its recall.

    Recall is measured on both the sample and synthetic worst-case queries, because a table may have
    too few near-duplicates for the sample alone to be conclusive. A beam as wide as the graph is
    exhaustive, which guarantees termination.
    """
    vectors = clusters.vectors
    rng = np.random.default_rng(0)
    anchors = vectors[rng.choice(clusters.starts, config.audit_queries)]
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal -= np.vecdot(orthogonal, anchors)[:, None] * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    angle = 0.999 * math.acos(config.min_cosine)
    query_sets = [
        sample_queries,
        unit(math.cos(angle) * anchors + math.sin(angle) * orthogonal),
    ]
    ground_truth = [
        (
            queries,
            np.array(
                [np.sum(vectors @ query >= config.min_cosine) for query in queries]
            ),
        )
        for queries in query_sets
    ]

    def compute_recall(
        shard: _Shard, queries: np.ndarray, true_counts: np.ndarray
    ) -> float:
        found_counts = np.zeros(len(queries))
        for query_idx, starts, ends in shard.links(queries):
            found_counts += np.bincount(query_idx, ends - starts, len(queries))
        return float(
            np.mean(found_counts[true_counts > 0] / true_counts[true_counts > 0])
        )

    shard = _Shard(clusters, graph, config.first_beam)
    while True:
        worst_recall = min(
            (compute_recall(shard, *pair) for pair in ground_truth if pair[1].any()),
            default=None,
        )
        if (
            worst_recall is None
            or worst_recall >= config.min_recall
            or shard.beam >= len(clusters.starts)
        ):
            return shard.beam, worst_recall
        shard = _Shard(clusters, graph, 2 * shard.beam)


def _search_all_shards(index_df: DataFrame, min_cosine: float) -> DataFrame:
    """For each pair of shards, return each linked node's ``n_links`` and union-find ``root``."""

    def search_shard_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("shard", "ascending"), ("place", "ascending")])
        low = rows["low"][0].as_py()
        high = rows["high"][0].as_py()
        shard_ids = rows["shard"].to_numpy()
        counter = _EdgeCounter(rows["copies"].to_numpy())
        if (shard_ids[0], shard_ids[-1]) == (low, high):
            offset = np.searchsorted(shard_ids, high)
            target_shard = _Shard.load(rows[offset:], min_cosine)
            if low == high:
                _count_intra_shard_edges(target_shard, counter)
            else:
                for query_idx, starts, ends in target_shard.links(
                    unit(_to_matrix(rows["vector"][:offset]))
                ):
                    counter.add(query_idx, starts + offset, ends + offset)
        n_links = counter.totals() + (rows["copies"].to_numpy() - 1) * (low == high)
        return (
            rows.select(["hash", "rehash", "node"])
            .append_column("n_links", [n_links])
            .append_column("root", rows["node"].take(counter.forest.roots()))
            .filter(n_links > 0)
        )

    max_shard_id = index_df.agg(F.max("shard")).first()[0] or 0
    return (
        index_df.withColumn("other", explode(sequence(lit(0), lit(max_shard_id))))
        .withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
        .withColumn("neighbours", when(col("shard") == col("high"), col("neighbours")))
        .groupBy("dimension", "low", "high")
        .applyInArrow(
            search_shard_pair,
            "hash long, rehash long, node long, n_links long, root long",
        )
    )


class _EdgeCounter:
    """Counts edges per row, weighted by ``copies``, and merges linked rows with union-find."""

    def __init__(self, copies: np.ndarray) -> None:
        self.forest = UnionFind(len(copies))
        self._copies = copies
        self._before = prefix_sums(copies)
        self._asked, self._steps = np.zeros_like(copies), np.zeros_like(self._before)

    def add(self, query_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add edges from each query to a contiguous range of rows within a single cluster."""
        np.add.at(self._asked, query_idx, self._before[ends] - self._before[starts])
        np.add.at(self._steps, starts, self._copies[query_idx])
        np.add.at(self._steps, ends, -self._copies[query_idx])
        self.forest.link(query_idx, starts)

    def totals(self) -> np.ndarray:
        """Return each row's edge count, including both outgoing and incoming edges."""
        return self._asked + np.cumsum(self._steps[:-1])


def _count_intra_shard_edges(shard: _Shard, counter: _EdgeCounter) -> None:
    """Add each edge within a shard once, from its lower-indexed endpoint."""
    cluster_ends = shard.classes.ends[shard.classes.of_members]
    non_last_idx = np.flatnonzero(np.arange(len(cluster_ends)) + 1 < cluster_ends)
    counter.add(non_last_idx, non_last_idx + 1, cluster_ends[non_last_idx])
    for query_idx, starts, ends in shard.links(shard.classes.vectors):
        in_later_cluster = starts >= cluster_ends[query_idx]
        counter.add(
            query_idx[in_later_cluster],
            starts[in_later_cluster],
            ends[in_later_cluster],
        )
