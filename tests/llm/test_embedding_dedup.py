"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsecard.llm.embedding_dedup import (
    GraphSearchConfig,
    build_index,
    find_near_duplicate_vectors,
)
from pulsecard.llm.hnsw import Graph
from pulsecard.llm.queries import embedding_groups
from pulsecard.llm.vector_classes import Classes, cluster_by_pivots
from pulsecard.sources.schemas import create_inline_table
from tests.llm.corpus import column, with_conflicting_columns


def make_embeddings(spark, rows):
    return create_inline_table(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors():
    """Singletons, near-threshold pairs, a tight and a loose cluster, and exact and scaled duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((1500, 32))
    perturbed = [
        base_vectors[indices] + stddev * rng.standard_normal((len(indices), 32))
        for indices, stddev in (
            (range(10, 410), 0.45),
            ([0] * 600, 0.05),
            ([1] * 300, 0.35),
        )
    ]
    return rng.permutation(
        np.concatenate(
            [base_vectors, *perturbed, base_vectors[[2] * 90], 3 * base_vectors[3:9]]
        )
    )


def test_graph_finds_nearest_neighbours():
    rng = np.random.default_rng(1)
    points, queries = (unit(rng.standard_normal((count, 16))) for count in (2000, 200))
    graph = Graph.build(points, degree=8, beam=32)
    exact = np.argsort(-queries @ points.T)[:, :5]
    approximate = graph.search(queries, beam=32)[0][:, :5]
    assert list(map(len, graph.layers)) == [4, 32, 250, 2000]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact, approximate, strict=True)
            ]
        )
        > 0.95
    )


def brute_force_similar_pairs(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        next_ids := np.where(adjacency, component_ids, len(component_ids)).min(axis=1),
        component_ids,
    ):
        component_ids = next_ids
    return adjacency, component_ids


def test_finds_all_links_in_tight_loose_and_chained_clusters(spark):
    rng, axes = np.random.default_rng(2), np.eye(24)
    angles = np.repeat(np.arange(0, 3, 0.4), 80)[:, None]
    chained = np.cos(angles) * axes[2] + np.sin(angles) * axes[3]
    clusters = [(axes[[0] * 900], 0.005), (axes[[1] * 700], 0.06), (chained, 0.02)]
    vectors = np.concatenate(
        [centres + rng.normal(0, stddev, centres.shape) for centres, stddev in clusters]
    )
    adjacency, component_ids = brute_force_similar_pairs(vectors)
    result = find_near_duplicate_vectors(
        make_embeddings(spark, enumerate(vectors.tolist()))
    )
    assert column(result, "n_links", "vec_id") == (adjacency.sum(axis=1) - 1).tolist()
    assert (
        column(result, "component_id", "vec_id") == component_ids.tolist()
        and len(set(component_ids)) < 9
    )


@pytest.mark.parametrize("size", [2000, 16_000])
def test_verification_is_linear_in_cluster_size(size):
    cluster = unit(np.eye(32)[0] + np.random.default_rng(3).normal(0, 0.02, (size, 32)))
    classes = Classes(cluster, np.unique(cluster_by_pivots(cluster, 0.9)), 0.9)
    candidates = Graph.build(classes.centres, degree=8, beam=8).within(
        cluster, 8, classes.reach
    )
    range_sizes = [
        end - start
        for batch in candidates
        for _, start, end in classes.verify(cluster, *batch)
    ]
    assert np.concatenate(range_sizes).tolist() == [size] * size


def test_links_and_components_match_brute_force(spark, vectors, tmp_path):
    adjacency, component_ids = brute_force_similar_pairs(vectors)
    make_embeddings(spark, enumerate(vectors.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = embedding_groups(spark, tmp_path)
    actual = result.toPandas().sort_values("vec_id")
    degrees = adjacency.sum(axis=1) - 1
    assert (actual.n_links <= degrees).all() and (
        actual.component_id >= component_ids
    ).all()
    assert (
        np.mean(actual.n_links[degrees > 0] / degrees[degrees > 0]) > 0.99
        and actual.n_links.sum() % 2 == 0
    )
    assert np.mean(actual.component_id == component_ids) > 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_audit_increases_beam_width_to_meet_min_recall(spark, vectors):
    config = GraphSearchConfig(min_shards=2, degree=4, first_beam=2, min_recall=0.98)
    index = build_index(make_embeddings(spark, enumerate(vectors.tolist())), config)
    audits = index.select("beam", "recall").distinct().collect()
    assert all(beam > 2 and recall >= 0.98 for beam, recall in audits)


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: xxhash64(*cols) * int(len(cols) > 1)
    )
    colliding = [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0], [0.1, 1.0], [1.0, -1.0]]
    result = find_near_duplicate_vectors(make_embeddings(spark, enumerate(colliding)))
    assert column(result, "n_links", "vec_id") == [1, 1, 1, 1, 0]
    assert column(result, "component_id", "vec_id") == [0, 1, 0, 1, 4]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
    ]
    df = make_embeddings(
        spark, [*enumerate(invalid_vectors), *valid_rows, (23, [5.0]), (23, [5.0])]
    )
    result = find_near_duplicate_vectors(with_conflicting_columns(df))
    assert column(result, "n_links", "vec_id") == [0] * 12 + [2, 2, 0, 1, 1, 2]
    assert column(result, "component_id", "vec_id") == [
        *range(12),
        20,
        20,
        22,
        23,
        23,
        20,
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).isEmpty()
