"""Test sharding invariants: balanced loads, co-located duplicates and contiguous slots."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pulsecard.llm.queries import balanced_shards
from pulsecard.llm.rows import read_table
from pulsecard.llm.sharding import assign_shards, pack_into_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    column,
    make_documents,
    generate_text,
    make_documents_from_rows,
)


def assert_contiguous_slots(pdf):
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in pdf.groupby("shard")
    )


def compute_shard_skew(pdf):
    loads = pdf.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    return (loads / loads.mean() - 1).abs().max()


@pytest.fixture(scope="module")
def mixed(spark):
    """Build a corpus of multi-word texts, long single-word texts and one-third duplicates."""
    rng = random.Random(0)
    multi_word = [generate_text(rng.randrange(1, 80), seed) for seed in range(1500)]
    single_word = [str(seed) + "x" * rng.randrange(900) for seed in range(500)]
    return make_documents(
        spark, multi_word + single_word + [generate_text(40, seed=-1)] * 1000
    )


def test_packing_maximizes_dot_product_with_residual_capacity():
    residual = np.array([[9.0, 1.0], [2.0, 7.0]])
    assert pack_into_shards(
        np.array([[1.0, 1.0], [1.0, 4.0], [6.0, 1.0]]), residual
    ).tolist() == [1, 1, 0]
    assert residual.tolist() == [[3, 0], [0, 2]]


def test_query_colocates_duplicates_in_balanced_shards(spark, large):
    docs = read_table(spark, large, "documents").toPandas()
    pdf = balanced_shards(spark, large).toPandas().merge(docs, validate="one_to_one")
    assert len(pdf) == len(docs) and set(pdf.shard) == set(range(40))
    assert (compute_shard_skew(pdf) < 0.02).all() and pdf.groupby(
        "text"
    ).shard.nunique().max() == 1
    assert pdf["size"].tolist() == [len(text.encode()) + 16 for text in pdf.text]
    assert pdf.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in pdf.text]
    assert_contiguous_slots(pdf)


def test_parallel_packing_is_balanced_and_independent_of_partitioning(
    mixed, monkeypatch
):
    monkeypatch.setattr("pulsecard.llm.sharding._ROWS_NUMBERED_AT_ONCE", 100)
    baseline, repartitioned = (
        assign_shards(docs, 6, split_to=1 / 32, lane_groups=700)
        .orderBy("doc_id")
        .toPandas()
        for docs in (mixed, mixed.repartition(3))
    )
    assert (compute_shard_skew(baseline) < 0.05).all() and baseline.equals(
        repartitioned
    )
    assert_contiguous_slots(baseline)


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_can_be_spread_across_shards(spark, monkeypatch, doc_id):
    monkeypatch.setattr("pulsecard.llm.sharding._ROWS_NUMBERED_AT_ONCE", 64)
    unique_rows = [(i, generate_text(1 + i % 79, i), "en", "web") for i in range(2000)]
    docs = make_documents_from_rows(
        spark, unique_rows + [(doc_id, generate_text(40, seed=-1), "en", "web")] * 1000
    )
    pdf = assign_shards(docs, 6, split_to=1 / 32).toPandas()
    assert len(pdf) == 3000 and (compute_shard_skew(pdf) < 0.05).all()
    assert_contiguous_slots(pdf)


def test_duplicate_groups_are_not_split_by_default(spark):
    texts = (
        ["a b" * 400] * 100
        + ["c d" * 400] * 101
        + ["e"] * 5000
        + list(map(str, range(900)))
    )
    pdf = assign_shards(make_documents(spark, texts), 40).orderBy("doc_id").toPandas()
    assert pdf.assign(text=texts).groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(pdf)


def test_oversized_group_can_be_split_across_fewest_shards(mixed):
    pdf = assign_shards(mixed, 7, split_to=1).toPandas()
    loads = pdf.assign(rows=1)[["size", "tokens", "rows"]]
    min_shards = math.ceil((7 * loads[pdf.doc_id >= 2000].sum() / loads.sum()).max())
    assert pdf[pdf.doc_id >= 2000].shard.nunique() == min_shards


def test_large_group_assignment_matches_sequential_bin_packing(spark):
    texts = [
        generate_text(20 + 7 * seed, seed)
        for seed in range(30)
        for _ in range(1 + seed % 3)
    ]
    loads = {
        text: [copies * (len(text.encode()) + 16), copies * len(text.split()), copies]
        for text, copies in Counter(texts).items()
    }
    scales = [
        5 * capacity / sum(load)
        for capacity, load in zip((4, 2, 1), zip(*loads.values()))
    ]
    loads = {text: np.multiply(load, scales) for text, load in loads.items()}
    residuals = [np.array([4.0, 2.0, 1.0]) for _ in range(5)]
    expected = {}
    for text in sorted(loads, key=lambda group_key: -sum(loads[group_key])):
        scores = [sum(residual * loads[text]) for residual in residuals]
        # Break ties, such as between empty shards, by choosing the lowest shard index.
        expected[text] = scores.index(max(scores))
        residuals[expected[text]] -= loads[text]
    assigned = assign_shards(make_documents(spark, texts), 5)
    assert column(assigned, "shard") == [expected[text] for text in texts]


def test_rows_with_same_id_and_text_preserve_other_columns(spark, tmp_path):
    rows = [(None, "same", "en", "web"), (None, "same", "en", "books")] * 2
    write_shards(make_documents_from_rows(spark, rows), 2, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(column(written, "source")) == ["books", "books", "web", "web"]


def test_writes_all_edge_case_rows(spark, odd_docs, tmp_path):
    write_shards(odd_docs, 3, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert column(written, "doc_id") == EDGE_CASE_IDS
    assert set(column(written, "text")) == {row[1] for row in EDGE_CASE_ROWS}
    assert_contiguous_slots(written.select("shard", "slot").toPandas())


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 4).isEmpty()
