"""Test executor-side helpers against pure-Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsecard.llm import packets
from pulsecard.llm.batches import iter_slices
from pulsecard.llm.linking import components
from pulsecard.llm.words import WordOffsets, normalize_text
from pulsecard.sources.schemas import create_inline_table

fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(st.lists(st.text("ab é😀.\n\x00", max_size=60), max_size=6))
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    expected = [re.findall(r"[^ .\n\x00]+", text) for text in texts]
    tokens = WordOffsets(pa.array(["skipped", *texts])[1:]).tokens()
    words = [word for doc_words in expected for word in doc_words]
    assert tokens.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(words, tokens.hashes)))
        == len(set(words))
        == len(set(tokens.hashes))
    )
    trigrams = [
        trigram
        for doc_words in expected
        for trigram in zip(doc_words, doc_words[1:], doc_words[2:])
    ]
    assert len(set(zip(trigrams, tokens.shingles(3).hashes, strict=True))) == len(
        set(trigrams)
    )


def test_normalizes_unicode_case_punctuation_and_whitespace():
    assert normalize_text(pa.array(["ÉTÉ—“Да” x"])).to_pylist() == ["été да x"]


def test_slices_are_bounded_and_cover_every_text():
    texts = pa.array(["x" * length for length in (4, 4, 4, 50, 0, 4)])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, limit=10)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[1:])) < 10 for batch in batches)


@fast_settings
@given(
    st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1) | st.just(2**32 - 1)] * 4))
)
def test_pack_unpack_round_trip(rows):
    entries = np.array(rows, np.int64).reshape(-1, 4).T
    assert np.array_equal(packets.unpack(pa.scalar(packets.pack(entries))), entries)


@fast_settings
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 7, 2**32 - 1, 2**61, -3])] * 4)),
    st.integers(1, 4),
)
def test_unpack_blocks_round_trips_for_any_block_size(rows, block_size):
    entries = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    blocks = list(packets.unpack_blocks(pa.scalar(packets.pack(entries)), block_size))
    assert np.array_equal(np.hstack(blocks), entries)
    assert max(block.shape[1] for block in blocks) <= block_size


@fast_settings
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**20 - 1, 0x2545F4914F6CDD1D])] * 3))
)
def test_total_aggregates_counts_by_key(keys):
    entries = np.array([(*key, 1) for key in keys], np.int64).reshape(-1, 4).T
    sums = packets.total(np.array_split(entries, 3, axis=1)).T.tolist()
    assert sorted(sums) == sorted([*key, count] for key, count in Counter(keys).items())


def test_connected_components_merge_across_tasks(spark):
    nodes = np.random.default_rng(0).permutation(300).tolist()
    edges = [*zip(nodes[:149], nodes[1:150]), *zip(nodes[150:], nodes[151:])]
    edges_df = create_inline_table(spark, edges, {"one": "bigint", "other": "bigint"})
    expected = {
        node: min(chain) for chain in (nodes[:150], nodes[150:]) for node in chain
    }
    assert dict(components(edges_df, links_per_task=80).collect()) == expected
