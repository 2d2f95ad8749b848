"""Property-based tests of the lexer, count-min sketch and perfect hash against pure Python."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsecard.llm import perfect_hash
from pulsecard.llm.count_min import CountMin
from pulsecard.llm.lexing import WHITESPACE, TokenizedTexts

TEXTS_STRATEGY = st.lists(
    st.text("ab.,\x00\x1c\x85\xa0é😀 \t\n\v\f\r", max_size=30), max_size=6
)
HASH_STRATEGY = (
    st.integers(0, 5) | st.integers(2**64 - 3, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_segments_match_regex_tokenization(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), b".," + WHITESPACE)
    words = tokenized.spellings.take(tokenized.codes).to_pylist()
    tokens = zip(tokenized.owners(), tokenized.pieces(b".,\n"), words, strict=True)
    actual = [
        (row, [token[2] for token in group])
        for (row, _), group in groupby(tokens, lambda token: token[:2])
    ]
    assert actual == [
        (row, segment_words)
        for row, text in enumerate(texts)
        for segment in re.split("[.,\n]", text)
        if (segment_words := re.findall("[^ \t-\r]+", segment))
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(HASH_STRATEGY, max_size=20), min_size=1, max_size=4),
    st.sampled_from([0, 1, 16, 10**6]),
    st.integers(1, 5),
)
def test_sketch_of_any_size_has_no_false_negatives(blocks, cells_per_hash, min_shards):
    counts = Counter(value for block in blocks for value in block)
    count_min = CountMin.sized_for(counts.total(), min_shards, cells_per_hash)
    hashes = [np.array(block, np.uint64) for block in blocks]
    sketches = pa.concat_tables(
        sketch.add_column(0, "block", [np.full(len(sketch), block_id)])
        for block_id, sketch in enumerate(map(count_min.sketch, hashes))
    )
    merged = pa.concat_tables(
        [sketches[:0]]
        + [
            count_min.merge(sketches.filter(pc.equal(sketches["shard"], shard)))
            for shard in sketches["shard"].unique()
        ]
    )
    for block_id, block in enumerate(hashes):
        maybe_duplicate = count_min.may_repeat(
            block, merged.filter(pc.equal(merged["block"], block_id))
        )
        assert all(counts[value] == 1 for value in block[~maybe_duplicate].tolist())


@settings(deadline=None)
@given(st.sets(HASH_STRATEGY, min_size=1, max_size=200))
def test_pilots_map_each_hash_to_a_unique_slot(distinct_hashes):
    hashes = np.array(list(distinct_hashes), np.uint64)
    size = len(distinct_hashes)
    pilots = perfect_hash.find_pilots(hashes)[perfect_hash._hash_to_range(hashes, size)]
    assert sorted(perfect_hash._slots(hashes, pilots, size)) == list(range(size))
