"""Test benchmark leak detection against a brute-force search over every window."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pulsecard.llm.arrays import to_bits
from pulsecard.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    find_skipped_items,
)
from pulsecard.llm.queries import benchmark_leaks
from pulsecard.llm.rows import read_table
from pulsecard.llm.words import WordOffsets
from pulsecard.sources.schemas import create_inline_table
from tests.llm.corpus import LONG_TEXT, WORDS, column, make_documents, generate_text


def make_benchmark(spark, items):
    return create_inline_table(spark, items, {"item_id": "bigint", "text": "string"})


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.choice([0, 1, 2])] = [rng.choice(WORDS)]
    return " ".join(words)


def brute_force_best_matches(texts, items, config):
    def count_shingles(words):
        return Counter(zip(words, words[1:], words[2:]))

    def get_hash_bits(text):
        return to_bits(WordOffsets(pa.array([text])).tokens().hashes)

    doc_freq = Counter(
        shingle for item in items for shingle in count_shingles(item.split())
    )
    best_scores = {}
    for item_id, item in enumerate(items):
        size, item_shingles = len(item.split()), count_shingles(item.split())
        item_simhash = get_hash_bits(item).mean(0) > 0.5
        idf = {
            shingle: math.log1p(len(items) / doc_freq[shingle]) / math.log1p(len(items))
            for shingle in item_shingles
        }
        for doc_id, text in enumerate(texts):
            words, word_bits = text.split(), get_hash_bits(text)
            for start in range(max(len(words) - size, 0) + 1):
                window_simhash = word_bits[start : start + size].mean(0) > 0.5
                if np.sum(window_simhash != item_simhash) > config.radius:
                    continue
                window_shingles = count_shingles(words[start : start + size])
                intersection, union = (
                    sum(idf.get(shingle, 1) for shingle in multiset.elements())
                    for multiset in (
                        item_shingles & window_shingles,
                        item_shingles | window_shingles,
                    )
                )
                if intersection / union >= config.min_similarity:
                    best_scores[doc_id, item_id] = max(
                        intersection / union, best_scores.get((doc_id, item_id), 0)
                    )
    return best_scores


@pytest.mark.parametrize(("radius", "blocks"), [(0, 4), (3, 4), (14, 5), (11, 12)])
def test_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), count)) for count in range(18)
    ]
    queries = [
        fingerprint ^ mask for fingerprint in fingerprints for mask in flip_masks
    ]
    index = HammingIndex(
        np.arange(40) % 2, np.array(fingerprints, np.uint64), radius, blocks
    )
    pairs = [(i, entry) for i in range(len(queries)) for entry in range(1, 40, 2)]
    distances = [
        [(queries[i] ^ fingerprints[entry]).bit_count(), i, entry] for i, entry in pairs
    ]
    expected = sorted(row for row in distances if row[0] <= radius)
    assert index.near(1, np.array(queries, np.uint64)).tolist() == expected


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(radius=8, block_items=4)]
)
def test_leaks_match_brute_force(spark, search):
    rng = random.Random(1)
    items = [
        f"which of these is {generate_text(size, seed=size)}"
        for size in (8, 13, 20, 21, 34, 55)
    ]
    texts = [
        f"{generate_text(padding, num_edits)} {apply_random_edits(item, num_edits, rng)} {generate_text(padding, -num_edits)}"
        for item in items
        for num_edits in range(7)
        for padding in (0, 25)
    ]
    leaks = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items)), search
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}
    expected = brute_force_best_matches(texts, items, search)
    assert actual == pytest.approx(expected)
    assert 2 * len(items) < len(expected) < len(texts)


def test_default_radius_has_high_recall_on_edited_copies(spark):
    rng = random.Random(2)
    items = [generate_text(size, seed=size) for size in range(20, 60, 8)]
    texts = [
        apply_random_edits(item, 1 + i % 5, rng) for item in items for i in range(40)
    ]
    leaks = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    actual = {row[:2] for row in leaks.collect()}
    expected = brute_force_best_matches(texts, items, LeakSearchConfig(64))
    assert (
        len(expected) > 150
        and actual <= expected.keys()
        and len(actual) >= 0.95 * len(expected)
    )


def test_corpus_is_scanned_once_with_multiple_index_blocks(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts = [generate_text(20, seed) for seed in range(9)]
    docs = make_documents(spark, texts)
    items = make_benchmark(spark, enumerate(texts[:3]))
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), items, LeakSearchConfig(block_items=1)
    )
    assert column(leaks, "item_id") == [0, 1, 2] and rows_read.value == len(texts)


def test_ties_break_by_lowest_distance_then_earliest_window(spark):
    words = generate_text(21, seed=7).split()
    variants = [" ".join([*words[:-1], last_word]) for last_word in WORDS[:8]]
    texts = [
        *variants,
        " ".join(f"{variant} {generate_text(9, seed=8)}" for variant in variants * 2),
    ]
    leaks = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, [(0, " ".join(words))])
    )
    *distances, best_distance = column(leaks, "distance")
    assert best_distance == min(distances) < distances[0]
    assert column(leaks, "first_word")[-1] == 30 * distances.index(best_distance)


def test_short_items_are_skipped_and_reported(spark, caplog):
    items = make_benchmark(
        spark, [(1, "Yes."), (2, "New York"), (3, None), (4, "New York City")]
    )
    assert sorted(map(tuple, find_skipped_items(items).collect())) == [
        (1, 1),
        (2, 2),
        (3, 0),
    ]
    assert column(
        find_leaks(make_documents(spark, ["Yes, New York City"]), items), "item_id"
    ) == [4]
    assert sorted(
        record.args[0] for record in caplog.records if "not searched" in record.msg
    ) == [1, 2, 3]


def test_matching_ignores_case_and_punctuation(spark):
    item = generate_text(20, seed=7)
    docs = make_documents(
        spark,
        ["Two words: “" + item.upper().replace(" ", "!! ") + "”", generate_text(99, 8)],
    )
    leaks = find_leaks(docs, make_benchmark(spark, [(3, item)]))
    assert list(map(tuple, leaks.collect())) == [(0, 3, 2, 20, 0, 1.0)]


def test_query_matches_substring_search(spark, medium):
    docs, items = (
        read_table(spark, medium, name).collect() for name in ("documents", "benchmark")
    )
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text.upper() in doc.text.upper()
    }
    assert (
        expected
        and {row[:2] for row in benchmark_leaks(spark, medium).collect()} == expected
    )


def test_edge_case_rows(spark, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, "xx"),
        (None, generate_text(20, seed=1)),
    ]
    items = make_benchmark(
        spark, [*items, (4, generate_text(20, seed=3)), (5, generate_text(20, seed=4))]
    )
    assert column(find_leaks(odd_docs, items), "item_id") == [None, None, 4, 1, 5]
    assert column(drop_contaminated(odd_docs, items), "doc_id") == [1, 2, 3, 5, 6, 8]


def test_empty_benchmark(spark, odd_docs):
    assert find_leaks(odd_docs, make_benchmark(spark, [])).isEmpty()
