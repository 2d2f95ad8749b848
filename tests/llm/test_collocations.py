"""Test phrase mining and its quotient filters against pure-Python reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsecard.definitions import load_definition
from pulsecard.llm.collocations import (
    PhraseCounts,
    PhraseConfig,
    score_collocations,
    top_collocations,
)
from pulsecard.llm.queries import phrase_collocations
from pulsecard.llm.quotient_filter import (
    FILTER_SCHEMA,
    Counts,
    ShardedCounter,
    permute_keys,
    unpermute_keys,
)
from pulsecard.sources.schemas import create_inline_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, make_documents_from_rows


def reference_collocations(rows, top_k, config):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            totals[lang] += len(words)
            for size in range(1, config.max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    candidates = {
        key
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    subsumed = {
        (lang, subphrase)
        for lang, words in candidates
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if (subphrase := words[start:end]) != words
        and 100 * counts[lang, words]
        >= config.absorbed_percent * counts[lang, subphrase]
    }
    scored = []
    for lang, words in candidates - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [10**6 * count * count // (left * right) for left, right in splits]
        weakest_split = splits[scores.index(min(scores))]
        scored.append(
            (lang, " ".join(words), count, *weakest_split, totals[lang], min(scores))
        )
    scored.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    for lang in totals:
        lang_rows = [row for row in scored if row[0] == lang]
        yield from ((*row, rank) for rank, row in enumerate(lang_rows[:top_k], start=1))


@st.composite
def counted_keys(draw):
    bits = draw(st.integers(1, 64))
    return bits, draw(
        st.dictionaries(st.integers(0, 2**bits - 1), st.integers(1, 2**61))
    )


@settings(deadline=None, database=None)
@given(counted_keys())
def test_merged_filters_preserve_keys_and_sum_counts(case):
    bits, key_counts = case
    hashes = permute_keys(np.array(list(key_counts), np.uint64), bits)
    order = np.argsort(hashes)
    counts = Counts(
        hashes[order], np.array(list(key_counts.values()), np.int64)[order], bits
    )
    merged = Counts.merge([counts.to_filter()] * 2)
    actual = zip(
        unpermute_keys(merged.hashes, bits).tolist(),
        merged.counts.tolist(),
        strict=True,
    )
    assert dict(actual) == {key: 2 * count for key, count in key_counts.items()}


def test_filter_does_not_store_quotients():
    keys = np.arange(2**16, dtype=np.uint64)
    assert len(Counts.of_keys(keys, 48).to_filter()) * 8 / len(keys) < 48 - 16 + 3.1


@pytest.mark.parametrize(
    ("bits", "shard_bits", "fan_bits"), [(64, 0, 10), (64, 5, 2), (33, 4, 2)]
)
def test_multilevel_merge_preserves_counts(spark, bits, shard_bits, fan_bits):
    counter = ShardedCounter(bits, shard_bits, fan_bits, keys_at_once=700)
    keys_df = spark.range(0, 9000, 1, 5).selectExpr(
        "if(id % 3 = 0, 1, id * id % 4001) AS key"
    )

    def build_filters(batches):
        keys = (
            np.uint64(2**bits - 1) - batch["key"].to_numpy().view(np.uint64)
            for batch in batches
        )
        return counter.filters(
            chunk for batch_keys in keys for chunk in np.array_split(batch_keys, 5)
        )

    actual = collect_rows(
        counter.frequent(keys_df.mapInArrow(build_filters, FILTER_SCHEMA), 3)
    )
    expected = Counter(2**bits - 1 - key for (key,) in collect_rows(keys_df))
    assert_same_rows(
        [(key % 2**64, count) for key, count in actual],
        [(key, count) for key, count in expected.items() if count >= 3],
    )


@pytest.fixture(scope="module")
def rows():
    """Rows with frequent words, overlapping phrases and every delimiter; a third are duplicates."""
    rng = random.Random(0)
    terms = [
        "New York",
        "new york City",
        "ha ha ha ha",
        "É x",
        "é x",
        "￿ a",
        "😀 a",
        "a\xa0b c",
    ]
    terms += WORDS[:40]
    weights = [1 / rank for rank in range(3, 51)]
    delimiters = [*" " * 30, "\t", *".,;:!?\n\v\f\r", " - "]

    def random_text():
        return "".join(
            term + rng.choice(delimiters) for term in rng.choices(terms, weights, k=60)
        )

    rows = [
        (doc_id, random_text(), rng.choice(["en", "und", None, ""]), "web")
        for doc_id in range(200)
    ]
    return rows + [rows[0]] * 100


@pytest.mark.parametrize(
    ("top", "rules"),
    [
        (2000, PhraseConfig()),
        (3, PhraseConfig(shard_keys=500)),
        (2000, PhraseConfig(lexicon_bytes=500)),
        (2000, PhraseConfig(max_words=8, min_count=4, absorbed_percent=80)),
    ],
)
def test_ranking_matches_reference(spark, rows, top, rules):
    result = top_collocations(
        make_documents_from_rows(spark, rows).repartition(3), top, rules
    )
    assert_same_rows(
        collect_rows(result), list(reference_collocations(rows, top, rules))
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    scale = 10**15
    schema = {"lang": "string", "phrase": "string", "count": "bigint"}
    words = [("en", "a", 6 * scale), ("en", "b", 9 * scale), ("en", "c", 4 * scale + 1)]
    phrases = [
        ("en", "a b c", scale + 1),
        ("en", "a b", 6 * scale),
        ("en", "b c", 4 * scale),
    ]
    totals = create_inline_table(
        spark, [("en", 19 * scale + 1)], {"lang": "string", "n": "bigint"}
    )
    counts = PhraseCounts(
        *(create_inline_table(spark, data, schema) for data in (words, phrases)), totals
    )
    (actual,) = collect_rows(
        score_collocations(counts).where("phrase = 'a b c'").drop("lang", "n")
    )
    assert actual == ("a b c", scale + 1, 6 * scale, 4 * scale, 41666)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_query_matches_sql_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = phrase_collocations(spark, data_dir)
    assert assert_matches_sql(result, load_definition("phrase_collocations"), data_dir)


def test_edge_case_rows(odd_docs):
    config = PhraseConfig(min_count=2)
    result = top_collocations(odd_docs, 500, config)
    assert_same_rows(
        collect_rows(result), list(reference_collocations(EDGE_CASE_ROWS, 500, config))
    )


def test_empty_table(no_docs):
    assert top_collocations(no_docs).isEmpty()
