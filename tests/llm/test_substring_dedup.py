"""Test substring deduplication against exact counts of word n-grams."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pulsecard.definitions import load_definition
from pulsecard.llm.count_min import CountMin
from pulsecard.llm.queries import repeated_passages
from pulsecard.llm.substring_dedup import PrefilterConfig, remove_duplicate_substrings
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    column,
    make_documents,
    generate_text,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(texts, window):
    texts = list(map(words_of, texts))
    ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for words, doc_ngrams in zip(texts, ngrams, strict=True):
        starts = [i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed_positions]


def estimate_repeats(count_min, blocks):
    sketches = [count_min.sketch(hashes) for hashes in blocks]
    sketches = pa.concat_tables(
        sketch.append_column("block", pa.repeat(block, len(sketch)))
        for block, sketch in enumerate(sketches)
    )
    shard_ids = sketches["shard"].to_numpy()
    merged = pa.concat_tables(
        count_min.merge(sketches.filter(shard_ids == shard_id))
        for shard_id in set(shard_ids)
    )
    return np.concatenate(
        [
            count_min.may_repeat(
                hashes, merged.filter(merged["block"].to_numpy() == block)
            )
            for block, hashes in enumerate(blocks)
        ]
    )


@pytest.mark.parametrize(
    ("cells", "false_alarms"), [(0.5, 0.8), (16, 0.006), (50_000, 0.0001)]
)
def test_merged_sketches_have_no_false_negatives_and_bounded_false_positives(
    cells, false_alarms
):
    rng = np.random.default_rng(0)
    distinct = rng.integers(2**64, size=20_000, dtype=np.uint64)
    hashes = rng.permutation(
        np.concatenate([distinct, distinct[:500], distinct[[7] * 900]])
    )
    is_candidate = estimate_repeats(
        CountMin.sized_for(20_000, 5, cells), np.array_split(hashes, 7)
    )
    is_duplicate = np.isin(hashes, distinct[:500])
    assert (
        is_candidate[is_duplicate].all()
        and is_candidate[~is_duplicate].mean() < false_alarms
    )


@pytest.mark.parametrize(
    ("window", "prefilter"),
    [
        (35, PrefilterConfig()),
        (35, PrefilterConfig(3000, 0.3)),
        (6, PrefilterConfig(3000, 2)),
        (1, PrefilterConfig(3000)),
    ],
)
def test_deduplicated_text_matches_reference(spark, window, prefilter):
    rng = random.Random(1)
    passages = [generate_text(length, -length) for length in (34, 35, 36, 80)]
    texts = [
        f"{generate_text(seed % 60, seed)} {rng.choice(passages)}\n{generate_text(seed % 3, seed + 99)}"
        for seed in range(90)
    ]
    texts += [generate_text(50, 500)] * 40 + [
        generate_text(70, seed) for seed in range(600, 640)
    ]
    texts += [
        "la " * 35,
        "lu " * 36,
        " ".join(rng.choices("ab", k=300)),
        generate_text(40, 700) * 2,
    ]
    texts += [
        generate_text(35, 800).replace(" ", "\t \x0b"),
        generate_text(35, 800),
        generate_text(35, 800).upper(),
    ]
    texts += [
        generate_text(35, 900) + "\0",
        generate_text(35, 900),
        generate_text(35, 900).replace(" ", "\xa0", 1),
    ]
    cleaned = remove_duplicate_substrings(
        make_documents(spark, texts).repartition(3), window, prefilter
    ).toPandas()
    cleaned = cleaned.sort_values("doc_id")
    expected = list(reference_substring_dedup(texts, window))
    assert list(map(words_of, cleaned.text)) == expected
    assert cleaned.n_words.tolist() == [len(words_of(text)) for text in texts]
    assert (cleaned.n_words - cleaned.n_removed).tolist() == list(map(len, expected))


def test_keep_first_preserves_first_occurrence(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(30)]
    docs = make_documents(
        spark, ["v w x y z", None, "", *texts, "v w x y z", "u w x y z"]
    )
    seen, expected = set(), {}
    for row in docs.collect():
        words, removed_positions = (row.text or "").split(), set()
        for start in range(len(words) - 3):
            ngram = tuple(words[start : start + 4])
            removed_positions.update(range(start, start + 4) if ngram in seen else ())
            seen.add(ngram)
        expected[row.doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    prefilter = PrefilterConfig(block_bytes=500)
    cleaned = remove_duplicate_substrings(docs, 4, prefilter, keep_first=True)
    actual = {row.doc_id: (row.text or "").split() for row in cleaned.collect()}
    assert (
        actual == expected and sum(words.count("z") for words in actual.values()) == 1
    )


def test_preserves_whitespace_and_respects_document_boundaries(spark):
    texts = [" A\n\nx y z  B\tx y z", "x y z x y z\n", "p q", "r p q r", "C x y z"]
    cleaned = remove_duplicate_substrings(
        make_documents(spark, texts).coalesce(1), window=3
    )
    assert column(cleaned, "text") == [" A\n\nB\t", "", "p q", "r p q r", "C "]
    spans = [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in column(cleaned, "removed")
    ]
    assert spans == [[(1, 4), (5, 8)], [(0, 6)], [], [], [(1, 4)]]
    assert (
        "Bucketed: true" in get_physical_plan(cleaned)
        and get_physical_plan(cleaned).count("Exchange") == 1
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_query_matches_sql_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = repeated_passages(spark, data_dir)
    rows = assert_matches_sql(result, load_definition("repeated_passages"), data_dir)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in rows)


def test_handles_edge_case_rows(odd_docs):
    cleaned = remove_duplicate_substrings(odd_docs.withColumn("N_Words", odd_docs.id))
    assert cleaned.columns == [*odd_docs.columns, "n_words", "n_removed", "removed"]
    rows = cleaned.toArrow().sort_by("doc_id").to_pylist()
    assert [row["doc_id"] for row in rows] == EDGE_CASE_IDS and rows[0]["a.b"] == [
        ("extra", 1)
    ]
    expected = ["" if doc_id == 4 else text for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert Counter(row["text"] for row in rows) == Counter(expected)


def test_handles_empty_input(no_docs):
    assert remove_duplicate_substrings(no_docs).isEmpty()
