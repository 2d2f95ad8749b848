"""Test the source divergence audit and its perfect hashing against pure-Python references."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pulsecard.definitions import load_definition
from pulsecard.llm import divergence, perfect_hash, term_counts
from pulsecard.llm.divergence import audit_sources, share
from pulsecard.llm.perfect_hash import NOT_FOUND, LEXICON_BYTES, build_lexicon
from pulsecard.llm.queries import source_divergence
from pulsecard.llm.term_counts import count_terms
from pulsecard.sources.schemas import create_inline_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, make_documents_from_rows


def reference_audit(rows, min_documents, top_k):
    term_freq = defaultdict(Counter)
    doc_freq = Counter()
    for _, text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_freq[lang or "", source or ""].update(terms)
        doc_freq.update((lang or "", term) for term in set(terms))

    def compute_shares(lang, counts):
        vocabulary = [
            term
            for (term_lang, term), n in doc_freq.items()
            if term_lang == lang and n >= min_documents
        ]
        smoothed_total = sum(counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + 5) // smoothed_total
            for term in vocabulary
        }

    for (lang, source), counts in term_freq.items():
        counts_by_source = {
            other: freq
            for (other_lang, other), freq in term_freq.items()
            if other_lang == lang
        }
        p, q = compute_shares(lang, counts), compute_shares(
            lang, sum(counts_by_source.values(), Counter())
        )
        distances = {
            other: sum(
                abs(p[term] - other_share)
                for term, other_share in compute_shares(
                    lang, counts_by_source[other]
                ).items()
            )
            for other in counts_by_source.keys() - {source}
        }
        terms = {
            term: p[term] - q[term] for term in p if counts[term] and p[term] > q[term]
        }
        for part, values, limit in (("pair", distances, None), ("term", terms, top_k)):
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[
                :limit
            ]
            for rank, item in enumerate(ranked, start=1):
                yield lang, source, part, item, values[item], rank


def make_vocabulary(spark, counts):
    return create_inline_table(
        spark, counts, {"lang": "string", "word": "string", "count": "bigint"}
    )


@pytest.mark.parametrize("shard_words", [1, 300, 50_000])
def test_lexicon_assigns_unique_slots_and_rejects_unknown_words(spark, shard_words):
    words_by_lang = {"en": WORDS[:700], "": ["é"], "fr": WORDS[650:]}
    entries = [
        (lang, word, 30) for lang, words in words_by_lang.items() for word in words
    ]
    lexicon = build_lexicon(make_vocabulary(spark, entries), shard_words=shard_words)
    assert lexicon.complete and len(lexicon.words) == len(entries)
    for lang, words in words_by_lang.items():
        slots = lexicon.find(lang, pa.array(words))
        assert sorted(slots) == list(lexicon.slots(lang))
        assert set(lexicon.languages(slots).to_pylist()) == {lang}
    for lang in ("en", "", "de"):
        assert set(lexicon.find(lang, pa.array(WORDS[700:]))) == {NOT_FOUND}


def test_lexicon_keeps_most_frequent_words_within_size_limits(spark):
    word_counts = make_vocabulary(
        spark, [("en", word, 2**power) for power, word in enumerate(WORDS[:40])]
    )
    for lexicon in (
        build_lexicon(word_counts, max_bytes=150),
        build_lexicon(word_counts, max_words=10),
    ):
        assert not lexicon.complete and set(lexicon.words.to_pylist()) == set(
            WORDS[30:40]
        )


@pytest.fixture(scope="module")
def rows():
    """Rows with source skew, per-source term distributions, a source without terms and a rare language."""
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 301)]
    words = ["Ǆ", "ǆ", "￿", "😀", "THE", "the", "it's", "x2y", *WORDS[:292]]

    def random_text(source):
        return " ".join(rng.choices(words[source:] + words[:source], weights, k=80))

    sources = [0] * 150 + [rng.randrange(1, 9) for _ in range(300)]
    rows = [
        (doc_id, random_text(source), rng.choice(["en", None]), f"s{source}")
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (0, "123", "en", None),
        (1, "ein Wort", "de", "a"),
        (2, None, "de", "b"),
    ]


@pytest.mark.parametrize("lexicon_bytes", [LEXICON_BYTES, 900, 0])
def test_audit_matches_reference_for_any_broadcast_size(
    spark, rows, monkeypatch, lexicon_bytes
):
    monkeypatch.setattr(divergence, "_TILE_SOURCES", 3)
    monkeypatch.setattr(divergence, "_BAND_TERMS", 40)
    monkeypatch.setattr(term_counts, "_COUNTERS_PER_TASK", 300)
    monkeypatch.setattr(term_counts, "_COUNTERS_PER_ROW", 32)
    monkeypatch.setattr(term_counts, "_TASKS_PER_LANE", 2)
    counts = count_terms(
        make_documents_from_rows(spark, rows).repartition(4),
        lexicon_bytes=lexicon_bytes,
    )
    assert_same_rows(
        collect_rows(audit_sources(counts, top_terms=12)),
        list(reference_audit(rows, 30, 12)),
    )


def test_terms_with_hash_collisions_are_counted_separately(spark, rows, monkeypatch):
    original_hashes = perfect_hash._hashes
    monkeypatch.setattr(
        perfect_hash, "_hashes", lambda words: original_hashes(words) >> np.uint64(58)
    )
    result = audit_sources(count_terms(make_documents_from_rows(spark, rows)))
    assert_same_rows(collect_rows(result), list(reference_audit(rows, 30, 50)))


def test_shares_are_exact_beyond_64_bits(spark):
    count = 3 * 10**17 + 1
    total = 9 * 10**17 + 7
    num_terms = 10**9
    df = create_inline_table(
        spark, [(total, num_terms)], {"total": "bigint", "terms": "bigint"}
    )
    expected = 1 + 10**9 * (count + 5) // (total + 5 * num_terms)
    assert collect_rows(df.select(share(lit(count), 5))) == [(expected,)]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_query_matches_sql_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = assert_matches_sql(
        source_divergence(spark, data_dir),
        load_definition("source_divergence"),
        data_dir,
    )
    assert {row[2] for row in rows} == {"pair", "term"}


def test_edge_case_rows(odd_docs):
    result = audit_sources(count_terms(odd_docs, 2))
    assert_same_rows(collect_rows(result), list(reference_audit(EDGE_CASE_ROWS, 2, 50)))


def test_empty_table(no_docs):
    assert audit_sources(count_terms(no_docs)).isEmpty()
