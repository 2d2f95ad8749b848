"""Test the sharded language model against a reference implementation, and its quality scoring."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from pulsecard.llm import kneser_ney, ngrams, packets, quality
from pulsecard.llm.queries import perplexity_grades
from pulsecard.llm.rows import read_table
from tests.llm.corpus import WORDS, column, make_documents, make_documents_from_rows


def generate_zipf_text(length, seed):
    weights = [1 / rank for rank in range(1, len(WORDS) + 2)]
    return " ".join(random.Random(seed).choices([".", *WORDS], weights, k=length))


TRUSTED_TEXTS = [generate_zipf_text(length, seed=length) for length in range(120)]


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in text.split()}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        padded = ["|", "|", *re.findall(r"\w+|[^\w\s]+", text.lower()), "|"]
        return list(zip(padded, padded[1:], padded[2:]))

    def chance(self, ngram):
        backoff_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discounted_mass = sum(discount[min(n, 3)] for n in counts.values())
        return (count - discount[min(count, 3)] + discounted_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        probabilities = list(map(self.chance, self.trigrams(text)))
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with enough shards that each frequent word spans several of them."""
    return kneser_ney.train(make_documents(spark, TRUSTED_TEXTS), shard_tokens=150)


def test_perplexity_matches_reference_with_multiple_passes_and_tasks(spark, model):
    texts = [
        *TRUSTED_TEXTS[::9],
        *(generate_zipf_text(300, -seed) for seed in range(200, 300)),
        "NEW words?! " * 400,
    ]
    scored = kneser_ney.compute_perplexity(
        make_documents(spark, texts), model, passes=2, task_tokens=100
    )
    expected = list(map(ReferenceKneserNeyModel(TRUSTED_TEXTS).perplexity, texts))
    assert column(scored, "perplexity") == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("common_words", [0, 25])
def test_perplexity_matches_reference_for_words_without_short_ids(spark, common_words):
    texts = [
        *TRUSTED_TEXTS[::9],
        *(generate_zipf_text(300, -seed) for seed in range(200, 230)),
        "NEW words?!",
    ]
    model = kneser_ney.train(
        make_documents(spark, TRUSTED_TEXTS),
        common_words=common_words,
        shard_tokens=400,
    )
    scored = kneser_ney.compute_perplexity(
        make_documents(spark, texts), model, passes=1
    )
    expected = list(map(ReferenceKneserNeyModel(TRUSTED_TEXTS).perplexity, texts))
    assert len(model.layout.words.value) == common_words
    assert column(scored, "perplexity") == pytest.approx(expected, rel=1e-4)


def test_skewed_context_is_split_across_shards(spark):
    texts = [" ".join(f"of the w{row}x{i}" for i in range(100)) for row in range(60)]
    model = kneser_ney.train(
        make_documents(spark, texts), common_words=10, shard_tokens=200
    )
    shard_sizes, trigram_count = Counter(), 0
    for shard, packet, order in model.counts.collect():
        _, _, words, counts = packets.unpack(pa.scalar(packet))
        shard_sizes[shard] += len(words)
        trigram_count += counts[words >= ngrams.BOUNDARY_ID].sum() * (order == 3)
    assert trigram_count == 60 * 301 and max(shard_sizes.values()) < 1000


@pytest.mark.parametrize("first_word", [ngrams.FIRST_WORD_ID, ngrams.FIRST_RARE_ID])
def test_shard_loading_has_bounded_peak_memory(model, first_word):
    v, u, w = np.random.default_rng(0).integers(
        0, [[500], [500], [100_000]], (3, 1_000_000)
    )
    trigrams = packets.sum_by_key(np.stack([v, u, w + first_word, np.ones_like(w)]))
    counts = pa.table({"packet": [packets.pack(trigrams)], "order": [3]})
    tracemalloc.start()
    try:
        kneser_ney._Shard(model.smoothing, counts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * trigrams.nbytes


def test_training_evaluates_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    trusted = make_documents(spark, TRUSTED_TEXTS)
    kneser_ney.train(trusted.mapInArrow(count_rows, trusted.schema))
    assert rows_read.value == len(TRUSTED_TEXTS)


def test_threshold_is_per_language_and_keeps_ties(spark, model):
    fluent = [(i, generate_zipf_text(40, -i - 500), "en", None) for i in range(20)]
    unknown_lang = [
        (20 + i, "zz " * (1 + i) + generate_zipf_text(5, i), None, None)
        for i in range(10)
    ]
    tied = [(30 + i, "all the same", "fr", None) for i in range(4)]
    docs = make_documents_from_rows(spark, fluent + unknown_lang + tied)
    scored = quality.score_quality(docs, model, kept_share=0.5).collect()
    assert Counter(row.lang for row in scored if row.kept) == {
        "en": 10,
        None: 5,
        "fr": 4,
    }
    assert all(row.kept == (row.perplexity <= row.threshold) for row in scored)


def test_training_documents_do_not_affect_thresholds(spark, model):
    unseen = make_documents_from_rows(
        spark,
        [(-1 - i, generate_zipf_text(40, -i - 500), "en", None) for i in range(20)],
    )
    seen = make_documents(spark, TRUSTED_TEXTS).withColumn(
        "lang", expr("if(doc_id = 0, 'la', lang)")
    )
    baseline = (
        quality.score_quality(unseen, model)
        .select("lang", "threshold")
        .distinct()
        .collect()
    )
    scored = quality.score_quality(unseen.union(seen), model, seen=seen).collect()
    assert {(row.lang, row.threshold) for row in scored} == {
        *map(tuple, baseline),
        ("la", None),
    }
    assert all(row.kept == (row.n_tokens > 1) for row in scored if row.lang == "la")


def test_separates_held_out_documents_by_quality(spark, medium, tmp_path):
    docs, labels = (read_table(spark, medium, name) for name in ("documents", "labels"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    scored = perplexity_grades(spark, tmp_path).join(labels, "doc_id")
    keep_rates_df = (
        scored.where("doc_id % 2 = 1")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.5


def test_model_trained_on_empty_input_scores_edge_case_rows(odd_docs, no_docs):
    scored = quality.score_quality(odd_docs, kneser_ney.train(no_docs))
    assert column(scored, "kept") == [False] * 3 + [True] * 8
    assert column(scored, "n_tokens")[-3:] == [200_001, 2, 61]
    assert column(scored, "perplexity") == pytest.approx([2] * 11, rel=1e-4)


def test_model_trained_on_edge_case_rows_scores_empty_input(odd_docs, no_docs):
    assert quality.score_quality(no_docs, kneser_ney.train(odd_docs)).isEmpty()
