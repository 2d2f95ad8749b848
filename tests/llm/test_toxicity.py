"""Test the toxicity classifier on held-out data. All insults and sentences are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from pulsecard.llm import toxicity
from pulsecard.llm.queries import toxicity_scores
from pulsecard.llm.rows import read_table
from pulsecard.llm.words import WordOffsets
from pulsecard.sources.schemas import create_inline_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    column,
    make_documents,
    generate_text,
)

INSULTS = ["blockhead", "dimwit", "nitwit"]


def make_labels(spark, rows):
    return create_inline_table(spark, rows, {"doc_id": "bigint", "toxic": "int"})


def scores(spark, model, texts):
    return column(
        make_documents(spark, texts).withColumn(
            "score", toxicity.toxicity_score(model)
        ),
        "score",
    )


@pytest.fixture(scope="module")
def slanted(spark):
    """Build training data with a realistic bias: one identity term occurs only in toxic texts."""
    rng = random.Random(0)
    toxic_texts = [
        f"{generate_text(8, n)}. The deaf {rng.choice(INSULTS)} left."
        for n in range(60)
    ]
    benign_texts = [
        f"{generate_text(8, n)}. The {rng.choice(['young', 'new'])} one left."
        for n in range(140)
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(200)]
    return make_documents(spark, toxic_texts + benign_texts), make_labels(spark, labels)


@pytest.fixture(scope="module")
def model(slanted):
    return toxicity.train(*slanted)


def test_fairness_penalty_removes_false_positive_and_keeps_true_positive(
    spark, slanted, model
):
    texts = ["My neighbour is deaf.", "My neighbour is young.", "What a DIMWIT!"]
    assert scores(spark, toxicity.train(*slanted, fairness=0), texts)[0] > 0.5
    identity_score, control_score, insult_score = scores(spark, model, texts)
    assert (
        identity_score == pytest.approx(control_score, abs=0.01)
        and identity_score < 0.1
        and insult_score > 0.9
    )


def test_fit_minimizes_reference_regularized_loss():
    rng = np.random.default_rng(0)
    features = rng.poisson(0.4, (80, 6)) * 1.0
    feature_deltas = rng.integers(-1, 2, (9, 6)) * 0.3
    is_toxic = features @ [2, 1, 0, 0, -1, 3] + rng.normal(0, 1, 80) > 1.5

    def loss(weights):
        logits = np.append(features @ weights[:-1], 0) + weights[-1]
        log_loss = np.logaddexp(0, logits).sum() - logits[:-1][is_toxic].sum()
        logit_deltas = feature_deltas @ weights[:-1]
        return (
            log_loss
            + 0.7 * logit_deltas @ logit_deltas
            + toxicity._L1_PENALTY * weights[:-1].sum()
        )

    def to_sparse(matrix):
        return toxicity._SparseRows(
            len(matrix), *np.nonzero(matrix), matrix[matrix != 0]
        )

    fitted = toxicity._fit_weights(
        to_sparse(features), is_toxic, to_sparse(feature_deltas), 0.7, 6
    )
    perturbed = fitted + rng.normal(0, 0.02, (3000, 7))
    perturbed[:, :-1] = np.maximum(perturbed[:, :-1], 0)
    assert (
        fitted[0] > 0 == fitted[4] and loss(fitted) <= min(map(loss, perturbed)) + 1e-4
    )


def test_scores_match_per_word_reference(spark, model):
    weights = dict(zip(model.features.tolist(), model.weights.tolist(), strict=True))

    def logit(words):
        hashes = (
            toxicity._hash_features(WordOffsets(pa.array([word])))[0].tolist()
            for word in words
        )
        counts = Counter(feature for word_hashes in hashes for feature in word_hashes)
        total = sum(
            weights.get(feature, 0) * math.log2(1 + count)
            for feature, count in counts.items()
        )
        length_floor = toxicity._SHORT_TEXT_WORDS
        return model.intercept + total * math.sqrt(
            length_floor / max(len(words), length_floor)
        )

    texts = [
        "dimwit",
        "a nitwit a nitwits nitwit",
        generate_text(300, 1) + " blockhead",
        generate_text(999, 2),
    ]
    texts[-1] += " dimwit"
    passages = [[words[:500], words[500:] or words] for words in map(str.split, texts)]
    expected = [
        1 / (1 + math.exp(-max(map(logit, doc_passages)))) for doc_passages in passages
    ]
    assert scores(spark, model, texts) == pytest.approx(expected)


def test_swaps_identity_terms_only_within_their_group():
    swapped = toxicity.swap_identity_terms(
        "Men, women and a manager.", ["men women", "man boy"]
    )
    assert swapped == "women, men and a manager."


def test_detects_toxicity_at_end_of_long_text(spark, model):
    benign_score, toxic_score = scores(
        spark, model, [LONG_TEXT, f"{LONG_TEXT} blockhead nitwit"]
    )
    assert benign_score < 0.5 < toxic_score


def test_classifies_held_out_documents_accurately(spark, large):
    scored = toxicity_scores(spark, large).join(
        read_table(spark, large, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored.where("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.01


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = make_labels(
        spark, [(1, 1), (2, 0), (4, None), (5, 0), (5, 0), (7, 0), (None, 1), (77, 1)]
    )
    filtered = toxicity.drop_toxic(odd_docs, toxicity.train(odd_docs, labels))
    assert (
        filtered.columns == odd_docs.columns
        and column(filtered, "doc_id") == EDGE_CASE_IDS
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark, no_docs):
    model = toxicity.train(no_docs, make_labels(spark, []))
    assert all(0 < score < 0.01 for score in scores(spark, model, [None, "", "dimwit"]))
