"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Abuse often names its target, so a naive classifier learns that identity terms are toxic. Here each
labelled sentence that mentions a group is paired with a copy that mentions another, and the loss
penalises the difference between the two logits (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019).

The model is a sparse logistic regression on words and word prefixes. Spark counts these features
over a bounded sample of labelled rows and selects the informative ones; only their counts are
collected to the driver to fit the weights. Scoring is a single scan with no shuffle.
"""

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    split,
    try_divide,
)

from pulsecard.llm.arrays import enumerate_runs, splitmix64, prefix_sums, to_list_array
from pulsecard.llm.batches import map_texts
from pulsecard.llm.rows import deterministic_sample, text_of
from pulsecard.llm.words import WordOffsets, normalize_text
from pulsecard.sources.scratch import temporary_tables

MAX_TRAINING_ROWS = 30_000
TOXICITY_THRESHOLD = 0.5
PASSAGE_WORDS = 500

# Each string is a group of identity terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    "christian muslim jewish buddhist hindu sikh catholic protestant atheist",
    "christians muslims jews buddhists hindus sikhs catholics protestants atheists",
    "gay lesbian bisexual straight queer homosexual heterosexual transgender nonbinary",
    "black white asian african european latino hispanic arab indigenous",
    "american mexican chinese indian german french nigerian turkish russian",
    "americans mexicans asians africans europeans arabs immigrants refugees",
    "woman man girl boy",
    "women men girls boys",
    "female male",
    "deaf blind disabled autistic elderly young",
)

_PREFIX_BYTES = (4, 5, 6, 7)
_SHORT_TEXT_WORDS = 200
# Critical value of the G-test at p = 0.01.
_MIN_G_STATISTIC = 6.63
# In large samples even a small lift is significant, e.g. for a language's most common words.
_MIN_LIFT = 3
_L1_PENALTY = 0.3
_NUM_ITERATIONS = 800
_SPARSE_ROW_TYPE = pa.list_(pa.struct({"feature": pa.int32(), "value": pa.float32()}))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: the selected feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of being toxic, taken as the maximum over its passages."""
        words = WordOffsets(normalize_text(texts))
        passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
        text_ids, positions = enumerate_runs(passage_counts)
        lengths = (words.counts[text_ids] + positions) // passage_counts[text_ids]
        passage_ids, feature_ids, values = _compute_feature_values(
            words, lengths, self.features
        )
        logits = (
            np.bincount(passage_ids, values * self.weights[feature_ids], len(lengths))
            + self.intercept
        )
        return pa.array(
            _sigmoid(np.maximum.reduceat(logits, prefix_sums(passage_counts)[:-1]))
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as 1 (toxic) or 0.

    Labels with a null id or value are dropped. Identical texts are deduplicated and count as toxic
    if any of their labels is toxic. Without a toxic example, the model flags nothing as toxic.

    Args:
        fairness: Weight of each counterfactual pair's squared logit difference, relative to each
            text's log loss.
        max_rows: Maximum number of labelled documents, and of sentence pairs, to train on. Both are
            sampled by hash.
    """
    doc_labels = labels.select(
        col(doc_id).alias("id"), (col(label).cast("int") > 0).alias("toxic")
    )
    doc_labels = deterministic_sample(doc_labels.dropna().distinct(), max_rows)
    texts = docs.select(col(doc_id).alias("id"), text_of(text).alias("text"))
    labelled = (
        texts.join(broadcast(doc_labels), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with temporary_tables(docs.sparkSession, "toxicity") as materialize_temp:
        labelled = materialize_temp(labelled)
        features = _select_features(labelled)
        featurize = partial(
            map_texts, partial(_build_feature_rows, features), _SPARSE_ROW_TYPE
        )
        examples = labelled.select("toxic", featurize(col("text")).alias("row"))
        # Materialize between the two Python steps; in one task, each would hold its own worker.
        pairs = materialize_temp(
            _build_counterfactuals(labelled, identity_terms)
        ).select(
            featurize(col("sentence")).alias("row"),
            featurize(col("swapped")).alias("swapped"),
        )
        examples, pairs = (
            deterministic_sample(df, max_rows).toArrow() for df in (examples, pairs)
        )
    pair_diffs = _SparseRows.of(pairs["row"]).minus(_SparseRows.of(pairs["swapped"]))
    is_toxic = examples["toxic"].to_numpy()
    weights = _fit_weights(
        _SparseRows.of(examples["row"]), is_toxic, pair_diffs, fairness, len(features)
    )
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Return a toxicity score from 0 to 1 that depends only on the text.

    A long text is split into evenly sized passages and gets the maximum score, so that length does
    not dilute toxic content. Null and empty texts get the intercept-only score, and an empty table
    produces no scores.
    """
    return map_texts(model.scores, pa.float64(), text_of(text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = TOXICITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep the rows that score below the threshold, including duplicates, with columns unchanged."""
    return docs.where(toxicity_score(model, text) < threshold)


def swap_identity_terms(
    sentence: str, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> str:
    """Lower-case the sentence and replace each identity term with another from the same group."""
    term_groups = [line.split() for line in identity_terms]
    rng = random.Random(sentence)

    def replace_term(match: re.Match) -> str:
        alternatives = [
            term
            for group in term_groups
            if match[0] in group
            for term in group
            if term != match[0]
        ]
        return rng.choice(alternatives) if alternatives else match[0]

    return re.sub(r"[^\W\d_]+", replace_term, sentence.lower())


def _build_counterfactuals(
    labelled: DataFrame, identity_terms: Sequence[str]
) -> DataFrame:
    def swap_batch(sentences: pa.Array) -> pa.Array:
        swapped = [
            swap_identity_terms(sentence, identity_terms)
            for sentence in sentences.to_pylist()
        ]
        return pa.array(swapped, pa.string())

    terms = split(lit(" ".join(identity_terms)), " ")
    sentences = regexp_extract_all(lower("text"), lit(r"[^.!?\n]+"), 0)
    return (
        labelled.select(explode(sentences).alias("sentence"))
        .where(arrays_overlap(regexp_extract_all("sentence", lit(r"\p{L}+"), 0), terms))
        .distinct()
        .withColumn("swapped", map_texts(swap_batch, pa.string(), col("sentence")))
    )


def _hash_features(words: WordOffsets) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and word prefixes, and the word index of each hash."""
    hashes = [words.tokens().hashes]
    word_indices = [np.arange(len(words.lengths))]
    for length in _PREFIX_BYTES:
        word_indices.append(np.flatnonzero(words.lengths >= length))
        hashes.append(splitmix64(words.tokens(length).hashes[word_indices[-1]]))
    return np.concatenate(hashes).view(np.int64), np.concatenate(word_indices)


def _compute_feature_values(
    words: WordOffsets, lengths: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (passage, feature, value) arrays for passages of ``lengths`` words.

    Values are log-scaled term frequencies, scaled down for long passages.
    """
    hashes, word_indices = _hash_features(words)
    feature_ids = pd.Index(features).get_indexer(hashes)
    passage_ids = np.repeat(np.arange(len(lengths)), lengths)[
        word_indices[feature_ids >= 0]
    ]
    keys, counts = np.unique(
        passage_ids << 32 | feature_ids[feature_ids >= 0], return_counts=True
    )
    length_norm = np.sqrt(_SHORT_TEXT_WORDS / np.maximum(lengths, _SHORT_TEXT_WORDS))
    return keys >> 32, keys & 2**32 - 1, np.log2(1 + counts) * length_norm[keys >> 32]


def _build_feature_rows(features: np.ndarray, texts: pa.Array) -> pa.Array:
    words = WordOffsets(normalize_text(texts))
    text_ids, *fields = _compute_feature_values(words, words.counts, features)
    entries = pa.StructArray.from_arrays(fields, _SPARSE_ROW_TYPE.value_type.names)
    return to_list_array(entries, np.bincount(text_ids, minlength=len(texts)))


def _select_features(labelled: DataFrame) -> np.ndarray:
    """Select all features that are overrepresented in toxic texts, by lift and the G-test."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = WordOffsets(normalize_text(texts))
        hashes, word_indices = _hash_features(words)
        text_ids = np.repeat(np.arange(len(texts)), words.counts)[word_indices]
        hashes_by_text = hashes[np.argsort(text_ids, kind="stable")]
        return to_list_array(
            hashes_by_text, np.bincount(text_ids, minlength=len(texts))
        )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        terms = (
            count * log(try_divide(count, total)) for count in (toxic, total - toxic)
        )
        return sum(coalesce(term, lit(0)) for term in terms)

    count_aggs = [count_if("toxic").alias("toxic"), F.count("*").alias("total")]
    num_toxic, num_texts = map(lit, labelled.agg(*count_aggs).first())
    toxic, total = col("toxic"), col("total")
    split_log_likelihood = log_likelihood(toxic, total) + log_likelihood(
        num_toxic - toxic, num_texts - total
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(num_toxic, num_texts))
    has_min_lift = (
        toxic * (num_texts - num_toxic) > _MIN_LIFT * (total - toxic) * num_toxic
    )
    selected = (
        labelled.withColumn(
            "features", map_texts(extract_features, pa.list_(pa.int64()), col("text"))
        )
        .select("toxic", explode(array_distinct("features")).alias("feature"))
        .groupBy("feature")
        .agg(*count_aggs)
        .where(has_min_lift & (g_statistic >= _MIN_G_STATISTIC))
    )
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


@dataclass(frozen=True)
class _SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> "_SparseRows":
        lists = column.combine_chunks()
        fields = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(len(lists), lists.value_parent_indices().to_numpy(), *fields)

    def minus(self, other: "_SparseRows") -> "_SparseRows":
        keys = np.concatenate(
            [matrix.rows << 32 | matrix.features for matrix in (self, other)]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return _SparseRows(self.count, keys >> 32, keys & 2**32 - 1, values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], self.count)

    def transposed_times(self, vector: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(self.features, self.values * vector[self.rows], num_features)

    def curvature(self, num_features: int) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix ``X.T @ X``."""
        abs_matrix = _SparseRows(
            self.count, self.rows, self.features, np.abs(self.values)
        )
        return abs_matrix.transposed_times(
            abs_matrix.times(np.ones(num_features)), num_features
        )


def _fit_weights(
    texts: _SparseRows,
    is_toxic: np.ndarray,
    pair_diffs: _SparseRows,
    fairness: float,
    num_features: int,
) -> np.ndarray:
    """Fit non-negative weights, followed by the intercept, by accelerated proximal gradient descent.

    One non-toxic pseudo-example with no features is included so that an empty input can be fitted.
    """
    curvature_bound = texts.curvature(
        num_features
    ) / 2 + 2 * fairness * pair_diffs.curvature(num_features)
    step_sizes = 1 / np.append(np.maximum(curvature_bound, 1e-9), (texts.count + 1) / 2)
    weights = lookahead = np.zeros(num_features + 1)
    for iteration in range(_NUM_ITERATIONS):
        residuals = _sigmoid(texts.times(lookahead) + lookahead[-1]) - is_toxic
        gradient = texts.transposed_times(residuals, num_features) + _L1_PENALTY
        gradient += (
            2
            * fairness
            * pair_diffs.transposed_times(pair_diffs.times(lookahead), num_features)
        )
        updated = lookahead - step_sizes * np.append(
            gradient, residuals.sum() + _sigmoid(lookahead[-1])
        )
        updated[:-1] = np.maximum(updated[:-1], 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
