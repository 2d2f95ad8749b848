"""Imputation of missing ratings.

A survey's ratings are modeled as one draw from a multivariate normal distribution. The means and
covariances are estimated in a single pass over the surveys, and each missing rating is imputed
with its conditional mean given the observed ratings.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, pmod, when

from pulsecard.functions.answers import MIDDLE_RATING, RATINGS
from pulsecard.operators.moments import compute_pairwise_sums
from pulsecard.operators.sizes import collect_summary
from pulsecard.plans.surveys import rating_column_name, survey_wide_table
from pulsecard.sources.scratch import materialize
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

# Number of surveys above which a question's own estimate outweighs the pooled estimate.
_MEAN_PRIOR_WEIGHT = 20
_COVARIANCE_PRIOR_WEIGHT = 500

# Pairwise covariances come from different surveys, so the matrix may not be positive definite.
# Its eigenvalues are floored at this fraction of the variance not shared between questions.
_VARIANCE_FLOOR = 0.5


def missing_rating_imputation(
    spark: SparkSession, source: WarehouseSource, *, hold_back_every: int = 10
) -> DataFrame:
    """Predict every missing rating, plus a holdout set of observed ratings for evaluation.

    A rating is held out from both fitting and prediction inputs if its survey and question ids
    sum to a multiple of ``hold_back_every``. Its true value is returned in ``actual``.
    """
    warehouse = Warehouse.open(spark, source)
    questions = warehouse.program.rating_questions
    rating_cols = [rating_column_name(question) for question in questions]
    wide_df = survey_wide_table(spark, warehouse)
    surveys = materialize(wide_df.select("survey_id", *rating_cols), "ratings")
    fold = pmod("survey_id", hold_back_every)
    masked_cols = [
        when(fold != -question % hold_back_every, col(name)).alias(f"visible_{name}")
        for question, name in zip(questions, rating_cols, strict=True)
    ]
    pairwise_sums = collect_summary(
        compute_pairwise_sums(surveys.select(masked_cols)), len(questions) ** 2
    )
    means, precision = fit_ratings_model(pairwise_sums, len(questions))
    return _predict_missing_ratings(
        surveys.select("survey_id", *rating_cols, *masked_cols),
        questions,
        means,
        precision,
    )


def fit_ratings_model(
    pairwise_sums: Sequence[Row], num_questions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the question means and inverse covariance matrix from pairwise sums.

    Each estimate is shrunk towards the pooled estimate, more strongly for smaller samples.
    """
    counts, scatter = np.zeros((2, num_questions, num_questions))
    totals = np.zeros(num_questions)
    for pair in pairwise_sums:
        if pair.pairs:
            symmetric_idx = [pair.first, pair.second], [pair.second, pair.first]
            counts[symmetric_idx] = pair.pairs
            scatter[symmetric_idx] = pair.sum_xy - pair.sum_x * pair.sum_y / pair.pairs
        if pair.first == pair.second:
            totals[pair.first] = pair.sum_x

    rating_counts = np.diag(counts)
    pooled_mean = (
        totals.sum() / rating_counts.sum() if rating_counts.any() else MIDDLE_RATING
    )
    means = (totals + _MEAN_PRIOR_WEIGHT * pooled_mean) / (
        rating_counts + _MEAN_PRIOR_WEIGHT
    )

    is_diagonal = np.eye(num_questions, dtype=bool)
    pooled_var = scatter[is_diagonal].sum() / max(counts[is_diagonal].sum(), 1)
    pooled_cov = scatter[~is_diagonal].sum() / max(counts[~is_diagonal].sum(), 1)
    prior = np.where(is_diagonal, pooled_var, pooled_cov)
    covariances = (scatter + _COVARIANCE_PRIOR_WEIGHT * prior) / (
        counts + _COVARIANCE_PRIOR_WEIGHT
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    eigenvalues = np.maximum(
        eigenvalues, max(_VARIANCE_FLOOR * (pooled_var - pooled_cov), 1e-3)
    )
    return means, (eigenvectors / eigenvalues) @ eigenvectors.T


def _predict_missing_ratings(
    surveys: DataFrame,
    questions: Sequence[int],
    means: np.ndarray,
    precision: np.ndarray,
) -> DataFrame:
    """Return one prediction row per missing or held-out rating.

    ``surveys`` must contain ``survey_id``, the original ratings and the masked ratings, in order.
    """
    question_ids = np.array(questions, dtype=np.int64)
    min_rating = RATINGS[0]
    max_rating = RATINGS[-1]

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratings = (
                batch.drop_columns("survey_id").to_tensor(null_to_nan=True).to_numpy()
            )
            actual, masked = np.hsplit(ratings, 2)
            is_missing = np.isnan(masked)
            rhs = np.where(is_missing, 0.0, masked - means) @ precision
            predicted = np.zeros(is_missing.shape)
            # Batch surveys by missing count, so their same-sized systems are solved in one call.
            missing_counts = is_missing.sum(axis=1)
            for count in np.unique(missing_counts[missing_counts > 0]):
                row_idx = np.flatnonzero(missing_counts == count)[:, None]
                missing_idx = np.nonzero(is_missing[row_idx[:, 0]])[1].reshape(
                    -1, count
                )
                precision_blocks = precision[
                    missing_idx[:, :, None], missing_idx[:, None, :]
                ]
                shift = np.linalg.solve(
                    precision_blocks, rhs[row_idx, missing_idx][..., None]
                )[..., 0]
                predicted[row_idx, missing_idx] = means[missing_idx] - shift
            survey_idx, question_idx = np.nonzero(is_missing)
            yield pa.record_batch(
                {
                    "survey_id": batch["survey_id"].take(survey_idx),
                    "question_id": question_ids[question_idx],
                    "actual": pa.array(actual[is_missing], from_pandas=True).cast(
                        pa.int32()
                    ),
                    "predicted": predicted[is_missing].clip(min_rating, max_rating),
                }
            )

    schema = "survey_id bigint, question_id bigint, actual int, predicted double"
    return surveys.mapInArrow(impute_batches, schema)
