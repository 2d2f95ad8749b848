"""Linear models of the overall rating, fitted from means and covariances."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, col, covar_pop, log, pandas_udf, struct

from pulsecard.functions.answers import rating_to_points
from pulsecard.operators.tallies import row_count, ensure_total_row
from pulsecard.plans.surveys import (
    MAX_PLAUSIBLE_AGE,
    rated_visits,
    rating_column_name,
    section_mean_columns,
    survey_wide_table,
    with_patient_demographics,
)
from pulsecard.sources.scratch import materialize
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def key_driver_regression(
    spark: SparkSession, source: WarehouseSource, *, ridge: float = 1.0
) -> DataFrame:
    """Estimate each survey section's contribution to the overall rating, per department.

    Each row is a ridge regression of the overall rating on the sections' mean ratings, with an
    unpenalized intercept. The row with a null department covers all departments.
    """
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    sections = list(program.sections)
    overall_col = rating_column_name(program.overall_question)
    surveys = survey_wide_table(spark, warehouse).select(
        "department_key", *section_mean_columns(program, sections), overall_col
    )
    output_cols = ["intercept", *sections, "rmse"]

    @pandas_udf("array<double>")
    def fit_ridge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        def solve(
            count: int, means: np.ndarray, flat_covariances: np.ndarray
        ) -> list[float]:
            covariances = flat_covariances.reshape(len(means), len(means))
            penalty = np.eye(len(means) - 1) * ridge / count
            slopes = np.linalg.solve(
                covariances[:-1, :-1] + penalty, covariances[:-1, -1]
            )
            residual_weights = np.append(-slopes, 1.0)
            rmse = np.sqrt(max(residual_weights @ covariances @ residual_weights, 0.0))
            return [residual_weights @ means, *slopes, rmse]

        for batch in batches:
            yield pd.Series([solve(*row) for row in batch.itertuples(index=False)])

    fitted = _compute_moments(surveys.dropna(), [*sections, overall_col]).withColumn(
        "fit", fit_ridge(struct("count", "means", "covariances"))
    )
    models = fitted.select(
        "department_key",
        col("count").alias("surveys"),
        *(col("fit")[index].alias(name) for index, name in enumerate(output_cols)),
    )
    return ensure_total_row(models, "department_key", "surveys")


def case_mix_adjusted_scores(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute each department's observed, expected and case-mix-adjusted overall score.

    One least-squares model over all visits predicts the score from age, length of stay and sex.
    The adjusted score is the grand mean plus the department's observed minus expected score.
    """
    variables = ["age", "log_stay", "is_female", "score"]
    moments = materialize(
        _compute_moments(
            _get_eligible_visits(Warehouse.open(spark, source)), variables
        ),
        "mix",
    )
    is_total = col("department_key").isNull()
    means = col("means")
    grand_means, slopes = _fit_least_squares(
        moments.where(is_total).first(), len(variables)
    )
    case_mix_effect = sum(
        (means[index] - grand_means[index]) * slope
        for index, slope in enumerate(slopes)
    )
    observed = means[len(slopes)]
    return moments.where(~is_total).select(
        "department_key",
        col("count").alias("visits"),
        observed.alias("observed_mean"),
        (case_mix_effect + grand_means[-1]).alias("expected_mean"),
        (observed - case_mix_effect).alias("adjusted_mean"),
    )


def _compute_moments(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute ``count``, ``means`` and flattened ``covariances`` per department and overall.

    The overall row has a null ``department_key``.
    """
    covariances = [covar_pop(*sorted((a, b))) for a in variables for b in variables]
    return df.rollup("department_key").agg(
        row_count("count"),
        array(*map(avg, variables)).alias("means"),
        array(*covariances).alias("covariances"),
    )


def _fit_least_squares(
    moments: Row | None, num_variables: int
) -> tuple[list[float], list[float]]:
    """Regress the last variable on the others and return the means and slopes.

    Predictors are standardized first, so that constant or collinear ones can be dropped without
    also dropping those that merely have a small scale.
    """
    if moments is None:
        return [0.0] * num_variables, [0.0] * (num_variables - 1)
    covariances = np.reshape(moments["covariances"], (num_variables, num_variables))
    stddevs = np.sqrt(np.diag(covariances)[:-1])
    stddevs[stddevs == 0] = 1.0
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    scaled_slopes = np.linalg.lstsq(
        correlations, covariances[:-1, -1] / stddevs, rcond=1e-12
    )[0]
    return moments["means"], (scaled_slopes / stddevs).tolist()


def _get_eligible_visits(warehouse: Warehouse) -> DataFrame:
    """Return visits with an overall rating, a department, and a plausible age and length of stay."""
    visits = (
        rated_visits(warehouse)
        .where(col("stay_minutes") > 0)
        .dropna(subset="department_key")
    )
    return (
        with_patient_demographics(visits, warehouse["patients"])
        .where(col("age").between(0, MAX_PLAUSIBLE_AGE))
        .withColumns(
            {
                "log_stay": log("stay_minutes"),
                "is_female": col("sex").eqNullSafe("F").cast("int"),
                "score": rating_to_points(col("rating")),
            }
        )
    )
