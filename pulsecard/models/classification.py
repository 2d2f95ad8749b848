"""Logistic regression models that are trained on one period, saved, and used to score a later one.

Models are fitted with MLlib and saved as a table of terms and coefficients, so analysts can
inspect them and scoring is a plain column expression.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, log, upper, when

from pulsecard.config import DEFAULT_FISCAL_YEAR, SurveyProgram
from pulsecard.functions.answers import (
    MIDDLE_RATING,
    TOP_RATING,
    to_flag,
    mean_non_null,
)
from pulsecard.functions.dates import DateWindow
from pulsecard.functions.statistics import clamp
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.plans.surveys import (
    MAX_PLAUSIBLE_AGE,
    rating_column_name,
    rating_columns,
    survey_wide_table,
    get_visits,
    with_patient_demographics,
    with_responded_flag,
)
from pulsecard.sources.files import Location
from pulsecard.sources.published import PublishedTable, publish
from pulsecard.sources.schemas import create_inline_table
from pulsecard.sources.scratch import materialize, resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

_INTERCEPT = "(intercept)"

# Minimal L2 regularization to keep coefficients finite when a small sample is perfectly separable.
_RIDGE_PENALTY = 1e-3

# Corresponds to a prior standard deviation of 0.1 log-odds for the department offsets.
_DEPARTMENT_PRIOR_PRECISION = 100.0

_TYPICAL_STAY_MINUTES = 180


def recommend_top_box_model(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Predict each survey's probability of a top-box recommendation from its specific ratings.

    The model is trained on surveys received before ``fiscal_year`` and scores all later ones.
    """
    warehouse = Warehouse.open(spark, source)
    recommend_col = rating_column_name(warehouse.program.recommend_question)
    features = _build_rating_features(warehouse.program)
    surveys = materialize(
        survey_wide_table(spark, warehouse)
        .dropna(subset=[recommend_col, "received_date"])
        .withColumns({"label": to_flag(col(recommend_col) == TOP_RATING), **features})
        .select("survey_id", "received_date", "label", *features),
        "features",
    )
    is_training = col("received_date") < DateWindow.fiscal_year(fiscal_year).start
    model_dir = resolve_output_folder(spark, output) / "recommend_model"
    train(surveys.where(is_training), "label", list(features), model_dir)
    probability = _sigmoid(load_linear_predictor(model_dir)).alias("probability")
    return surveys.where(~is_training).select("survey_id", "label", probability)


def response_propensity(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Predict the response probability of each visit in a fiscal year, training on earlier visits.

    A logistic regression is fitted on age, sex and length of stay. Each department then gets an
    offset fitted to the residuals, shrunk towards zero to avoid overfitting small departments.
    """
    warehouse = Warehouse.open(spark, source)
    output_dir = resolve_output_folder(spark, output)
    year_window = DateWindow.fiscal_year(fiscal_year)
    features = _build_visit_features(warehouse.program)
    visits = get_visits(warehouse).where(col("discharge_date") <= year_window.end)
    features_df = materialize(
        with_patient_demographics(
            with_responded_flag(visits, warehouse["responses"]), warehouse["patients"]
        )
        .withColumns(features)
        .select(
            "account_key", "discharge_date", "department_key", "responded", *features
        ),
        "features",
    )
    train_df = features_df.where(col("discharge_date") < year_window.start)
    train(train_df, "responded", list(features), output_dir / "propensity_model")

    log_odds = load_linear_predictor(output_dir / "propensity_model")
    fitted = _sigmoid(log_odds)
    posterior_precision = F.sum(fitted * (1 - fitted)) + _DEPARTMENT_PRIOR_PRECISION
    offset = (F.sum(col("responded") - fitted) / posterior_precision).alias("offset")
    offsets = publish(
        train_df.groupBy("department_key").agg(offset),
        output_dir / "propensity_offsets",
    )

    probability = _sigmoid(log_odds + coalesce("offset", lit(0.0)))
    return (
        features_df.where(year_window.holds("discharge_date"))
        .join(broadcast_if_small(offsets), "department_key", "left")
        .select("account_key", "responded", probability.alias("probability"))
    )


def train(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], model_dir: Location
) -> None:
    """Fit and save a logistic regression, imputing null features with 0."""
    spark = df.sparkSession
    feature_array = array(
        *(coalesce(col(name).cast("double"), lit(0.0)) for name in feature_cols)
    )
    observed = df.select(col(label_col).cast("double"), feature_array, lit(1.0))
    # A half-weight pseudo-observation per class keeps the fit defined on empty or single-class data.
    zero_features = lit([0.0] * len(feature_cols))
    prior = spark.range(0, 2, 1, 1).select(
        col("id").cast("double"), zero_features, lit(0.5)
    )
    train_df = observed.union(prior).toDF("label", "features", "weight")
    model = LogisticRegression(weightCol="weight", regParam=_RIDGE_PENALTY).fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    terms = zip(
        [_INTERCEPT, *feature_cols], [model.intercept, *model.coefficients], strict=True
    )
    coefficients_df = create_inline_table(
        spark, terms, {"term": "string", "coefficient": "double"}
    )
    PublishedTable(model_dir).overwrite(coefficients_df)


def load_linear_predictor(model_dir: Location) -> Column:
    """Load a saved model as a log-odds expression over the columns named by its terms."""
    coefficients = dict(PublishedTable(model_dir).read().collect())
    intercept = lit(coefficients.pop(_INTERCEPT))
    terms = (
        coalesce(name, lit(0.0)) * value for name, value in sorted(coefficients.items())
    )
    return sum(terms, intercept)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _build_rating_features(program: SurveyProgram) -> dict[str, Column]:
    """Build the centered mean rating, the top-box share and each section's gap from the mean."""
    ratings = rating_columns(program.specific_questions)
    mean_rating = mean_non_null(ratings)
    return {
        "level": mean_rating - MIDDLE_RATING,
        "top_box_share": mean_non_null(
            [(rating == TOP_RATING).cast("int") for rating in ratings]
        ),
        **{
            f"{section}_gap": mean_non_null(rating_columns(questions)) - mean_rating
            for section, questions in program.sections.items()
        },
    }


def _build_visit_features(program: SurveyProgram) -> dict[str, Column]:
    """Build visit features, with implausible values set to null and a missing-age indicator."""
    age = when(col("age").between(0, MAX_PLAUSIBLE_AGE), col("age"))
    log_stay_ratio = log(col("stay_minutes") / _TYPICAL_STAY_MINUTES)
    return {
        "age_years": age,
        "years_as_adult": when(age > program.adult_age, age - program.adult_age),
        "age_unknown": to_flag(age.isNull()),
        "female": to_flag(upper("sex") == "F"),
        "log_stay": when(col("stay_minutes") > 0, clamp(log_stay_ratio, -4.0, 4.0)),
    }
