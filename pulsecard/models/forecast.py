"""Forecasting domain scores for the rest of the fiscal year."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, months_between, struct, when

from pulsecard.config import DEFAULT_RUN_DATE
from pulsecard.functions.answers import to_flag
from pulsecard.functions.dates import (
    DateWindow,
    resolve_run_date,
    first_of_month,
    fiscal_year_of,
)
from pulsecard.operators.tallies import FLAG_COLUMNS
from pulsecard.plans.scoring import placed_answers
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def score_forecast(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    run_date: date | None = DEFAULT_RUN_DATE,
    half_life_months: float = 12.0,
    prior_answers: float = 100.0,
) -> DataFrame:
    """Forecast top-box share by service line and domain, from the run date's month to year end.

    Only earlier months are used for fitting; later actuals are returned alongside the forecast.
    Monthly shares are too noisy to estimate a trend, so the forecast is constant: the service
    line's exponentially weighted share, shrunk towards the domain's share across all lines.

    Args:
        half_life_months: The age in months at which an answer's weight is halved.
        prior_answers: The weighted answer count at which a line's own share gets half the weight.
    """
    origin = first_of_month(resolve_run_date(run_date))
    horizon = DateWindow(origin, DateWindow.fiscal_year(fiscal_year_of(origin)).end)
    series_keys = ["service_line", "domain"]
    month = col("received_month")
    monthly_counts = (
        placed_answers(Warehouse.open(spark, source), segments=False)
        .in_a_domain()
        .where((col("answered") == 1) & (col("received_date") <= horizon.end))
        .tally([*series_keys, "received_month"], *FLAG_COLUMNS)
    )

    half_lives = months_between(lit(origin), month) / half_life_months
    weight = when(month < origin, F.pow(0.5, half_lives))
    series_totals = monthly_counts.groupBy(*series_keys).agg(
        *(F.sum(weight * col(name)).alias(f"past_{name}") for name in FLAG_COLUMNS),
        array(*map(_actual_counts_for_month, horizon.months())).alias("outcomes"),
    )

    top_box = col("past_top_box")
    answered = col("past_answered")
    domain_window = Window.partitionBy("domain")
    domain_share = F.sum(top_box).over(domain_window) / F.sum(answered).over(
        domain_window
    )
    return (
        series_totals.where(answered.isNotNull())
        .withColumn(
            "forecast",
            (top_box + prior_answers * domain_share) / (answered + prior_answers),
        )
        .select(*series_keys, "forecast", inline("outcomes"))
        .select(
            *series_keys,
            "forecast_month",
            "forecast",
            "actual_top_box",
            "actual_answered",
        )
    )


def _actual_counts_for_month(month: date) -> Column:
    """Build an aggregate of a series' actual counts for one month, 0 if the month has no data."""
    in_month = to_flag(col("received_month") == month)
    actuals = (
        F.sum(in_month * col(name)).alias(f"actual_{name}") for name in FLAG_COLUMNS
    )
    return struct(lit(month).alias("forecast_month"), *actuals)
