"""Survey volumes, response rates and return lags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, percentile_approx

from pulsecard.config import DEFAULT_RUN_DATE
from pulsecard.functions.dates import month_start
from pulsecard.functions.statistics import share
from pulsecard.operators.calendar import cross_join_days, filter_calendar_to_window
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.tallies import row_count, sums, ensure_total_row
from pulsecard.plans.dashboard.feed import resolve_dashboard_window
from pulsecard.plans.scoring import filter_reportable
from pulsecard.plans.surveys import return_lags, get_visits, with_responded_flag
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

LAG_PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_dual_calendar_volume(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    run_date: date | None = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Count surveys per department and day of the dashboard window, by received and discharge date.

    Days without surveys are zero-filled. As in the feed, only surveys received in the window count.
    """
    warehouse = Warehouse.open(spark, source)
    window = resolve_dashboard_window(warehouse.program, run_date)
    count_aliases = {
        "received_date": "surveys_received",
        "discharge_date": "surveys_discharged",
    }
    surveys = (
        filter_reportable(warehouse, warehouse["responses"], window)
        .where(col("department_key").isNotNull())
        .select("department_key", "survey_id", *count_aliases)
        .distinct()
    )
    daily_counts = (
        surveys.unpivot(
            ["department_key", "survey_id"], list(count_aliases), "axis", "day_date"
        )
        .distinct()
        .groupBy("department_key", "day_date")
        .agg(
            *(
                count_if(col("axis") == date_col).alias(name)
                for date_col, name in count_aliases.items()
            )
        )
    )
    return (
        cross_join_days(surveys.select("department_key").distinct(), window)
        .join(
            broadcast_if_small(
                filter_calendar_to_window(warehouse["calendar"], window)
            ),
            "day_date",
        )
        .join(daily_counts, ["department_key", "day_date"], "left")
        .select("department_key", "day_date", "fiscal_year", *count_aliases.values())
        .fillna(0)
    )


def response_rate(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute the share of visits with a returned survey, per department and discharge month."""
    warehouse = Warehouse.open(spark, source)
    return (
        with_responded_flag(get_visits(warehouse), warehouse["responses"])
        .groupBy(
            "department_key", month_start("discharge_date").alias("discharge_month")
        )
        .agg(row_count("visits"), *sums("responded"))
        .withColumn("rate", share("responded", "visits"))
    )


def return_lag_triangle(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute cumulative survey returns by discharge month and lag week to assess completeness."""
    weekly_counts = (
        return_lags(Warehouse.open(spark, source))
        .groupBy(
            month_start("discharge_date").alias("discharge_month"),
            floor(col("lag_days") / 7).cast("int").alias("lag_weeks"),
        )
        .agg(row_count("surveys"))
    )
    by_month = Window.partitionBy("discharge_month")
    return (
        weekly_counts.withColumn(
            "surveys_so_far", F.sum("surveys").over(by_month.orderBy("lag_weeks"))
        )
        .withColumn("in_the_end", F.sum("surveys").over(by_month))
        .withColumn("share_so_far", share("surveys_so_far", "in_the_end"))
        .drop("in_the_end")
    )


def approx_return_lag_quantiles(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Compute approximate quantiles of the survey return lag in days, per department.

    The row with a null department is the grand total. Each task reduces its surveys to a
    small mergeable sketch, so a department's lags are never collected in a single partition.
    """
    lags = return_lags(Warehouse.open(spark, source)).dropna(subset="department_key")
    probabilities = [percentile / 100 for percentile in LAG_PERCENTILES]
    estimates = lags.rollup("department_key").agg(
        row_count("surveys"),
        percentile_approx("lag_days", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("lag_days").alias("max_days"),
    )
    quantile_cols = [
        col("quantiles")[index].alias(f"p{percentile}_days")
        for index, percentile in enumerate(LAG_PERCENTILES)
    ]
    estimates = estimates.select(
        "department_key", "surveys", *quantile_cols, "max_days"
    )
    return ensure_total_row(estimates, "department_key", "surveys")
