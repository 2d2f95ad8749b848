"""Sampling uncertainty of scores: control charts and bootstrap confidence intervals."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sqrt, when

from pulsecard.functions.answers import TOP_RATING
from pulsecard.functions.dates import month_start
from pulsecard.operators.tallies import FLAG_COLUMNS, row_count
from pulsecard.plans.scoring import placed_answers
from pulsecard.plans.surveys import rating_column_name, survey_wide_table
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

# Keeps floating-point error from flagging a month that lies exactly on a control limit.
_LIMIT_TOLERANCE = 1e-9


def top_box_control_chart(
    spark: SparkSession, source: WarehouseSource, *, sigmas: float = 3.0
) -> DataFrame:
    """Build a p-chart of each department's monthly top-box share for the overall rating.

    A month is flagged if it deviates from the department's long-run share by more than ``sigmas``
    standard errors, given that month's sample size.
    """
    warehouse = Warehouse.open(spark, source)
    overall_col = rating_column_name(warehouse.program.overall_question)
    monthly_counts = (
        survey_wide_table(spark, warehouse)
        .dropna(subset=[overall_col, "received_date", "department_key"])
        .groupBy("department_key", month_start("received_date").alias("received_month"))
        .agg(
            row_count("surveys"),
            count_if(col(overall_col) == TOP_RATING).alias("top_box"),
        )
    )
    department_window = Window.partitionBy("department_key")
    surveys = col("surveys")
    center = col("center")
    deviation = col("share") - center
    limit = sigmas * col("sigma") + _LIMIT_TOLERANCE
    signal = (
        when(deviation > limit, "high")
        .when(deviation < -limit, "low")
        .otherwise("none")
    )
    return (
        monthly_counts.withColumn("share", col("top_box") / surveys)
        .withColumn(
            "center",
            F.sum("top_box").over(department_window)
            / F.sum(surveys).over(department_window),
        )
        .withColumn("sigma", sqrt(center * (1 - center) / surveys))
        .withColumn("signal", signal)
        .drop("top_box")
    )


def bootstrap_score_intervals(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    resamples: int = 2000,
    seed: int = 0
) -> DataFrame:
    """Compute 95% confidence intervals for yearly top-box shares with a survey-level bootstrap.

    A respondent's answers are correlated, so treating them as independent would make the
    intervals too narrow. Surveys with the same top-box and answered counts are interchangeable,
    so sampling with replacement equals one multinomial draw over a histogram of those counts.
    Only that small histogram is sent to a group's task, so the cost is independent of group size.
    """
    group_keys = ["fiscal_year", "service_line", "domain"]
    answers = placed_answers(
        Warehouse.open(spark, source), segments=False
    ).in_a_domain()
    surveys = answers.where(col("answered") == 1).tally(
        [*group_keys, "survey_id"], *FLAG_COLUMNS
    )
    histogram = surveys.groupBy(*group_keys, *FLAG_COLUMNS).agg(row_count("surveys"))

    def bootstrap_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values(["top_box", "answered"])
        top_box, answered, counts = (
            sorted_pdf[["top_box", "answered", "surveys"]].to_numpy().T
        )
        rng = np.random.default_rng(
            [seed, zlib.crc32("|".join(map(str, key)).encode())]
        )
        draws = rng.multinomial(counts.sum(), counts / counts.sum(), resamples)
        bounds = np.quantile((draws @ top_box) / (draws @ answered), [0.025, 0.975])
        observed = (counts @ top_box) / (counts @ answered)
        return pd.DataFrame([(*key, counts.sum(), observed, *bounds)])

    return histogram.groupBy(*group_keys).applyInPandas(
        bootstrap_group,
        "fiscal_year int, service_line string, domain string, "
        "respondents bigint, share double, lower_bound double, upper_bound double",
    )
