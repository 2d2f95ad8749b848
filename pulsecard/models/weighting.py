"""Raking (iterative proportional fitting) to make responding visits representative of all visits.

A visit's weight is the product of one factor per weighting column. Visits with the same value in
every weighting column form a cell, and each fitting step is one Spark aggregation over the cells.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, year

from pulsecard.operators.classes import Classes, cached
from pulsecard.operators.tallies import row_count, sums
from pulsecard.plans.surveys import (
    get_visits,
    with_patient_demographics,
    with_responded_flag,
)
from pulsecard.sources.scratch import materialize
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

WEIGHTING_CLASS_COLUMNS = ("department_key", "birth_decade", "sex")


def raked_survey_weights(
    spark: SparkSession, source: WarehouseSource, *, sweeps: int = 30
) -> DataFrame:
    """Weight each responding visit to match the totals of all visits by department, age and sex.

    Each sweep iterates over the margins, rescaling every class's weights to sum to its visit count.
    """
    warehouse = Warehouse.open(spark, source)
    flagged_visits = with_responded_flag(get_visits(warehouse), warehouse["responses"])
    visits = materialize(
        with_patient_demographics(flagged_visits, warehouse["patients"])
        .withColumn("birth_decade", floor(year("birth_date") / 10))
        .select("account_key", *WEIGHTING_CLASS_COLUMNS, "responded"),
        "visits",
    )
    margins = [Classes.of(visits, name) for name in WEIGHTING_CLASS_COLUMNS]
    factors = [np.ones(len(margin)) for margin in margins]

    def with_class_indices(df: DataFrame) -> DataFrame:
        for margin in margins:
            df = margin.numbered(df)
        return df

    def build_weight_column() -> Column:
        return math.prod(map(Classes.pick, margins, factors))

    cells = visits.groupBy(*WEIGHTING_CLASS_COLUMNS).agg(
        row_count("visits"), *sums("responded")
    )
    with cached(materialize(with_class_indices(cells), "cells")) as cells:
        targets = [margin.sums(cells, col("visits")) for margin in margins]
        for margin, factor, target in (
            list(zip(margins, factors, targets, strict=True)) * sweeps
        ):
            weighted_totals = margin.sums(
                cells, build_weight_column() * col("responded")
            )
            factor *= np.divide(
                target,
                weighted_totals,
                out=np.ones_like(factor),
                where=weighted_totals > 0,
            )
    responding_visits = with_class_indices(visits.where(col("responded") == 1))
    return responding_visits.select(
        "account_key", build_weight_column().alias("weight")
    )
