"""Overwrite month partitions in a catalog table of answers, and use it as the report source."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.tallies import row_count, sums
from pulsecard.plans.scoring import (
    BUCKETED_SEGMENT_TABLE,
    MONTHLY_TABLE,
    get_survey_segments,
    with_age_segment,
)
from pulsecard.sources.answer_table import MONTH_COLUMN, AnswerTable
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

log = logging.getLogger(__name__)


def reload_months(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    table: str,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the incoming months in a catalog table of answers and return its control totals.

    The incoming batch is the source's ``responses``. Months with no rows in it are left unchanged.

    Args:
        buckets: Number of buckets per month partition, fixed at table creation.
        output: The table location; defaults to a folder under its database's location.
    """
    warehouse = Warehouse.open(spark, source)
    answer_table = AnswerTable(spark, table, output)
    answer_table.reload(warehouse["responses"], buckets)
    return compute_monthly_totals(with_answer_table(warehouse, answer_table))


def with_answer_table(warehouse: Warehouse, table: AnswerTable) -> Warehouse:
    """Return a warehouse that reads answers from the table, by month and without a shuffle.

    Each bucket is read by a single task. If a survey has skewed one bucket, the age join falls back
    to a regular shuffle, which can split the skewed partition.
    """
    if table.has_hot_bucket():
        log.warning("%s has a hot bucket, so its answers are shuffled", table.name)
        df = table.read_unbucketed()
        return warehouse.with_tables(
            responses=df.drop(MONTH_COLUMN), **{MONTHLY_TABLE: df}
        )
    df = table.read()
    bucketed_warehouse = warehouse.with_tables(
        responses=df.drop(MONTH_COLUMN), **{MONTHLY_TABLE: df}
    )
    return bucketed_warehouse.with_tables(
        **{BUCKETED_SEGMENT_TABLE: get_survey_segments(bucketed_warehouse)}
    )


def compute_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Count an answer table's rows, answers and surveys by month, fiscal year and age segment."""
    fiscal_years = warehouse["calendar"].select(
        col("day_date").alias("received_date"), "fiscal_year"
    )
    survey_counts = (
        warehouse[MONTHLY_TABLE]
        .join(broadcast_if_small(fiscal_years), "received_date", "left")
        .groupBy("survey_id", MONTH_COLUMN, "fiscal_year")
        .agg(row_count(), count("value").alias("answered"))
    )
    return (
        with_age_segment(survey_counts, warehouse)
        .groupBy(MONTH_COLUMN, "fiscal_year", "age_segment")
        .agg(*sums("row_count", "answered"), row_count("surveys"))
    )
