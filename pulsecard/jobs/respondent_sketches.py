"""Approximate distinct respondent counts at any grain from compact stored sketches.

Exact distinct survey counts must be recomputed from the answers for every new grouping. A
HyperLogLog sketch per month, department and question takes at most a few kilobytes, and any set of
sketches can be merged into an estimate that counts each survey once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from pulsecard.functions.labels import resolve_department_key
from pulsecard.operators.calendar import with_received_day
from pulsecard.operators.tallies import row_count, sums
from pulsecard.sources.published import publish
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

CUBE_DIMENSIONS = ("fiscal_year", "department_key", "question_id")

# Log2 of the register count. Gives a standard error of 0.8%, and a full sketch takes 8 KB.
_HLL_PRECISION = 14


def approx_respondents_rollup(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Estimate respondents over a cube of year, department and question; null marks a subtotal."""
    sketches = build_monthly_sketches(Warehouse.open(spark, source))
    return roll_up_sketches(
        publish(sketches, resolve_output_folder(spark, output) / "respondent_sketches")
    )


def build_monthly_sketches(warehouse: Warehouse) -> DataFrame:
    """Count answered rows and build a survey ID sketch per month, department and question."""
    answered_df = warehouse["responses"].dropna(
        subset=["value", "question_id", "department_key"]
    )
    return (
        with_received_day(answered_df, warehouse["calendar"])
        .withColumn("department_key", resolve_department_key(warehouse.program))
        .groupBy("received_month", *CUBE_DIMENSIONS)
        .agg(
            row_count("answer_rows"),
            hll_sketch_agg("survey_id", _HLL_PRECISION).alias("surveys"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches by fiscal year, then cube them over :data:`CUBE_DIMENSIONS`."""
    merge_aggs = [*sums("answer_rows"), hll_union_agg("surveys").alias("surveys")]
    return (
        sketches.groupBy(*CUBE_DIMENSIONS)
        .agg(*merge_aggs)
        .cube(*CUBE_DIMENSIONS)
        .agg(*merge_aggs)
        .select(
            *CUBE_DIMENSIONS,
            "answer_rows",
            hll_sketch_estimate("surveys").alias("respondents")
        )
    )
