"""Survey completeness and warehouse load latency metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
)

from pulsecard.functions.answers import count_non_null
from pulsecard.functions.dates import month_start
from pulsecard.functions.statistics import share
from pulsecard.operators.calendar import with_received_day
from pulsecard.operators.tallies import row_count
from pulsecard.plans.surveys import (
    rating_column_name,
    rating_columns,
    survey_wide_table,
)
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def question_skip_rates(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute the share of surveys with no valid rating, per fiscal year and question.

    A skipped question often has no row at all, so this cannot be derived from the ``answered`` flag.
    """
    warehouse = Warehouse.open(spark, source)
    rated_counts = [
        struct(
            lit(question_id).cast("bigint").alias("question_id"),
            count(rating_column_name(question_id)).alias("rated"),
        )
        for question_id in warehouse.program.rating_questions
    ]
    return (
        with_received_day(survey_wide_table(spark, warehouse), warehouse["calendar"])
        .groupBy("fiscal_year")
        .agg(row_count("surveys"), array(*rated_counts).alias("questions"))
        .select("fiscal_year", inline("questions"), "surveys")
        .withColumn("skipped", col("surveys") - col("rated"))
        .withColumn("skip_rate", share("skipped", "surveys"))
        .drop("rated")
    )


def straight_lining_rates(
    spark: SparkSession, source: WarehouseSource, *, min_ratings: int = 10
) -> DataFrame:
    """Compute the share of surveys whose ratings are all identical, per fiscal year and department.

    An outlier rate may mean that a department's score reflects how the survey is administered.

    Args:
        min_ratings: Surveys with fewer ratings are excluded, as their ratings can match by chance.
    """
    warehouse = Warehouse.open(spark, source)
    rating_cols = rating_columns(warehouse.program.rating_questions)
    is_straight_lined = array_min(array(*rating_cols)) == array_max(array(*rating_cols))
    return (
        with_received_day(survey_wide_table(spark, warehouse), warehouse["calendar"])
        .where(count_non_null(rating_cols) >= min_ratings)
        .groupBy("fiscal_year", "department_key")
        .agg(row_count("surveys"), count_if(is_straight_lined).alias("straight_lined"))
        .withColumn("rate", share("straight_lined", "surveys"))
    )


def load_latency(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count each month's answer rows loaded within 1, 7 and 30 days of receipt.

    This shows how long to wait for late-arriving data before treating a month's scores as final.
    """
    latency_days = datediff(col("loaded_at").cast("date"), "received_date")
    thresholds = {"within_a_day": 1, "within_a_week": 7, "within_30_days": 30}
    return (
        Warehouse.open(spark, source)["responses"]
        .where(col("received_date").isNotNull())
        .groupBy(month_start("received_date").alias("received_month"))
        .agg(
            row_count(),
            *(
                count_if(latency_days <= max_days).alias(name)
                for name, max_days in thresholds.items()
            ),
            F.max(latency_days).alias("longest_days"),
        )
    )
