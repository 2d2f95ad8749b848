"""Monthly goal attainment by department."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, row_number, when

from pulsecard.config import ALL_AGES
from pulsecard.operators.goals import with_goal_met
from pulsecard.operators.segments import with_all_ages_totals
from pulsecard.operators.tallies import FLAG_COLUMNS, sums
from pulsecard.plans.scoring import placed_answers
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def goal_attainment_year_to_date(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Compare each department's fiscal year-to-date score with its goal at each month end."""
    warehouse = Warehouse.open(spark, source)
    keys = ["fiscal_year", "department_key", "age_segment", "domain"]
    appearances_df = (
        placed_answers(warehouse)
        .in_a_domain()
        .tally_appearances(keys, "received_month")
    )
    new_respondents = when(col("last_seen").isNull(), col("respondents")).alias(
        "respondents"
    )
    monthly_df = with_all_ages_totals(
        appearances_df.select(*keys, "received_month", new_respondents, *FLAG_COLUMNS),
        [*keys, "received_month"],
    ).dropna(subset="age_segment")
    ytd_window = Window.partitionBy(*keys).orderBy("received_month")
    running_totals = {
        name: F.sum(name).over(ytd_window) for name in ("respondents", *FLAG_COLUMNS)
    }
    return with_goal_met(monthly_df.withColumns(running_totals), warehouse["goals"])


def below_goal_streaks(
    spark: SparkSession, source: WarehouseSource, *, min_months: int = 2
) -> DataFrame:
    """Find streaks of consecutive months in which a department missed a domain's all-ages goal.

    A month with no answers or no goal ends a streak; a fiscal year boundary does not.
    """
    warehouse = Warehouse.open(spark, source)
    series_keys = ["department_key", "domain"]
    answers = placed_answers(warehouse, segments=False).in_a_domain()
    monthly_df = answers.tally(
        [*series_keys, "fiscal_year", "received_month"], *FLAG_COLUMNS
    ).dropna()
    monthly_df = with_goal_met(
        monthly_df.withColumn("age_segment", lit(ALL_AGES)), warehouse["goals"]
    )
    # Gaps and islands: subtracting the row number from each missed month gives one date per streak.
    row_num = row_number().over(
        Window.partitionBy(*series_keys).orderBy("received_month")
    )
    return (
        monthly_df.where(~col("met"))
        .withColumn("run", add_months("received_month", -row_num))
        .groupBy(*series_keys, "run")
        .agg(
            F.min("received_month").alias("first_month"),
            F.max("received_month").alias("last_month"),
            count("*").cast("int").alias("months"),
            *sums(*FLAG_COLUMNS),
        )
        .where(col("months") >= min_months)
        .drop("run")
    )
