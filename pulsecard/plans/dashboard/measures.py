"""Dashboard metrics derived from the feed: mean scores, distributions and scores by date axis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, concat, explode, lit, when

from pulsecard.config import DEFAULT_RUN_DATE
from pulsecard.functions.answers import (
    RATINGS,
    is_question_in,
    to_flag,
    is_rating,
    sum_non_null,
)
from pulsecard.functions.dates import month_start
from pulsecard.operators.answer_sets import RESPONDENTS, ROW_COUNT
from pulsecard.operators.calendar import filter_calendar_to_window, with_day_if_listed
from pulsecard.operators.goals import get_highest_goals, with_overall_goal
from pulsecard.operators.segments import with_all_ages_totals
from pulsecard.operators.tallies import FLAG_COLUMNS, row_count, sums, with_score
from pulsecard.plans.dashboard.feed import resolve_dashboard_window
from pulsecard.plans.scoring import (
    get_distinct_answers,
    filter_program_ratings,
    filter_reportable,
    scored_answers,
)
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def domain_mean_scores(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute monthly mean scores (0 to 100) per segment and domain, excluding custom questions.

    Ratings are averaged per survey first, so respondents are weighted equally regardless of how
    many questions they answered.
    """
    warehouse = Warehouse.open(spark, source)
    keys = ["received_month", "age_segment", "domain"]
    totals_df = (
        _compute_survey_means(warehouse, keys)
        .groupBy(*keys)
        .agg(row_count("respondents"), *sums("ratings", "points"))
    )
    mean = col("points") / col("respondents")
    return (
        with_all_ages_totals(totals_df, keys)
        .withColumn("mean_score", mean)
        .drop("points")
    )


def overall_mean_vs_goal(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute each segment's monthly mean across domains, scaled to 0-1 and joined to its goal.

    Domains are weighted equally within a survey, and surveys are weighted equally within a month.
    """
    warehouse = Warehouse.open(spark, source)
    keys = ["fiscal_year", "received_month", "age_segment"]
    totals_df = (
        _compute_survey_means(warehouse, [*keys, "domain"])
        .groupBy(*keys, "survey_id")
        .agg(avg("points").alias("points"))
        .groupBy(*keys)
        .agg(row_count("respondents"), *sums("points"))
    )
    mean = col("points") / col("respondents") / 100
    means_df = (
        with_all_ages_totals(totals_df, keys)
        .withColumn("overall_mean", mean)
        .drop("points")
    )
    return with_overall_goal(means_df, get_highest_goals(warehouse["goals"]))


def scores_by_date_basis(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    run_date: date | None = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compute monthly domain scores by received date and by discharge date within the dashboard window."""
    warehouse = Warehouse.open(spark, source)
    window = resolve_dashboard_window(warehouse.program, run_date)
    days_df = filter_calendar_to_window(warehouse["calendar"], window)
    is_received_basis = col("date_basis") == "received"
    basis_date = when(is_received_basis, col("received_date")).otherwise(
        col("discharge_day")
    )
    keys = ["date_basis", "month_start", "age_segment", "domain"]
    counts_df = (
        scored_answers(warehouse, window)
        .in_a_domain()
        .transform(with_day_if_listed, "discharge_date", days_df, "discharge_day")
        .with_columns(date_basis=explode(lit(["received", "discharged"])))
        .where(basis_date.isNotNull())
        .with_columns(month_start=month_start(basis_date))
        .tally(keys, RESPONDENTS, *FLAG_COLUMNS)
    )
    return with_score(with_all_ages_totals(counts_df, keys))


def answer_distribution(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute each question's five-point rating distribution and median, per fiscal year and segment."""
    warehouse = Warehouse.open(spark, source)
    keys = ["fiscal_year", "age_segment", "question_id"]
    value = col("value")
    categories = [
        *(f"rated_{rating}" for rating in RATINGS),
        "unanswered",
        "other_values",
    ]
    category = (
        when(is_rating(value), concat(lit("rated_"), value))
        .when(value.isNull(), "unanswered")
        .otherwise("other_values")
    )
    responses_df = filter_reportable(
        warehouse, filter_program_ratings(warehouse["responses"], warehouse.program)
    )
    counts_df = (
        get_distinct_answers(warehouse, responses_df, ["fiscal_year"])
        .with_columns(kind=category)
        .tally([*keys, "kind"], ROW_COUNT)
        .withColumns(
            {name: to_flag(col("kind") == name) * col(ROW_COUNT) for name in categories}
        )
        .select(*keys, *categories)
    )
    rating_counts = [col(f"rated_{rating}") for rating in RATINGS]
    total_rated = sum_non_null(rating_counts)
    median_candidates = [
        when(2 * sum_non_null(rating_counts[:rating]) >= total_rated, rating)
        for rating in RATINGS
    ]
    median = when(total_rated > 0, coalesce(*median_candidates))
    return with_all_ages_totals(counts_df, keys).withColumn("median_rating", median)


def _compute_survey_means(warehouse: Warehouse, keys: Sequence[str]) -> DataFrame:
    """Count valid standard-question ``ratings`` and average their ``points`` per survey and ``keys``."""
    return (
        scored_answers(warehouse)
        .in_a_domain()
        .of_questions(is_question_in(warehouse.program.standard_questions))
        .where(is_rating(col("value")))
        .tally([*keys, "survey_id"], "value_scaled", ROW_COUNT)
        .withColumnRenamed(ROW_COUNT, "ratings")
        .withColumn("points", col("value_scaled") / col("ratings"))
    )
