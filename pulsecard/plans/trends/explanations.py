"""Score drivers: year-over-year change decomposition and scores by length of stay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    try_divide,
)

from pulsecard.config import DEFAULT_FISCAL_YEAR
from pulsecard.functions.answers import TOP_RATING, to_flag, rating_to_points
from pulsecard.functions.statistics import share
from pulsecard.operators.calendar import get_bounding_window
from pulsecard.operators.tallies import FLAG_COLUMNS, row_count
from pulsecard.plans.scoring import placed_answers
from pulsecard.plans.surveys import rated_visits
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def score_change_breakdown(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
) -> DataFrame:
    """Decompose each domain's year-over-year score change by department.

    ``score_effect`` is the contribution of the change in a department's own score. ``mix_effect``
    is that of the change in its share of answers, given its gap to the overall domain score.
    Summed over a domain's departments, the two equal the domain's change. A domain needs answers in
    both years; a department with answers in only one year has only a mix effect.
    """
    warehouse = Warehouse.open(spark, source)
    years = {"prior": fiscal_year - 1, "current": fiscal_year}
    in_years = col("fiscal_year").isin(*years.values())
    answers = placed_answers(
        warehouse, get_bounding_window(warehouse["calendar"], in_years), segments=False
    )
    counts = (
        answers.in_a_domain()
        .where(in_years & (col("answered") == 1))
        .tally(["domain", "department_key", "fiscal_year"], *FLAG_COLUMNS)
        .groupBy("domain", "department_key")
        .agg(
            *(
                F.sum(to_flag(col("fiscal_year") == year) * col(name)).alias(
                    f"{period}_{name}"
                )
                for period, year in years.items()
                for name in FLAG_COLUMNS
            )
        )
    )
    by_domain = Window.partitionBy("domain")
    weights, scores, domain_scores = {}, {}, {}
    for period in years:
        top_box, answered = (col(f"{period}_{name}") for name in FLAG_COLUMNS)
        weights[period] = try_divide(answered, F.sum(answered).over(by_domain))
        scores[period] = try_divide(top_box, answered)
        domain_scores[period] = try_divide(
            F.sum(top_box).over(by_domain), F.sum(answered).over(by_domain)
        )
    prior_score = coalesce(scores["prior"], scores["current"])
    current_score = coalesce(scores["current"], scores["prior"])
    mean_score_gap = (
        prior_score + current_score - domain_scores["prior"] - domain_scores["current"]
    ) / 2
    return counts.select(
        "domain",
        "department_key",
        "prior_answered",
        "current_answered",
        (
            (weights["prior"] + weights["current"]) / 2 * (current_score - prior_score)
        ).alias("score_effect"),
        ((weights["current"] - weights["prior"]) * mean_score_gap).alias("mix_effect"),
    ).dropna(subset="mix_effect")


def scores_by_stay_length(
    spark: SparkSession, source: WarehouseSource, *, longest_hours: int = 8
) -> DataFrame:
    """Aggregate overall ratings by department and length of stay in whole hours.

    Stays longer than ``longest_hours`` are counted in the ``longest_hours`` bin.
    """
    stay_hours = least(floor(col("stay_minutes") / 60), lit(longest_hours)).cast("int")
    return (
        rated_visits(Warehouse.open(spark, source))
        .where(col("stay_minutes") > 0)
        .groupBy("department_key", stay_hours.alias("stay_hours"))
        .agg(
            row_count("visits"),
            count_if(col("rating") == TOP_RATING).alias("top_box"),
            avg(rating_to_points(col("rating"))).alias("mean_score"),
        )
        .withColumn("score", share("top_box", "visits"))
    )
