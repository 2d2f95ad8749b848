"""Department benchmarks and goal proposals for the next fiscal year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, greatest, when

from pulsecard.config import DEFAULT_FISCAL_YEAR
from pulsecard.operators.answer_sets import RESPONDENTS
from pulsecard.operators.calendar import get_bounding_window
from pulsecard.operators.goals import GOAL_KEY, get_highest_goals, with_goal
from pulsecard.operators.segments import with_all_ages_totals
from pulsecard.operators.tallies import FLAG_COLUMNS, tally, with_score
from pulsecard.plans.scoring import placed_answers
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def department_percentile_ranks(
    spark: SparkSession, source: WarehouseSource, *, min_respondents: int = 5
) -> DataFrame:
    """Compute the percentile rank of each department's yearly domain score among all departments.

    ``percentile_rank`` is the percentage of ranked departments with a lower score, counting ties
    as half. Departments below ``min_respondents`` are included with a null rank.
    """
    answers = placed_answers(Warehouse.open(spark, source), segments=False)
    partition_keys = ["fiscal_year", "domain"]
    keys = [*partition_keys, "department_key"]
    scores_df = with_score(
        answers.in_a_domain().tally(keys, *FLAG_COLUMNS, RESPONDENTS).dropna()
    )
    eligible_score = when(col("respondents") >= min_respondents, col("score"))
    score_window = Window.partitionBy(*partition_keys).orderBy(eligible_score)
    ranked_count, cumulative_count, tie_count = (
        count(eligible_score).over(score_window.rangeBetween(start, end))
        for start, end in (
            (Window.unboundedPreceding, Window.unboundedFollowing),
            (Window.unboundedPreceding, Window.currentRow),
            (Window.currentRow, Window.currentRow),
        )
    )
    percentile = when(
        eligible_score.isNotNull(),
        100 * (cumulative_count - tie_count / 2) / ranked_count,
    )
    return scores_df.select(
        *keys,
        "respondents",
        "score",
        ranked_count.alias("ranked_departments"),
        percentile.alias("percentile_rank"),
    )


def goal_proposals(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    min_respondents: int = 5,
) -> DataFrame:
    """Propose next year's goal for each age segment and domain, as a starting point for planners.

    The benchmark is the 75th percentile of department scores in ``fiscal_year``. The proposal is
    the midpoint of the current score and the benchmark, and is never below the current score.
    """
    warehouse = Warehouse.open(spark, source)
    in_year = col("fiscal_year") == fiscal_year
    answers = placed_answers(
        warehouse, get_bounding_window(warehouse["calendar"], in_year)
    ).where(in_year)
    keys = [*GOAL_KEY, "department_key"]
    counts_df = answers.in_a_domain().tally(keys, *FLAG_COLUMNS, RESPONDENTS)
    department_scores_df = with_score(with_all_ages_totals(counts_df, keys))
    is_peer = col("department_key").isNotNull() & (
        col("respondents") >= min_respondents
    )
    department_scores_df = department_scores_df.withColumn(
        "peer", when(is_peer, col("score"))
    )
    benchmarks_df = tally(
        department_scores_df.dropna(subset="age_segment"),
        GOAL_KEY,
        count("peer").alias("ranked_departments"),
        expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY peer)").alias("benchmark"),
    )
    score = col("score")
    benchmark = col("benchmark").cast("decimal(4,3)")
    proposed_goal = (score + greatest(score, benchmark)) / 2
    return with_goal(
        with_score(benchmarks_df), get_highest_goals(warehouse["goals"]), "current_goal"
    ).select(
        (col("fiscal_year") + 1).alias("goal_year"),
        "age_segment",
        "domain",
        "score",
        "current_goal",
        "ranked_departments",
        benchmark.alias("benchmark"),
        proposed_goal.cast("decimal(4,3)").alias("proposed_goal"),
    )
