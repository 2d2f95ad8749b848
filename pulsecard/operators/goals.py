"""Goal lookups by fiscal year, age segment and domain."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from pulsecard.config import OVERALL_DOMAIN
from pulsecard.operators.joins import prepare_and_broadcast_lookup
from pulsecard.operators.tallies import row_count, with_score

GOAL_KEY = ("fiscal_year", "age_segment", "domain")

log = logging.getLogger(__name__)


def with_goal(
    df: DataFrame,
    goals: DataFrame,
    output_col: str = "goal",
    *,
    segment: Column | None = None,
    domain: Column | None = None,
) -> DataFrame:
    """Add the goal for each row's fiscal year, segment and domain, or null if there is none.

    The join key is not guaranteed to be unique in the goal table. Identical goals are deduplicated,
    while conflicting goals produce one row each. Null keys never match.

    Args:
        segment: Expression to join on instead of the row's ``age_segment``.
        domain: Expression to join on instead of the row's ``domain``.
    """
    goal_lookup = goals.select(*GOAL_KEY, "goal").toDF(
        "_year", "_segment", "_domain", output_col
    )
    join_conditions = [
        col("_year") == col("fiscal_year"),
        col("_segment") == (col("age_segment") if segment is None else segment),
        col("_domain") == (col("domain") if domain is None else domain),
    ]
    joined = df.join(
        prepare_and_broadcast_lookup(goal_lookup, lambda lookup: lookup.distinct()),
        join_conditions,
        "left",
    )
    return joined.drop("_year", "_segment", "_domain")


def with_overall_goal(df: DataFrame, goals: DataFrame) -> DataFrame:
    """Add ``goal_overall``, the target for the mean over all domains in the row's segment."""
    return with_goal(df, goals, "goal_overall", domain=lit(OVERALL_DOMAIN))


def with_both_goals(df: DataFrame, goals: DataFrame) -> DataFrame:
    """Add ``goal`` for the row's ``goal_domain``, and ``goal_overall``."""
    return with_overall_goal(with_goal(df, goals, domain=col("goal_domain")), goals)


def get_highest_goals(goals: DataFrame) -> DataFrame:
    """Return the highest goal per key, for reports that need a single pass/fail result."""
    return (
        goals.dropna(subset="goal").groupBy(*GOAL_KEY).agg(F.max("goal").alias("goal"))
    )


def with_goal_met(totals: DataFrame, goals: DataFrame) -> DataFrame:
    """Add ``score``, the highest ``goal``, and ``met``, which is null if either is null."""
    scored = with_goal(with_score(totals), get_highest_goals(goals))
    return scored.withColumn("met", col("score") >= col("goal"))


def find_duplicate_goal_keys(goals: DataFrame) -> DataFrame:
    """Return duplicated keys with their counts and goal range, ignoring keys that contain nulls."""
    return (
        goals.dropna(subset=GOAL_KEY)
        .groupBy(*GOAL_KEY)
        .agg(
            row_count("goal_rows"),
            count_distinct("goal").alias("distinct_goals"),
            F.min("goal").alias("lowest_goal"),
            F.max("goal").alias("highest_goal"),
        )
        .where(col("goal_rows") > 1)
    )


def warn_on_duplicate_keys(goals: DataFrame, table_name: str) -> None:
    """Log a warning for each duplicate key.

    This does not fail the job, because a late dashboard is worse than a duplicated goal.
    """
    duplicates = find_duplicate_goal_keys(goals).drop("distinct_goals")
    for row in duplicates.toLocalIterator():
        log.warning(
            "%s repeats %s / %s / %s on %d rows, with goals from %s to %s",
            table_name,
            *row,
        )
