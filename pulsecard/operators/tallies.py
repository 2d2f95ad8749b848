"""Aggregation helpers for scored answers and respondent counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from pulsecard.functions.statistics import share

FLAG_COLUMNS = ("top_box", "answered")


def sums(*columns: str) -> list[Column]:
    """Return a sum expression per column, keeping its name and defaulting to 0 if all values are null."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]


def count_respondents(alias: str = "respondents") -> Column:
    """Return an aggregate expression for the exact distinct count of surveys."""
    return count_distinct("survey_id").alias(alias)


def row_count(alias: str = "row_count") -> Column:
    """Return an aggregate expression that counts all rows, including unanswered ones."""
    return count("*").alias(alias)


def tally(answers_df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Group by ``keys``, sum the ``top_box`` and ``answered`` flags, and compute any ``extra_aggs``."""
    return answers_df.groupBy(*keys).agg(*sums(*FLAG_COLUMNS), *extra_aggs)


def ensure_total_row(rollup_df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Ensure a rollup by ``key_col`` has a grand total row, even if its input was empty."""
    total_df = rollup_df.sparkSession.range(1).select(lit(True).alias("_is_total"))
    flagged_df = rollup_df.withColumn("_is_total", col(key_col).isNull())
    return (
        flagged_df.join(total_df, "_is_total", "full")
        .drop("_is_total")
        .fillna(0, count_col)
    )


def with_score(counts_df: DataFrame) -> DataFrame:
    """Add a ``score`` column: the ratio of ``top_box`` to ``answered``."""
    return counts_df.withColumn("score", share("top_box", "answered"))
