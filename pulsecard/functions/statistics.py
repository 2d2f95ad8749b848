"""Ratios and correlations from integer sums, using exact arithmetic however large the sums are."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    least,
    lit,
    nullif,
    sqrt,
    try_divide,
    when,
)

# Holds any bigint, and the product of two such values fits Spark's maximum decimal precision.
_EXACT_DECIMAL_TYPE = "decimal(19,0)"


def share(part_col: str, total_col: str) -> Column:
    """Return ``part_col / total_col`` rounded half up to three decimals; null if the total is 0.

    Uses integer division because decimal division would round the result twice.
    """
    numerator = col(part_col).cast(_EXACT_DECIMAL_TYPE)
    denominator = nullif(col(total_col), lit(0)).cast(_EXACT_DECIMAL_TYPE)
    thousandths = call_function("div", numerator * 2000 + denominator, denominator * 2)
    return (thousandths.cast("decimal(4,0)") / 1000).cast("decimal(4,3)")


def scaled_covariance(
    count: Column, sum_x: Column, sum_y: Column, sum_xy: Column
) -> Column:
    """Return the covariance of x and y times ``count`` squared; exactly 0 if either is constant."""
    count, sum_x, sum_y, sum_xy = (
        term.cast(_EXACT_DECIMAL_TYPE) for term in (count, sum_x, sum_y, sum_xy)
    )
    return (count * sum_xy - sum_x * sum_y).cast("double")


def correlation_aggregates(x: Column, y: Column) -> list[Column]:
    """Return the aggregates that :func:`pearson` needs, for two non-null integer columns."""
    terms = {"sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_yy": y * y, "sum_xy": x * y}
    return [
        F.count("*").alias("pairs"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    ]


def pearson() -> Column:
    """Compute Pearson's r from :func:`correlation_aggregates`; null if x or y is constant."""
    count = col("pairs")
    sum_x = col("sum_x")
    sum_y = col("sum_y")
    scaled_var_x = scaled_covariance(count, sum_x, sum_x, col("sum_xx"))
    scaled_var_y = scaled_covariance(count, sum_y, sum_y, col("sum_yy"))
    denominator = sqrt(scaled_var_x * scaled_var_y)
    correlation = try_divide(
        scaled_covariance(count, sum_x, sum_y, col("sum_xy")), denominator
    )
    return when(denominator > 0, clamp(correlation, -1.0, 1.0))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))
