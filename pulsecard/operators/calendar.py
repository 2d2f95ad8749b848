"""Fiscal calendar joins and date gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    explode,
    inline,
    lit,
    month,
    sequence,
    struct,
    year,
)

from pulsecard.functions.dates import (
    FISCAL_START_MONTH,
    EMPTY_WINDOW,
    DateWindow,
    month_start,
)
from pulsecard.operators.joins import broadcast_if_small


def build_fiscal_calendar(spark: SparkSession, window: DateWindow) -> DataFrame:
    """Generate a ``calendar`` table covering ``window``, for warehouses that don't have one."""
    day = col("day_date")
    return cross_join_days(spark.range(1), window).select(
        day,
        (year(day) + (month(day) >= FISCAL_START_MONTH).cast("int")).alias(
            "fiscal_year"
        ),
        date_format(day, "QQQ").alias("quarter_name"),
        month(day).alias("month_num"),
        date_format(day, "MMM").alias("month_name"),
        year(day).alias("year_num"),
    )


def filter_calendar_to_window(calendar: DataFrame, window: DateWindow) -> DataFrame:
    """Return the calendar rows that fall within ``window``."""
    return calendar.where(window.holds("day_date"))


def get_bounding_window(calendar: DataFrame, condition: Column) -> DateWindow:
    """Return the smallest date window containing all calendar days that match ``condition``.

    This converts a fiscal year filter into a date filter, which scans can use for file skipping.
    """
    start, end = (
        calendar.where(condition).agg(F.min("day_date"), F.max("day_date")).first()
    )
    return DateWindow(start, end) if start else EMPTY_WINDOW


def with_received_day(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add calendar columns and ``received_month`` by ``received_date``, dropping unmatched rows."""
    days = calendar.withColumnRenamed("day_date", "received_date")
    days = days.withColumn("received_month", month_start("received_date"))
    return rows.join(broadcast_if_small(days), "received_date")


def with_day_if_listed(
    rows: DataFrame, column: str, days: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the date from ``column`` if it is in ``days``, otherwise null."""
    day_lookup = broadcast_if_small(days.select(col("day_date").alias(name)))
    return rows.join(day_lookup, col(column) == col(name), "left")


def find_missing_days(
    rows: DataFrame, date_cols: Sequence[str], days: DataFrame
) -> DataFrame:
    """Return the ``days`` missing from each of ``date_cols``, with the column name in ``axis``.

    Partial aggregation means that only the distinct dates in ``rows`` are shuffled. An outer join
    to the calendar would shuffle every row, once per date column, on a few hundred keys.
    """
    dates = [struct(lit(c).alias("axis"), col(c).alias("day_date")) for c in date_cols]
    observed = rows.select(inline(array(*dates)), lit(True).alias("is_occupied"))
    expected = days.withColumn("axis", explode(lit(list(date_cols))))
    aggregates = [F.max(name).alias(name) for name in ("is_occupied", "fiscal_year")]
    grouped = expected.unionByName(observed, allowMissingColumns=True).groupBy(
        "axis", "day_date"
    )
    return grouped.agg(*aggregates).where("is_occupied IS NULL").drop("is_occupied")


def cross_join_days(series: DataFrame, window: DateWindow) -> DataFrame:
    """Expand each row (one per time series) to one row per ``day_date`` in ``window``."""
    if window.end < window.start:
        return series.limit(0).withColumn("day_date", lit(window.start))
    days = sequence(lit(window.start), lit(window.end))
    return series.withColumn("day_date", explode(days))
