"""Archive the feed by period, so a year is retained after it leaves the rolling window."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pulsecard.functions.dates import EMPTY_WINDOW, DateWindow, make_optional_window
from pulsecard.plans.dashboard.feed import build_feed
from pulsecard.plans.scoring import scored_answers, with_shared_answers
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.scratch import resolve_output_folder, temporary_tables
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

ARCHIVE_TABLE = "feed_archive"


def feed_period_archive(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    start: date | str | None = None,
    end: date | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the feed for a period, or for every fiscal year with answers, and return the archive.

    Each period is a separate feed in the partition ``START_END``. Rebuilding a period overwrites
    only that partition. Pass both dates, as month/day/year, or neither.
    """
    period = make_optional_window(start, end)
    folder = resolve_output_folder(spark, output)
    archive = PublishedTable(
        folder / ARCHIVE_TABLE, "concat(window_start, '_', window_end)"
    )
    with temporary_tables(spark, "archive") as checkpoint:
        warehouse = with_shared_answers(
            Warehouse.open(spark, source), period, checkpoint
        )
        periods = [period] if period else _get_fiscal_year_windows(warehouse)
        feeds = (
            _build_window_feed(warehouse, window)
            for window in periods or [EMPTY_WINDOW]
        )
        partitions = [f"{window.start}_{window.end}" for window in periods]
        archive.replace_partitions(reduce(DataFrame.union, feeds), partitions)
    return archive.read()


def _get_fiscal_year_windows(warehouse: Warehouse) -> list[DateWindow]:
    years = scored_answers(warehouse, segments=False).occurring(["fiscal_year"])
    days = warehouse["calendar"].join(years, "fiscal_year", "left_semi")
    year_bounds = days.groupBy("fiscal_year").agg(F.min("day_date"), F.max("day_date"))
    return [DateWindow(start, end) for _, start, end in year_bounds.collect()]


def _build_window_feed(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    bounds = lit(window.start).alias("window_start"), lit(window.end).alias(
        "window_end"
    )
    return build_feed(warehouse, warehouse["goals"], window).select(*bounds, "*")
