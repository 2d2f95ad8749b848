"""Helpers for tables partitioned by the month of ``received_date``."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pulsecard.functions.dates import (
    DateWindow,
    first_of_month,
    last_of_month,
    parse_day,
)
from pulsecard.sources.files import Location
from pulsecard.sources.published import DEFAULT_PARTITION, PublishedTable

RECEIVED_MONTH_EXPR = "trunc(received_date, 'month')"


def get_monthly_table(folder: Location) -> PublishedTable:
    """Return a table with one partition per ``received_date`` month and one for null dates."""
    return PublishedTable(folder, partition_by=RECEIVED_MONTH_EXPR)


def read_window(table: PublishedTable, window: DateWindow | None) -> DataFrame:
    """Read the rows received in ``window`` (all if None), pruning other month partitions."""
    if window is None:
        return table.read()
    lower_bound = str(first_of_month(window.start))
    upper_bound = str(window.end)
    partitions = [
        name for name in table.version.parts if lower_bound <= name <= upper_bound
    ]
    is_monthly = table.version.partition_by == RECEIVED_MONTH_EXPR
    return table.read(partitions if is_monthly else None).where(
        window.holds("received_date")
    )


def build_partition_filter(partitions: Iterable[str]) -> Column:
    """Build a predicate for rows in ``partitions`` that can be pushed down to skip files."""

    def build_predicate(partition: str) -> Column:
        if partition == DEFAULT_PARTITION:
            return col("received_date").isNull()
        return DateWindow(
            parse_day(partition), last_of_month(parse_day(partition))
        ).holds("received_date")

    return reduce(or_, map(build_predicate, partitions), lit(False))
