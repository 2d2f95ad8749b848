"""Incremental refresh of the stored monthly summary."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsecard.config import DEFAULT_RUN_DATE
from pulsecard.functions.dates import DateWindow, first_of_month, parse_day
from pulsecard.jobs.deliveries import Delivery, new_deliveries
from pulsecard.jobs.running_totals import IncrementalAggregate
from pulsecard.plans.dashboard.summaries import (
    SUMMARY_KEYS,
    SUMMARY_LOOKUPS,
    as_summary,
    in_reported_years,
    summary_counts,
    summary_window,
)
from pulsecard.plans.scoring import filter_scoring_inputs, placed_answers
from pulsecard.sources.files import Location
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

QUARTER_CUTOFFS = (date(2019, 10, 1), date(2020, 1, 1))


def summary_incremental_refresh(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    cutoffs: Sequence[date] = QUARTER_CUTOFFS,
    received_before: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Merge newly loaded answers into the stored summary and return the updated summary.

    Args:
        cutoffs: The load dates that separate consecutive deliveries.
        received_before: The end of the summary window. Changing it recomputes only the months
            between the old and new end dates.
    """
    warehouse = Warehouse.open(spark, source)
    folder = resolve_output_folder(spark, output)
    window = summary_window(warehouse.program, run_date=received_before)
    deliveries = new_deliveries(
        warehouse["responses"], get_summary_table(folder), cutoffs
    )
    return refresh_summary(warehouse, window, deliveries, folder).read()


def get_summary_table(folder: Location) -> PublishedTable:
    """Return the summary table, partitioned by month."""
    return PublishedTable(
        folder / "monthly_summary", "make_date(year_num, month_num, 1)"
    )


def refresh_summary(
    warehouse: Warehouse,
    window: DateWindow,
    deliveries: Iterable[Delivery],
    folder: Location,
) -> PublishedTable:
    """Apply pending deliveries, rewriting only the monthly partitions whose counts change."""

    def compute_counts(date_window: DateWindow, responses_df: DataFrame) -> DataFrame:
        answers_df = placed_answers(
            warehouse.with_tables(responses=responses_df), date_window
        )
        return summary_counts(in_reported_years(answers_df, warehouse.program))

    summary = IncrementalAggregate(
        get_summary_table(folder),
        SUMMARY_KEYS,
        partial(compute_counts, window),
        present=lambda counts_df: as_summary(counts_df, warehouse),
        basis=f"{window.start} {warehouse.fingerprint(*SUMMARY_LOOKUPS)}",
    )
    window_notes = {"end": str(window.end)}
    earlier_end, later_end = sorted(
        [parse_day(summary.table.version.notes.get("end", window.end)), window.end]
    )
    if earlier_end < later_end:
        recompute_start = max(first_of_month(earlier_end + timedelta(1)), window.start)
        months = [
            str(month) for month in DateWindow(recompute_start, later_end).months()
        ]
        summary.recount(
            partial(compute_counts, DateWindow(recompute_start, window.end)),
            months,
            window_notes,
        )
    for name, df, notes in deliveries:
        summary.apply(
            Delivery(
                name,
                filter_scoring_inputs(df, warehouse.program),
                {**notes, **window_notes},
            )
        )
    return summary.table
