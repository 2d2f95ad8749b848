"""Incrementally refresh the stored feed for a new run date, rebuilding only changed months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from pulsecard.config import ALL_AGES, DEFAULT_RUN_DATE
from pulsecard.functions.dates import DateWindow, month_start, timestamp_literal
from pulsecard.operators.digests import multiset_digest
from pulsecard.operators.tallies import FLAG_COLUMNS, row_count, sums
from pulsecard.plans.dashboard.feed import (
    DATE_AXES,
    FEED_LOOKUPS,
    to_feed_rows,
    resolve_dashboard_window,
    pad_missing_days,
)
from pulsecard.plans.scoring import (
    SEGMENT_TABLE,
    filter_program_service,
    filter_reportable,
    scored_answers,
    get_survey_segments,
)
from pulsecard.sources.monthly import build_partition_filter, get_monthly_table
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.schemas import RESPONSES_SCHEMA
from pulsecard.sources.scratch import resolve_output_folder, temporary_tables
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

# Date of the monthly run before DEFAULT_RUN_DATE.
DEFAULT_FIRST_RUN_DATE = date(2019, 12, 6)


def feed_window_roll(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    run_date: date | None = DEFAULT_RUN_DATE,
    first_run_date: date | None = DEFAULT_FIRST_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored feed for a run date and return its monthly control totals.

    Args:
        first_run_date: If the feed does not exist yet, bootstrap it as of this date, using only
            the answers loaded before then.
    """
    warehouse = Warehouse.open(spark, source)
    feed = get_monthly_table(resolve_output_folder(spark, output) / "monthly_feed")
    if first_run_date and not feed.exists():
        initial_responses = warehouse["responses"].where(
            col("loaded_at") < timestamp_literal(first_run_date)
        )
        roll_feed(
            warehouse.with_tables(responses=initial_responses), feed, first_run_date
        )
    roll_feed(warehouse, feed, run_date)
    return (
        feed.read()
        .groupBy(
            month_start("event_date").alias("event_month"),
            month_start("event_date_discharge").alias("discharge_month"),
            "age_segment",
        )
        .agg(
            row_count(),
            count_if(col("survey_id").isNull()).alias("padding_rows"),
            count("goal").alias("rows_with_goal"),
            *sums(*FLAG_COLUMNS),
        )
    )


def roll_feed(
    warehouse: Warehouse, feed: PublishedTable, run_date: date | None
) -> None:
    """Drop expired months, rebuild stale ones and regenerate padding rows in one atomic commit.

    The table stores a fingerprint of each month's inputs: its rows, which of their discharge dates
    fall in the window, and the lookup tables. A month is stale if its fingerprint has changed,
    regardless of load timestamps, or if it contains a survey whose age segment has changed.
    """
    window = resolve_dashboard_window(warehouse.program, run_date)
    lookup_fingerprint = warehouse.fingerprint(*FEED_LOOKUPS)
    with temporary_tables(warehouse.spark, "roll") as materialize:
        daily_digests = materialize(_compute_daily_digests(warehouse, window))
        segments = materialize(get_survey_segments(warehouse))
        monthly_digests = (
            daily_digests.groupBy(feed.partition())
            .agg(multiset_digest(*daily_digests.columns))
            .collect()
        )
        fingerprints = {
            month: f"{digest} {lookup_fingerprint}" for month, digest in monthly_digests
        }
        matching_fingerprints = fingerprints.items() & feed.version.notes.items()
        unchanged_months = feed.version.parts.keys() & {
            month for month, _ in matching_fingerprints
        }
        if unchanged_months:
            unchanged_months -= set(
                feed.partitions_of(
                    _find_resegmented_surveys(feed.read(unchanged_months), segments)
                )
            )

        warehouse = warehouse.with_tables(**{SEGMENT_TABLE: segments})
        stale_responses = warehouse["responses"].where(
            build_partition_filter(fingerprints.keys() - unchanged_months)
        )
        scored = scored_answers(warehouse, window, responses=stale_responses).by_month()
        answers = to_feed_rows(scored, warehouse, warehouse["goals"], window)
        padded_df = pad_missing_days(answers, daily_digests, warehouse, window)
        feed.replace_partitions(
            padded_df, feed.version.parts.keys() - unchanged_months, notes=fingerprints
        )


def _compute_daily_digests(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Compute a digest of the rows for each (received date, discharge date) pair with answers."""
    reportable_df = filter_reportable(
        warehouse,
        filter_program_service(warehouse["responses"], warehouse.program),
        window,
    )
    discharge_in_window = when(window.holds("discharge_date"), col("discharge_date"))
    return (
        reportable_df.groupBy("received_date", discharge_in_window)
        .agg(multiset_digest(*RESPONSES_SCHEMA))
        .toDF(*DATE_AXES, "digest")
    )


def _find_resegmented_surveys(feed_df: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the stored surveys whose age segment has changed, with their received dates."""
    stored_segment = col("shown")
    return (
        feed_df.select("survey_id", "received_date", col("age_segment").alias("shown"))
        .where(~stored_segment.eqNullSafe(ALL_AGES))
        .distinct()
        .join(segments, "survey_id", "left")
        .where(~stored_segment.eqNullSafe(col("age_segment")))
    )
