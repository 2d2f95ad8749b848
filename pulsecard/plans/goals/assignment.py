"""Audits of how candidate goals would be assigned to answers, from row level to yearly level.

Audits that take a run date default to the fiscal year before the run date's, and are limited to
the dashboard window.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsecard.config import DEFAULT_FISCAL_YEAR, DEFAULT_RUN_DATE
from pulsecard.functions.dates import DateWindow, resolve_run_date, fiscal_year_of
from pulsecard.operators.answer_sets import AnswerSet
from pulsecard.operators.calendar import get_bounding_window
from pulsecard.operators.goals import with_both_goals
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.ordering import sort_skewed
from pulsecard.operators.segments import explode_all_ages_segment
from pulsecard.plans.dashboard.feed import (
    FEED_COLUMNS,
    resolve_dashboard_window,
    build_unpadded_feed,
)
from pulsecard.plans.scoring import scored_answers
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

_CELL_COLUMNS = ("fiscal_year", "unit", "age_segment", "domain", "goal_domain")
_MONTH_COLUMNS = ("month_num", "month_name")
_GOAL_COLUMNS = ("goal", "goal_overall")


def goal_audit_rows(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int | None = None,
    run_date: date | None = DEFAULT_RUN_DATE,
    goal_table: str = "goals_staging",
) -> DataFrame:
    """Return one fiscal year's feed rows with a non-null age segment, with key and goal columns first."""
    warehouse = Warehouse.open(spark, source)
    window = resolve_dashboard_window(warehouse.program, run_date)
    feed_df = build_unpadded_feed(warehouse, warehouse[goal_table], window)
    audit_df = _filter_to_fiscal_year(feed_df, warehouse, fiscal_year, run_date).dropna(
        subset="age_segment"
    )
    leading_cols = ("event_type", *_CELL_COLUMNS, *_MONTH_COLUMNS, *_GOAL_COLUMNS)
    detail_cols = [name for name in FEED_COLUMNS if name not in leading_cols]
    return sort_skewed(
        audit_df.select(*leading_cols, *detail_cols),
        ["age_segment", "domain", *_MONTH_COLUMNS],
    )


def goal_audit_monthly(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int | None = None,
    run_date: date | None = DEFAULT_RUN_DATE,
    goal_table: str = "goals_staging",
) -> DataFrame:
    """Return the goals assigned to each age segment and domain in each month of a fiscal year."""
    warehouse = Warehouse.open(spark, source)
    answers = scored_answers(
        warehouse, resolve_dashboard_window(warehouse.program, run_date)
    )
    answers = answers.transform(
        _filter_to_fiscal_year, warehouse, fiscal_year, run_date
    )
    return _lookup_assigned_goals(
        answers, warehouse[goal_table], ("event_type", *_CELL_COLUMNS, *_MONTH_COLUMNS)
    )


def goal_audit_yearly(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int | None = None,
    run_date: date | None = DEFAULT_RUN_DATE,
    goal_table: str = "goals_staging",
) -> DataFrame:
    """Return the distinct goals assigned to each age segment and domain over a fiscal year."""
    monthly_df = goal_audit_monthly(
        spark, source, fiscal_year=fiscal_year, run_date=run_date, goal_table=goal_table
    )
    return monthly_df.drop(*_MONTH_COLUMNS).distinct().orderBy(*_CELL_COLUMNS)


def goal_audit_assigned(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    goal_table: str = "goals_staging",
) -> DataFrame:
    """Return the segments and domains that have answers in a fiscal year and at least one assigned goal."""
    warehouse = Warehouse.open(spark, source)
    answers = scored_answers(
        warehouse, DateWindow.fiscal_year(fiscal_year)
    ).in_a_domain()
    return _lookup_assigned_goals(answers, warehouse[goal_table], _CELL_COLUMNS).dropna(
        "all", subset=_GOAL_COLUMNS
    )


def _filter_to_fiscal_year(
    answers: DataFrame,
    warehouse: Warehouse,
    fiscal_year: int | None,
    run_date: date | None,
) -> DataFrame:
    """Filter answers to the audited fiscal year and add ``event_type`` and the month number and name."""
    audit_year = fiscal_year or fiscal_year_of(resolve_run_date(run_date)) - 1
    in_year = col("fiscal_year") == audit_year
    calendar_df = warehouse["calendar"]
    days_df = calendar_df.where(in_year).select(
        col("day_date").alias("received_date"), *_MONTH_COLUMNS
    )
    return (
        answers.where(get_bounding_window(calendar_df, in_year).holds("received_date"))
        .drop(*_MONTH_COLUMNS)
        .join(broadcast_if_small(days_df), "received_date")
        .withColumn("event_type", col("unit"))
    )


def _lookup_assigned_goals(
    answers: AnswerSet, goals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Look up goals once per distinct combination of ``keys``, rather than once per answer."""
    cells_df = explode_all_ages_segment(answers.tally(keys))
    return with_both_goals(
        cells_df.dropna(subset="age_segment").distinct(), goals_df
    ).orderBy(*keys)
