"""The dashboard detail feed: scored answers joined to goals, gap-filled on two date axes.

Users can switch between received date and discharge date, and between age segments. Each answer
therefore appears under both its own segment and the all-ages total, and every date in the window
appears on both axes, with padding rows for dates that have no answers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from pulsecard.config import DEFAULT_FISCAL_YEAR, DEFAULT_RUN_DATE, SurveyProgram
from pulsecard.functions.dates import DateWindow, resolve_run_date, make_optional_window
from pulsecard.operators.answer_sets import AnswerSet
from pulsecard.operators.calendar import (
    find_missing_days,
    filter_calendar_to_window,
    with_day_if_listed,
)
from pulsecard.operators.goals import with_both_goals
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.ordering import sort_skewed
from pulsecard.operators.segments import explode_all_ages_segment
from pulsecard.plans.scoring import scored_answers, get_scored_answers_and_dates
from pulsecard.sources.schemas import TableSchema
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

FEED_LOOKUPS = ("questions", "question_attrs", "calendar", "physicians", "goals")
FEED_SCHEMA: TableSchema = {
    "event_type": "string",
    "survey_id": "bigint",
    "account_key": "bigint",
    "event_date": "date",
    "event_date_discharge": "date",
    "fiscal_year": "int",
    "question_id": "bigint",
    "var_name": "string",
    "question_text": "string",
    "domain": "string",
    "goal_domain": "string",
    "received_date": "date",
    "discharge_date": "date",
    "physician_name": "string",
    "physician_dept": "string",
    "physician_division": "string",
    "goal": "decimal(4,3)",
    "goal_overall": "decimal(4,3)",
    "unit": "string",
    "value": "string",
    "value_scaled": "int",
    "custom_question": "int",
    "top_box": "int",
    "answered": "int",
    "age_segment": "string",
}
FEED_COLUMNS = tuple(FEED_SCHEMA)
DATE_AXES = ("received_date", "discharge_date")


def resolve_dashboard_window(
    program: SurveyProgram,
    run_date: date | str | None,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DateWindow:
    """Return the explicit date range if given, else the rolling window as of the run date or today."""
    rolling_window = DateWindow.rolling(
        resolve_run_date(run_date), program.rolling_months
    )
    return make_optional_window(start, end) or rolling_window


def build_feed(
    warehouse: Warehouse,
    goals_df: DataFrame,
    window: DateWindow,
    *,
    by_month: bool = False,
) -> DataFrame:
    """Build the full feed for a date window, with columns :data:`FEED_COLUMNS`.

    Args:
        by_month: Co-locate each month's answers, for writing to a table partitioned by month.
    """
    answers, present_dates_df = get_scored_answers_and_dates(
        warehouse, window, DATE_AXES
    )
    feed_df = to_feed_rows(
        answers.by_month() if by_month else answers, warehouse, goals_df, window
    )
    return pad_missing_days(feed_df, present_dates_df, warehouse, window)


def build_unpadded_feed(
    warehouse: Warehouse, goals_df: DataFrame, window: DateWindow
) -> DataFrame:
    """Build the feed without padding rows for missing dates."""
    return to_feed_rows(scored_answers(warehouse, window), warehouse, goals_df, window)


def to_feed_rows(
    scored: AnswerSet, warehouse: Warehouse, goals_df: DataFrame, window: DateWindow
) -> DataFrame:
    """Convert scored answers to feed rows for a date window."""
    days_df = filter_calendar_to_window(warehouse["calendar"], window)
    answers = scored.transform(
        with_day_if_listed, "discharge_date", days_df, "event_date_discharge"
    )
    answers = answers.with_columns(
        event_type=col("unit"), event_date=col("received_date")
    )
    return with_both_goals(explode_all_ages_segment(answers.rows()), goals_df).select(
        *FEED_COLUMNS
    )


def pad_missing_days(
    feed_df: DataFrame,
    present_dates_df: DataFrame,
    warehouse: Warehouse,
    window: DateWindow,
) -> DataFrame:
    """Add padding rows for dates missing from ``present_dates_df``, per axis in :data:`DATE_AXES`.

    Like answers, padding rows are emitted twice: once for individual segments and once for the total.
    """
    gaps_df = find_missing_days(
        present_dates_df,
        DATE_AXES,
        filter_calendar_to_window(warehouse["calendar"], window),
    )
    is_received_axis = col("axis") == "received_date"
    day = col("day_date")
    padding_df = gaps_df.withColumn("copy", explode(lit([1, 2]))).select(
        lit(warehouse.program.unit).alias("event_type"),
        when(is_received_axis, day).alias("event_date"),
        when(is_received_axis, col("fiscal_year")).alias("fiscal_year"),
        when(~is_received_axis, day).alias("event_date_discharge"),
    )
    return feed_df.unionByName(padding_df, allowMissingColumns=True)


def dashboard_feed_staging(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    run_date: date | None = DEFAULT_RUN_DATE,
    start: date | str | None = None,
    end: date | str | None = None,
    goal_table: str = "goals_staging",
) -> DataFrame:
    """Preview the feed with candidate goals, without modifying the live feed or live goals."""
    warehouse = Warehouse.open(spark, source)
    window = resolve_dashboard_window(warehouse.program, run_date, start, end)
    return build_feed(warehouse, warehouse[goal_table], window)


def feed_with_area(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    goal_table: str = "goals_staging",
) -> DataFrame:
    """Return one fiscal year's unpadded feed, enriched with the goal department and its area.

    Every row gets the department that the goals belong to, not the answer's own department.
    """
    warehouse = Warehouse.open(spark, source)
    department_id = lit(warehouse.program.goal_department_id).cast("bigint")
    areas_df = warehouse["locations"].select("department_id", "area_id", "area_name")
    feed_df = build_unpadded_feed(
        warehouse, warehouse[goal_table], DateWindow.fiscal_year(fiscal_year)
    )
    # Referencing a column keeps the constant an equi-join key; a bare literal would cause a nested loop join.
    keyed_df = feed_df.withColumn(
        "department_id", when(col("survey_id").isNotNull(), department_id)
    )
    enriched_df = keyed_df.join(broadcast_if_small(areas_df), "department_id", "left")
    return sort_skewed(
        enriched_df.select("area_id", "area_name", *FEED_COLUMNS, "department_id"),
        ["survey_id", "goal_domain", "question_id", "age_segment"],
    )
