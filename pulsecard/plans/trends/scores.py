"""Score trends over trailing, year-over-year and historical reporting windows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode_outer,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
    year,
)

from pulsecard.config import DEFAULT_FISCAL_YEAR, DEFAULT_RUN_DATE
from pulsecard.functions.dates import DateWindow, last_of_month
from pulsecard.operators.calendar import cross_join_days
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.lookups import get_question_domains, with_place
from pulsecard.operators.tallies import FLAG_COLUMNS, sums, with_score
from pulsecard.plans.dashboard.feed import resolve_dashboard_window
from pulsecard.plans.dashboard.summaries import summary_window
from pulsecard.plans.scoring import placed_answers, filter_reportable, scored_answers
from pulsecard.sources.schemas import create_inline_table
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

SERIES_KEYS = ["service_line", "domain"]

_COUNT_COLUMNS = ("respondents", *FLAG_COLUMNS)


def rolling_top_box_trend(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    run_date: date | None = DEFAULT_RUN_DATE,
    trailing_days: int = 90,
) -> DataFrame:
    """Compute the trailing score per service line and domain for each day of the dashboard window.

    To avoid exploding each answer into one row per day, it is added on the day it enters the
    trailing period and subtracted on the day it leaves. A running sum gives the daily totals.
    """
    warehouse = Warehouse.open(spark, source)
    window = resolve_dashboard_window(warehouse.program, run_date)
    scan_window = DateWindow(
        window.start - timedelta(days=trailing_days - 1), window.end
    )
    answers = placed_answers(warehouse, scan_window, segments=False).in_a_domain()

    entry_date = col("received_date")
    expiry_date = date_add("received_date", trailing_days)
    # Avoid double counting: a survey re-enters only once its previous received date has expired.
    respondent_entry_date = greatest(entry_date, date_add("last_seen", trailing_days))
    respondents, top_box, answered = map(col, _COUNT_COLUMNS)
    zero = lit(0).cast("bigint")
    delta_array = array(
        _build_daily_delta(entry_date, zero, top_box, answered),
        _build_daily_delta(respondent_entry_date, respondents, zero, zero),
        _build_daily_delta(expiry_date, -respondents, -top_box, -answered),
    )
    deltas = answers.tally_appearances(SERIES_KEYS, "received_date").select(
        *SERIES_KEYS, inline(delta_array)
    )
    daily_deltas = (
        deltas.unionByName(
            cross_join_days(_get_all_series(warehouse), window),
            allowMissingColumns=True,
        )
        .groupBy(*SERIES_KEYS, "day_date")
        .agg(*sums(*_COUNT_COLUMNS))
    )
    cumulative_window = Window.partitionBy(*SERIES_KEYS).orderBy("day_date")
    trend = (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _COUNT_COLUMNS}
        )
        .where(window.holds("day_date"))
        .join(broadcast_if_small(warehouse["calendar"]), "day_date", "left_semi")
    )
    return with_score(trend.select(*SERIES_KEYS, "day_date", *_COUNT_COLUMNS))


def year_over_year_scores(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compare each service line's monthly domain score with the same month of the prior year."""
    answers = placed_answers(
        Warehouse.open(spark, source), segments=False
    ).in_a_domain()
    monthly_scores = with_score(
        answers.tally([*SERIES_KEYS, "received_month"], *FLAG_COLUMNS)
    )
    month_index = year("received_month") * 12 + F.month("received_month")
    prior_year_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy(month_index).rangeBetween(-12, -12)
    )
    comparison = monthly_scores.withColumns(
        {
            f"prior_{name}": F.max(name).over(prior_year_window)
            for name in ("answered", "score")
        }
    )
    score_change = (col("score") - col("prior_score")).cast("decimal(4,3)")
    return comparison.withColumn("score_change", score_change)


def reporting_window_backfill(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
) -> DataFrame:
    """Backfill headline totals for runs on the first and last day of each month of a fiscal year.

    Each run date gets the dashboard's rolling window and the summary's to-date window. The answers
    are scanned once, regardless of the number of windows.
    """
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    runs = [
        (run_date, window_kind, window.start, window.end)
        for month in DateWindow.fiscal_year(fiscal_year).months()
        for run_date in (month, last_of_month(month))
        for window_kind, window in (
            ("rolling", resolve_dashboard_window(program, run_date)),
            ("to_date", summary_window(program, run_date=run_date)),
        )
    ]
    schema = {
        "run_date": "date",
        "window_kind": "string",
        "window_start": "date",
        "window_end": "date",
    }
    scan_window = DateWindow(min(run[2] for run in runs), max(run[3] for run in runs))
    answers = scored_answers(warehouse, scan_window, segments=False).in_a_domain()
    daily_counts = answers.tally_appearances([], "received_date")

    start = col("window_start")
    end = col("window_end")
    days = explode_outer(when(start <= end, sequence(start, end)))
    already_counted = col("last_seen") >= start
    return (
        create_inline_table(spark, runs, schema)
        .withColumn("received_date", days)
        .join(daily_counts, "received_date", "left")
        .withColumn(
            "respondents", when(already_counted, 0).otherwise(col("respondents"))
        )
        .groupBy(*schema)
        .agg(*sums(*_COUNT_COLUMNS))
    )


def _build_daily_delta(day: Column, *deltas: Column) -> Column:
    fields = (
        delta.alias(name) for delta, name in zip(deltas, _COUNT_COLUMNS, strict=True)
    )
    return struct(day.alias("day_date"), *fields)


def _get_all_series(warehouse: Warehouse) -> DataFrame:
    """Return the distinct service line and domain pairs that have any reportable answer."""
    responses = filter_reportable(warehouse, warehouse["responses"])
    department_questions = responses.select("department_key", "question_id").distinct()
    unit = warehouse.program.unit
    return (
        with_place(
            department_questions, warehouse["departments"], warehouse["locations"], unit
        )
        .join(
            broadcast_if_small(get_question_domains(warehouse["question_attrs"])),
            "question_id",
        )
        .select(*SERIES_KEYS)
        .distinct()
    )
