"""Surveys enriched with visit details, patient attributes and visit history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, unix_date, when

from pulsecard.config import UNMATCHED_KEY
from pulsecard.functions.answers import parse_rating
from pulsecard.functions.dates import DateWindow, make_optional_window
from pulsecard.functions.labels import resolve_department_key
from pulsecard.operators.joins import join_skewed
from pulsecard.operators.reduction import KeySet
from pulsecard.plans.scoring import filter_program_service
from pulsecard.sources.scratch import materialize
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def survey_visit_history(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    start: date | str | None = None,
    end: date | str | None = None,
    lookback_days: int = 365,
) -> DataFrame:
    """Return each survey's overall rating with the patient's prior visits and days to return.

    Surveys with no matching visit or patient are kept, with nulls. Visits and patients are filtered
    to the surveys' join keys before the shuffle, so a one-month report costs little more than
    the scans.

    Args:
        start, end: Keep surveys whose latest received date is in this range. Defaults to all.
        lookback_days: Number of days before the surveyed visit in which to count prior visits.
    """
    warehouse = Warehouse.open(spark, source)
    surveys = _materialize_surveys(warehouse, make_optional_window(start, end))
    account_keys, patient_keys = (
        KeySet(surveys.select(key).where(col(key) != UNMATCHED_KEY))
        for key in ("account_key", "patient_key")
    )
    accounts = warehouse["accounts"]
    visits = account_keys.reduce(
        accounts.select("account_key", "discharge_date", "stay_minutes")
    )
    patients = patient_keys.reduce(
        warehouse["patients"].withColumn("is_known", lit(True))
    )
    dated_accounts = accounts.dropna(subset="discharge_date")
    daily_visits = patient_keys.reduce(
        dated_accounts.groupBy("patient_key", "discharge_date").count()
    )

    surveys = join_skewed(surveys, visits, "account_key", "left")
    surveys = materialize(
        join_skewed(surveys, patients, "patient_key", "left"), "surveyed-visits"
    )
    surveyed_dates = (
        surveys.where("is_known").select("patient_key", "discharge_date").dropna()
    )
    history = _history(surveyed_dates, daily_visits, lookback_days)
    enriched = join_skewed(
        surveys, history, "patient_key", "left", within=["discharge_date"]
    )
    return enriched.drop("is_known")


def _materialize_surveys(warehouse: Warehouse, window: DateWindow | None) -> DataFrame:
    """Materialize one row per survey, aggregating all its responses, even outside the window."""
    program = warehouse.program
    responses = filter_program_service(warehouse["responses"], program)
    overall_rating = when(
        col("question_id") == program.overall_question, parse_rating(col("value"))
    )
    surveys = responses.groupBy("survey_id").agg(
        F.max("received_date").alias("received_date"),
        F.max(resolve_department_key(program)).alias("department_key"),
        F.max(overall_rating).alias("overall_rating"),
        *(F.max(key).alias(key) for key in ("account_key", "patient_key")),
    )
    if window is None:
        return materialize(surveys, "surveys")
    in_window = window.holds("received_date")
    return KeySet(responses.where(in_window).select("survey_id")).reduce(
        surveys.where(in_window)
    )


def _history(
    surveyed_dates: DataFrame, daily_visits: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute ``prior_visits`` and ``days_to_return`` for each surveyed patient and discharge date.

    Rows are pre-aggregated, so the window functions see at most one row per patient per day,
    regardless of the number of visits and surveys.
    """
    day = unix_date("discharge_date")
    visits = col("visits")
    asc_window = Window.partitionBy("patient_key").orderBy(day)
    prior_visits = coalesce(
        F.sum(visits).over(asc_window.rangeBetween(-lookback_days, -1)), lit(0)
    )
    desc_window = Window.partitionBy("patient_key").orderBy(day.desc())
    next_visit_day = F.min(when(visits > 0, day)).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        surveyed_dates.withColumn("is_asked", lit(True))
        .unionByName(daily_visits, allowMissingColumns=True)
        .groupBy("patient_key", "discharge_date")
        .agg(F.sum("count").alias("visits"), bool_or("is_asked").alias("is_asked"))
        .withColumns(
            {"prior_visits": prior_visits, "days_to_return": next_visit_day - day}
        )
        .where("is_asked")
        .drop("visits", "is_asked")
    )
