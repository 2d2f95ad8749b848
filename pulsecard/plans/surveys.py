"""Survey-level and visit-level tables of ages, dates and pivoted ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, when

from pulsecard.config import SurveyProgram
from pulsecard.functions.answers import (
    age_segment,
    to_flag,
    is_rating,
    mean_non_null,
    parse_rating,
    parse_integer,
)
from pulsecard.functions.labels import resolve_department_key
from pulsecard.operators.joins import join_skewed
from pulsecard.operators.segments import max_age_text
from pulsecard.plans.scoring import filter_program_service
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

DAYS_PER_YEAR = 365.25
MAX_PLAUSIBLE_AGE = 110


def survey_age_segments(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each survey's self-reported age and age segment.

    ``age_answers`` counts the distinct ages that a survey reports. If there is more than one, the
    last in string sort order determines the segment.
    """
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    reported_age = when(col("question_id") == program.age_question, col("value"))
    ages = (
        warehouse["responses"]
        .select("survey_id", reported_age.alias("stated"))
        .distinct()
    )
    age = parse_integer(col("age_text"))
    return (
        ages.groupBy("survey_id")
        .agg(
            max_age_text(col("stated")).alias("age_text"),
            count("stated").alias("age_answers"),
        )
        .select(
            "survey_id",
            "age_text",
            age.alias("age"),
            age_segment(age, program.adult_age).alias("age_segment"),
            "age_answers",
        )
    )


def survey_wide_table(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Pivot the service's responses to one row per survey, with question N's rating in ``qN``.

    When a survey's rows conflict, each column takes the maximum value, so the result
    doesn't depend on delivery order. Columns that a downstream report doesn't use are
    pruned and never computed.
    """
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    responses = filter_program_service(warehouse["responses"], program).withColumns(
        {
            "department_key": resolve_department_key(program),
            "rating": parse_rating(col("value")),
        }
    )
    detail_cols = ("received_date", "department_key", "physician_key")
    detail_aggs = [F.max(name).alias(name) for name in detail_cols]
    return responses.groupBy("survey_id").agg(
        *detail_aggs, *max_rating_columns(program.rating_questions)
    )


def rating_column_name(question_id: int) -> str:
    """Return the wide table's column name for a question."""
    return f"q{question_id}"


def rating_columns(question_ids: Sequence[int]) -> list[Column]:
    """Return the wide table's columns for the given questions."""
    return [col(rating_column_name(question_id)) for question_id in question_ids]


def max_rating_columns(question_ids: Sequence[int]) -> list[Column]:
    """Build aggregates that pivot ``question_id`` and ``rating`` into max rating columns."""
    return [
        aggregate_for_question("max(rating)", question_id)
        for question_id in question_ids
    ]


def aggregate_for_question(agg_sql: str, question_id: int) -> Column:
    """Apply a SQL aggregate to one question's rows, aliased to that question's column name.

    With dozens of aggregates in one query, ``FILTER`` is twice as fast as a nested ``when``.
    """
    name = rating_column_name(question_id)
    return expr(f"{agg_sql} FILTER (WHERE question_id = {question_id:d}) AS `{name}`")


def section_mean_columns(
    program: SurveyProgram, sections: Sequence[str]
) -> list[Column]:
    """Build each survey section's mean rating over the wide table; null if it has no ratings."""
    return [
        mean_non_null(rating_columns(program.sections[name])).alias(name)
        for name in sections
    ]


def return_lags(warehouse: Warehouse) -> DataFrame:
    """Return each survey's ``discharge_date``, ``department_key`` and ``lag_days`` until receipt.

    Surveys with a missing date, or a received date before the discharge date, are excluded.
    """
    return (
        warehouse["responses"]
        .groupBy("survey_id")
        .agg(
            F.max("discharge_date").alias("discharge_date"),
            F.max(resolve_department_key(warehouse.program)).alias("department_key"),
            datediff(F.max("received_date"), F.max("discharge_date")).alias("lag_days"),
        )
        .where(col("lag_days") >= 0)
    )


def get_visits(warehouse: Warehouse) -> DataFrame:
    """Return all accounts, with ``department_key`` resolved to the reporting department."""
    return warehouse["accounts"].withColumn(
        "department_key", resolve_department_key(warehouse.program)
    )


def rated_visits(warehouse: Warehouse) -> DataFrame:
    """Return visits that have an overall rating, with the highest one as ``rating``."""
    program, value = warehouse.program, col("value")
    ratings = (
        filter_program_service(warehouse["responses"], program)
        .where((col("question_id") == program.overall_question) & is_rating(value))
        .groupBy("account_key")
        .agg(F.max(parse_rating(value)).alias("rating"))
    )
    return get_visits(warehouse).join(ratings, "account_key")


def with_responded_flag(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``responded``: 1 if the visit has any non-null answer, otherwise 0."""
    responded_keys = (
        responses.where(col("value").isNotNull()).select("account_key").distinct()
    )
    joined = accounts.join(
        responded_keys.withColumn("responded", lit(1)), "account_key", "left"
    )
    return joined.withColumn("responded", to_flag(col("responded").isNotNull()))


def with_patient_demographics(accounts: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's ``birth_date``, ``sex`` and ``age`` at discharge; null if unknown."""
    joined = join_skewed(accounts, patients, "patient_key", "left")
    return joined.withColumn(
        "age", datediff("discharge_date", "birth_date") / DAYS_PER_YEAR
    )
