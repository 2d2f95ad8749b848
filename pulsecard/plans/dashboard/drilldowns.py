"""Drill-downs from a dashboard cell to its questions, answers and surveys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsecard.config import ADULT, DEFAULT_FISCAL_YEAR, SurveyProgram
from pulsecard.functions.labels import resolve_department_key
from pulsecard.operators.answer_sets import ROW_COUNT, AnswerSet
from pulsecard.operators.calendar import get_bounding_window
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.ordering import sort_skewed
from pulsecard.operators.tallies import FLAG_COLUMNS
from pulsecard.plans.scoring import (
    DEPARTMENT_SCORED_COLUMNS,
    DEPARTMENT_SCORED_TABLE,
    placed_answers,
)
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


@dataclass(frozen=True)
class DashboardCell:
    """Filters that identify one dashboard value. The department name must match ``departments``."""

    domain: str = "Arrival"
    age_segment: str = ADULT
    department_name: str = SurveyProgram.goal_department_name
    fiscal_year: int = DEFAULT_FISCAL_YEAR


DEFAULT_CELL = DashboardCell()


def drilldown_rows(
    spark: SparkSession, source: WarehouseSource, *, cell: DashboardCell = DEFAULT_CELL
) -> DataFrame:
    """Return a cell's scored answers across all services, including unanswered rows."""
    answers_df = (
        get_cell_answers(Warehouse.open(spark, source), cell)
        .rows()
        .select(*DEPARTMENT_SCORED_COLUMNS)
    )
    return sort_skewed(answers_df, ["month_num", "month_name", "var_name"])


def drilldown_by_question(
    spark: SparkSession, source: WarehouseSource, *, cell: DashboardCell = DEFAULT_CELL
) -> DataFrame:
    """Aggregate a cell's answers by month and question. Here ``n`` counts rows, not surveys."""
    keys = (
        "fiscal_year",
        "month_num",
        "month_name",
        "survey_department_name",
        "domain",
        "age_segment",
        "var_name",
        "question_text",
    )
    answers = get_cell_answers(Warehouse.open(spark, source), cell)
    return (
        answers.tally(keys, *FLAG_COLUMNS, ROW_COUNT)
        .withColumnRenamed(ROW_COUNT, "n")
        .orderBy(*keys)
    )


def drilldown_respondents(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    cell: DashboardCell = DEFAULT_CELL,
    month_num: int = 7
) -> DataFrame:
    """Return the distinct survey IDs for one calendar month of a cell."""
    answers = get_cell_answers(Warehouse.open(spark, source), cell, month_num)
    return answers.rows().select("survey_id").distinct()


def get_cell_answers(
    warehouse: Warehouse, cell: DashboardCell, month_num: int | None = None
) -> AnswerSet:
    """Return a cell's scored answers with department attributes, optionally for a single month."""
    in_period = col("fiscal_year") == cell.fiscal_year
    if month_num is not None:
        in_period &= col("month_num") == month_num
    in_domain = col("domain") == cell.domain
    in_department = col("survey_department_name") == cell.department_name

    prefiltered_df = None
    if DEPARTMENT_SCORED_TABLE not in warehouse.stored:
        # Labels are joined after the shuffle, so semi-join on their keys first to avoid shuffling other cells.
        questions_df = broadcast_if_small(warehouse["question_attrs"].where(in_domain))
        departments_df = broadcast_if_small(
            warehouse["departments"].where(in_department)
        )
        prefiltered_df = (
            warehouse["responses"]
            .withColumn("department_key", resolve_department_key(warehouse.program))
            .join(questions_df, "question_id", "left_semi")
            .join(departments_df, "department_key", "left_semi")
        )
    window = get_bounding_window(warehouse["calendar"], in_period)
    answers = placed_answers(warehouse, window, responses=prefiltered_df).of_questions(
        in_domain
    )
    return answers.where(
        in_period & in_department & (col("age_segment") == cell.age_segment)
    )
