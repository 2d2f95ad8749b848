"""Side-by-side comparisons of the labels used in raw goals, goal tables and surveys.

With ``case_blind``, labels that differ only in case or trailing spaces are normalized to one
canonical spelling, and sorting ignores both case and trailing spaces.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from pulsecard.config import DEFAULT_FISCAL_YEAR
from pulsecard.functions.dates import DateWindow
from pulsecard.operators.ordering import zip_by_position
from pulsecard.plans.goals.loading import planned_goals
from pulsecard.plans.quality.spelling import with_usual_spellings
from pulsecard.plans.scoring import scored_answers
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

RECENT_START_DATE = DateWindow.fiscal_year(DEFAULT_FISCAL_YEAR).start

_COMPARED_TABLES = ("raw_goals", "question_attrs")


def compare_goal_domains(
    spark: SparkSession, source: WarehouseSource, *, case_blind: bool = False
) -> DataFrame:
    """Pair the sorted domain labels of the raw goals with those of the live goals.

    The lists are paired by position, not by value, so one missing label shifts all later pairs.
    """
    warehouse = Warehouse.open(spark, source)
    if case_blind:
        warehouse = with_usual_spellings(warehouse, "raw_goals", "goals")
    live_goals_df = warehouse["goals"].where(
        col("service_code") == warehouse.program.goal_service_code
    )
    return zip_by_position(
        planned_goals(warehouse).select(col("domain").alias("raw_domain")),
        live_goals_df.select(col("domain").alias("loaded_domain")),
        keep_left=True,
        case_blind=case_blind,
    )


def compare_goal_domains_to_questions(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    question_service: str = "PD",
    case_blind: bool = False,
) -> DataFrame:
    """Pair the sorted domain labels of the raw goals with those of one service's questions, by position."""
    warehouse = Warehouse.open(spark, source)
    if case_blind:
        warehouse = with_usual_spellings(
            warehouse, *_COMPARED_TABLES, preferred=[question_service]
        )
    questions_df = warehouse["question_attrs"].where(
        col("service_code") == question_service
    )
    return zip_by_position(
        planned_goals(warehouse).select(col("domain").alias("raw_domain")),
        questions_df.select(col("domain").alias("question_domain")),
        keep_left=False,
        case_blind=case_blind,
    )


def compare_vocabularies(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    since: date = RECENT_START_DATE,
    whole_service: str = "Emergency",
    case_blind: bool = False,
) -> DataFrame:
    """Return five lists of distinct labels from raw goals and recent answers, to show which need mapping.

    Args:
        since: The earliest received date to include.
        whole_service: The label planners enter as both service line and unit for all-ages goals.
    """
    warehouse = Warehouse.open(spark, source)
    if case_blind:
        warehouse = with_usual_spellings(
            warehouse, *_COMPARED_TABLES, preferred=[whole_service]
        )
    planned_df = planned_goals(warehouse)
    all_ages_df = planned_df.where(
        (col("service_line") == whole_service) & (col("unit") == whole_service)
    )
    answers = scored_answers(warehouse, DateWindow.since(since))
    is_domain = col("list_name") == "response_domains"
    answer_labels_df = (
        answers.tally(["domain", "age_segment"])
        .withColumn(
            "list_name", explode(lit(["response_domains", "response_segments"]))
        )
        .where(~is_domain | col("domain").isNotNull())
        .select(
            "list_name",
            when(is_domain, col("domain")).alias("domain"),
            when(~is_domain, col("age_segment")).alias("age_segment"),
        )
    )
    label_dfs = [
        all_ages_df.select(
            lit("goal_domains").alias("list_name"), "service_line", "unit", "domain"
        ),
        planned_df.select(lit("goal_service_lines").alias("list_name"), "service_line"),
        planned_df.select(lit("goal_units").alias("list_name"), "unit"),
        answer_labels_df,
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), label_dfs
    ).distinct()
