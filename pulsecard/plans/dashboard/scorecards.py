"""Top-box scores by domain, for departments, service lines and physicians."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from pulsecard.config import DEFAULT_FISCAL_YEARS, DEFAULT_RUN_DATE
from pulsecard.functions.answers import answered_flag, top_box_flag
from pulsecard.functions.dates import (
    resolve_run_date,
    fiscal_year_of,
    recent_fiscal_years,
)
from pulsecard.functions.labels import map_values
from pulsecard.operators.answer_sets import RESPONDENTS, ROW_COUNT, AnswerSet
from pulsecard.operators.calendar import (
    get_bounding_window,
    filter_calendar_to_window,
    with_received_day,
)
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.lookups import get_question_domains
from pulsecard.operators.packing import (
    BLOCK_BITMAP,
    decode_question_blocks,
    encode_question_blocks,
)
from pulsecard.operators.tallies import FLAG_COLUMNS, tally, with_score
from pulsecard.plans.dashboard.feed import resolve_dashboard_window
from pulsecard.plans.scoring import placed_answers, scored_answers
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

# Domains that surveys append to the core questionnaire.
SUPPLEMENTARY_DOMAINS = (
    "Access to Specialists",
    "Additional Questions About Your Care",
    "Between Visit Communication",
    "Health Promotion and Education",
    "Education About Medication",
    "Shared Decision Making",
    "Stewardship of Patient Resources",
)

# Ward questions that have their own goals, separate from their survey domain's goal.
DOMAIN_OVERRIDES = {6: "Cleanliness", 7: "Quietness"}


def domain_month_counts(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_years: Sequence[int] = DEFAULT_FISCAL_YEARS,
) -> DataFrame:
    """Compute top-box, answered and row counts by month, age segment and domain, across all departments."""
    keys = ("fiscal_year", "month_num", "month_name", "age_segment", "goal_domain")
    answers = _get_answers_for_years(Warehouse.open(spark, source), fiscal_years)
    return (
        answers.tally(keys, *FLAG_COLUMNS, ROW_COUNT)
        .withColumnRenamed(ROW_COUNT, "n")
        .orderBy(*keys)
    )


def domain_scorecard(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    run_date: date | None = DEFAULT_RUN_DATE,
    fiscal_years: Sequence[int] | None = None,
    goal_table: str = "goals_staging",
) -> DataFrame:
    """Compute each department's monthly score per age segment and domain, with its candidate goal.

    Defaults to the run date's fiscal year and the previous one. A year is included in full if it
    overlaps the dashboard window. Goal rows with different descriptive attributes intentionally fan
    out to separate output rows, so that planners see all of their entries.
    """
    warehouse = Warehouse.open(spark, source)
    keys = (
        "fiscal_year",
        "survey_unit",
        "survey_service_line",
        "survey_department_id",
        "survey_department_name",
        "unit",
        "service_line_id",
        "service_line",
        "department_id",
        "department_name",
        "age_segment",
        "goal_domain",
        "month_num",
        "month_name",
    )
    sort_keys = (
        "fiscal_year",
        "survey_service_line",
        "survey_department_id",
        "survey_department_name",
        "goal_domain",
        "age_segment",
        "service_line_id",
        "department_id",
        "department_name",
        "month_num",
    )
    days_df = filter_calendar_to_window(
        warehouse["calendar"], resolve_dashboard_window(warehouse.program, run_date)
    )
    distinct_goals_df = (
        warehouse[goal_table].drop("service_code", "loaded_at").distinct()
    )
    goals_df = distinct_goals_df.select(
        "fiscal_year", "age_segment", col("domain").alias("goal_domain"), "goal"
    )
    years = fiscal_years or recent_fiscal_years(resolve_run_date(run_date))
    counts_df = _get_answers_for_years(warehouse, years).tally(
        keys, *FLAG_COLUMNS, ROW_COUNT
    )
    return (
        with_score(counts_df.withColumnRenamed(ROW_COUNT, "n"))
        .join(broadcast_if_small(days_df), "fiscal_year", "left_semi")
        .join(
            broadcast_if_small(goals_df),
            ["fiscal_year", "age_segment", "goal_domain"],
            "left",
        )
        .select(
            col("unit").alias("event_type"), *keys, *FLAG_COLUMNS, "score", "n", "goal"
        )
        .orderBy(*sort_keys)
    )


def scores_excluding_domains(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    excluded: Sequence[str] = SUPPLEMENTARY_DOMAINS,
) -> DataFrame:
    """Compute each department's combined monthly score across all domains not in ``excluded``."""
    warehouse = Warehouse.open(spark, source)
    is_reported = col("fiscal_year") >= fiscal_year_of(
        warehouse.program.reporting_start
    )
    answers = placed_answers(
        warehouse,
        get_bounding_window(warehouse["calendar"], is_reported),
        segments=False,
    )
    core_answers = (
        answers.where(is_reported)
        .in_a_domain()
        .of_questions(~col("domain").isin(list(excluded)))
    )
    return with_score(
        core_answers.tally(
            ["year_num", "month_num", "department_key"], *FLAG_COLUMNS, RESPONDENTS
        )
    )


def domain_override_scores(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    overrides: Mapping[int, str] = DOMAIN_OVERRIDES,
) -> DataFrame:
    """Compute yearly domain scores for every service, remapping question domains using ``overrides``."""
    warehouse = Warehouse.open(spark, source)
    goal_domain = map_values(col("question_id"), overrides, default=col("domain"))
    domains_df = (
        warehouse["questions"]
        .join(get_question_domains(warehouse["question_attrs"]), "question_id", "left")
        .select("question_id", goal_domain.alias("goal_domain"))
        .dropna()
        .distinct()
    )
    keys = ["fiscal_year", "service_code"]
    value = col("value")
    dated_df = with_received_day(warehouse["responses"], warehouse["calendar"])
    packed_df = BLOCK_BITMAP.pack(
        encode_question_blocks(
            dated_df.select(*keys, "survey_id", "question_id", value)
        )
    )
    flagged_df = packed_df.withColumns(
        {"top_box": top_box_flag(value), "answered": answered_flag(value)}
    )
    answers_df = decode_question_blocks(BLOCK_BITMAP.unpack(flagged_df))
    question_counts_df = tally(answers_df, [*keys, "question_id"]).join(
        domains_df, "question_id"
    )
    return with_score(tally(question_counts_df, [*keys, "goal_domain"]))


def service_line_rollup(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Roll up yearly domain scores at the department, service line and grand total levels.

    Respondents are recounted at each level because one survey can belong to two departments.
    """
    level = col("rollup_level")
    exploded_answers = (
        placed_answers(Warehouse.open(spark, source), segments=False)
        .in_a_domain()
        .with_columns(
            rollup_level=explode(lit(["department", "service_line", "total"]))
        )
        .with_columns(
            service_line=when(level != "total", col("service_line")),
            department_key=when(level == "department", col("department_key")),
        )
    )
    keys = ["fiscal_year", "domain", "rollup_level", "service_line", "department_key"]
    return with_score(exploded_answers.tally(keys, RESPONDENTS, *FLAG_COLUMNS))


def physician_scorecard(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    domain: str = "Doctors",
    min_respondents: int = 5,
) -> DataFrame:
    """Compute each physician's yearly score and rank within their division.

    Physicians below ``min_respondents`` get a null rank, as the sample is too small to compare fairly.
    """
    division_keys = ["fiscal_year", "physician_dept", "physician_division"]
    counts_df = (
        scored_answers(Warehouse.open(spark, source), segments=False)
        .of_questions(col("domain") == domain)
        .where(col("physician_name").isNotNull())
        .tally([*division_keys, "physician_name"], RESPONDENTS, *FLAG_COLUMNS)
    )
    eligible_score = when(col(RESPONDENTS) >= min_respondents, col("score"))
    rank = F.rank().over(
        Window.partitionBy(*division_keys).orderBy(eligible_score.desc_nulls_last())
    )
    return with_score(counts_df).withColumn(
        "division_rank", when(eligible_score.isNotNull(), rank)
    )


def _get_answers_for_years(
    warehouse: Warehouse, fiscal_years: Sequence[int]
) -> AnswerSet:
    in_years = col("fiscal_year").isin(*fiscal_years)
    answers = placed_answers(
        warehouse, get_bounding_window(warehouse["calendar"], in_years)
    )
    return answers.in_a_domain().where(in_years)
