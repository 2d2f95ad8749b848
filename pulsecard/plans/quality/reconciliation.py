"""Reconciliation reports that explain differences in survey counts and scores."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count_if,
    date_add,
    last_day,
    lit,
    when,
)

from pulsecard.config import ADULT, CHILD, DEFAULT_RUN_DATE
from pulsecard.functions.dates import month_start
from pulsecard.functions.labels import is_program_service
from pulsecard.operators.answer_sets import RESPONDENTS
from pulsecard.operators.calendar import with_day_if_listed
from pulsecard.operators.joins import broadcast_if_small, join_null_safe, join_skewed
from pulsecard.operators.tallies import FLAG_COLUMNS, row_count, with_score
from pulsecard.plans.dashboard.summaries import summary_window
from pulsecard.plans.scoring import (
    filter_in_scope,
    placed_answers,
    scored_answers,
    get_survey_segments,
)
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

_RECONCILIATION_KEYS = ["received_month", "domain"]


def survey_count_reconciliation(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Count each month's surveys by stage: delivered, matching the service code, and scored.

    Scored surveys are split by whether they match an account, to show that a failed match
    drops no surveys and the counts can be reconciled with the survey vendor's.
    """
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    questions = filter_in_scope(warehouse["questions"], program).withColumn(
        "asked", lit(True)
    )
    responses = warehouse["responses"].join(
        broadcast_if_small(questions), "question_id", "left"
    )
    responses = with_day_if_listed(
        responses, "received_date", warehouse["calendar"], "calendar_day"
    )
    in_service = is_program_service(program)
    survey_flags = responses.groupBy("received_date", "survey_id", "account_key").agg(
        bool_or(in_service).alias("emergency"),
        bool_or(in_service & col("asked") & col("calendar_day").isNotNull()).alias(
            "scored"
        ),
    )
    accounts = warehouse["accounts"].select(
        "account_key", lit(True).alias("has_account")
    )
    stages = ("emergency", "scored", "scored_with_account")
    return (
        join_skewed(survey_flags, accounts, "account_key", "left")
        .withColumn("scored_with_account", col("scored") & col("has_account"))
        .groupBy(month_start("received_date").alias("received_month"), "survey_id")
        .agg(*(bool_or(stage).alias(stage) for stage in stages))
        .groupBy("received_month")
        .agg(
            row_count("delivered"), *(count_if(stage).alias(stage) for stage in stages)
        )
        .withColumn(
            "scored_without_account", col("scored") - col("scored_with_account")
        )
    )


def feed_summary_reconciliation(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    run_date: date | None = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compare feed and summary counts by month and domain, and flag whether they agree.

    Summary counts are never lower: they include other services and are deduplicated per department.
    """
    warehouse = Warehouse.open(spark, source)
    window = summary_window(warehouse.program, run_date=run_date)
    measures = (*FLAG_COLUMNS, RESPONDENTS)
    feed, summary = (
        build(warehouse, window, segments=False)
        .in_a_domain()
        .tally(_RECONCILIATION_KEYS, *measures)
        for build in (scored_answers, placed_answers)
    )
    joined = _join_tallies(feed=feed, summary=summary).fillna(0)
    measure_arrays = [
        array(*(f"{prefix}_{name}" for name in measures))
        for prefix in ("feed", "summary")
    ]
    return joined.withColumn("agrees", measure_arrays[0] == measure_arrays[1])


def score_restatement(
    spark: SparkSession, source: WarehouseSource, *, closing_day: int = 6
) -> DataFrame:
    """Compare monthly domain scores as first reported with those including late-arriving answers.

    A month is first reported at the start of ``closing_day`` of the following month.
    """
    warehouse = Warehouse.open(spark, source)
    cutoff = date_add(last_day("received_date"), closing_day).cast("timestamp_ntz")
    on_time_responses = warehouse["responses"].where(col("loaded_at") < cutoff)
    first_scores, final_scores = (
        with_score(answers.in_a_domain().tally(_RECONCILIATION_KEYS, *FLAG_COLUMNS))
        for answers in (
            scored_answers(warehouse, responses=on_time_responses, segments=False),
            scored_answers(warehouse, segments=False),
        )
    )
    return _join_tallies(first=first_scores, final=final_scores).fillna(
        0, ["first_top_box", "first_answered"]
    )


def age_segment_check(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count surveys by self-reported age segment and the segment derived from birth date."""
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    responses = warehouse["responses"]
    surveys = responses.groupBy("survey_id").agg(
        F.max("patient_key").alias("patient_key"),
        F.max("discharge_date").alias("discharged"),
    )
    surveys = surveys.join(get_survey_segments(warehouse), "survey_id", "left")
    discharge_date = col("discharged")
    birth_date = col("birth_date")
    adult_date = add_months(birth_date, 12 * program.adult_age)
    record_segment = when(discharge_date >= adult_date, ADULT).when(
        discharge_date >= birth_date, CHILD
    )
    return (
        join_skewed(surveys, warehouse["patients"], "patient_key", "left")
        .groupBy(
            col("age_segment").alias("survey_segment"),
            record_segment.alias("record_segment"),
        )
        .agg(row_count("surveys"))
    )


def _join_tallies(**aggregates: DataFrame) -> DataFrame:
    """Full outer join two aggregates on month and domain, prefixing measures with their keyword."""
    left, right = (
        df.withColumnsRenamed(
            {
                name: f"{prefix}_{name}"
                for name in df.columns
                if name not in _RECONCILIATION_KEYS
            }
        )
        for prefix, df in aggregates.items()
    )
    return left.join(right, _RECONCILIATION_KEYS, "full")


def service_match_normalized(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compare monthly domain scores under exact and normalized service code matching.

    Normalized matching ignores case and trailing spaces.
    """
    warehouse = Warehouse.open(spark, source)
    count_cols = (RESPONDENTS, *FLAG_COLUMNS)

    def compute_scores(prefix: str, normalize: bool) -> DataFrame:
        program = replace(warehouse.program, loose_service_code=normalize)
        answers = scored_answers(warehouse.with_program(program), segments=False)
        scores = with_score(answers.tally(_RECONCILIATION_KEYS, *count_cols))
        return scores.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in (*count_cols, "score")}
        )

    exact = compute_scores("exact", normalize=False)
    normalized = compute_scores("normalized", normalize=True)
    joined = join_null_safe(normalized, exact, _RECONCILIATION_KEYS, "left")
    columns = dict.fromkeys([*exact.columns, *normalized.columns])
    return joined.fillna(0, [f"exact_{name}" for name in count_cols]).select(*columns)
