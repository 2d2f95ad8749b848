"""Streaming jobs that track survey progress and raise low-score alerts for follow-up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from pulsecard.config import SurveyProgram
from pulsecard.functions.answers import is_rating, parse_rating, truncate_answer
from pulsecard.jobs.deliveries import Delivery, SurveyLog, SurveyStates
from pulsecard.operators.packing import BLOCK_BITMAP, encode_question_blocks
from pulsecard.operators.segments import parse_age_segment
from pulsecard.operators.tallies import sums
from pulsecard.plans.scoring import filter_program_ratings
from pulsecard.plans.surveys import aggregate_for_question
from pulsecard.sources.scratch import resolve_output_folder, temporary_tables
from pulsecard.sources.warehouse import WarehouseSource, Warehouse
from pulsecard.streaming.inbox import (
    LandingZone,
    process_micro_batches,
    stage_replay_files,
)

# Aggregations that merge fragments the same way within and across question blocks.
_COMMON_AGGREGATIONS = (
    "min(first_loaded_at) AS first_loaded_at",
    "max(last_loaded_at) AS last_loaded_at",
    "max(age_text) AS age_text",
    "max(overall) AS overall",
    "sum(rows_seen) AS rows_seen",
)
(_BITS,) = BLOCK_BITMAP.words
_MERGE_FRAGMENTS_SQL = f"""
SELECT survey_id, block, bit_or({_BITS}) AS {_BITS}, {", ".join(_COMMON_AGGREGATIONS)}
FROM {{rows}}
GROUP BY ALL
"""


def stream_survey_assembly(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    inbox: LandingZone | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain one row per survey, with its progress, age segment and latest overall rating.

    Surveys are never finalized. Each row is derived from a few fixed-size partial aggregates
    (fragments), one per block of question IDs, into which later answers can merge in any order.
    """
    warehouse = Warehouse.open(spark, source)
    surveys = SurveyStates(resolve_output_folder(spark, output) / "surveys")
    fragment_log = SurveyLog(surveys.table.folder / "fragments", _MERGE_FRAGMENTS_SQL)
    inbox = inbox or stage_replay_files(warehouse, surveys.table)

    def upsert_surveys(batch: Delivery) -> None:
        with temporary_tables(spark, "batch") as materialize_temp:
            fragments_df = _to_fragments(batch.rows, warehouse.program)
            merged_df = materialize_temp(
                fragments_df.sparkSession.sql(_MERGE_FRAGMENTS_SQL, rows=fragments_df)
            )
            fragment_log.add(Delivery(batch.name, merged_df))
            surveys_df = _aggregate_fragments(
                fragment_log.of_surveys(merged_df), warehouse.program
            )
            surveys.replace(Delivery(batch.name, surveys_df))

    process_micro_batches(
        inbox.stream(spark),
        surveys.table,
        upsert_surveys,
        poll_seconds=inbox.poll_seconds,
    )
    return surveys.read()


def stream_low_score_alerts(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    poor_up_to: int = 2,
    alert_after: int = 3,
    inbox: LandingZone | None = None,
    output: str | None = None,
) -> DataFrame:
    """Emit one alert per survey, in the batch where it reaches the poor-rating threshold.

    For each survey with a poor rating, the state store holds the earliest time each question was
    rated poorly. The alert identifies the question that reached the threshold in load-time order,
    and is updated if an earlier or additional poor rating arrives.

    Args:
        poor_up_to: The highest rating that counts as poor.
        alert_after: The number of poorly rated questions that triggers an alert.
    """
    warehouse = Warehouse.open(spark, source)
    alerts = SurveyStates(resolve_output_folder(spark, output) / "low_score_alerts")
    inbox = inbox or stage_replay_files(warehouse, alerts.table)
    first_poor_ratings = [
        struct(
            aggregate_for_question("min(loaded_at)", question_id).alias("alert_at"),
            lit(question_id).cast("bigint").alias("question_id"),
        )
        for question_id in warehouse.program.rating_questions
    ]
    triggering_rating = get("poor", alert_after - 1)
    alerts_df = (
        filter_program_ratings(inbox.stream(spark), warehouse.program)
        .where(parse_rating(col("value")) <= poor_up_to)
        .groupBy("survey_id")
        .agg(array(*first_poor_ratings).alias("poor"))
        .withColumn(
            "poor", sort_array(F.filter("poor", lambda x: x.alert_at.isNotNull()))
        )
        .where(size("poor") >= alert_after)
        .select(
            "survey_id",
            triggering_rating.alert_at.alias("alert_at"),
            triggering_rating.question_id.alias("question_id"),
            size("poor").cast("bigint").alias("poor_questions"),
        )
    )
    process_micro_batches(
        alerts_df,
        alerts.table,
        alerts.replace,
        poll_seconds=inbox.poll_seconds,
        cache=True,
    )
    return alerts.read()


def _to_fragments(responses: DataFrame, program: SurveyProgram) -> DataFrame:
    """Convert each answer row to a single-answer fragment."""
    question_id = col("question_id")
    value = col("value")
    is_overall_rating = (question_id == program.overall_question) & is_rating(value)
    timestamped_rating = struct("loaded_at", parse_rating(value).alias("rating"))
    fragments_df = responses.select(
        "survey_id",
        when(value.isNotNull(), question_id).alias("question_id"),
        col("loaded_at").alias("first_loaded_at"),
        col("loaded_at").alias("last_loaded_at"),
        lit(1).alias("rows_seen"),
        when(question_id == program.age_question, truncate_answer(value)).alias(
            "age_text"
        ),
        when(is_overall_rating, timestamped_rating).alias("overall"),
    )
    return BLOCK_BITMAP.encode(encode_question_blocks(fragments_df))


def _aggregate_fragments(fragments_df: DataFrame, program: SurveyProgram) -> DataFrame:
    return (
        fragments_df.withColumn("questions_answered", expr(BLOCK_BITMAP.count_sql()))
        .groupBy("survey_id")
        .agg(*sums("questions_answered"), *map(expr, _COMMON_AGGREGATIONS))
        .select(
            "survey_id",
            "first_loaded_at",
            "last_loaded_at",
            "rows_seen",
            "questions_answered",
            parse_age_segment(col("age_text"), program).alias("age_segment"),
            col("overall.rating").alias("overall_rating"),
        )
    )
