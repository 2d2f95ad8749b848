"""Streaming counts and scores that stay exact despite late, duplicate and out-of-order answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pulsecard.config import SurveyProgram
from pulsecard.functions.answers import answered_flag, top_box_flag
from pulsecard.functions.labels import resolve_department_key
from pulsecard.jobs.deliveries import Delivery
from pulsecard.jobs.running_totals import IncrementalAggregate
from pulsecard.operators.answer_sets import ROW_COUNT
from pulsecard.operators.goals import GOAL_KEY, with_goal_met
from pulsecard.operators.packing import Bitmap
from pulsecard.operators.segments import with_all_ages_totals
from pulsecard.operators.tallies import FLAG_COLUMNS, count_respondents, sums
from pulsecard.plans.dashboard.feed import FEED_LOOKUPS
from pulsecard.plans.scoring import (
    filter_scoring_inputs,
    filter_program_ratings,
    scored_answers,
)
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse
from pulsecard.streaming.inbox import (
    LandingZone,
    process_micro_batches,
    stage_replay_files,
)

_DAILY_GROUP_KEYS = ("received_date", "department_key")


def stream_daily_top_box(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    inbox: LandingZone | None = None,
    output: str | None = None
) -> DataFrame:
    """Maintain respondent, top-box and answer counts per department and received date."""
    warehouse = Warehouse.open(spark, source)
    program = warehouse.program
    table = PublishedTable(
        resolve_output_folder(spark, output) / "daily_top_box", "year(received_date)"
    )
    inbox = inbox or stage_replay_files(warehouse, table)
    ratings_df = (
        filter_program_ratings(inbox.stream(spark), program)
        .where(col("received_date").isNotNull())
        .withColumn("department_key", resolve_department_key(program))
        .select(*_DAILY_GROUP_KEYS, "survey_id", "question_id", "value")
    )
    totals = IncrementalAggregate(
        table, _DAILY_GROUP_KEYS, lambda df: _aggregate_daily_counts(df, program)
    )
    process_micro_batches(
        ratings_df, table, totals.apply, poll_seconds=inbox.poll_seconds
    )
    return table.read()


def stream_goal_tracking(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    inbox: LandingZone | None = None,
    output: str | None = None
) -> DataFrame:
    """Maintain scores against goals per fiscal year, age segment and domain.

    When a survey's age arrives late or changes, its earlier answers move to the new segment.
    """
    warehouse = Warehouse.open(spark, source)
    table = PublishedTable(resolve_output_folder(spark, output) / "goal_scoreboard")
    inbox = inbox or stage_replay_files(warehouse, table)

    def aggregate_counts(responses: DataFrame) -> DataFrame:
        answers = scored_answers(
            warehouse.with_tables(responses=responses)
        ).in_a_domain()
        return with_all_ages_totals(
            answers.tally(GOAL_KEY, *FLAG_COLUMNS, ROW_COUNT), GOAL_KEY
        )

    def update_scoreboard(batch: Delivery) -> None:
        IncrementalAggregate(
            table,
            GOAL_KEY,
            aggregate_counts,
            present=lambda counts_df: with_goal_met(counts_df, warehouse["goals"]),
            basis=warehouse.fingerprint(*FEED_LOOKUPS),
        ).apply(batch)

    stream_df = filter_scoring_inputs(inbox.stream(spark), warehouse.program)
    process_micro_batches(
        stream_df, table, update_scoreboard, poll_seconds=inbox.poll_seconds
    )
    return table.read().drop(ROW_COUNT)


def _aggregate_daily_counts(ratings_df: DataFrame, program: SurveyProgram) -> DataFrame:
    bitmap = Bitmap("question_id", program.rating_questions)
    value = col("value")
    question_count = expr(bitmap.count_sql())
    packed_df = bitmap.pack(ratings_df).withColumns(
        {
            "top_box": top_box_flag(value) * question_count,
            "answered": answered_flag(value) * question_count,
        }
    )
    return packed_df.groupBy(*_DAILY_GROUP_KEYS).agg(
        count_respondents(), *sums(*FLAG_COLUMNS)
    )
