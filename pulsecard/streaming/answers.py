"""Score and deduplicate a stream of answers."""

from pyspark.sql import DataFrame, SparkSession

from pulsecard.jobs.deliveries import Delivery, SurveyLog
from pulsecard.plans.scoring import (
    SCORED_COLUMNS,
    build_question_bitmap,
    scored_answers,
)
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.scratch import resolve_output_folder, temporary_tables
from pulsecard.sources.warehouse import WarehouseSource, Warehouse
from pulsecard.streaming.inbox import (
    LandingZone,
    process_micro_batches,
    stage_replay_files,
)

_ANSWER_COLUMNS = [name for name in SCORED_COLUMNS if name != "age_segment"]


def stream_scored_answers(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    inbox: LandingZone | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append scored answers to a table, deduplicating within and across micro-batches.

    Rows omit the age segment, since a later answer could still change it. Previously seen answers
    are stored as bitmaps, and each batch is compared only with the answers for its own surveys.
    """
    warehouse = Warehouse.open(spark, source)
    table = PublishedTable(resolve_output_folder(spark, output) / "scored_answers")
    seen_log = SurveyLog(table.folder / "seen")
    bitmap = build_question_bitmap(warehouse.program)
    scope_metadata = {"questions": str(bitmap.members)}
    if seen_log.table.exists() and seen_log.table.version.notes != scope_metadata:
        raise ValueError(f"{table.folder} was started with other questions in scope")
    inbox = inbox or stage_replay_files(warehouse, table)

    def append_new_answers(batch: Delivery) -> None:
        with temporary_tables(spark, "batch") as materialize_temp:
            new_answers = scored_answers(
                warehouse, responses=batch.rows, segments=False
            )
            new_answers = new_answers.transform(materialize_temp)
            if seen_log.table.exists():
                seen_df = seen_log.of_surveys(new_answers.table)
                new_answers = new_answers.transform(bitmap.subtract, seen_df).transform(
                    materialize_temp
                )
            # Append first, so a failure between the writes can't mark unwritten answers as seen.
            table.append(new_answers.rows().select(_ANSWER_COLUMNS), batch.name)
            seen_log.add(Delivery(batch.name, new_answers.table, scope_metadata))

    process_micro_batches(
        inbox.stream(spark), table, append_new_answers, poll_seconds=inbox.poll_seconds
    )
    return table.read()
