"""Upserts that maintain a table of the latest answer for each survey and question."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsecard.jobs.deliveries import Delivery, SurveyLog, new_deliveries
from pulsecard.operators.grouping import aggregate_skewed
from pulsecard.sources.files import Location
from pulsecard.sources.schemas import RESPONSES_SCHEMA
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

CURRENT_TABLE = "current_responses"
QUARANTINE_TABLE = "responses_without_question"

YEAR_CUTOFFS = (date(2019, 1, 1), date(2020, 1, 1))

_MERGE_KEY = ("survey_id", "question_id")
_ORDERING_COLUMNS = dict.fromkeys(
    [
        "loaded_at",
        "value",
        *(name for name in RESPONSES_SCHEMA if name not in _MERGE_KEY),
    ]
)
_LATEST_ANSWERS_SQL = f"""
SELECT {", ".join(name if name in _MERGE_KEY else f"latest.{name}" for name in RESPONSES_SCHEMA)}
FROM (
    SELECT {", ".join(_MERGE_KEY)}, max(struct({", ".join(_ORDERING_COLUMNS)})) AS latest FROM {{rows}} GROUP BY ALL
)
"""


def response_upsert(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    cutoffs: Sequence[date] = YEAR_CUTOFFS,
    compact: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Upsert newly loaded answers into a table with one current row per survey and question.

    The table is merge-on-read: each delivery writes only its own latest row per key, and older rows
    are superseded at read time.

    Args:
        cutoffs: The load dates that separate consecutive deliveries.
        compact: Remove superseded rows from the files now instead of waiting for the usual number
            of deliveries.
    """
    responses_df = Warehouse.open(spark, source)["responses"]
    folder = resolve_output_folder(spark, output)
    for delivery in new_deliveries(
        responses_df, get_current_answers_table(folder).table, cutoffs
    ):
        upsert_batch(delivery, folder)
    if compact:
        get_current_answers_table(folder).compact()
    return get_current_answers_table(folder).read()


def get_current_answers_table(folder: Location) -> SurveyLog:
    """Return the table that :func:`response_upsert` maintains in its output folder."""
    return SurveyLog(folder / CURRENT_TABLE, _LATEST_ANSWERS_SQL)


def upsert_batch(delivery: Delivery, folder: Location) -> None:
    """Upsert one delivery and quarantine rows with a null ``question_id``.

    The most recently loaded row is kept and the other columns break ties, so the result is
    idempotent and independent of delivery order.
    """
    has_question = col("question_id").isNotNull()
    quarantine = SurveyLog(folder / QUARANTINE_TABLE)
    invalid_df = delivery.rows.where(~has_question)
    if quarantine.table.exists():
        quarantined_df = quarantine.of_surveys(invalid_df)
        invalid_df = invalid_df.select(*quarantined_df.columns).exceptAll(
            quarantined_df
        )
    quarantine.add(Delivery(delivery.name, invalid_df))
    latest_df = aggregate_skewed(
        delivery.rows.where(has_question), "survey_id", _get_latest_answers
    )
    get_current_answers_table(folder).add(delivery._replace(rows=latest_df))


def _get_latest_answers(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.sql(_LATEST_ANSWERS_SQL, rows=rows)
