"""Validation of answer rows, splitting them into clean and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from pulsecard.config import MAX_ANSWER_LENGTH
from pulsecard.functions.answers import is_question_in, is_rating, parse_integer
from pulsecard.operators.calendar import with_day_if_listed
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.tallies import count_respondents, row_count
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.schemas import RESPONSES_SCHEMA
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

CLEAN_TABLE = "clean_responses"
QUARANTINE_TABLE = "quarantined_responses"


class NonNumericAnswerError(ValueError):
    """Raised when strict validation finds a non-numeric answer to an in-scope question."""


def response_validation(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write clean answer rows, quarantine invalid ones, and return counts by service and status.

    Rows for out-of-scope questions are counted but not written.

    Args:
        strict: Fail before writing anything if any in-scope answer is non-numeric.
    """
    validated_df = with_validation_status(Warehouse.open(spark, source))
    status = col("status")
    if strict and (
        non_numeric_count := validated_df.where(status == "not_a_number").count()
    ):
        raise NonNumericAnswerError(
            f"{non_numeric_count} answers in scope are not numbers"
        )
    folder = resolve_output_folder(spark, output)
    is_clean = status.isin("valid", "unanswered")
    is_invalid = ~is_clean & (status != "out_of_scope")
    PublishedTable(folder / QUARANTINE_TABLE).overwrite(validated_df.where(is_invalid))
    PublishedTable(folder / CLEAN_TABLE).overwrite(
        validated_df.where(is_clean).drop("status")
    )
    return validated_df.groupBy("service_code", "status").agg(
        row_count(), count_respondents("surveys")
    )


def with_validation_status(warehouse: Warehouse) -> DataFrame:
    """Return every answer row with a ``status`` column: the first failed check, or 'valid'."""
    program = warehouse.program
    question_id = col("question_id")
    value = col("value")
    questions_df = warehouse["questions"].select(
        "question_id", lit(True).alias("is_known")
    )
    responses_df = warehouse["responses"].join(
        broadcast_if_small(questions_df), "question_id", "left"
    )
    responses_df = with_day_if_listed(
        responses_df, "received_date", warehouse["calendar"], "calendar_day"
    )
    status = (
        when(col("is_known").isNull(), "unknown_question")
        .when(col("calendar_day").isNull(), "unknown_received_date")
        .when(~is_question_in(program.questions), "out_of_scope")
        .when(value.isNull(), "unanswered")
        .when(length(value) > MAX_ANSWER_LENGTH, "too_long")
        .when(parse_integer(value).isNull(), "not_a_number")
        .when((question_id != program.age_question) & ~is_rating(value), "off_scale")
        .otherwise("valid")
    )
    return responses_df.select(*RESPONSES_SCHEMA, status.alias("status"))
