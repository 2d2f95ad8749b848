"""Ingest CSV extracts of survey answers into a typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, try_to_date, when

from pulsecard.jobs.deliveries import Delivery
from pulsecard.sources import delimited
from pulsecard.sources.monthly import get_monthly_table
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.schemas import RESPONSES_SCHEMA, to_ddl
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.streaming.inbox import process_micro_batches

ACCEPTED_TABLE = "responses"
REJECTED_TABLE = "rejected_records"

EXTRACT_DATE_FORMAT = "M/d/yyyy"

_REQUIRED_COLUMNS = ("survey_id", "loaded_at")
_RAW_SCHEMA = dict.fromkeys((*RESPONSES_SCHEMA, "malformed_record"), "string")


def ingest_response_files(
    spark: SparkSession,
    *,
    files: str,
    single_line: bool = False,
    crlf: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load new extracts from a folder and return the full table.

    Dates are month/day/year. Valid records go to ``responses``, partitioned by received month. A
    record with any unparseable field is quarantined in ``rejected_records`` as raw strings, with
    its source file and rejection reason. Spark's file stream checkpoints the files it has read, so
    reloading the same folder is idempotent.

    Args:
        single_line: Treat each line as one record, so large files can be split across tasks.
            Otherwise fields may contain line breaks, and each file is read by one task.
        crlf: Records use Windows (CRLF) line endings.
    """
    folder = resolve_output_folder(spark, output)
    accepted = get_monthly_table(folder / ACCEPTED_TABLE)
    rejected = PublishedTable(folder / REJECTED_TABLE)

    def load_batch(batch: Delivery) -> None:
        parsed_df = _parse_records(batch.rows).persist()
        is_valid = col("rejection").isNull()
        try:
            rejected.append(
                parsed_df.where(~is_valid).select("rejection.*"), batch.name
            )
            accepted.append(parsed_df.where(is_valid).drop("rejection"), batch.name)
        finally:
            parsed_df.unpersist()

    raw_stream = (
        spark.readStream.schema(to_ddl(_RAW_SCHEMA))
        .options(**delimited.get_read_options(single_line=single_line, crlf=crlf))
        .option("columnNameOfCorruptRecord", "malformed_record")
        .csv(str(files))
        .select("*", col("_metadata.file_path").alias("file"))
    )
    process_micro_batches(raw_stream, accepted, load_batch)
    return accepted.read()


def _parse_records(raw_df: DataFrame) -> DataFrame:
    """Cast each field once, stopping at a record's first error.

    Only invalid records keep their raw values and source file, stored with the reason in the
    ``rejection`` struct.
    """
    is_valid = col("reason").isNull()
    malformed_reason = when(
        col("malformed_record").isNotNull(), "wrong number of fields"
    )
    df = raw_df.withColumn("reason", malformed_reason)
    for name in RESPONSES_SCHEMA:
        df = df.withColumn(f"typed_{name}", when(is_valid, _cast_field(name)))
        cast_failed = col(name).isNotNull() & col(f"typed_{name}").isNull()
        df = df.withColumn(
            "reason", _rejection_reason(cast_failed, f"unreadable {name}")
        )
    for name in _REQUIRED_COLUMNS:
        df = df.withColumn(
            "reason", _rejection_reason(col(name).isNull(), f"missing {name}")
        )
    typed_columns = [col(f"typed_{name}").alias(name) for name in RESPONSES_SCHEMA]
    rejection = when(~is_valid, struct(*raw_df.columns, "reason"))
    return df.select(*typed_columns, rejection.alias("rejection"))


def _cast_field(name: str) -> Column:
    """Cast a string field to its declared type, returning null if it is null or unparseable."""
    if RESPONSES_SCHEMA[name] == "date":
        return try_to_date(name, EXTRACT_DATE_FORMAT)
    return col(name).try_cast(RESPONSES_SCHEMA[name])


def _rejection_reason(is_invalid: Column, message: str) -> Column:
    """Return the existing rejection reason, else ``message`` if this check fails, else null."""
    return coalesce("reason", when(is_invalid, message))
