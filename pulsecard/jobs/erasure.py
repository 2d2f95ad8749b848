"""Erase patients, their visits and their comments, while retaining their anonymized ratings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from pulsecard.config import UNMATCHED_KEY
from pulsecard.operators.joins import broadcast_if_small, join_skewed
from pulsecard.sources.files import Location
from pulsecard.sources.published import PublishedTable, publish
from pulsecard.sources.schemas import INPUT_SCHEMAS, create_inline_table
from pulsecard.sources.scratch import resolve_output_folder, temporary_tables
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

REPORT_TABLE = "erasure_report"

# Listed in commit order. Some surveys link to their patient only through a visit, so visits must be
# deleted after those surveys are anonymized, in case the job is interrupted between commits.
ERASED_TABLES = ("responses", "accounts", "patients")

_REPORT_SCHEMA = {
    "table_name": "string",
    "deleted_rows": "bigint",
    "changed_rows": "bigint",
    "folders_to_purge": "array<string>",
}

# A rating or an age does not identify the respondent. Any other text may contain PII.
_NON_IDENTIFYING_PATTERN = r"\A[0-9]{1,3}\z"

Tables = dict[str, DataFrame]

log = logging.getLogger(__name__)


class IncompleteErasureError(RuntimeError):
    """The rewritten tables still reference erased keys, so they were not published."""


def erase_patients(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    requests: str | DataFrame,
    output: str | None = None,
) -> DataFrame:
    """Erase the requested patients from the answers, visits and patients, and return the answers.

    Their rows in ``patients`` and ``accounts`` are deleted. In every survey that references either,
    all rows get ``UNMATCHED_KEY`` as their patient and account keys, and values are set to null
    unless they are one to three digits. The ``erasure_report`` table counts deleted and changed
    rows without identifying any patient. Existing output tables take precedence over the source
    tables, so earlier erasures are never reverted.

    The job leaves no files of its own that contain erased data. It never deletes files it did not
    create, so erasure is complete only after removing the source files and any earlier versions of
    the output, which the report lists in ``folders_to_purge``.

    Args:
        requests: A Parquet path or DataFrame whose ``patient_key`` lists the patients to erase.
    """
    warehouse = Warehouse.open(spark, source)
    folder = resolve_output_folder(spark, output)
    tables = {name: PublishedTable(folder / name) for name in ERASED_TABLES}
    before = {
        name: table.read() if table.exists() else warehouse[name]
        for name, table in tables.items()
    }
    if not isinstance(requests, DataFrame):
        requests = spark.read.parquet(str(requests))
    with temporary_tables(spark, "erasure") as checkpoint:
        patients = checkpoint(_select_valid_keys(requests, "patient_key"))
        visits = checkpoint(
            _select_valid_keys(
                _filter_by_keys(before["accounts"], patients), "account_key"
            )
        )
        surveys = checkpoint(
            _find_affected_surveys(before["responses"], patients, visits)
        )
        after = _erase_records(before, patients, surveys)
        staged_parts = {
            name: table.write(after[name]) for name, table in tables.items()
        }
        staged_tables = {
            name: table.open(staged_parts[name], INPUT_SCHEMAS[name])
            for name, table in tables.items()
        }
        _verify_erasure(staged_tables, patients, visits)
        changed_count = _count_changed_rows(
            _filter_by_keys(before["responses"], surveys)
        )
    for name, table in tables.items():
        table.commit(staged_parts[name], INPUT_SCHEMAS[name])
    _write_report(before, tables, {"responses": changed_count}, folder)
    return tables["responses"].read()


def _erase_records(tables: Tables, patients: DataFrame, surveys: DataFrame) -> Tables:
    affected = broadcast_if_small(surveys.withColumn("affected", lit(True)))
    flagged_responses = join_skewed(tables["responses"], affected, "survey_id", "left")
    return {
        "responses": flagged_responses.withColumns(_anonymous(col("affected"))).drop(
            "affected"
        ),
        "accounts": _filter_by_keys(tables["accounts"], patients, "left_anti"),
        "patients": _filter_by_keys(tables["patients"], patients, "left_anti"),
    }


def _verify_erasure(
    staged_tables: Tables, patients: DataFrame, visits: DataFrame
) -> None:
    remaining_rows = {
        name: _filter_by_keys(staged_tables[name], patients)
        for name in ("accounts", "patients")
    }
    remaining_rows["responses"] = _find_affected_surveys(
        staged_tables["responses"], patients, visits
    )
    if failed_tables := [
        name for name, rows in remaining_rows.items() if not rows.isEmpty()
    ]:
        raise IncompleteErasureError(
            f"erased keys are left in {', '.join(failed_tables)}"
        )


def _select_valid_keys(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.select(col(key).cast("bigint")).where(col(key) != UNMATCHED_KEY).distinct()
    )


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_skewed(rows, broadcast_if_small(keys), keys.columns[0], how)


def _find_affected_surveys(
    responses: DataFrame, patients: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the ids of surveys with a row that references any of the patients or visits."""
    survey_keys = responses.select("survey_id", "patient_key", "account_key").distinct()
    return (
        _filter_by_keys(survey_keys, patients)
        .union(_filter_by_keys(survey_keys, visits))
        .select("survey_id")
        .distinct()
    )


def _anonymous(affected: Column) -> dict[str, Column]:
    """Return the column expressions that anonymize rows where ``affected`` is true."""
    keys = ("account_key", "patient_key")
    needs_redaction = affected & ~col("value").rlike(_NON_IDENTIFYING_PATTERN)
    return {
        **{key: when(affected, UNMATCHED_KEY).otherwise(col(key)) for key in keys},
        "value": when(needs_redaction, None).otherwise(col("value")),
    }


def _count_changed_rows(affected: DataFrame) -> int:
    columns = _anonymous(lit(True))
    anonymized = struct(*(column.alias(name) for name, column in columns.items()))
    return affected.where(anonymized != struct(*columns)).count()


def _write_report(
    before: Tables,
    tables: dict[str, PublishedTable],
    changed_counts: dict[str, int],
    folder: Location,
) -> None:
    rows = []
    for name, table in tables.items():
        deleted_count = before[name].count() - table.read().count()
        superseded_paths = table.superseded_paths()
        rows.append(
            (name, deleted_count, changed_counts.get(name, 0), superseded_paths)
        )
        log.info("%s: %d rows deleted and %d changed", *rows[-1][:3])
        if superseded_paths:
            log.warning(
                "%s: erased content stays in %s until it is purged",
                name,
                superseded_paths,
            )
    publish(
        create_inline_table(folder.spark, rows, _REPORT_SCHEMA), folder / REPORT_TABLE
    )
