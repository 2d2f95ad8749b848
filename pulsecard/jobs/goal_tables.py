"""Manage the staging and live goal tables: setup, correction, promotion and upsert.

The jobs operate on copies in the output folder, seeded from the input on first use. If the output
folder is the input folder, reports read these copies from then on. The copies are Spark catalog
tables, so their declared column lengths are enforced for every writer.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsecard.config import (
    OVERALL_LABEL_CORRECTIONS,
    DEFAULT_FISCAL_YEAR,
    DEFAULT_RUN_TIME,
    LabelCorrection,
)
from pulsecard.operators.goals import GOAL_KEY, warn_on_duplicate_keys
from pulsecard.operators.ordering import get_max_row_per_key
from pulsecard.plans.goals.loading import corrected, load_goals
from pulsecard.sources.catalog import TypedTable
from pulsecard.sources.files import Location
from pulsecard.sources.published import publish
from pulsecard.sources.schemas import (
    GOAL_TABLE_SCHEMA,
    LEGACY_GOAL_TABLE_SCHEMA,
    TableSchema,
    truncate_varchar_columns,
    create_inline_table,
    varchar_to_string,
)
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

LIVE_TABLE = "goals"
STAGING_TABLE = "goals_staging"
LEGACY_TABLE = "goals_legacy"
INCOMPLETE_TABLE = "goals_incomplete"


def goal_tables_setup(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Initialize the goal tables with their declared column lengths and return their schemas.

    The live table is recreated empty, the staging table is truncated, and the legacy table is
    created if missing. All three then reject strings that exceed their column's length.
    """
    warehouse = Warehouse.open(spark, source)
    folder = resolve_output_folder(spark, output)
    tables = {
        name: get_or_create_goal_table(warehouse, folder, name, GOAL_TABLE_SCHEMA)
        for name in (LIVE_TABLE, STAGING_TABLE)
    }
    tables[LEGACY_TABLE] = TypedTable(folder, LEGACY_TABLE)

    tables[LIVE_TABLE].create(GOAL_TABLE_SCHEMA)
    if tables[STAGING_TABLE].layout() == GOAL_TABLE_SCHEMA:
        tables[STAGING_TABLE].truncate()
    else:
        tables[STAGING_TABLE].create(GOAL_TABLE_SCHEMA)
    if not tables[LEGACY_TABLE].exists():
        tables[LEGACY_TABLE].create(LEGACY_GOAL_TABLE_SCHEMA)
    return describe_tables(spark, tables)


def correct_goal_labels(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    corrections: Sequence[LabelCorrection] = OVERALL_LABEL_CORRECTIONS,
    output: str | None = None,
) -> DataFrame:
    """Reassign mislabeled staged goals to the correct domains and return the staging table."""
    staging = get_or_create_goal_table(
        Warehouse.open(spark, source),
        resolve_output_folder(spark, output),
        STAGING_TABLE,
    )
    apply_corrections(staging, corrections)
    return staging.read()


def promote_goals(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Overwrite the live table with the staged goals as is, and return the live table.

    Strings are never truncated. If any exceeds its declared length, the live table is unchanged.
    """
    warehouse = Warehouse.open(spark, source)
    folder = resolve_output_folder(spark, output)
    live = get_or_create_goal_table(warehouse, folder, LIVE_TABLE)
    promote_staging(get_or_create_goal_table(warehouse, folder, STAGING_TABLE), live)
    return live.read()


def goal_release(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    run_time: datetime | None = DEFAULT_RUN_TIME,
    corrections: Sequence[LabelCorrection] = OVERALL_LABEL_CORRECTIONS,
    output: str | None = None,
) -> DataFrame:
    """Run the annual release: stage a fiscal year's raw targets, correct them and promote them.

    Staging is truncated first and the live table is written last, so a retry after a failure at any
    step creates no duplicates, and the dashboard never sees a partial load.
    """
    warehouse = Warehouse.open(spark, source)
    folder = resolve_output_folder(spark, output)
    live = get_or_create_goal_table(warehouse, folder, LIVE_TABLE)
    staging = TypedTable(folder, STAGING_TABLE)
    if not staging.exists():
        staging.create(varchar_to_string(GOAL_TABLE_SCHEMA))
    staging.truncate()
    staging.replace(
        load_goals(spark, warehouse, fiscal_year=fiscal_year, run_time=run_time)
    )
    apply_corrections(staging, corrections)
    warn_on_duplicate_keys(staging.read(), STAGING_TABLE)
    promote_staging(staging, live)
    return live.read()


def goal_upsert(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Upsert the staged goals into the live table, preserving keys that are not in staging.

    Staged rows are deduplicated by key, keeping the latest and breaking ties by highest goal. Rows
    with a null goal or key column are quarantined in ``goals_incomplete``. Each row of the merged
    table is returned with its ``action``: inserted, updated or kept.
    """
    warehouse = Warehouse.open(spark, source)
    folder = resolve_output_folder(spark, output)
    live = get_or_create_goal_table(warehouse, folder, LIVE_TABLE)
    merge_keys = list(GOAL_KEY)
    existing_df = live.read()
    staged_df = get_or_create_goal_table(warehouse, folder, STAGING_TABLE).read()
    valid_df = staged_df.dropna(subset=[*merge_keys, "goal"])
    latest_df = get_max_row_per_key(valid_df, merge_keys, ["loaded_at", "goal"])

    publish(staged_df.exceptAll(valid_df), folder / INCOMPLETE_TABLE)
    live.replace(
        existing_df.join(latest_df, merge_keys, "left_anti").unionByName(latest_df)
    )

    existing_keys = existing_df.select(
        *merge_keys, lit("updated").alias("action")
    ).distinct()
    actions_df = (
        latest_df.select(*merge_keys)
        .join(existing_keys, merge_keys, "left")
        .fillna("inserted", "action")
    )
    merged_df = live.read().select(*merge_keys, "goal", "loaded_at")
    return merged_df.join(actions_df, merge_keys, "left").fillna("kept", "action")


def get_or_create_goal_table(
    warehouse: Warehouse, folder: Location, name: str, schema: TableSchema | None = None
) -> TypedTable:
    """Return a stored goal table, creating it from the input (or empty) if it does not exist.

    Copied strings are truncated to fit only if a ``schema`` with varchar lengths is given.
    """
    table = TypedTable(folder, name)
    schema = schema or varchar_to_string(GOAL_TABLE_SCHEMA)
    if table.exists():
        return table
    if warehouse.has(name):
        table.replace(truncate_varchar_columns(warehouse[name], schema), schema)
    else:
        table.create(schema)
    return table


def apply_corrections(
    table: TypedTable, corrections: Sequence[LabelCorrection]
) -> None:
    """Apply all corrections to a stored goal table atomically."""
    table.replace(corrected(table.read(), corrections))


def promote_staging(staging: TypedTable, live: TypedTable) -> None:
    """Recreate the live table with its declared schema and the staging table's rows."""
    live.replace(staging.read(), GOAL_TABLE_SCHEMA)


def describe_tables(spark: SparkSession, tables: Mapping[str, TypedTable]) -> DataFrame:
    """Return one row per table column, with its catalog type and the table's row count."""
    columns = []
    for name, table in tables.items():
        row_count = table.read().count()
        for position, column in enumerate(table.layout().items(), start=1):
            columns.append((name, position, *column, row_count))
    schema = {
        "table_name": "string",
        "column_position": "int",
        "column_name": "string",
        "column_type": "string",
        "row_count": "bigint",
    }
    return create_inline_table(spark, columns, schema)
