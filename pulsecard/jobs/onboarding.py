"""Onboard a source warehouse that uses different table names, column names and types."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pulsecard.sources.mapping import TableMapping, resolve_source_table
from pulsecard.sources.release import Release
from pulsecard.sources.schemas import INPUT_SCHEMAS, create_inline_table
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse


def onboard_warehouse(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    tables: TableMapping,
    output: str | None = None
) -> DataFrame:
    """Load a warehouse using a source-to-target mapping, and profile each stored column.

    A mapping that omits a column or references a nonexistent one is rejected before any write, and
    a value that cannot be cast to its declared type fails the load. All tables are published
    atomically, and the output folder can then be used as the input to any report.

    Args:
        tables: The source table ``name`` and ``columns`` mapping for each input table.
    """
    warehouse = Warehouse.open(spark, source).with_mapping(tables)
    warehouse.check(*INPUT_SCHEMAS)
    # Never resume: validating an interrupted run's files would take as long as rewriting them.
    release = Release(resolve_output_folder(spark, output), INPUT_SCHEMAS, uuid4().hex)
    for name in INPUT_SCHEMAS:
        release.add(name, warehouse[name])
    release.publish()

    lineage_rows = [
        (
            name,
            column,
            resolve_source_table(tables, name).name,
            resolve_source_table(tables, name).column(column),
        )
        for name, schema in INPUT_SCHEMAS.items()
        for column in schema
    ]
    lineage_columns = ("table_name", "column_name", "source_table", "source_column")
    profile_df = _profile_tables(
        {name: table.read() for name, table in release.tables.items()}
    )
    lineage_df = create_inline_table(
        spark, lineage_rows, dict.fromkeys(lineage_columns, "string")
    )
    return lineage_df.join(profile_df, ["table_name", "column_name"], "left").fillna(0)


def _profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts per column.

    Each table is scanned once and its values are shuffled once.
    """
    unpivoted_dfs = (
        df.select(
            lit(name).alias("table_name"),
            *(df[column].cast("string") for column in df.columns)
        ).unpivot("table_name", df.columns, "column_name", "cell")
        for name, df in tables.items()
    )
    value_counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("table_name", "column_name", "cell")
        .count()
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("cell").isNull(), col("count"))).alias("null_rows"),
        count("cell").alias("distinct_values"),
    )
