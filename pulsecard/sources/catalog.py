"""Expose published tables to SQL users and dashboard tools."""

from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pulsecard.functions.literals import sql_text
from pulsecard.sources.files import Location
from pulsecard.sources.published import DEFAULT_PARTITION, PublishedTable
from pulsecard.sources.schemas import (
    TableSchema,
    SchemaMismatchError,
    conform_to_schema,
    to_ddl,
    get_varchar_length,
    varchar_to_string,
)

# Field metadata key for the CHAR/VARCHAR type of a column that DataFrames expose as a string.
_DECLARED_TYPE_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


class TypedTable:
    """A Parquet table in the Spark catalog whose declared types are enforced on every write.

    New data is written to a new folder and the catalog location is then updated, so readers never
    find the table missing. The folder is also committed to a ``PublishedTable``, so a failure
    leaves either the old or the new rows, and a session with an empty catalog can recover the table.

    Attributes:
        name: Qualified table name. Tables in the same folder share a database.
    """

    def __init__(self, folder: Location, name: str) -> None:
        self._database = (
            f"pulsecard_{sha256(folder.qualified().encode()).hexdigest()[:12]}"
        )
        self.name = f"{self._database}.{name}"
        self._spark, self._folder = folder.spark, folder
        self._published = PublishedTable(folder / name)
        if self.exists() and not self._is_current():
            self._register(self.layout() if self._is_listed() else None)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._published.exists()

    def layout(self) -> TableSchema:
        """Return the schema declared in the catalog."""
        return {
            field.name: field.metadata.get(
                _DECLARED_TYPE_METADATA_KEY, field.dataType.simpleString()
            )
            for field in self.read().schema
        }

    def read(self) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later overwrites."""
        return self._spark.table(self.name)

    def replace(self, df: DataFrame | None, layout: TableSchema | None = None) -> None:
        """Overwrite the table with ``df`` (empty if None), using ``layout`` or the current schema.

        Columns are matched by name, and those missing from ``df`` are filled with nulls.
        """
        current_schema = self._published.version.layout
        folder_name = uuid4().hex
        layout = layout or current_schema
        location = self._published.folder / "data" / folder_name
        if df is None:
            location.make_folder()
        else:
            df = conform_to_schema(df, varchar_to_string(layout))
            _validate_varchar_lengths(df, layout)
            df.write.parquet(location.path)
        self._published.commit({DEFAULT_PARTITION: [folder_name]}, layout)
        self._register(current_schema)

    def create(self, layout: TableSchema) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self.replace(None, layout)

    def truncate(self) -> None:
        """Remove all rows, keeping the schema and the catalog entry."""
        self.replace(None)

    def _place(self) -> Location:
        (path,) = self._published.paths()
        return Location(self._spark, path)

    def _is_listed(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def _is_current(self) -> bool:
        folder_name = self._place().path.rpartition("/")[2]
        return (
            self._is_listed()
            and folder_name in describe_table(self._spark, self.name)["Location"]
        )

    def _register(self, catalog_schema: TableSchema | None) -> None:
        """Point the catalog entry at the published files, given its current schema, if any.

        Spark cannot alter a Parquet table's column types, so a schema change recreates the entry.
        """
        schema = self._published.version.layout
        sql = self._spark.sql
        location_clause = f"LOCATION {sql_text(self._place().qualified())}"
        if catalog_schema and to_ddl(catalog_schema) == to_ddl(schema):
            sql(f"ALTER TABLE {self.name} SET {location_clause}")
            return
        if self._is_listed():
            sql(f"DROP TABLE {self.name}")
        else:
            database_location = sql_text(self._folder.qualified())
            sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {database_location}"
            )
        sql(
            f"CREATE TABLE {self.name} ({to_ddl(schema)}) USING parquet {location_clause}"
        )


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Location``."""
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}


def export_csv(df: DataFrame, folder: Location) -> DataFrame:
    """Publish ``df`` as CSV, write a manifest for external tools, and read the export back.

    The last manifest by name in ``folder/listings`` lists the URI of each file in the current
    export, one per line. It is written only after the export is complete.
    """
    table = PublishedTable(folder, file_format="csv")
    table.overwrite(df)
    exported_df = table.read()
    manifest = "".join(
        f"{unquote(file)}\n" for file in sorted(exported_df.inputFiles())
    )
    (folder / "listings" / f"{table.version.number:08d}.txt").create_text(manifest)
    return exported_df


def publish_view(table: PublishedTable, view_name: str) -> DataFrame:
    """Atomically create or replace a catalog view over a Parquet table's current version.

    The view is pinned to that version, so call this again after each commit.
    """
    if table.version.file_format != "parquet":
        raise ValueError(f"{table.folder} is not stored as Parquet")
    spark: SparkSession = table.folder.spark
    schema = varchar_to_string(table.version.layout)
    columns = ", ".join(f"`{name}`" for name in schema)
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    scans = [
        f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
        for path in table.paths()
    ]
    query = " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"
    if table.version.view:
        query = table.version.view.format(rows=f"({query})")
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    return spark.table(view_name)


def _validate_varchar_lengths(df: DataFrame, layout: TableSchema) -> None:
    """Raise if any value exceeds its column's VARCHAR length.

    Spark's own check silently trims excess trailing spaces and doesn't name the offending column.
    """
    limits = {
        name: limit
        for name, dtype in layout.items()
        if (limit := get_varchar_length(dtype))
    }
    if not limits:
        return
    max_lengths = df.agg(*(F.max(length(name)).alias(name) for name in limits)).first()
    if oversized_columns := [
        name for name, limit in limits.items() if (max_lengths[name] or 0) > limit
    ]:
        raise SchemaMismatchError(
            f"text is too long for column {', '.join(oversized_columns)}"
        )
