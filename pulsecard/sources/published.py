"""Versioned output tables with atomic, crash-safe commits.

Spark writes every change to a new folder. When the write completes, a small numbered JSON manifest
lists the folders that now make up the table, and readers use the highest version. A failed job
therefore leaves the previous version intact, running queries keep their files, and nothing is ever
overwritten or deleted::

    goals/versions/00000002.json
    goals/data/5f0c.../part-00000.parquet

A change may have an ID, such as a batch number. The ID is committed with the data and the change
is skipped if it is replayed, which makes retries idempotent. Each table supports one writer at
a time.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from pulsecard.session import with_settings
from pulsecard.sources import delimited
from pulsecard.sources.files import SMALL_ROW_GROUP_OPTIONS, Location
from pulsecard.sources.schemas import (
    TableSchema,
    conform_to_schema,
    to_ddl,
    create_inline_table,
    varchar_to_string,
)

# Holds rows whose partition expression is null, and all rows of an unpartitioned table.
DEFAULT_PARTITION = "default"

_PARTITION_COLUMN = "stored_under"

# By default, a task sorts all its rows by partition before writing, and unpacked answers take 50x
# more space in that sort than in the files. Keeping one writer open per partition streams the rows
# instead. A task falls back to sorting its remaining rows only if it exceeds this many partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}

# The data folders of each partition, relative to the table's ``data`` folder.
PartitionFolders = Mapping[str, list[str]]


@dataclass(frozen=True)
class Version:
    """Metadata for one table version, as stored in its JSON manifest."""

    number: int = 0
    layout: TableSchema = field(default_factory=dict)
    file_format: str = "parquet"
    partition_by: str | None = None
    parts: PartitionFolders = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    notes: Mapping[str, str] = field(default_factory=dict)
    view: str | None = None


def merge_partition_folders(
    left: PartitionFolders, right: PartitionFolders
) -> PartitionFolders:
    """Merge two mappings by concatenating the folder lists of each partition."""
    return {
        name: [*left.get(name, ()), *right.get(name, ())] for name in {**left, **right}
    }


class PublishedTable:
    """A versioned table stored in a folder.

    Args:
        folder: Root folder of the new or existing table.
        partition_by: A SQL expression that evaluates to a date or number for each row. Rows with
            the same value form a partition, which can be read or replaced independently.
        file_format: ``parquet`` or ``csv``.
        view: For tables whose new rows supersede old ones, a SQL template that selects the current
            rows from all stored ``{rows}``. It is saved in the manifest and applied on every read.

    An existing table keeps the partitioning and file format that it was created with.
    """

    def __init__(
        self,
        folder: Location,
        partition_by: str | None = None,
        file_format: str = "parquet",
        view: str | None = None,
    ) -> None:
        self.folder = folder
        manifests = [
            name for name in (folder / "versions").names() if name.endswith(".json")
        ]
        if manifests:
            self.version = Version(
                **json.loads((folder / "versions" / manifests[-1]).read_text())
            )
        else:
            self.version = Version(file_format=file_format, partition_by=partition_by)
        self.version = replace(self.version, view=view or self.version.view)

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self.version.number > 0

    def has_applied(self, change_id: str | None) -> bool:
        """Return whether a change with this ID has already been committed."""
        return change_id in self.version.changes

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current data folders, optionally limited to the given partitions."""
        return [
            (self.folder / "data" / part).path
            for name, parts in self.version.parts.items()
            if partitions is None or name in partitions
            for part in parts
        ]

    def superseded_paths(self) -> list[str]:
        """List folders not referenced by the current version, for a retention policy to expire."""
        active_folders = {
            part.split("/")[0]
            for parts in self.version.parts.values()
            for part in parts
        }
        data_folder = self.folder / "data"
        return [
            (data_folder / name).path
            for name in data_folder.names()
            if name not in active_folders
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names of the rows in ``df``."""
        return [row[0] for row in df.select(self.partition()).distinct().collect()]

    def read(
        self,
        partitions: Collection[str] | None = None,
        pre_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a snapshot of the table with its declared schema, unaffected by later commits.

        Args:
            pre_filter: Filters the stored rows before the table's view is applied.
        """
        if not self.exists():
            raise FileNotFoundError(f"no table has been published in {self.folder}")
        df = pre_filter(self._load(self.paths(partitions), self.version.layout))
        return (
            df.sparkSession.sql(self.version.view, rows=df) if self.version.view else df
        )

    def open(self, parts: PartitionFolders, layout: TableSchema) -> DataFrame:
        """Read the given data folders, whether or not they have been committed."""
        paths = [
            (self.folder / "data" / part).path
            for folders in parts.values()
            for part in folders
        ]
        return self._load(paths, layout)

    def overwrite(self, df: DataFrame, layout: TableSchema | None = None) -> None:
        """Overwrite the table with ``df``, using ``layout`` or else the DataFrame's own schema."""
        layout = layout or dict(df.dtypes)
        self.commit(self.write(conform_to_schema(df, layout)), layout)

    def append(
        self,
        df: DataFrame,
        change_id: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Append ``df`` to the table, matching columns by name."""
        self.replace_partitions(df, (), change_id, notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        change_id: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Drop the given partitions and append ``df`` in a single commit."""
        if self.has_applied(change_id):
            return
        schema = self.version.layout or dict(df.dtypes)
        retained_parts = {
            name: parts
            for name, parts in self.version.parts.items()
            if name not in partitions
        }
        self.commit(
            merge_partition_folders(
                retained_parts, self.write(conform_to_schema(df, schema))
            ),
            schema,
            change_id,
            notes,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        affected_partitions = self.partitions_of(df)
        existing_df = self.read(affected_partitions) if self.exists() else df.limit(0)
        self.replace_partitions(
            self.clustered(merge_fn(existing_df, df)),
            affected_partitions,
            change_id,
            notes,
        )

    def compact(self) -> None:
        """Compact the small files left by frequent commits into fewer, larger files."""
        self.overwrite(self.clustered(self.read()), self.version.layout)

    def write(self, df: DataFrame, label: str | None = None) -> PartitionFolders:
        """Stage ``df`` without committing it. A label lets a retry find and reuse the output."""
        folder_name = f"{label}.{uuid4().hex}" if label else uuid4().hex
        self._save(df, self.folder / "data" / folder_name)
        return self._parts_in(folder_name)

    def written_as(self, label: str) -> list[PartitionFolders]:
        """Return the partition folders of each completed write with the given label."""
        data_folder = self.folder / "data"
        attempts = [
            name for name in data_folder.names() if name.startswith(f"{label}.")
        ]
        return [
            self._parts_in(name)
            for name in attempts
            if (data_folder / name / "_SUCCESS").exists()
        ]

    def commit(
        self,
        parts: PartitionFolders,
        layout: TableSchema,
        change_id: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Commit ``parts`` as the next table version. Fails if another writer committed first."""
        version = replace(
            self.version,
            number=self.version.number + 1,
            layout=dict(layout),
            parts=dict(parts),
            changes=(
                [*self.version.changes, change_id]
                if change_id
                else self.version.changes
            ),
            notes={**self.version.notes, **(notes or {})},
        )
        manifest = self.folder / "versions" / f"{version.number:08d}.json"
        manifest.create_text(json.dumps(asdict(version), indent=1))
        self.version = version

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        value = expr(self.version.partition_by or "NULL").cast("string")
        return coalesce(value, lit(DEFAULT_PARTITION))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by table partition, splitting large partitions across tasks."""
        keyed_df = df.withColumn(_PARTITION_COLUMN, self.partition())
        return keyed_df.hint("rebalance", _PARTITION_COLUMN).drop(_PARTITION_COLUMN)

    def _parts_in(self, folder_name: str) -> PartitionFolders:
        if not self.version.partition_by:
            return {DEFAULT_PARTITION: [folder_name]}
        prefix = f"{_PARTITION_COLUMN}="
        children = (self.folder / "data" / folder_name).names()
        partition_folders = [child for child in children if child.startswith(prefix)]
        return {
            child.removeprefix(prefix): [f"{folder_name}/{child}"]
            for child in partition_folders
        }

    def _load(self, paths: list[str], layout: TableSchema) -> DataFrame:
        spark = self.folder.spark
        layout = varchar_to_string(layout)
        if not paths:
            return create_inline_table(spark, [], layout)
        options = (
            delimited.get_read_options() if self.version.file_format == "csv" else {}
        )
        return spark.read.load(
            paths, self.version.file_format, to_ddl(layout), **options
        )

    def _save(self, df: DataFrame, target: Location) -> None:
        writer = df.write
        if self.version.partition_by:
            keyed_df = df.withColumn(_PARTITION_COLUMN, self.partition())
            writer = with_settings(
                keyed_df, _CONCURRENT_WRITER_SETTINGS
            ).write.partitionBy(_PARTITION_COLUMN)
        is_csv = self.version.file_format == "csv"
        options = delimited.get_write_options() if is_csv else SMALL_ROW_GROUP_OPTIONS
        writer.save(target.path, self.version.file_format, **options)


def publish(
    df: DataFrame,
    folder: Location,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = PublishedTable(folder, partition_by, file_format)
    table.overwrite(df)
    return table.read()
