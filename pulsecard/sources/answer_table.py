"""Catalog table of answers, partitioned by received month and bucketed by survey.

Partitioning lets a join to a filtered calendar prune the months it doesn't need. Bucketing
co-locates each survey's rows, so deduplicating and attaching ages require no shuffle.

Each load is written to a new folder, and the catalog's partition locations are then updated.
Unlike an overwrite, this never exposes a missing or partially written month, and never deletes
files that a running query is reading::

    answers/loads/00000002-64-5f0c.../received_month=2019-10-01/part-00000-..._00017.parquet
"""

import math
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract

from pulsecard.functions.dates import month_start
from pulsecard.functions.literals import sql_text
from pulsecard.sources.catalog import describe_table
from pulsecard.sources.files import SMALL_ROW_GROUP_OPTIONS, Location
from pulsecard.sources.schemas import (
    RESPONSES_SCHEMA,
    SchemaMismatchError,
    to_ddl,
    find_schema_mismatches,
)

MONTH_COLUMN = "received_month"
ROWS_PER_BUCKET = 200_000_000

_MIN_BUCKETS = 4
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A bucket is skewed if it exceeds both thresholds, mirroring AQE's rule for shuffle partitions.
_SKEWED_BUCKET_BYTES = 256 * 1024 * 1024
_SKEWED_BUCKET_FACTOR = 5


class AnswerTable:
    """A catalog table with the ``responses`` columns plus ``received_month``.

    Concurrent writers are not supported.

    Args:
        folder: Storage location, used only if the table is not in the catalog. Defaults to a
            folder under the database location. A missing catalog entry is recovered from the files.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        self.spark, self.name = spark, name
        if self.exists():
            self._folder = Location(spark, describe_table(spark, name)["Location"])
            return
        database, _, table = name.rpartition(".")
        database_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        self._folder = Location(spark, str(folder or f"{database_uri}/{table}"))
        if load_ids := self._loads():
            self._create(buckets=int(load_ids[-1].split("-")[1]))
            self._attach(self._newest_months())

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def read_unbucketed(self) -> DataFrame:
        """Read the table as plain Parquet files, so each file can be split across tasks."""
        df = self.spark.read.load(
            self._folders_in_use(), "parquet", to_ddl(RESPONSES_SCHEMA)
        )
        return df.withColumn(MONTH_COLUMN, month_start("received_date"))

    def reload(self, df: DataFrame, buckets: int | None = None) -> None:
        """Replace or add each month partition in ``df``; undated rows form their own partition.

        Each partition is swapped atomically. After a failure, retry the same call to finish.

        Args:
            buckets: Bucket count, used only when creating the table. Defaults to a value based on
                the row count of ``df``.
        """
        if mismatches := find_schema_mismatches(df, RESPONSES_SCHEMA):
            raise SchemaMismatchError("; ".join(mismatches))
        if not self.exists():
            num_buckets = buckets or max(
                math.ceil(df.count() / ROWS_PER_BUCKET), _MIN_BUCKETS
            )
            self._create(num_buckets)
        self._attach(self._months_of(self._write(df)))

    def buckets(self) -> int:
        """Return the number of buckets per month partition."""
        metadata = describe_table(self.spark, self.name)
        if (
            metadata.get("Bucket Columns") != "[`survey_id`]"
            or MONTH_COLUMN not in self.read().columns
        ):
            raise SchemaMismatchError(
                f"{self.name} is not arranged by month and survey"
            )
        return int(metadata["Num Buckets"])

    def has_hot_bucket(self) -> bool:
        """Return whether the largest bucket is skewed enough to cause a straggler task."""
        folders = self._folders_in_use()
        if not folders:
            return False
        bucket_id = regexp_extract("path", r"_(\d+)\.[^/]*$", 1)
        bucket_sizes = (
            self.spark.read.load(folders, "binaryFile").groupBy(bucket_id).sum("length")
        )
        max_bytes, total_bytes = bucket_sizes.agg(
            F.max("sum(length)"), F.sum("sum(length)")
        ).first()
        avg_other_bytes = (total_bytes - max_bytes) / max(self.buckets() - 1, 1)
        return max_bytes > max(
            _SKEWED_BUCKET_BYTES, _SKEWED_BUCKET_FACTOR * avg_other_bytes
        )

    def superseded_paths(self) -> list[str]:
        """List partition folders replaced by later loads, for a retention policy to expire."""
        active_paths = {
            *self._folders_in_use(),
            *map(Location.qualified, self._newest_months().values()),
        }
        locations = (
            location
            for load_id in self._loads()
            for location in self._months_of(load_id).values()
        )
        return [
            location.path
            for location in locations
            if location.qualified() not in active_paths
        ]

    def _create(self, buckets: int) -> None:
        self._folder.make_folder()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(RESPONSES_SCHEMA)}, {MONTH_COLUMN} date) USING parquet"
            f" PARTITIONED BY ({MONTH_COLUMN})"
            f" CLUSTERED BY (survey_id) SORTED BY (survey_id) INTO {buckets:d} BUCKETS"
            f" LOCATION {sql_text(self._folder.qualified())}"
        )

    def _write(self, df: DataFrame) -> str:
        buckets, suffix = self.buckets(), uuid4().hex
        load_numbers = [
            int(load_id.split("-")[0]) for load_id in (self._folder / "loads").names()
        ]
        load_id = f"{max(load_numbers, default=0) + 1:08d}-{buckets}-{suffix}"
        # Matches Spark's bucket ID. Rebalancing sends each bucket to one task, or several if large.
        bucket_id = pmod(F.hash("survey_id"), lit(buckets)).alias("bucket")
        keyed_df = df.select(
            *RESPONSES_SCHEMA,
            month_start("received_date").alias(MONTH_COLUMN),
            bucket_id,
        )
        writer = (
            keyed_df.hint("rebalance", MONTH_COLUMN, "bucket")
            .drop("bucket")
            .write.partitionBy(MONTH_COLUMN)
        )
        writer.bucketBy(buckets, "survey_id").sortBy("survey_id").saveAsTable(
            f"{self.name}_{suffix}",
            "parquet",
            path=(self._folder / "loads" / load_id).qualified(),
            **SMALL_ROW_GROUP_OPTIONS,
        )
        self.spark.sql(f"DROP TABLE {self.name}_{suffix}")
        return load_id

    def _attach(self, partition_locations: dict[str, Location]) -> None:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        existing = {
            name.replace("=null", f"={_NULL_PARTITION}") for (name,) in partition_rows
        }
        add_clauses = []
        for partition_name, location in partition_locations.items():
            month = partition_name.removeprefix(f"{MONTH_COLUMN}=")
            partition_spec = f"PARTITION ({MONTH_COLUMN} = {'NULL' if month == _NULL_PARTITION else sql_text(month)})"
            location_clause = f"LOCATION {sql_text(location.qualified())}"
            if partition_name in existing:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_spec} SET {location_clause}"
                )
            else:
                add_clauses.append(f"{partition_spec} {location_clause}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")

    def _folders_in_use(self) -> list[str]:
        folders = {
            unquote(file.rpartition("/")[0]) for file in self.read().inputFiles()
        }
        return [Location(self.spark, folder).qualified() for folder in sorted(folders)]

    def _loads(self) -> list[str]:
        """Return the IDs of completed loads, oldest first."""
        loads_folder = self._folder / "loads"
        return [
            load_id
            for load_id in loads_folder.names()
            if (loads_folder / load_id / "_SUCCESS").exists()
        ]

    def _months_of(self, load_id: str) -> dict[str, Location]:
        folder = self._folder / "loads" / load_id
        return {
            name: folder / name
            for name in folder.names()
            if name.startswith(f"{MONTH_COLUMN}=")
        }

    def _newest_months(self) -> dict[str, Location]:
        return dict(
            entry
            for load_id in self._loads()
            for entry in self._months_of(load_id).items()
        )
