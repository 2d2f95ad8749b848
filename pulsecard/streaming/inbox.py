"""Read answers as a file stream and apply each micro-batch to stored tables exactly once."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, to_date

from pulsecard.jobs.deliveries import Delivery
from pulsecard.operators.digests import multiset_digest, compare_row_counts
from pulsecard.operators.joins import broadcast_if_small, join_null_safe
from pulsecard.sources.files import SMALL_ROW_GROUP_OPTIONS
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.schemas import RESPONSES_SCHEMA, to_ddl, create_inline_table
from pulsecard.sources.scratch import new_scratch_folder, temporary_tables
from pulsecard.sources.warehouse import Warehouse

REPLAY_BATCHES = 3

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LandingZone:
    """A folder that receives Parquet files of answer rows.

    Attributes:
        files_per_batch: The maximum number of files per micro-batch.
        poll_seconds: Keep running and poll for new files at this interval. If omitted, the job
            stops after processing the files that were available when it started.
    """

    folder: str
    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of answer rows with the responses schema."""
        reader = spark.readStream.schema(to_ddl(RESPONSES_SCHEMA))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )


def stage_replay_files(warehouse: Warehouse, table: PublishedTable) -> LandingZone:
    """Stage the warehouse's responses as a few batches of files, to backfill a table.

    Once the files are complete, a marker file next to the table records their location. A rerun
    reuses them and stages any rows added since, including backdated and duplicate rows.

    Raises:
        ValueError: If replayed rows were updated or deleted, since a stream cannot retract them.
    """
    spark = warehouse.spark
    marker = table.folder / "replayed_from"
    responses = warehouse["responses"]
    if marker.exists():
        _stage_missing_rows(responses, marker.read_text())
    else:
        folder = new_scratch_folder(spark, "replay").path
        _write_batch_files(responses, folder)
        marker.create_text(folder)
    pattern = f"{marker.read_text()}/*"
    files = spark.read.schema(to_ddl(RESPONSES_SCHEMA)).parquet(pattern).inputFiles()
    return LandingZone(
        pattern, files_per_batch=max(1, round(len(files) / REPLAY_BATCHES))
    )


def process_micro_batches(
    stream_df: DataFrame,
    table: PublishedTable,
    apply_batch: Callable[[Delivery], None],
    *,
    poll_seconds: int | None = None,
    cache: bool = False,
) -> None:
    """Call ``apply_batch`` on each batch of new or updated rows, checkpointing next to ``table``.

    After a restart, Spark retries the unfinished batch with the same rows and batch ID. Passing
    the delivery name to table writes as an idempotency key therefore gives exactly-once results.

    Args:
        cache: Compute each batch exactly once, even if ``apply_batch`` skips it. Required for
            stateful queries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if cache:
                batch_df.persist().count()
            apply_batch(Delivery(f"batch {batch_id}", batch_df))
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", (table.folder / "checkpoint").path)
    )
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        apply_batch(
            Delivery(
                "no files yet",
                create_inline_table(stream_df.sparkSession, [], dict(stream_df.dtypes)),
            )
        )


def _write_batch_files(df: DataFrame, folder: str) -> None:
    # Write to a unique subfolder to avoid picking up files left by an interrupted write.
    rows_per_batch = math.ceil(df.count() / REPLAY_BATCHES)
    writer = df.write.options(
        **SMALL_ROW_GROUP_OPTIONS, maxRecordsPerFile=rows_per_batch
    )
    writer.parquet(f"{folder}/{uuid4().hex}")


def _stage_missing_rows(responses: DataFrame, folder: str) -> None:
    """Stage the rows missing from ``folder``. Only load dates whose digests differ are shuffled."""
    spark = responses.sparkSession
    replayed_df = spark.read.schema(to_ddl(RESPONSES_SCHEMA)).parquet(f"{folder}/*")
    load_date = to_date("loaded_at").alias("day")
    snapshots = [
        df.select(*RESPONSES_SCHEMA, load_date) for df in (replayed_df, responses)
    ]
    digests = (
        df.groupBy("day").agg(multiset_digest(*RESPONSES_SCHEMA)) for df in snapshots
    )
    count_columns = ("before", "now")
    count_delta = col("now") - col("before")
    with temporary_tables(spark, "catch-up") as materialize_temp:
        changed_days_df = materialize_temp(
            compare_row_counts(*digests, count_columns)
            .where(count_delta != 0)
            .select("day")
        )
        if changed_days_df.isEmpty():
            return
        filtered_snapshots = (
            join_null_safe(df, broadcast_if_small(changed_days_df), ["day"], "semi")
            for df in snapshots
        )
        diff_df = materialize_temp(
            compare_row_counts(*filtered_snapshots, count_columns).where(
                count_delta != 0
            )
        )
        if not diff_df.where(count_delta < 0).isEmpty():
            raise ValueError(
                "answers that were replayed have changed or gone; use a new output"
            )
        copy_index = explode(sequence(lit(1), count_delta))
        _write_batch_files(
            diff_df.withColumn("copy", copy_index).select(*RESPONSES_SCHEMA), folder
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this context, unless a provider is set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
