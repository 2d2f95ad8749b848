"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pulsecard.sources.files import SMALL_ROW_GROUP_OPTIONS, Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the cluster's checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="pulsecard-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a new, unique location under the checkpoint folder."""
    return get_checkpoint_folder(spark) / f"pulsecard/{purpose}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return the given output folder, or a new scratch folder for a trial run."""
    return (
        Location(spark, str(output)) if output else new_scratch_folder(spark, "output")
    )


def materialize(
    df: DataFrame, purpose: str, session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads the files.

    Losing an executor afterwards costs a re-read, not a recomputation. The files are not deleted,
    since the caller's result may still need to read them.

    Args:
        session: The session used to read the files back. Defaults to the session of ``df``.
    """
    return _write_and_read_back(
        df, new_scratch_folder(session or df.sparkSession, purpose)
    )


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, purpose: str
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so grouping or joining on it won't shuffle."""
    spark = df.sparkSession
    table_name = f"pulsecard_{uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    path = new_scratch_folder(spark, purpose).qualified()
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    # Spark reads bucketing metadata only from the catalog, but the DataFrame stays valid after
    # the table is dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def temporary_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    folder = new_scratch_folder(spark, purpose)
    try:
        yield lambda df: _write_and_read_back(df, folder / uuid4().hex)
    finally:
        file_system, path = folder.resolve()
        file_system.delete(path, True)


def _write_and_read_back(df: DataFrame, folder: Location) -> DataFrame:
    df.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
