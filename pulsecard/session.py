"""SparkSession creation and the default settings that the jobs are tuned for."""

from collections.abc import Mapping
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins between large tables rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Packed answers expand about 10x when exploded, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs that process data in batches reuse several hundred generated classes on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName("pulsecard").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a cloned session with ``settings``, without affecting other queries."""
    spark = df.sparkSession
    view_name = f"pulsecard_{uuid4().hex}"
    cloned_session = _clone_session_with_settings(
        spark, frozenset({**spark.conf.getAll, **settings}.items())
    )
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


# Cache cloned sessions, because each new session recompiles its generated code.
@lru_cache(maxsize=8)
def _clone_session_with_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    cloned_session = spark.newSession()
    for key, value in settings:
        # Keys outside the "spark." namespace are file system options, such as credentials.
        if cloned_session.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, value)
    return cloned_session
