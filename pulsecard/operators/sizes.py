"""Size estimates and guards for DataFrames that are expected to be small."""

from pyspark.sql import DataFrame, Row, SparkSession


class SummaryTooLargeError(RuntimeError):
    """Raised when an aggregate has too many rows to collect safely to the driver."""


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes; very large if unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_summary(summary_df: DataFrame, max_rows: int) -> list[Row]:
    """Collect all rows of an aggregate, raising :class:`SummaryTooLargeError` rather than truncating."""
    rows = summary_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SummaryTooLargeError(
            f"more than {max_rows} rows of {', '.join(summary_df.columns)}"
        )
    return rows
