"""High-cardinality aggregations with bounded partition sizes.

Spark partially aggregates each task's rows before the shuffle. When few rows share a group, that
saves nothing and holds a whole input split in memory. These helpers repartition first, deriving the
number of partitions from the row count. Partitioning by a coarse key, such as the survey, also
colocates similar rows, so the shuffle data and the output files compress well.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when, xxhash64

ROWS_PER_TASK = 500_000


def dealt_out(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition to suit ``row_count``, by ``keys`` or round-robin; small inputs are unchanged."""
    if row_count <= ROWS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(row_count // ROWS_PER_TASK + 1, parallelism), *keys)


def key_size_stats(key: str) -> Column:
    """Aggregate a per-key ``count`` column into skew statistics for :func:`aggregate_skewed`."""
    key_count = col("count")
    is_hot_key = key_count > ROWS_PER_TASK
    return struct(
        F.sum(when(is_hot_key, 0).otherwise(key_count)).alias("usual_rows"),
        F.sum(when(is_hot_key, key_count)).alias("crowded_rows"),
        collect_list(when(is_hot_key, xxhash64(key))).alias("crowded"),
    )


def aggregate_skewed(
    rows: DataFrame,
    key: str,
    group: Callable[[DataFrame], DataFrame],
    sizes: Row | None = None,
) -> DataFrame:
    """Compute ``group(rows)``, an aggregation whose grouping keys include the integer ``key``.

    Hot keys, those with more than ``ROWS_PER_TASK`` rows, are repartitioned round-robin instead of
    by key, so only their partial aggregates are merged. There are fewer hot keys than tasks.

    Args:
        sizes: Precomputed :func:`key_size_stats`, which saves a pass over the rows.
    """
    if sizes is None:
        sizes = rows.groupBy(key).count().agg(key_size_stats(key)).first()[0]
    regular_row_count, hot_row_count, hot_key_hashes = sizes
    if not hot_key_hashes:
        return group(dealt_out(rows, regular_row_count or 0, key))
    # Compare hashes because, unlike the key, they are never null.
    is_hot_key = xxhash64(key).isin(hot_key_hashes)
    regular_df = group(dealt_out(rows.where(~is_hot_key), regular_row_count, key))
    return regular_df.union(group(dealt_out(rows.where(is_hot_key), hot_row_count)))
