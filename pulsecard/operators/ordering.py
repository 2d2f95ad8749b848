"""Operations that depend on row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pulsecard.functions.labels import normalize_label
from pulsecard.sources.scratch import materialize


def sort_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a large table by ``keys``, nulls first, even when the sort keys are heavily skewed.

    Rows with equal sort keys all go to one partition, so a row hash is added as a tiebreaker.
    """
    return df.withColumn("_tie", xxhash64("*")).orderBy(*keys, "_tie").drop("_tie")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Partial aggregation keeps one row per key in each task before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_row"))
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def zip_by_position(
    left: DataFrame, right: DataFrame, *, keep_left: bool, case_blind: bool = False
) -> DataFrame:
    """Zip the sorted distinct labels of two single-column tables by position, nulls first.

    The result has the length of the shorter list, or of the left one if ``keep_left`` is set.
    Intended for low-cardinality columns: each side is deduplicated and then numbered in a single
    window partition.

    Args:
        case_blind: Ignore case and trailing spaces when sorting.
    """
    is_left, label = col("is_left"), col("label")
    labels = left.select(lit(True), "*").union(right.select(lit(False), "*"))
    order_by = [normalize_label(label), label] if case_blind else [label]
    position = row_number().over(Window.partitionBy(is_left).orderBy(*order_by))
    pairs = (
        labels.toDF("is_left", "label")
        .distinct()
        .withColumn("position", position)
        .groupBy("position")
        .agg(
            F.max(when(is_left, label)).alias(left.columns[0]),
            F.max(when(~is_left, label)).alias(right.columns[0]),
            (bool_or(is_left) if keep_left else count("*") == 2).alias("wanted"),
        )
    )
    return (
        pairs.where("wanted").orderBy("position").select(*left.columns, *right.columns)
    )


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``previous``, the preceding row in the group as a struct, or null for the first row.

    This is a skew-safe ``lag``. Rows are range-partitioned into roughly equal sizes, so a large
    group spans many tasks. A group's first row in each range takes its predecessor from the
    group's last row in the previous range. The grouping column ``key`` must not be null, and
    ``order_by`` must be unique within each group.
    """
    ranged = _partition_by_range(df, key, order_by)
    row = struct(
        *order_by, *(name for name in df.columns if name not in (key, *order_by))
    )

    across_ranges = Window.partitionBy(key).orderBy("_range")
    boundary_rows = (
        ranged.groupBy(key, "_range")
        .agg(F.max(row).alias("_last"))
        .select(key, "_range", lag("_last").over(across_ranges).alias("_handed_over"))
        .where(col("_handed_over").isNotNull())
    )
    within_range = Window.partitionBy(key, "_range").orderBy(*order_by)
    return (
        ranged.join(boundary_rows, [key, "_range"], "left")
        .withColumn("previous", coalesce(lag(row).over(within_range), "_handed_over"))
        .drop("_range", "_handed_over")
    )


def with_row_number(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, a skew-safe ``row_number`` per ``key``, which must not be null."""
    ranged = _partition_by_range(df, key, order_by)
    across_ranges = Window.partitionBy(key).orderBy("_range")
    range_counts = ranged.groupBy(key, "_range").count()
    offset = (F.sum("count").over(across_ranges) - col("count")).alias("_earlier")
    local_row_number = row_number().over(
        Window.partitionBy(key, "_range").orderBy(*order_by)
    )
    return (
        ranged.join(range_counts.select(key, "_range", offset), [key, "_range"])
        .withColumn("position", col("_earlier") + local_row_number)
        .drop("_range", "_earlier")
    )


def _partition_by_range(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    ranged = df.repartitionByRange(key, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both downstream branches the same ranges.
    return materialize(ranged, "ranges")
