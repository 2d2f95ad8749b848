"""Digests and row-level diffs for comparing tables as multisets of rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, isnull, lit, xxhash64

from pulsecard.operators.grouping import aggregate_skewed


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns))


def multiset_digest(*columns: str) -> Column:
    """Aggregate rows to a ``count:hash_sum`` string that ignores order but reflects duplicates."""
    hash_sum = F.sum(row_hash(*columns).cast("decimal(20,0)"))
    return concat_ws(":", F.count("*"), hash_sum).alias("digest")


def compute_table_digest(df: DataFrame) -> str:
    """Compute the :func:`multiset_digest` of an entire table."""
    return df.agg(multiset_digest(*df.columns)).first()[0]


def sum_digests(digests: Iterable[str]) -> tuple[int, int]:
    """Combine the digests of non-empty multisets into a total row count and hash sum."""
    parts = [digest.split(":") for digest in digests]
    return sum(int(count) for count, _ in parts), sum(
        int(hash_sum) for _, hash_sum in parts
    )


def compare_row_counts(
    old_df: DataFrame,
    new_df: DataFrame,
    count_cols: tuple[str, str],
    *,
    deal_by: str | None = None,
    sizes: Row | None = None,
) -> DataFrame:
    """Count the occurrences of each distinct row in each table, treating nulls as equal.

    Args:
        deal_by: Column to repartition by, for large tables of mostly distinct rows.
        sizes: That column's ``key_size_stats`` over both tables, if already computed.
    """
    tagged = [
        df.withColumn("_is_new", lit(i == 1)) for i, df in enumerate((old_df, new_df))
    ]
    is_new = col("_is_new")
    counts = count_if(~is_new).alias(count_cols[0]), count_if(is_new).alias(
        count_cols[1]
    )

    def count_per_side(df: DataFrame) -> DataFrame:
        return df.groupBy(*old_df.columns).agg(*counts)

    df = DataFrame.unionByName(*tagged)
    return (
        aggregate_skewed(df, deal_by, count_per_side, sizes)
        if deal_by
        else count_per_side(df)
    )
