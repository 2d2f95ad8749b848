"""Shared helpers for reading text, building row keys, deduplicating and sampling."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the corpus table stored at ``{directory}/{name}.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_of(column: str) -> Column:
    """Read a column as text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key(doc_id: str, text: str) -> Column:
    """Build a join key from the id and text hash, which works even for null or duplicate ids."""
    return struct(col(doc_id).alias("id"), xxhash64(text_of(text)).alias("digest"))


def semi_join_and_deduplicate(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row for each value of ``key`` present in the single-column ``keys_df``.

    Each task deduplicates locally before the rows are shuffled, and they are shuffled only once.
    """
    # Random suffixes avoid collisions with the caller's columns.
    key_col = f"key_{uuid4().hex}"
    rank_col = f"copy_{uuid4().hex}"
    # The join reuses the window's partitioning only if it is an inner join on identical key types.
    key = key.cast(keys_df.schema[0].dataType)
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        df.withColumns({key_col: key, rank_col: xxhash64(struct("*").cast("string"))})
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .join(keys_df.toDF(key_col).distinct(), key_col)
        .drop(key_col, rank_col)
    )


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by content hash, independent of input order."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)
