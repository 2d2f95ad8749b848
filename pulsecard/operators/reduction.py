"""Semi-join reduction: filtering a large table to a set of keys before it is shuffled.

Spark broadcasts a small key set. For a larger one it can build a runtime Bloom filter, at one byte
per key, and apply it while scanning the table. By default it only does so for key sets that are
small enough to broadcast anyway. This module counts the keys and plans the join in a separate
session whose Bloom filter limits are sized for that count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pulsecard.operators.sizes import estimate_size_bytes
from pulsecard.sources.scratch import materialize

# The Bloom filter is sent to every task. Above this many keys, the whole table is shuffled instead.
MOST_FILTERED_KEYS = 64_000_000

# Gives a false positive rate of about 2%.
_BITS_PER_KEY = 8
_BLOOM_FILTER_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"


class KeySet:
    """The distinct non-null values of a single-column integer table, materialized and counted."""

    def __init__(self, keys: DataFrame) -> None:
        self._spark, (self._key,) = keys.sparkSession, keys.columns
        join_session = _clone_session(self._spark)
        keys_df = materialize(keys.dropna().distinct(), "keys", join_session)
        key = col(self._key)
        count, min_key, max_key = keys_df.agg(
            F.count(key), F.min(key), F.max(key)
        ).first()
        for name, value in _build_bloom_filter_settings(
            count, estimate_size_bytes(keys_df)
        ).items():
            join_session.conf.set(f"{_BLOOM_FILTER_CONF_PREFIX}.{name}", value)
        # Spark only builds a Bloom filter from a join side that has a predicate. This range
        # predicate also enables row group skipping.
        self._keys = keys_df.where(key.between(min_key, max_key))

    def reduce(self, table: DataFrame) -> DataFrame:
        """Materialize the rows of ``table`` that match a key, joining on the key column's name."""
        return materialize(self.matching(table), "reduced", self._spark)

    def matching(self, table: DataFrame) -> DataFrame:
        """Return the same rows as :meth:`reduce` without materializing them."""
        return self._keys.join(table, self._key).select(*table.columns)


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _build_bloom_filter_settings(
    key_count: int, key_bytes: int
) -> dict[str, int | bool]:
    expected_items = min(key_count + 1, MOST_FILTERED_KEYS)
    return {
        "enabled": key_count <= MOST_FILTERED_KEYS,
        "creationSideThreshold": 2**62,
        # Spark filters only one side of the join, so keep the key table below this threshold.
        "applicationSideScanSizeThreshold": key_bytes + 1,
        "expectedNumItems": expected_items,
        "maxNumItems": expected_items,
        "numBits": expected_items * _BITS_PER_KEY,
        "maxNumBits": expected_items * _BITS_PER_KEY,
    }
