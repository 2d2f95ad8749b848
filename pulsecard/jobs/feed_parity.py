"""Reconcile two stored feeds at the answer level before one replaces the other."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from pulsecard.config import ALL_AGES
from pulsecard.operators.digests import compare_row_counts, row_hash
from pulsecard.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    join_null_safe,
)
from pulsecard.operators.sizes import estimate_size_bytes
from pulsecard.operators.tallies import sums
from pulsecard.plans.dashboard.feed import FEED_COLUMNS, FEED_SCHEMA
from pulsecard.session import with_settings
from pulsecard.sources.files import Location
from pulsecard.sources.published import PublishedTable, publish
from pulsecard.sources.schemas import SchemaMismatchError, find_schema_mismatches
from pulsecard.sources.scratch import resolve_output_folder, temporary_tables

DIFFERENCES_TABLE = "feed_differences"

_ANSWER_KEY_COLUMNS = (
    "survey_id",
    "question_id",
    "event_date",
    "event_date_discharge",
    "is_total",
)
_ROW_COUNT_COLUMNS = ("old_rows", "new_rows")

# Writing a row costs as much as several reads, so only spill a small fraction of the feeds.
_MAX_SPILL_FRACTION = 0.1


def compare_feeds(
    spark: SparkSession, *, old: str, new: str, output: str | None = None
) -> DataFrame:
    """Return the answers that differ between two feeds, with the columns that changed.

    Each feed is a published table or any Parquet folder with the feed schema. Each difference is
    added, removed or changed; the result is empty if and only if the feeds are equal as multisets.
    Surveys are compared first, and only mismatched ones are compared at the answer level. If there
    are few, their rows are spilled to a temporary table so that each feed is scanned only twice.
    """
    tables = [
        _read_feed(spark, path, side)
        for path, side in zip((old, new), _ROW_COUNT_COLUMNS, strict=True)
    ]
    with temporary_tables(
        _create_task_per_file_session(spark), "parity"
    ) as materialize:
        hashes = [_signed_hashes(rows) for rows in tables]
        surveys, mismatch_fraction = _find_mismatched_surveys(hashes, materialize)
        if (
            mismatch_fraction <= _MAX_SPILL_FRACTION
            and estimate_size_bytes(surveys) <= BROADCAST_LIMIT_BYTES
        ):
            tables = [materialize(_rows_of_surveys(tables, surveys))]
            candidate_hashes = [_signed_hashes(rows) for rows in tables]
        else:
            # Spark would push a semi join below the hashing, where a large one shuffles full rows.
            candidate_hashes = [
                join_null_safe(side, surveys, ["survey_id"]) for side in hashes
            ]
        differences = materialize(_differing_answers(candidate_hashes))
        # Materialize the changed keys separately so that their size estimate excludes added and
        # removed answers.
        changed_keys = materialize(
            differences.where("difference = 'changed'").select(*_ANSWER_KEY_COLUMNS)
        )
        column_diffs = _find_changed_columns(
            _copies(tables, broadcast_if_small(changed_keys))
        )
        added_or_removed = differences.where("difference != 'changed'")
        result = added_or_removed.unionByName(column_diffs, allowMissingColumns=True)
        return publish(result, resolve_output_folder(spark, output) / DIFFERENCES_TABLE)


def _create_task_per_file_session(spark: SparkSession) -> SparkSession:
    """Return a session that does not pack multiple files into one read task.

    A task then never reads more spilled rows than a single task selected from the feeds.
    """
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    settings = {"spark.sql.files.openCostInBytes": max_partition_bytes}
    return with_settings(spark.range(0), settings).sparkSession


def _read_feed(spark: SparkSession, path: str, side: str) -> DataFrame:
    """Read and validate a feed, setting the ``side`` count column to 1 and the other to 0."""
    table = PublishedTable(Location(spark, str(path)))
    feed = table.read() if table.exists() else spark.read.parquet(str(path))
    if mismatches := find_schema_mismatches(feed, FEED_SCHEMA):
        raise SchemaMismatchError(f"{path} is not a feed: {'; '.join(mismatches)}")
    is_total = col("age_segment").eqNullSafe(ALL_AGES).alias("is_total")
    counts = [lit(int(name == side)).alias(name) for name in _ROW_COUNT_COLUMNS]
    return feed.select(*FEED_COLUMNS, is_total, *counts)


def _signed_hashes(rows: DataFrame) -> DataFrame:
    """Hash each row, negating the old feed's hashes so that matching rows sum to zero."""
    hash_value = row_hash(*FEED_COLUMNS).cast("decimal(20,0)")
    signed_hash = when(col("old_rows") == 1, -hash_value).otherwise(hash_value)
    return rows.select(
        *_ANSWER_KEY_COLUMNS, *_ROW_COUNT_COLUMNS, signed_hash.alias("balance")
    )


def _find_mismatched_groups(
    hashes: Sequence[DataFrame],
    keys: Sequence[str],
    observation: Observation | None = None,
) -> DataFrame:
    """Return the groups whose rows differ between the feeds, with each feed's row count.

    Args:
        observation: Collects the ``share`` metric: the fraction of all rows that are in mismatched
            groups, or null if there are none.
    """
    old_count, new_count = map(col, _ROW_COUNT_COLUMNS)
    is_mismatch = (old_count != new_count) | (col("balance") != 0)
    totals = (
        reduce(DataFrame.union, hashes)
        .groupBy(*keys)
        .agg(*sums(*_ROW_COUNT_COLUMNS, "balance"))
    )
    if observation:
        mismatch_fraction = F.sum(when(is_mismatch, old_count + new_count)) / F.sum(
            old_count + new_count
        )
        totals = totals.observe(observation, mismatch_fraction.alias("share"))
    return totals.where(is_mismatch)


def _find_mismatched_surveys(
    hashes: Sequence[DataFrame], materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, float]:
    """Return the materialized IDs of mismatched surveys and their fraction of all rows."""
    observation = Observation()
    surveys = materialize(
        _find_mismatched_groups(hashes, ["survey_id"], observation).select("survey_id")
    )
    return broadcast_if_small(surveys), observation.get["share"] or 0.0


def _rows_of_surveys(feeds: Sequence[DataFrame], surveys: DataFrame) -> DataFrame:
    """Return the full rows from both feeds for a small set of surveys."""
    return join_null_safe(DataFrame.union(*feeds), surveys, ["survey_id"], "left_semi")


def _differing_answers(hashes: Sequence[DataFrame]) -> DataFrame:
    """Return the mismatched answers, classified as added, removed or changed."""
    old_count, new_count = map(col, _ROW_COUNT_COLUMNS)
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return _find_mismatched_groups(hashes, _ANSWER_KEY_COLUMNS).select(
        *_ANSWER_KEY_COLUMNS, change_type.alias("difference"), *_ROW_COUNT_COLUMNS
    )


def _copies(tables: Sequence[DataFrame], answers: DataFrame) -> DataFrame:
    """Return the distinct rows for the given answers, with their occurrence count in each feed."""
    rows = reduce(DataFrame.union, tables)
    sides = (
        rows.where(col(side) == 1).drop(*_ROW_COUNT_COLUMNS)
        for side in _ROW_COUNT_COLUMNS
    )
    old, new = (
        join_null_safe(side, answers, _ANSWER_KEY_COLUMNS, "left_semi")
        for side in sides
    )
    return compare_row_counts(old, new, _ROW_COUNT_COLUMNS)


def _find_changed_columns(copies: DataFrame) -> DataFrame:
    """Return each changed answer's row counts and the columns with a value in only one feed."""
    values = array(*(col(name).cast("string") for name in FEED_COLUMNS))
    old_count, new_count = map(col, _ROW_COUNT_COLUMNS)
    changed_positions = sort_array(
        collect_set(when((old_count == 0) | (new_count == 0), col("place")))
    )
    changed_names = transform(
        changed_positions, lambda position: lit(list(FEED_COLUMNS))[position]
    )
    counts = [
        F.sum(when(col("place") == 0, col(side))).alias(side)
        for side in _ROW_COUNT_COLUMNS
    ]
    return (
        copies.select(
            *_ANSWER_KEY_COLUMNS,
            *_ROW_COUNT_COLUMNS,
            posexplode(values).alias("place", "cell"),
        )
        .groupBy(*_ANSWER_KEY_COLUMNS, "place", "cell")
        .agg(*sums(*_ROW_COUNT_COLUMNS))
        .groupBy(*_ANSWER_KEY_COLUMNS)
        .agg(*counts, array_join(changed_names, ",").alias("changed_columns"))
        .select(
            *_ANSWER_KEY_COLUMNS,
            lit("changed").alias("difference"),
            *_ROW_COUNT_COLUMNS,
            "changed_columns",
        )
    )
