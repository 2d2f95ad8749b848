"""Snapshot-based replication of answers from a source that does not report inserts or deletes."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count

from pulsecard.operators.digests import (
    multiset_digest,
    compare_row_counts,
    sum_digests,
    row_hash,
)
from pulsecard.operators.grouping import key_size_stats
from pulsecard.operators.tallies import row_count, sums
from pulsecard.sources.monthly import build_partition_filter, get_monthly_table
from pulsecard.sources.published import PublishedTable, merge_partition_folders, publish
from pulsecard.sources.release import RowCountMismatch
from pulsecard.sources.schemas import RESPONSES_SCHEMA
from pulsecard.sources.scratch import resolve_output_folder
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

REPLICA_TABLE = "responses"
CHANGES_TABLE = "response_changes"

_ROW_COUNT_COLUMNS = ("copies_before", "copies_after")


def sync_responses(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Sync the replica with the source and return the rows whose occurrence count changed.

    Monthly partitions are compared by row count and hash. Only those that differ are reread, diffed
    row by row and rewritten. The new version is committed atomically once the written data has been
    verified. The change log for version N is stored in the table ``response_changes/N``.
    """
    snapshot_df = Warehouse.open(spark, source)["responses"]
    folder = resolve_output_folder(spark, output)
    replica = get_monthly_table(folder / REPLICA_TABLE)
    source_digests = _digests(replica, snapshot_df)
    version = replica.version
    unchanged_parts = {
        month: parts
        for month, parts in version.parts.items()
        if month in source_digests
    }
    unchanged_parts = {
        month: parts
        for month, parts in unchanged_parts.items()
        if version.notes.get(month) == source_digests[month]
    }
    changed_digests = {
        month: digest
        for month, digest in source_digests.items()
        if month not in unchanged_parts
    }

    written_parts = replica.write(
        replica.clustered(snapshot_df.where(build_partition_filter(changed_digests)))
    )
    before_df = replica.open(
        {
            month: version.parts[month]
            for month in version.parts - unchanged_parts.keys()
        },
        RESPONSES_SCHEMA,
    )
    after_df = replica.open(written_parts, RESPONSES_SCHEMA)
    rows_written, hash_total, key_sizes = _compute_snapshot_stats(before_df, after_df)
    if (rows_written, hash_total) != sum_digests(changed_digests.values()):
        raise RowCountMismatch(
            "the rows written differ from the snapshot's; it may have changed"
        )
    row_counts_df = compare_row_counts(
        before_df, after_df, _ROW_COUNT_COLUMNS, deal_by="survey_id", sizes=key_sizes
    )
    changes_df = row_counts_df.where(
        "copies_before != copies_after"
    ).sortWithinPartitions("survey_id")
    change_log_df = publish(
        changes_df, folder / f"{CHANGES_TABLE}/{version.number + 1}"
    )
    replica.commit(
        merge_partition_folders(unchanged_parts, written_parts),
        RESPONSES_SCHEMA,
        notes=changed_digests,
    )
    return change_log_df


def _digests(replica: PublishedTable, df: DataFrame) -> dict[str, str]:
    return dict(
        df.groupBy(replica.partition())
        .agg(multiset_digest(*RESPONSES_SCHEMA))
        .collect()
    )


def _compute_snapshot_stats(before_df: DataFrame, after_df: DataFrame) -> Row:
    """Compute the row count and hash sum of ``after_df`` and the survey sizes of both, in one pass.

    The row hash includes the received date, so a single sum also detects rows that changed month.
    """
    hashed_df = after_df.select(
        "survey_id", row_hash(*RESPONSES_SCHEMA).cast("decimal(20,0)").alias("hash")
    )
    return (
        hashed_df.unionByName(before_df.select("survey_id"), allowMissingColumns=True)
        .groupBy("survey_id")
        .agg(row_count("count"), count("hash").alias("written"), *sums("hash"))
        .agg(*sums("written", "hash"), key_size_stats("survey_id"))
        .first()
    )
