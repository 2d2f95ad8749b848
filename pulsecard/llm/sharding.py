"""Document sharding that balances bytes, tokens and rows while co-locating duplicates.

Uses the dot-product heuristic for vector bin packing (Panigrahy et al., "Heuristics for Vector Bin
Packing", 2011): groups are processed largest first, and each is assigned to the shard whose
residual capacity has the highest dot product with its load.

The heuristic is sequential, so it runs in two phases. Heavy groups, whose number is bounded in
terms of the shard count, are assigned first. The rest are hash-partitioned into bounded-size
"lanes" that are packed in parallel, each filling its own share of the residual capacity.
"""

import math
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    xxhash64,
)

from pulsecard.llm.rows import row_key, text_of
from pulsecard.operators.joins import join_skewed
from pulsecard.sources.scratch import materialize

GROUPS_PER_LANE = 20_000

# Weight of a full shard in each dimension. Bytes take priority if not all three can be balanced.
LOAD_WEIGHTS = {"size": 4.0, "tokens": 2.0, "rows": 1.0}

# A group is heavy if it uses at least 1 / _HEAVY_GROUP_DIVISOR of a shard in any dimension, so
# there are at most ``len(LOAD_WEIGHTS) * num_shards * _HEAVY_GROUP_DIVISOR`` heavy groups.
_HEAVY_GROUP_DIVISOR = 32
_ROW_OVERHEAD_BYTES = 16
_ROWS_NUMBERED_AT_ONCE = 100_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tokens: Column | None = None,
    split_to: float | None = None,
    lane_groups: int = GROUPS_PER_LANE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, ``size``, ``tokens``, ``crc32``, ``shard`` and ``slot``.

    Rows with identical text share a shard. ``slot`` is a contiguous, zero-based index within the
    shard, in pseudorandom order. Ties go to the lowest shard, and the result is independent of
    input partitioning. Null text is treated as empty. Any number of null ids and duplicate rows is
    handled like other duplicates. A text larger than a shard overfills it. Other columns are
    ignored, and empty input gives empty output.

    Args:
        tokens: Token count per row, with null treated as zero. Defaults to the word count.
        split_to: By default groups are never split, so a group larger than a shard causes skew.
            If set, such a group is randomly split into the fewest parts that each take about this
            fraction of a shard: 1 splits it least, and smaller fractions balance best.
        lane_groups: Approximate number of groups assigned per task.
    """
    plan = _build_shard_plan(
        docs, num_shards, tokens, split_to, lane_groups, doc_id, text
    )
    return plan.select(
        col("key.id").alias(doc_id), "size", "tokens", "crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    num_shards: int,
    path: str,
    *,
    tokens: Column | None = None,
    split_to: float | None = None,
    text: str = "text",
) -> None:
    """Write the rows to new Parquet partitions ``path/shard=N``, sorted by ``slot``.

    Every input row, including duplicates, is written exactly once with its own values. Existing
    ``shard`` and ``slot`` columns are overwritten. Each shard is written by multiple tasks. See
    :func:`assign_shards` for the arguments.
    """
    # A surrogate id distinguishes duplicate rows. Materializing keeps the ids stable.
    row_id_col = f"number_{uuid4().hex}"
    df = materialize(
        docs.withColumn(row_id_col, monotonically_increasing_id()), "numbered"
    )
    plan = assign_shards(
        df, num_shards, tokens=tokens, split_to=split_to, doc_id=row_id_col, text=text
    )
    sharded_df = df.drop("shard", "slot").join(
        plan.select(row_id_col, "shard", "slot"), row_id_col
    )
    sharded_df = sharded_df.drop(row_id_col)
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def pack_into_shards(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return the shard for each row of ``loads``, subtracting it from ``residual`` in place."""
    assignments = np.zeros(len(loads), np.int32)
    for group in np.argsort(-loads.sum(axis=1), kind="stable"):
        assignments[group] = shard = (residual @ loads[group]).argmax()
        residual[shard] -= loads[group]
    return assignments


def _build_shard_plan(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | None,
    split_to: float | None,
    lane_groups: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    if tokens is None:
        tokens = regexp_count(text_of(text), lit(r"\S+"))
    text_bytes = coalesce(col(text).cast("binary"), lit(b""))
    row_stats = docs.select(
        row_key(doc_id, text).alias("key"),
        (length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        greatest(tokens.cast("long"), lit(0)).alias("tokens"),
        crc32(text_bytes).alias("crc32"),
    )
    df = materialize(_with_random_draw(row_stats), "sizes").withColumns(
        {"group": col("key.digest"), "rows": lit(1)}
    )
    totals = df.agg(
        *(greatest(F.sum(load), lit(1)).alias(load) for load in LOAD_WEIGHTS)
    ).first()
    capacity = np.array(totals) / num_shards
    if split_to:
        df = _split_oversized_groups(df, capacity, split_to)
    assignments = _assign_groups_to_shards(
        materialize(_sum_loads_by_group(df), "groups"),
        num_shards,
        capacity,
        lane_groups,
    )
    num_blocks = math.ceil(totals["rows"] / num_shards / _ROWS_NUMBERED_AT_ONCE)
    return _with_slots(
        materialize(join_skewed(df, assignments, "group"), "placed"), num_blocks
    )


def _with_random_draw(df: DataFrame) -> DataFrame:
    """Add a deterministic, pseudorandom ``draw`` column that differs even between duplicate rows.

    Duplicates are counted, then numbered in bounded-size chunks to spread the work across tasks.
    """
    chunk_size = lit(_ROWS_NUMBERED_AT_ONCE)
    count = col("count")
    chunk_start = col("first")
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("first", explode(sequence(lit(1), count, chunk_size)))
        .repartition("key", "first")
        .withColumn(
            "repeat",
            explode(sequence(chunk_start, least(chunk_start + chunk_size - 1, count))),
        )
        .select(*df.columns, xxhash64(*df.columns, "repeat").alias("draw"))
    )


def _sum_loads_by_group(df: DataFrame) -> DataFrame:
    return df.groupBy("group").agg(*(F.sum(load).alias(load) for load in LOAD_WEIGHTS))


def _max_load_fraction(capacity: np.ndarray) -> Column:
    """Return the largest fraction of shard capacity that a group uses in any dimension."""
    return greatest(
        *(col(load) / limit for load, limit in zip(LOAD_WEIGHTS, capacity.tolist()))
    )


def _split_oversized_groups(
    df: DataFrame, capacity: np.ndarray, split_to: float
) -> DataFrame:
    """Split groups that exceed shard capacity by salting. There are at most three per shard."""
    oversized = (
        _sum_loads_by_group(df)
        .where(_max_load_fraction(capacity) > 1)
        .select("group", ceil(_max_load_fraction(capacity) / split_to).alias("parts"))
    )
    salt = pmod(xxhash64("draw"), col("parts"))
    joined_df = df.join(broadcast(oversized), "group", "left")
    return joined_df.withColumn("group", xxhash64("group", salt)).drop("parts")


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, capacity: np.ndarray, lane_groups: int
) -> DataFrame:
    is_heavy = _max_load_fraction(capacity) * _HEAVY_GROUP_DIVISOR >= 1
    residual = np.tile(list(LOAD_WEIGHTS.values()), (num_shards, 1))
    heavy = groups.where(is_heavy).toArrow().sort_by("group")
    heavy_assignments = pa.table(
        {
            "group": heavy["group"],
            "shard": pack_into_shards(_loads(heavy, capacity), residual),
        }
    )

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        loads = _loads(lane, capacity)
        share = loads.sum(axis=0) / np.maximum(residual.sum(axis=0), 1e-12)
        return pa.table(
            {"group": lane["group"], "shard": pack_into_shards(loads, residual * share)}
        )

    num_lanes = math.ceil(groups.count() / lane_groups) or 1
    return (
        groups.where(~is_heavy)
        .withColumn("lane", pmod("group", lit(num_lanes)))
        .groupBy("lane")
        .applyInArrow(pack_lane, "group long, shard int")
        .union(groups.sparkSession.createDataFrame(heavy_assignments))
    )


def _loads(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    weighted = [
        groups[load].to_numpy() * weight for load, weight in LOAD_WEIGHTS.items()
    ]
    return np.column_stack(weighted) / capacity


def _with_slots(df: DataFrame, num_blocks: int) -> DataFrame:
    """Number each shard's rows block by block, so that no task has to hold a whole shard."""
    df = df.withColumn("block", pmod("draw", lit(num_blocks)))
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    offsets = df.groupBy("shard", "block").count().withColumn("end", running_total)
    block_window = Window.partitionBy("shard", "block").orderBy("draw")
    slot = col("end") - row_number().over(block_window)
    return df.join(offsets, ["shard", "block"]).withColumn("slot", slot)
