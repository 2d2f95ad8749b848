"""Test shared operators against brute-force results and check their physical plans."""

import random
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, spark_partition_id, struct, when

from pulsecard import DateWindow, Warehouse
from pulsecard.operators.answer_sets import RESPONDENTS, ROW_COUNT
from pulsecard.operators.calendar import build_fiscal_calendar
from pulsecard.operators.components import connected_components
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.ordering import zip_by_position, with_previous_row
from pulsecard.operators.packing import Bitmap
from pulsecard.operators.sizes import SummaryTooLargeError, collect_summary
from pulsecard.plans.dashboard.feed import dashboard_feed_staging
from pulsecard.plans.quality.sampling import audit_sample
from pulsecard.plans.scoring import placed_answers
from pulsecard.sources.schemas import create_inline_table
from tests import tables
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [1, 63, 64, 65, 200])
def test_bitmap_round_trip_returns_distinct_rows(spark, size):
    rng = random.Random(size)
    members = rng.sample(range(-1000, 10**12), size)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(members)) for _ in range(4 * size)
    ]
    df = create_inline_table(spark, rows, {"label": "string", "member": "bigint"})
    bitmap = Bitmap("member", members)
    assert_same_rows(collect_rows(bitmap.unpack(bitmap.pack(df))), [*set(rows)])


@pytest.mark.parametrize(
    "keys",
    [
        ["department_key"],
        ["domain"],
        ["age_segment", "question_id", "service_line", "question_text"],
        ["survey_id", "custom_question"],
    ],
)
def test_bitmap_aggregation_matches_row_aggregation(spark, awkward, keys):
    packed = placed_answers(Warehouse.open(spark, awkward))
    measures = (RESPONDENTS, ROW_COUNT, "top_box", "value_scaled")
    bitmap_totals_df, row_totals_df = (
        answers.tally(keys, *measures) for answers in (packed, packed.unpacked())
    )
    assert bitmap_totals_df.dtypes == row_totals_df.dtypes
    assert_same_rows(collect_rows(bitmap_totals_df), collect_rows(row_totals_df))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(-150, 150)),
        *pairwise(shuffled_nodes),
        *((5000, leaf) for leaf in range(4000, 4500)),
        *((rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(250)),
        (9000, 9000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    edges_df = create_inline_table(spark, edges, {"one": "bigint", "other": "bigint"})
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)


def test_previous_row_matches_lag_when_group_spans_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(5000).select(
        when(col("id") < 3000, 7)
        .otherwise(pmod(F.hash("id"), lit(400)))
        .alias("group"),
        pmod(F.hash("id", lit(1)), lit(3)).alias("day"),
        "id",
    )
    lag_col = lag(struct("day", "id")).over(
        Window.partitionBy("group").orderBy("day", "id")
    )
    result_df = with_previous_row(df, "group", ["day", "id"])
    assert sorted(result_df.collect()) == sorted(
        df.withColumn("previous", lag_col).collect()
    )
    hot_key_rows = (
        result_df.withColumn("task", spark_partition_id()).where("group = 7").collect()
    )
    assert len({row.task for row in hot_key_rows}) > 1


@pytest.mark.parametrize(
    ("left", "right", "keep_left", "expected"),
    [
        ("CABA", "CA", True, [("A", "A"), ("B", "C"), ("C", None)]),
        ("CABA", "CA", False, [("A", "A"), ("B", "C")]),
        (["B", None], "ABC", True, [(None, "A"), ("B", "B")]),
        ("AB", [None], False, [("A", None)]),
    ],
)
def test_labels_are_paired_by_position(spark, left, right, keep_left, expected):
    input_dfs = [
        create_inline_table(spark, [(label,) for label in labels], {column: "string"})
        for column, labels in (("planned", left), ("loaded", right))
    ]
    assert collect_rows(zip_by_position(*input_dfs, keep_left=keep_left)) == expected


def test_generated_calendar_matches_warehouse_calendar(spark, small):
    generated_df = build_fiscal_calendar(
        spark, DateWindow(date(2014, 7, 1), date(2022, 6, 30))
    )
    expected_df = Warehouse.open(spark, small)["calendar"]
    assert generated_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_rows(generated_df), collect_rows(expected_df))


def test_collect_summary_enforces_max_rows(spark):
    assert len(collect_summary(spark.range(5), max_rows=5)) == 5
    with pytest.raises(SummaryTooLargeError):
        collect_summary(spark.range(6), max_rows=5)


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, settings):
    settings(NO_AUTO_BROADCAST_CONF)
    lookups = (
        spark.range(10),
        spark.range(10**9),
        spark.createDataFrame([(1,)], "id bigint"),
    )
    plans = [
        get_physical_plan(spark.range(100).join(broadcast_if_small(lookup_df), "id"))
        for lookup_df in lookups
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False, False]


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(spark, small, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(dashboard_feed_staging(spark, small))
    scans = [line for line in plan.splitlines() if "/responses.parquet" in line]
    age_scans = [scan for scan in scans if "EqualTo(question_id,326)" in scan]
    assert (
        len(age_scans) == 1
        and "struct<survey_id:bigint,question_id:bigint,value:string>" in age_scans[0]
    )
    for scan in set(scans) - set(age_scans):
        assert "GreaterThanOrEqual(received_date,2018-01-01)" in scan
        assert "EqualTo(service_code,ER)" in scan and "loaded_at" not in scan


def test_audit_sample_applies_group_limit_before_shuffle(spark, small):
    group_limits = [
        line
        for line in get_physical_plan(audit_sample(spark, small)).splitlines()
        if "GroupLimit" in line
    ]
    assert any("Partial" in line for line in group_limits)
