"""Tests for warehouse onboarding, snapshot sync, feed archives and parity, and research releases."""

import hmac
import json
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, when

from pulsecard import PublishedTable
from pulsecard.cli import main
from pulsecard.commands import COMMANDS
from pulsecard.definitions import load_definition
from pulsecard.jobs import feed_parity
from pulsecard.jobs.feed_archive import feed_period_archive
from pulsecard.jobs.feed_parity import compare_feeds
from pulsecard.jobs.onboarding import onboard_warehouse
from pulsecard.jobs.research_release import (
    REPORT_TABLE,
    hmac_sha256,
    release_for_research,
)
from pulsecard.jobs.snapshot_sync import sync_responses
from pulsecard.plans.dashboard.feed import FEED_SCHEMA, dashboard_feed_staging
from pulsecard.sources.files import Location
from pulsecard.sources.mapping import SourceTable
from pulsecard.sources.schemas import SchemaMismatchError, conform_to_schema
from tests import tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)
from tests.tables import answer, write_tables

ITEM_COLUMN_MAPPING = {"question_id": "Item No.", "var_name": "Item Name"}
TWO_DAY_RANGE = {"start": "6/30/2019", "end": "7/1/2019"}


def stored(spark, folder, name):
    return PublishedTable(Location(spark, f"{folder}/{name}"))


def add_out_of_scope_questions(spark, folder, id_expr="question_id"):
    write_tables(folder, **{**tables.hand_worked(), "questions": []})
    questions_df = spark.createDataFrame(tables.hand_worked()["questions"])
    source_df = questions_df.selectExpr(
        "var_name", f"CAST({id_expr} AS decimal(30, 1))"
    )
    source_df.toDF("Item Name", "Item No.").write.parquet(f"{folder}/items.parquet")
    return folder


def test_invalid_mapping_is_rejected_before_any_write(spark, tmp_path):
    folder = add_out_of_scope_questions(spark, tmp_path / "in")
    mapping = {"questions": SourceTable("items", {"question_id": "Number"})}
    with pytest.raises(
        SchemaMismatchError,
        match="items has no column Number; no column is mapped to var_name",
    ):
        onboard_warehouse(spark, folder, tables=mapping, output=tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("number", ["question_id + 0.5", "question_id * 1e20"])
def test_lossy_id_cast_fails_the_load(spark, tmp_path, number):
    folder = add_out_of_scope_questions(spark, tmp_path / "in", number)
    mapping = {"questions": SourceTable("items", ITEM_COLUMN_MAPPING)}
    with pytest.raises(SparkRuntimeException, match="question_id does not fit"):
        onboard_warehouse(spark, folder, tables=mapping, output=tmp_path)
    assert not stored(spark, tmp_path, "responses").exists()


def test_sync_rewrites_changed_months_and_resumes_on_another_snapshot(
    spark, tmp_path, stopped_before
):
    def sync(name, *rows):
        return sync_responses(
            spark, write_tables(tmp_path / name, responses=rows), output=tmp_path
        )

    days = [date(2019, 3, 5), date(2019, 4, 5), date(2019, 5, 5), None]
    march, april, may, undated = (
        answer(survey, 323, "5", received_date=day) for survey, day in enumerate(days)
    )
    sync("first", march, april, may, may)
    before = stored(spark, tmp_path, "responses")
    with stopped_before("responses", version=2):
        sync("abandoned", undated)
    assert stored(spark, tmp_path, "responses").paths() == before.paths()

    changes_df = sync("second", march, may, undated).select(
        "survey_id", "copies_before", "copies_after"
    )
    assert_same_rows(collect_rows(changes_df), [(1, 1, 0), (2, 2, 1), (3, 0, 1)])
    after = stored(spark, tmp_path, "responses")
    assert_matches_sql(after.read(), "FROM responses", tmp_path / "second")
    assert set(after.paths()) & set(before.paths()) == set(before.paths(["2019-03-01"]))
    assert sync("reordered", undated, may, march).isEmpty()
    assert stored(spark, tmp_path, "responses").paths() == after.paths()


def test_sync_scans_snapshot_and_written_partitions_twice_each(
    spark, tmp_path, rows_read
):
    rows = [answer(survey, 323, "5") for survey in range(100)]
    source = write_tables(tmp_path / "in", responses=rows)
    assert rows_read(lambda: sync_responses(spark, source, output=tmp_path)) == 4 * len(
        rows
    )


def test_sync_handles_nulls_duplicates_and_empty_snapshots(spark, tmp_path):
    def sync(name, *rows):
        changes_df = sync_responses(
            spark, write_tables(tmp_path / name, responses=rows), output=tmp_path
        )
        return collect_rows(
            changes_df.select("survey_id", "value", "copies_before", "copies_after")
        )

    blank = answer(1, 323, "")
    nulls = answer(None, None, None, received_date=None)
    assert_same_rows(
        sync("first", blank, nulls, nulls), [(1, "", 0, 1), (None, None, 0, 2)]
    )
    assert_same_rows(sync("second", blank, nulls), [(None, None, 2, 1)])
    assert_same_rows(sync("emptied"), [(1, "", 1, 0), (None, None, 1, 0)])
    assert not sync("still_empty") and not stored(spark, tmp_path, "responses").paths()


def test_archive_overwrites_only_the_rebuilt_period(
    spark, hand_worked, empty, tmp_path
):
    feed_period_archive(spark, empty, **TWO_DAY_RANGE, output=tmp_path)
    feed_period_archive(
        spark, hand_worked, start="7/5/2019", end="7/5/2019", output=tmp_path
    )
    other_paths = stored(spark, tmp_path, "feed_archive").paths(
        ["2019-07-05_2019-07-05"]
    )
    feed_period_archive(spark, hand_worked, **TWO_DAY_RANGE, output=tmp_path)
    archive = stored(spark, tmp_path, "feed_archive")
    assert other_paths and archive.paths(["2019-07-05_2019-07-05"]) == other_paths
    assert_same_rows(
        collect_rows(
            archive.read(["2019-06-30_2019-07-01"]).drop("window_start", "window_end")
        ),
        collect_rows(
            dashboard_feed_staging(
                spark, hand_worked, **TWO_DAY_RANGE, goal_table="goals"
            )
        ),
    )


@pytest.mark.parametrize("name", ["dashboard_feed_staging", "feed_period_archive"])
def test_feed_requires_start_and_end_together(spark, hand_worked, tmp_path, name):
    date_args = ["--start", TWO_DAY_RANGE["start"], "--end", TWO_DAY_RANGE["end"]]
    main([name, "--data", str(hand_worked), *date_args, "--save", f"{tmp_path}/feed"])
    counts_df = stored(spark, tmp_path, "feed").read().groupBy("event_date").count()
    assert_same_rows(
        collect_rows(counts_df),
        [(date(2019, 6, 30), 2), (date(2019, 7, 1), 10), (None, 4)],
    )
    with pytest.raises(ValueError, match="both a start and an end"):
        COMMANDS[name](spark, hand_worked, start="7/1/2019")


def test_parity_reports_changed_columns(spark, hand_worked, tmp_path):
    feed_df = dashboard_feed_staging(spark, hand_worked).where(
        "question_id = 323 AND age_segment = 'All'"
    )
    updates = {
        name: when(col("survey_id") != 2, col(name)) for name in ("value", "unit")
    }
    new_df = (
        feed_df.where("survey_id != 3")
        .union(feed_df.where("survey_id = 1"))
        .withColumns(updates)
    )
    feeds = {
        "old": feed_df.where("survey_id != 4"),
        "new": new_df,
        "narrow": feed_df.drop("goal"),
    }
    for name, df in feeds.items():
        df.write.parquet(f"{tmp_path}/{name}")
    diff_df = compare_feeds(spark, old=tmp_path / "old", new=tmp_path / "new")
    assert sorted((row[0], *row[5:]) for row in collect_rows(diff_df)) == [
        (1, "changed", 1, 2, ""),
        (2, "changed", 1, 1, "unit,value"),
        (3, "removed", 1, 0, None),
        (4, "added", 0, 1, None),
    ]
    with pytest.raises(SchemaMismatchError, match="goal should be decimal"):
        compare_feeds(spark, old=tmp_path / "old", new=tmp_path / "narrow")


@pytest.mark.parametrize("broadcast", [True, False])
def test_parity_groups_answers_only_for_changed_surveys(
    spark, hand_worked, tmp_path, monkeypatch, broadcast
):
    dashboard_feed_staging(spark, hand_worked, **TWO_DAY_RANGE).write.parquet(
        f"{tmp_path}/old"
    )
    old_df = spark.read.parquet(f"{tmp_path}/old")
    old_df.where("survey_id != 1").write.parquet(f"{tmp_path}/new")
    grouped_ids = set()
    original_group_by = type(old_df).groupBy

    def group_by_spy(df, *keys):
        if "question_id" in map(str, keys):
            grouped_ids.update(collect_rows(df.select("survey_id")))
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(old_df), "groupBy", group_by_spy)
    if not broadcast:
        monkeypatch.setattr(
            feed_parity, "broadcast_if_small", lambda df: df.hint("merge")
        )
    differences = compare_feeds(
        spark, old=tmp_path / "old", new=tmp_path / "new"
    ).collect()
    removed_count = old_df.where("survey_id = 1 OR survey_id IS NULL").count()
    assert grouped_ids == {(1,), (None,)} and removed_count < old_df.count()
    assert {row.difference for row in differences} == {"removed"}
    assert sum(row.old_rows for row in differences) == removed_count


def write_feeds(spark, folder, **feeds):
    """Write feeds from (survey_id, value) rows, with other columns null, and return their paths."""
    for name, rows in feeds.items():
        feed_df = conform_to_schema(
            spark.createDataFrame(rows, "survey_id bigint, value string"), FEED_SCHEMA
        )
        feed_df.write.parquet(f"{folder}/{name}")
    return {name: folder / name for name in feeds}


def test_parity_scans_similar_feeds_only_twice(spark, tmp_path, rows_read):
    unchanged = [(survey, "5") for survey in range(1, 1000)]
    feeds = write_feeds(
        spark, tmp_path, old=[*unchanged, (0, "1")], new=[*unchanged, (0, "2")]
    )
    assert rows_read(lambda: compare_feeds(spark, **feeds)) // 2000 == 2


def test_parity_groups_staged_rows_with_one_task_per_file(
    spark, tmp_path, monkeypatch, settings
):
    old = [(survey, "5") for survey in range(1000)]
    new = [(survey, "5" if survey % 50 else "4") for survey in range(1000)]
    feeds = write_feeds(spark, tmp_path, old=old, new=new)
    settings({"spark.sql.files.minPartitionNum": "1"})
    task_and_file_counts = []
    original_diff = feed_parity._differing_answers

    def diff_spy(hash_dfs):
        task_and_file_counts.extend(
            (df.rdd.getNumPartitions(), len(df.inputFiles())) for df in hash_dfs
        )
        return original_diff(hash_dfs)

    monkeypatch.setattr(feed_parity, "_differing_answers", diff_spy)
    assert compare_feeds(spark, **feeds).count() == 20
    assert task_and_file_counts == [(2, 2)]


def test_parity_result_avoids_sort_merge_join(spark, tmp_path, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feeds = write_feeds(
        spark, tmp_path, old=[(1, "4"), (2, "4")], new=[(2, "5"), (3, "5")]
    )
    monkeypatch.setattr(
        feed_parity, "publish", lambda result, folder: get_physical_plan(result)
    )
    assert "SortMergeJoin" not in compare_feeds(spark, **feeds)


@pytest.mark.parametrize("equal_surveys", [0, 200])
def test_parity_handles_nulls_and_duplicates_with_and_without_staging(
    spark, tmp_path, monkeypatch, equal_surveys
):
    unchanged = [(100 + survey, "5") for survey in range(equal_surveys)]
    old = [(None, None), (1, "4"), (1, "4"), (1, "5"), (2, None), (2, None)]
    new = [(None, ""), (1, "4"), (1, "5"), (1, "5"), (3, None)]
    feeds = write_feeds(spark, tmp_path, old=unchanged + old, new=unchanged + new)
    staging_spy = Mock(wraps=feed_parity._rows_of_surveys)
    monkeypatch.setattr(feed_parity, "_rows_of_surveys", staging_spy)
    assert_same_rows(
        [(row[0], *row[5:]) for row in collect_rows(compare_feeds(spark, **feeds))],
        [
            (None, "changed", 1, 1, "value"),
            (1, "changed", 3, 3, ""),
            (2, "removed", 2, 0, None),
            (3, "added", 0, 1, None),
        ],
    )
    assert staging_spy.called == bool(equal_surveys)


@pytest.mark.parametrize("rows", [[], [(1, "5"), (None, None)]])
def test_parity_returns_no_rows_for_empty_or_equal_feeds(spark, tmp_path, rows):
    assert compare_feeds(
        spark, **write_feeds(spark, tmp_path, old=rows, new=rows)
    ).isEmpty()


def test_parity_returns_no_rows_for_published_feeds_without_files(spark, tmp_path):
    stored(spark, tmp_path, "feed").commit({}, FEED_SCHEMA)
    assert compare_feeds(spark, old=tmp_path / "feed", new=tmp_path / "feed").isEmpty()


# These are dummy keys for testing only.
@pytest.mark.parametrize("secret", ["", "clé", "k" * 64, "k" * 65])
def test_tokens_match_standard_hmac_sha256(spark, secret):
    (token,) = spark.range(1).select(hmac_sha256(lit(-42), secret)).first()
    assert token == hmac.new(secret.encode(), b"-42", "sha256").hexdigest()


@pytest.mark.parametrize(
    ("name", "smallest"), [("medium", 11), ("awkward", 3), ("empty", 11)]
)
def test_release_matches_reference_k_anonymization(
    spark, request, tmp_path, name, smallest
):
    folder = request.getfixturevalue(name)
    query = f"""SELECT
        survey_id, department_key, year(received_date), sex,
        if(age >= 0, least(age // 10 * 10, 90), NULL), COLUMNS('^q[0-9]')
    FROM ({load_definition("survey_wide_table")})
    JOIN ({load_definition("survey_age_segments")}) USING (survey_id)
    JOIN (SELECT survey_id, max(patient_key) AS patient_key FROM responses GROUP BY 1)
        USING (survey_id)
    LEFT JOIN patients USING (patient_key)"""
    remaining, expected = (
        list(map(list, connect_duckdb(folder).sql(query).fetchall())),
        [],
    )
    for level, masked in enumerate([(), (1,), (1, 3), (1, 3, 4)]):
        remaining = [
            [None if i in masked else value for i, value in enumerate(row)]
            for row in remaining
        ]
        group_sizes = Counter(tuple(row[1:5]) for row in remaining)
        for row in (
            row for row in remaining if group_sizes[tuple(row[1:5])] >= smallest
        ):
            token = hmac.new(b"made up", str(row[0]).encode(), "sha256").hexdigest()
            expected.append((token, *row[1:5], level, *row[5:]))
        remaining = [
            row for row in remaining if group_sizes[tuple(row[1:5])] < smallest
        ]

    options = {"secret": "made up", "smallest_group": smallest, "output": tmp_path}
    assert_same_rows(
        collect_rows(release_for_research(spark, folder, **options)), expected
    )
    level_counts = Counter([row[5] for row in expected] + [None] * len(remaining))
    assert (
        dict(collect_rows(stored(spark, tmp_path, REPORT_TABLE).read())) == level_counts
    )
