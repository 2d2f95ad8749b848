"""Tests that high-cardinality aggregations scale by adding tasks, keeping task size bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from pulsecard import PublishedTable
from pulsecard.commands import COMMANDS
from pulsecard.definitions import load_definition
from pulsecard.operators import grouping
from pulsecard.sources.files import Location
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import answer, write_tables

MAX_TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", MAX_TASK_ROWS)


@pytest.fixture
def answers(tmp_path):
    """Write many small surveys and one skewed survey that exceeds the per-task row limit."""
    regular_rows = [
        answer(survey, question, "4")
        for survey in range(1000)
        for question in (323, 324)
    ]
    skewed_rows = [answer(7, 323, str(i % 9)) for i in range(3 * MAX_TASK_ROWS)]
    return write_tables(tmp_path / "in", responses=regular_rows + skewed_rows)


def get_max_group_size(df, group_col):
    return (
        df.select(group_col.alias("piece"))
        .groupBy("piece")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("crowded_key", ["5", "NULL"])
def test_skewed_key_is_split_across_partitions_but_yields_one_group(spark, crowded_key):
    df = spark.range(0, 3000, 1, 1).selectExpr(
        f"if(id < 1000, nullif(id, 0), {crowded_key}) AS key"
    )

    def count_by_key(partitioned_df):
        assert (
            get_max_group_size(partitioned_df, spark_partition_id())
            <= 2 * MAX_TASK_ROWS
        )
        return partitioned_df.groupBy("key").count()

    grouped_df = grouping.aggregate_skewed(df, "key", count_by_key)
    assert_same_rows(collect_rows(grouped_df), collect_rows(df.groupBy("key").count()))


def test_upsert_merges_and_reads_in_bounded_tasks(spark, answers, tmp_path):
    current_df = COMMANDS["response_upsert"](spark, answers, output=tmp_path)
    assert_matches_sql(current_df, load_definition("response_upsert"), answers)
    paths = PublishedTable(Location(spark, f"{tmp_path}/current_responses")).paths()
    assert (
        get_max_group_size(spark.read.parquet(*paths), input_file_name())
        <= 2 * MAX_TASK_ROWS
    )
    assert get_max_group_size(current_df, spark_partition_id()) <= 2 * MAX_TASK_ROWS


def test_sync_compares_in_bounded_tasks_partitioned_by_survey(spark, answers, tmp_path):
    changes_df = COMMANDS["sync_responses"](spark, answers, output=tmp_path)
    counts = "0::BIGINT AS copies_before, count(*) AS copies_after"
    assert_matches_sql(
        changes_df, f"SELECT *, {counts} FROM responses GROUP BY ALL", answers
    )
    assert get_max_group_size(changes_df, input_file_name()) <= 2 * MAX_TASK_ROWS
    files_df = (
        changes_df.where("survey_id != 7")
        .select("survey_id", input_file_name())
        .distinct()
    )
    assert get_max_group_size(files_df, col("survey_id")) == 1


def test_sync_splits_survey_skewed_only_by_combined_source_and_target(
    spark, tmp_path, monkeypatch
):
    def sync(name, copies):
        rows = [answer(1, 323, "4"), *[answer(7, 323, "4")] * copies]
        source = write_tables(tmp_path / name, responses=rows)
        return COMMANDS["sync_responses"](spark, source, output=tmp_path)

    def repartition_spy(df, *args):
        calls.append(args)
        return original_repartition(df, *args)

    sync("first", MAX_TASK_ROWS)
    calls = []
    original_repartition = grouping.dealt_out
    monkeypatch.setattr(grouping, "dealt_out", repartition_spy)
    changes_df = sync("second", 1).select("survey_id", "copies_before", "copies_after")
    assert collect_rows(changes_df) == [(7, MAX_TASK_ROWS, 1)]
    assert calls == [(2, "survey_id"), (MAX_TASK_ROWS + 1,)]
