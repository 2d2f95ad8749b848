"""Tests for published tables, releases, CSV round trips, catalog views and checkpoint storage."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from pulsecard import PublishedTable, Warehouse
from pulsecard.sources.catalog import publish_view
from pulsecard.sources.files import Location
from pulsecard.sources.published import publish
from pulsecard.sources.schemas import SchemaMismatchError, create_inline_table
from pulsecard.sources.scratch import (
    materialize,
    new_scratch_folder,
    get_checkpoint_folder,
    temporary_tables,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import EDGE_CASE_VALUES


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    id_or_error = when(col("id") < 9, col("id")).otherwise(raise_error(lit("lost")))
    return spark.range(10).select(id_or_error.alias("id"))


def test_failed_write_preserves_previous_version(spark, folder):
    publish(spark.range(3), folder)
    with pytest.raises(SparkRuntimeException):
        publish(make_failing_df(spark), folder)
    assert collect_sorted_ids(PublishedTable(folder).read()) == [0, 1, 2]


def test_self_overwrite_preserves_reader_snapshot(spark, folder):
    original_df = publish(spark.range(3), folder)
    old_paths = PublishedTable(folder).paths()
    updated_df = publish(original_df.withColumn("id", col("id") + 10), folder)
    assert (collect_sorted_ids(original_df), collect_sorted_ids(updated_df)) == (
        [0, 1, 2],
        [10, 11, 12],
    )
    assert PublishedTable(folder).superseded_paths() == old_paths


def test_append_is_idempotent_per_change_id(spark, folder):
    for change_id in ("first", "second", "first"):
        PublishedTable(folder).append(spark.range(2), change_id)
    assert collect_sorted_ids(PublishedTable(folder).read()) == [0, 0, 1, 1]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, folder):
    table = PublishedTable(folder, partition_by="nullif(id div 10, 3)")
    table.overwrite(spark.range(0, 40, 5))
    unchanged_paths = table.paths(["0", "default"])
    reopened = PublishedTable(folder, partition_by="id")
    reopened.replace_partitions(spark.range(11, 13), ["1", "2"])
    assert collect_sorted_ids(reopened.read()) == [0, 5, 11, 12, 30, 35]
    assert collect_sorted_ids(reopened.read(["1"])) == [11, 12]
    assert reopened.paths(["0", "default"]) == unchanged_paths


def test_merge_writes_one_file_per_partition(spark, folder):
    table = PublishedTable(folder, partition_by="pmod(id, 20)")
    for _ in range(2):
        table.merge(spark.range(0, 200, 1, 8), DataFrame.unionByName)
    assert collect_sorted_ids(table.read()) == sorted([*range(200)] * 2)
    assert len(table.read().inputFiles()) == 20


def test_compaction_preserves_rows_and_applied_change_ids(spark, folder):
    table = PublishedTable(folder, partition_by="id div 10")
    for start in range(3):
        table.append(spark.range(start, 20, 3), f"from {start}")
    table.compact()
    assert collect_sorted_ids(table.read()) == list(range(20))
    assert len(table.read().inputFiles()) == 2 and table.has_applied("from 1")


def test_write_conflict_raises_instead_of_losing_an_update(spark, folder):
    first_writer = PublishedTable(folder)
    second_writer = PublishedTable(folder)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert collect_sorted_ids(PublishedTable(folder).read()) == [0]


def assert_csv_round_trip(spark, texts):
    rows = [(text, text, text) for text in texts]
    df = create_inline_table(spark, rows, dict.fromkeys("abc", "string"))
    assert_same_rows(
        collect_rows(publish(df, new_scratch_folder(spark, "text"), "csv")), rows
    )


def test_csv_round_trip_preserves_special_character_sequences(spark):
    special_chars = '",\\\r\n\t #\0\ufeffa'
    sequences = [
        "".join(chars)
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    assert_csv_round_trip(spark, [*sequences, *EDGE_CASE_VALUES, "y" * 100_000])


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=50, max_size=100))
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    assert_csv_round_trip(spark, texts)


def test_warehouse_reads_views_across_catalog_databases(spark, hand_worked, folder):
    file_warehouse = Warehouse.open(spark, hand_worked)
    for database, name in (("clinical", "questions"), ("reporting", "goals")):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        publish(file_warehouse[name].withColumn("extra", lit(1)), folder / name)
        publish_view(PublishedTable(folder / name), f"{database}.{name}")
    catalog_warehouse = Warehouse.from_catalog(spark, "clinical", "reporting")
    for name in ("questions", "goals"):
        assert_same_rows(
            collect_rows(catalog_warehouse[name]), collect_rows(file_warehouse[name])
        )
    assert not catalog_warehouse.has("patients")
    with pytest.raises(SchemaMismatchError, match="patients: cannot be read"):
        catalog_warehouse.check("goals", "patients")


def test_view_of_empty_table_preserves_schema(folder):
    table = PublishedTable(folder)
    table.commit({}, {"label": "varchar(3)", "goal": "decimal(4,3)"})
    view = publish_view(table, "empty_goals")
    assert (
        view.dtypes == [("label", "string"), ("goal", "decimal(4,3)")]
        and view.isEmpty()
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 5, 1, 1), "trial").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cleanup_removes_only_temporary_tables(spark):
    retained_df = materialize(spark.range(2), "trial")
    with temporary_tables(spark, "trial") as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        assert collect_sorted_ids(temp_df) == [0, 1, 2]
    assert not any(Location(spark, file).exists() for file in temp_df.inputFiles())
    assert collect_sorted_ids(retained_df) == [0, 1]


def mock_session_without_shared_storage(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(
        get_checkpoint_folder(mock_session_without_shared_storage("local[2]")).path
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_session_without_shared_storage("yarn"))
