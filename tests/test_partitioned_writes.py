"""Test that partitioned tables are written without first sorting by the partition column."""

from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from pulsecard import PublishedTable
from pulsecard.commands import COMMANDS
from pulsecard.definitions import load_definition
from pulsecard.session import with_settings
from pulsecard.sources.files import Location
from pulsecard.sources.schemas import to_ddl
from tests.comparing import assert_matches_sql, collect_rows


@pytest.fixture
def assert_streams(spark, hand_worked, monkeypatch):
    """Return a helper that runs a job, verifies its rows and asserts no partition-column sort."""
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, column):
        df = writer._df
        table_name = f"planned_{uuid4().hex}"
        sql = df.sparkSession.sql
        schema_ddl = to_ddl(dict(df.dtypes))
        sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet PARTITIONED BY ({column})"
        )
        plans.extend(
            sql(
                f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {{rows}}", rows=df
            ).first()
        )
        sql(f"DROP TABLE {table_name}")
        return original_partition_by(writer, column)

    def check_job(job_name):
        assert_matches_sql(
            COMMANDS[job_name](spark, hand_worked),
            load_definition(job_name),
            hand_worked,
        )
        assert plans and all("WriteFiles" in plan for plan in plans)
        assert not any("Sort [stored_under" in plan for plan in plans)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return check_job


def test_write_preserves_rows_when_partitions_exceed_max_concurrent_writers(
    spark, tmp_path
):
    table = PublishedTable(Location(spark, str(tmp_path)), partition_by="pmod(id, 60)")
    table.overwrite(spark.range(0, 180, 1, 1))
    assert sorted(collect_rows(table.read())) == [(row_id,) for row_id in range(180)]
    assert sorted(collect_rows(table.read(["7"]))) == [(7,), (67,), (127,)]


def test_with_settings_extends_conf_without_mutating_original_session(spark, settings):
    session_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "io.file.buffer.size": "8192",
    }
    write_conf = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    settings(session_conf)
    original_conf = spark.conf.getAll
    df = with_settings(spark.range(2), write_conf)
    assert {**session_conf, **write_conf}.items() <= df.sparkSession.conf.getAll.items()
    assert collect_rows(df) == [(0,), (1,)] and spark.conf.getAll == original_conf


def test_archive_is_written_without_a_sort(assert_streams):
    assert_streams("feed_period_archive")
