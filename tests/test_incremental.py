"""Tests for tables that are updated incrementally with each batch."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import to_date

from pulsecard import DateWindow, Warehouse
from pulsecard.jobs import upsert
from pulsecard.jobs.feed_roll import feed_window_roll
from pulsecard.jobs.summary_refresh import (
    summary_incremental_refresh,
)
from pulsecard.sources.files import Location
from tests import tables
from tests.tables import answer, make_goal, write_tables

REPORT_WINDOW = DateWindow(date(2018, 7, 1), date(2020, 1, 5))
MARCH = date(2019, 3, 1)
JULY = date(2019, 7, 1)
AUGUST = date(2019, 8, 1)


def get_rewritten_partitions(old_version, new_version):
    """Return the partitions whose files differ between two versions of a table."""
    partitions = {*old_version.parts, *new_version.parts}
    return {
        name
        for name in partitions
        if old_version.parts.get(name) != new_version.parts.get(name)
    }


def test_nightly_upsert_writes_no_more_rows_than_its_batch(spark, large, tmp_path):
    warehouse = Warehouse.open(spark, large)
    load_date = date(2020, 1, 7)
    for cutoff_date in (load_date, load_date + timedelta(1)):
        loaded_df = warehouse["responses"].where(to_date("loaded_at") < cutoff_date)
        upsert.response_upsert(
            spark,
            warehouse.with_tables(responses=loaded_df),
            cutoffs=(),
            output=tmp_path,
        )
    paths = upsert.get_current_answers_table(
        Location(spark, str(tmp_path))
    ).table.paths()
    base_count, delta_count = (spark.read.parquet(path).count() for path in paths)
    assert (
        0
        < delta_count
        <= loaded_df.where(to_date("loaded_at") == load_date).count()
        < base_count / 100
    )
