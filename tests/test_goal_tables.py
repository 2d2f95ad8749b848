"""Tests for loading, correcting, promoting and upserting the goal tables."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat

from pulsecard import PublishedTable, Warehouse
from pulsecard.jobs import goal_tables
from pulsecard.sources.catalog import TypedTable
from pulsecard.sources.files import Location
from pulsecard.sources.schemas import GOAL_TABLE_SCHEMA, SchemaMismatchError
from tests import tables
from tests.comparing import assert_same_rows, collect_rows

RELEASED_GOALS = [
    ("Adult", "Arrival", Decimal("0.700")),
    ("Adult", "Parking", Decimal("0.650")),
    ("All", "Overall Mean", Decimal("0.865")),
    ("Peds", "Overall Assessment", Decimal("0.859")),
]


def stored(spark, folder, table_name):
    return PublishedTable(Location(spark, f"{folder}/{table_name}"))


def collect_goals(goals_df):
    return collect_rows(goals_df.select("age_segment", "domain", "goal"))


@pytest.mark.parametrize(
    ("table", "version"),
    [("goals_staging", 2), ("goals_staging", 3), ("goals_staging", 4), ("goals", 2)],
    ids=["emptying", "loading", "correcting", "promoting"],
)
def test_release_recovers_from_interruption_at_any_stage(
    spark, hand_worked, tmp_path, stopped_before, table, version
):
    with stopped_before(table, version):
        goal_tables.goal_release(spark, hand_worked, output=tmp_path)
    original_rows = collect_rows(Warehouse.open(spark, hand_worked)["goals"])
    assert_same_rows(
        collect_rows(stored(spark, tmp_path, "goals").read()), original_rows
    )

    assert_same_rows(
        collect_goals(goal_tables.goal_release(spark, hand_worked, output=tmp_path)),
        RELEASED_GOALS,
    )
    assert_same_rows(
        collect_goals(stored(spark, tmp_path, "goals_staging").read()), RELEASED_GOALS
    )


def test_warehouse_reads_goals_released_to_its_folder(spark, tmp_path):
    folder = tables.write_tables(tmp_path, **tables.hand_worked())
    goal_tables.goal_release(spark, folder, output=folder)
    assert_same_rows(
        collect_goals(Warehouse.open(spark, folder)["goals"]), RELEASED_GOALS
    )


@pytest.mark.parametrize(
    "job",
    [
        goal_tables.correct_goal_labels,
        goal_tables.promote_goals,
        goal_tables.goal_upsert,
        goal_tables.goal_release,
        goal_tables.goal_tables_setup,
    ],
)
def test_goal_jobs_are_idempotent(spark, awkward, small, tmp_path, job):
    folder = small if job is goal_tables.promote_goals else awkward
    first_run, second_run = (
        collect_rows(job(spark, folder, output=tmp_path).drop("action"))
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_promotion_succeeds_without_existing_live_table(spark, tmp_path):
    staged_goal = tables.make_goal(2021, "All", "Arrival", "0.750")
    tables.write_table(
        tmp_path / "goals_staging.parquet", "goals_staging", [staged_goal]
    )
    assert collect_goals(goal_tables.promote_goals(spark, tmp_path)) == [
        ("All", "Arrival", staged_goal["goal"])
    ]


def test_upsert_quarantines_incomplete_staged_goals(spark, awkward, tmp_path):
    goal_tables.goal_upsert(spark, awkward, output=tmp_path)
    staging_df = Warehouse.open(spark, awkward)["goals_staging"]
    incomplete_df = staging_df.where(
        concat("fiscal_year", "age_segment", "domain", "goal").isNull()
    )
    assert_same_rows(
        collect_rows(stored(spark, tmp_path, "goals_incomplete").read()),
        collect_rows(incomplete_df),
    )


def test_release_preserves_column_length_limits(spark, hand_worked, tmp_path):
    goal_tables.goal_tables_setup(spark, hand_worked, output=tmp_path)
    goal_tables.goal_release(spark, hand_worked, output=tmp_path)
    for table_name in ("goals", "goals_staging", "goals_legacy"):
        table = TypedTable(Location(spark, str(tmp_path)), table_name)
        spark.sql(f"INSERT INTO {table.name} (domain) VALUES (repeat('😀', 150))")
        with pytest.raises(SparkRuntimeException, match="EXCEED_LIMIT_LENGTH"):
            spark.sql(f"INSERT INTO {table.name} (domain) VALUES (repeat('x', 151))")
        assert (
            stored(spark, tmp_path, table_name)
            .read()
            .where("length(domain) >= 150")
            .count()
            == 1
        )


def test_promotion_enforces_length_limits_without_truncating_values(
    spark, hand_worked, tmp_path
):
    promoted_rows = collect_rows(
        goal_tables.promote_goals(spark, hand_worked, output=tmp_path)
    )
    location = Location(spark, str(tmp_path))
    spark.sql(
        f"INSERT INTO {TypedTable(location, 'goals_staging').name} (service_code) VALUES ('ED ')"
    )
    with pytest.raises(SchemaMismatchError, match="too long for column service_code"):
        goal_tables.promote_goals(spark, hand_worked, output=tmp_path)

    spark.sql(f"DROP TABLE {TypedTable(location, 'goals').name}")
    reopened_table = TypedTable(location, "goals")
    assert (
        reopened_table.layout() == GOAL_TABLE_SCHEMA
        and collect_rows(reopened_table.read()) == promoted_rows
    )


def test_open_truncate_and_reload_do_not_drop_table(
    spark, hand_worked, tmp_path, monkeypatch
):
    goal_tables.goal_tables_setup(spark, hand_worked, output=tmp_path)
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    goal_tables.goal_release(spark, hand_worked, output=tmp_path)
    staging_table = TypedTable(Location(spark, str(tmp_path)), "goals_staging")
    assert_same_rows(
        collect_goals(spark.newSession().table(staging_table.name)), RELEASED_GOALS
    )
    staging_table.truncate()
    assert (
        spark.table(staging_table.name).isEmpty()
        and staging_table.layout() == GOAL_TABLE_SCHEMA
    )
    assert {statement.split()[0] for statement in statements} == {"ALTER", "DESCRIBE"}


def test_reopening_table_refreshes_stale_catalog_entry(
    spark, hand_worked, tmp_path, monkeypatch
):
    goal_tables.promote_goals(spark, hand_worked, output=tmp_path)
    live_table = TypedTable(Location(spark, str(tmp_path)), "goals")
    monkeypatch.setattr(live_table, "_register", lambda schema: None)
    live_table.truncate()
    assert not spark.table(live_table.name).isEmpty()
    assert TypedTable(Location(spark, str(tmp_path)), "goals").read().isEmpty()
