"""Tests for the dashboard reports exposed as SQL table functions."""

from datetime import date

import pytest

from pulsecard import Warehouse
from pulsecard.functions.dates import last_of_month
from pulsecard.jobs.goal_tables import goal_release, promote_goals
from pulsecard.plans.dashboard.feed import dashboard_feed_staging
from pulsecard.sql.reports import create_report_functions
from tests import tables
from tests.comparing import get_physical_plan, collect_rows


def test_report_function_is_inlined_with_date_filter_pushdown(
    spark, hand_worked, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    warehouse = Warehouse.open(spark, hand_worked)
    create_report_functions(warehouse)
    joined_df = spark.sql(
        "SELECT survey_department_name, sum(n) FROM response_summary('2019-07-01', '2019-07-04')"
        f" JOIN {warehouse.sql_name('departments')} USING (department_id)"
        " WHERE age_segment = 'All' AND goal_domain = 'Arrival' GROUP BY ALL"
    )
    plan = get_physical_plan(joined_df)
    assert (
        "GreaterThanOrEqual(received_date,2019-07-01)" in plan and "Python" not in plan
    )
    assert collect_rows(joined_df) == [("MAIN EMERGENCY DEPT", 3)]


def test_run_date_defaults_to_current_date(spark, tmp_path):
    today = date.today()
    calendar_rows = tables.make_calendar(
        date(today.year - 1, 1, 1), date(today.year + 2, 1, 1)
    )
    folder = tables.write_tables(tmp_path, calendar=calendar_rows)
    create_report_functions(Warehouse.open(spark, folder))
    max_date_query = "SELECT max(event_date) FROM dashboard_feed({})"
    (session_date,) = spark.sql("SELECT current_date()").first()
    assert collect_rows(spark.sql(max_date_query.format(""))) == [
        (last_of_month(session_date),)
    ]
    run_date_arg = f"run_date => DATE'{today.year + 1}-03-05'"
    assert collect_rows(spark.sql(max_date_query.format(run_date_arg))) == [
        (date(today.year + 1, 3, 31),)
    ]


@pytest.mark.parametrize(
    "call", ["dashboard_feed('2019-07-01')", "response_summary(NULL, '2019-07-01')"]
)
def test_rejects_incomplete_date_range(spark, hand_worked, call):
    create_report_functions(Warehouse.open(spark, hand_worked))
    with pytest.raises(Exception, match="both a start and an end"):
        spark.sql(f"SELECT count(*) FROM {call}").collect()


def test_report_function_reads_new_responses_and_goals_without_redefinition(
    spark, tmp_path
):
    source_tables = tables.hand_worked()
    folder = tables.write_tables(tmp_path, **source_tables)
    promote_goals(spark, folder, output=folder)
    create_report_functions(Warehouse.open(spark, folder))
    query = (
        "SELECT n, goal FROM response_summary('2019-07-01', '2019-07-31')"
        " WHERE age_segment = 'Adult' AND goal_domain = 'Arrival'"
    )
    assert collect_rows(spark.sql(query)) == [(2, None)]

    updated_responses = [
        *source_tables["responses"],
        tables.answer(9, 326, "50"),
        tables.answer(9, 323, "1"),
    ]
    tables.write_table(folder / "responses.parquet", "responses", updated_responses)
    goal_release(spark, folder, output=folder)
    assert [(n, str(goal)) for n, goal in collect_rows(spark.sql(query))] == [
        (3, "0.700")
    ]


def test_rejects_tables_overridden_with_dataframes(spark, hand_worked):
    warehouse = Warehouse.open(spark, hand_worked)
    with pytest.raises(ValueError, match="cannot follow goals"):
        create_report_functions(warehouse.with_tables(goals=warehouse["goals_staging"]))
