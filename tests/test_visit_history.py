"""Tests for joining surveys to visits and prefiltering large lookup tables before a shuffle."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from pulsecard import Warehouse
from pulsecard.definitions import load_definition
from pulsecard.operators import reduction
from pulsecard.operators.reduction import KeySet
from pulsecard.plans.trends.visits import survey_visit_history
from tests import tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_row_counts(plan):
    """Yield the number of rows written by each shuffle in an executed, non-adaptive plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for child_index in range(plan.children().size()):
        yield from get_shuffle_row_counts(plan.children().apply(child_index))


def test_bloom_filter_prunes_most_accounts_before_shuffle(spark, large, settings):
    settings({**NO_AUTO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    warehouse = Warehouse.open(spark, large)
    july_responses_df = warehouse["responses"].where(
        "received_date BETWEEN '2019-07-01' AND '2019-07-31'"
    )
    accounts_df = warehouse["accounts"]
    matched_df = KeySet(july_responses_df.select("account_key")).matching(accounts_df)
    matched_rows = [tuple(row) for row in matched_df.collect()]
    assert_same_rows(
        matched_rows,
        collect_rows(accounts_df.join(july_responses_df, "account_key", "left_semi")),
    )
    assert "might_contain" in get_physical_plan(matched_df)
    max_shuffle_rows = max(
        get_shuffle_row_counts(matched_df._jdf.queryExecution().executedPlan())
    )
    assert len(matched_rows) <= max_shuffle_rows < accounts_df.count() / 25
    assert (
        spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.numBits") == "8388608"
    )


def test_bloom_filter_is_applied_before_aggregation_shuffle(spark, settings):
    settings({**NO_AUTO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    counts_df = spark.range(50_000).groupBy((col("id") % 9973).alias("key")).count()
    matched_df = KeySet(spark.range(0, 9973, 100).toDF("key")).matching(counts_df)
    assert len(matched_df.collect()) == 100
    assert (
        max(get_shuffle_row_counts(matched_df._jdf.queryExecution().executedPlan()))
        < 3000
    )


def test_join_skips_bloom_filter_when_key_count_exceeds_limit(
    spark, settings, monkeypatch
):
    settings(NO_AUTO_BROADCAST_CONF)
    monkeypatch.setattr(reduction, "MOST_FILTERED_KEYS", 10)
    keys = KeySet(spark.range(0, 100, 2))
    assert "might_contain" not in get_physical_plan(keys.matching(spark.range(30)))
    assert keys.reduce(spark.range(30)).count() == 15


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_date_range_result_matches_filtered_full_history(
    spark, request, settings, folder
):
    settings(NO_AUTO_BROADCAST_CONF)
    folder = request.getfixturevalue(folder)
    full_query = load_definition("survey_visit_history")
    history_df = survey_visit_history(
        spark, folder, start="2019-06-30", end="2019-12-31"
    )
    filtered_query = (
        f"FROM ({full_query}) WHERE received_date BETWEEN '2019-06-30' AND '2019-12-31'"
    )
    assert assert_matches_sql(history_df, filtered_query, folder)


def test_visit_history_matches_hand_computed_values(spark, tmp_path):
    base_date = date(2019, 6, 29)
    offsets = (0, 0, -1, -365, -365, -366, 3, 40)
    visits = [
        (key, 1, 378, base_date + timedelta(offset), 90)
        for key, offset in enumerate(offsets, start=10)
    ]
    visits += [
        (20, 1, 378, None, 5),
        (21, 2, 378, base_date, 6),
        (-1, -1, 378, base_date, 7),
    ]
    join_keys = [
        (10, 1),
        (17, 1),
        (20, 1),
        (21, 2),
        (-1, 1),
        (10, -1),
        (None, None),
        (21, 3),
    ]
    folder = tables.write_tables(
        tmp_path,
        responses=[
            tables.answer(
                survey_id, 446, "4", account_key=account_key, patient_key=patient_key
            )
            for survey_id, (account_key, patient_key) in enumerate(join_keys, start=-1)
        ],
        accounts=tables.records("accounts", *visits),
        patients=tables.records(
            "patients", (1, None, "F"), (-1, None, "U"), (3, None, None)
        ),
    )
    history_df = survey_visit_history(spark, folder).orderBy("survey_id")
    assert collect_rows(
        history_df.select("stay_minutes", "sex", "prior_visits", "days_to_return")
    ) == [
        (90, "F", 3, 3),
        (90, "F", 4, None),
        (5, "F", None, None),
        (6, None, None, None),
        (None, "F", None, None),
        (90, None, None, None),
        (None, None, None, None),
        (6, None, 0, None),
    ]
