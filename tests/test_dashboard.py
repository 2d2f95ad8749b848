"""Tests for the dashboard feed, summaries and publishing, using hand-computed expected results."""

import csv
import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pulsecard import DateWindow, SurveyProgram, Warehouse
from pulsecard.definitions import load_definition
from pulsecard.plans.dashboard.drilldowns import DashboardCell, drilldown_respondents
from pulsecard.plans.dashboard.feed import build_feed
from pulsecard.plans.scoring import scored_answers
from pulsecard.plans.trends.explanations import score_change_breakdown
from tests import tables
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)
from tests.tables import answer, make_goal, records, write_tables

JUNE_29 = date(2019, 6, 29)
JUNE_30 = date(2019, 6, 30)
JULY_1 = date(2019, 7, 1)
JULY_2 = date(2019, 7, 2)


def cast_to_string(column: str):
    return col(column).cast("string")


def test_feed_matches_expected_rows(spark, hand_worked):
    warehouse = Warehouse.open(spark, hand_worked)
    feed_df = build_feed(warehouse, warehouse["goals"], DateWindow(JUNE_29, JULY_2))
    answers_df = feed_df.where("survey_id IS NOT NULL").select(
        "survey_id",
        "question_id",
        "event_date_discharge",
        "value_scaled",
        "top_box",
        "answered",
        "custom_question",
        "age_segment",
        cast_to_string("goal"),
        cast_to_string("goal_overall"),
    )
    assert_same_rows(
        collect_rows(answers_df),
        [
            (1, 323, JUNE_29, 100, 1, 1, 0, "Adult", "0.700", "0.860"),
            (1, 323, JUNE_29, 100, 1, 1, 0, "All", "0.720", "0.865"),
            (1, 326, JUNE_29, None, 0, 1, 0, "Adult", None, "0.860"),
            (1, 326, JUNE_29, None, 0, 1, 0, "All", None, "0.865"),
            (1, 433, JUNE_29, 25, 0, 1, 1, "Adult", None, "0.860"),
            (1, 433, JUNE_29, 25, 0, 1, 1, "All", None, "0.865"),
            (2, 323, None, 75, 0, 1, 0, "Peds", None, None),
            (2, 323, None, 75, 0, 1, 0, "All", "0.720", "0.865"),
            (2, 326, None, None, 1, 1, 0, "Peds", None, None),
            (2, 326, None, None, 1, 1, 0, "All", None, "0.865"),
            (3, 323, None, None, 0, 0, 0, None, None, None),
            (3, 323, None, None, 0, 0, 0, "All", "0.690", None),
        ],
    )
    padding_df = feed_df.where("survey_id IS NULL").select(
        "event_date", "fiscal_year", "event_date_discharge"
    )
    missing_days = [(JUNE_29, 2019, None), (JULY_2, 2020, None)]
    missing_days += [(None, None, day) for day in (JUNE_30, JULY_1, JULY_2)]
    assert_same_rows(collect_rows(padding_df), missing_days * 2)


def test_age_is_lexicographic_max_across_services_and_dates(spark, tmp_path):
    rows = [
        answer(1, 323, "5"),
        answer(1, 326, "45"),
        answer(1, 326, "9", service_code="IN", received_date=None),
    ]
    folder = write_tables(tmp_path, **{**tables.hand_worked(), "responses": rows})
    scored = scored_answers(Warehouse.open(spark, folder), DateWindow(JULY_1, JULY_1))
    assert collect_rows(scored.rows().select("age_segment")) == [("Peds",), ("Peds",)]


def test_drilldown_filters_by_cell_and_month(spark, hand_worked):
    def get_survey_ids(**options):
        return collect_rows(drilldown_respondents(spark, hand_worked, **options))

    assert get_survey_ids(cell=DashboardCell(age_segment="Peds")) == [(2,)]
    assert get_survey_ids(cell=DashboardCell(domain="Nurses")) == [(1,)]
    assert get_survey_ids(month_num=8) == []
    assert get_survey_ids(cell=DashboardCell(fiscal_year=1990)) == []


def test_scores_custom_program_with_multiword_question_bitmask(spark, tmp_path):
    questions = tuple(range(1, 151))
    ward_program = SurveyProgram(
        service_code="IN",
        unit="Ward",
        questions=questions,
        custom_questions=(),
        age_question=900,
    )
    rows = [
        answer(1, question, "5", service_code="IN") for question in questions[::2] * 2
    ]
    folder = write_tables(
        tmp_path,
        responses=[*rows, answer(1, 900, "70"), answer(2, 1, "5")],
        questions=records("questions", *((question, None) for question in questions)),
    )
    scored = scored_answers(Warehouse.open(spark, folder).with_program(ward_program))
    assert_same_rows(
        collect_rows(
            scored.rows().select(
                "question_id", "unit", "age_segment", "custom_question"
            )
        ),
        [(question, "Ward", "Adult", 0) for question in questions[::2]],
    )
    assert collect_rows(scored.tally(["unit"], "top_box", "respondents")) == [
        ("Ward", 75, 1)
    ]


@pytest.mark.parametrize("by_month", [False, True])
def test_feed_finds_missing_days_without_extra_scan(spark, small, by_month):
    warehouse = Warehouse.open(spark, small)
    window = DateWindow.fiscal_year(2020)
    feed_df = build_feed(warehouse, warehouse["goals"], window, by_month=by_month)
    assert collect_rows(feed_df)
    final_plan = get_physical_plan(feed_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet [survey_id") == 2


def test_department_effects_sum_to_domain_score_change(spark, awkward):
    effects = score_change_breakdown(spark, awkward).groupBy("domain")
    change_expr = "avg(top_box) FILTER (fiscal_year = 2020) - avg(top_box) FILTER (fiscal_year = 2019)"
    expected = (
        connect_duckdb(awkward)
        .sql(load_definition("domain_answers"))
        .filter("answered = 1")
    )
    assert_same_rows(
        collect_rows(effects.agg(F.sum(col("score_effect") + col("mix_effect")))),
        expected.aggregate(f"domain, {change_expr}").fetchall(),
    )
