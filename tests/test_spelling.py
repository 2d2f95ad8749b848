"""Tests for labels that differ only in case or trailing spaces."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from pulsecard.operators.ordering import with_row_number
from pulsecard.plans.goals import vocabulary
from tests import tables
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def misspelled(tmp_path_factory):
    """Write two surveys at two locations, with inconsistent case and spacing in lookup tables."""
    answers = [tables.answer(1, question, "5") for question in (323, 324, 330)]
    answers += [tables.answer(2, 323, "4", department_key=379)]
    raw_domains = (
        "Nurses",
        "arrival",
        "arrival",
        "ARRIVAL ",
        "Éclair",
        "éclair",
        " nurses",
        "",
        None,
    )
    return tables.write_tables(
        tmp_path_factory.mktemp("misspelled"),
        responses=answers,
        questions=tables.records("questions", (323,), (324,), (330,)),
        question_attrs=tables.records(
            "question_attrs",
            (323, "arrival", "Greeting", "PD"),
            (323, "ARRIVAL", "greeting ", "pd"),
            (324, "arrival", "Greeting", "ER"),
            (330, "Nurses", "Care", "PD "),
        ),
        departments=tables.records("departments", (378, 100), (379, 200)),
        locations=tables.records(
            "locations",
            (100, "Main", 1, "unknown", "EMERGENCY DEPARTMENT "),
            (100, "MAIN", 1, None, "Emergency Department"),
            (200, "East", 2, "acute", "Clinic"),
        ),
        goals=[
            tables.make_goal(2020, "ALL ", "Arrival", "0.700", service_code="ed"),
            tables.make_goal(2020, "All", "Nurses", "0.800"),
        ],
        raw_goals=tables.records(
            "raw_goals", *(("ED", 2020, None, None, domain) for domain in raw_domains)
        ),
    )


def test_positional_comparisons_ignore_case_only_when_requested(spark, misspelled):
    expected_domains = [None, "", " nurses", "arrival", "Nurses", "Éclair"]
    case_insensitive_rows = collect_rows(
        vocabulary.compare_goal_domains(spark, misspelled, case_blind=True)
    )
    assert case_insensitive_rows == list(
        zip(expected_domains, ["Arrival", "Nurses", *[None] * 4], strict=True)
    )
    case_sensitive_rows = collect_rows(
        vocabulary.compare_goal_domains(spark, misspelled)
    )
    assert len(case_sensitive_rows) == 8 and case_sensitive_rows[0] == (None, "Nurses")

    comparison_df = vocabulary.compare_goal_domains_to_questions(
        spark, misspelled, case_blind=True
    )
    assert collect_rows(comparison_df) == [(None, "arrival"), ("", "Nurses")]
    vocabularies_df = vocabulary.compare_vocabularies(
        spark, misspelled, case_blind=True
    )
    response_domains_df = vocabularies_df.where(
        "list_name = 'response_domains'"
    ).select("domain")
    assert sorted(collect_rows(response_domains_df)) == [("Nurses",), ("arrival",)]


def test_row_numbers_are_consecutive_across_spark_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr(
        "least(id % 9, 2) AS list", "nullif(-id, 0) AS label"
    )
    expected_row_number = row_number().over(Window.partitionBy("list").orderBy("label"))
    numbered_df = with_row_number(df, "list", ["label"]).withColumn(
        "plain", expected_row_number
    )
    assert numbered_df.where("position = plain").count() == 500
