"""Tests for running jobs from the command line."""

import json
from datetime import date
from decimal import Decimal

import pytest

from pulsecard import PublishedTable
from pulsecard.cli import build_parser, main
from pulsecard.commands import COMMANDS
from pulsecard.config import LabelCorrection
from pulsecard.definitions import load_definition
from pulsecard.sources.files import Location
from tests.comparing import assert_matches_sql, collect_rows


def parse_cli_args(argv):
    return build_parser(today=date(2024, 8, 15)).parse_args(argv)


def test_every_command_prints_help(capsys):
    parser = build_parser(date.today())
    for name, command in COMMANDS.items():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert (
            exc_info.value.code == 0
            and command.__doc__.splitlines()[0] in capsys.readouterr().out
        )


def test_structured_options_are_parsed_from_json(tmp_path):
    rule = json.dumps({"filed_under": "A", "belongs_under": "B", "goals": [0.7]})
    corrections = parse_cli_args(
        ["correct_goal_labels", "--data", "in", "--corrections", rule]
    ).corrections
    assert corrections == [LabelCorrection("A", "B", (Decimal("0.7"),))]

    (tmp_path / "ward.json").write_text(
        json.dumps({"service_code": "IN", "reporting_start": "7/1/2017"})
    )
    argv = [
        "domain_override_scores",
        "--data",
        "in",
        "--program",
        f"@{tmp_path}/ward.json",
    ]
    args = parse_cli_args([*argv, "--overrides", '{"8": "Beds"}'])
    assert args.overrides == {8: "Beds"}
    assert (args.program.service_code, args.program.reporting_start) == (
        "IN",
        date(2017, 7, 1),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("response_upsert", "current_responses"),
        ("stream_survey_assembly", "surveys"),
        ("stream_low_score_alerts", "low_score_alerts"),
    ],
)
def test_all_table_readers_return_only_latest_revisions(
    spark, awkward, tmp_path, job, table
):
    def assert_current(df):
        return assert_matches_sql(df.drop("revision"), load_definition(job), awkward)

    def open_table():
        return PublishedTable(Location(spark, f"{tmp_path}/{table}"))

    COMMANDS[job](spark, awkward, output=tmp_path)
    assert (
        len(assert_current(open_table().read()))
        < spark.read.parquet(*open_table().paths()).count()
    )
    main(["table", f"{tmp_path}/{table}", "--view", table])
    assert_current(spark.table(table))
    main(["table", f"{tmp_path}/{table}", "--compact"])
    assert_current(spark.read.parquet(*open_table().paths()))


def test_drilldown_is_saved_via_jdbc(spark, hand_worked):
    url = "jdbc:derby:memory:dashboard;create=true"
    options = [
        "--cell",
        '{"age_segment": "Peds"}',
        "--save-jdbc",
        json.dumps({"url": url}),
    ]
    main(["drilldown_respondents", "--data", str(hand_worked), *options])
    assert collect_rows(spark.read.jdbc(url, "drilldown_respondents")) == [(2,)]
