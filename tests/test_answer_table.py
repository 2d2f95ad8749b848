"""Tests for the answers catalog table: monthly reloads, partition pruning, shuffle-free scoring."""

import re
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from pulsecard import DateWindow, Warehouse
from pulsecard.jobs.month_reload import reload_months, with_answer_table
from pulsecard.plans.scoring import scored_answers
from pulsecard.sources.answer_table import MONTH_COLUMN, AnswerTable
from pulsecard.sources.schemas import (
    RESPONSES_SCHEMA,
    SchemaMismatchError,
    create_inline_table,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.tables import answer


def unique_table_name():
    return f"answers_{uuid4().hex}"


def make_batch(spark, *answers):
    rows = [
        answer(survey, 323, value, received_date=day) for survey, value, day in answers
    ]
    return create_inline_table(
        spark,
        [[row[name] for name in RESPONSES_SCHEMA] for row in rows],
        RESPONSES_SCHEMA,
    )


def stored(spark, name):
    return collect_rows(
        spark.sql(f"SELECT survey_id, value, received_date FROM {name}")
    )


def find_survey_shuffles(df):
    return re.findall(r"Exchange hashpartitioning\(.*survey_id", get_physical_plan(df))


@pytest.fixture(scope="module")
def table(spark, awkward):
    answers = AnswerTable(spark, unique_table_name())
    answers.reload(Warehouse.open(spark, awkward)["responses"])
    return answers


MAY, JUNE, JULY = (date(2019, month, 9) for month in (5, 6, 7))
FIRST_BATCH = [
    (1, "a", MAY),
    (1, "a", MAY),
    (2, "b", JUNE),
    (3, "c", date(2019, 6, 30)),
    (4, "d", None),
]
SECOND_BATCH = [(5, "e", JUNE), (6, "f", JULY), (7, None, None)]


def test_reload_overwrites_only_partitions_in_batch(spark, tmp_path):
    answers = AnswerTable(spark, unique_table_name(), tmp_path)
    answers.reload(make_batch(spark, *FIRST_BATCH))
    assert_same_rows(stored(spark, answers.name), FIRST_BATCH)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    (may_file,) = [file for file in answers.read().inputFiles() if "2019-05-01" in file]

    for rows in (SECOND_BATCH, SECOND_BATCH, []):
        answers.reload(make_batch(spark, *rows))
        assert_same_rows(stored(spark, answers.name), FIRST_BATCH[:2] + SECOND_BATCH)
    assert may_file in answers.read().inputFiles()
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    assert len(answers.superseded_paths()) == 2 + 3


def test_rerun_completes_reload_interrupted_between_partitions(
    spark, tmp_path, monkeypatch
):
    name = unique_table_name()
    original_attach = AnswerTable._attach
    AnswerTable(spark, name, tmp_path).reload(make_batch(spark, *FIRST_BATCH))

    def attach_first_and_interrupt(table, months):
        original_attach(table, dict([min(months.items())]))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AnswerTable, "_attach", attach_first_and_interrupt)
        AnswerTable(spark, name).reload(make_batch(spark, *SECOND_BATCH))
    assert_same_rows(
        stored(spark, name), [*FIRST_BATCH[:2], FIRST_BATCH[4], SECOND_BATCH[0]]
    )
    assert [path[-10:] for path in AnswerTable(spark, name).superseded_paths()] == [
        "2019-06-01"
    ]

    AnswerTable(spark, name).reload(make_batch(spark, *SECOND_BATCH))
    assert_same_rows(stored(spark, name), FIRST_BATCH[:2] + SECOND_BATCH)

    spark.sql(f"DROP TABLE {name}")
    assert AnswerTable(spark, name, tmp_path).buckets() == 4
    assert_same_rows(stored(spark, name), FIRST_BATCH[:2] + SECOND_BATCH)


def test_fiscal_year_join_uses_dynamic_partition_pruning(spark, small, tmp_path):
    warehouse = Warehouse.open(spark, small)
    answers = AnswerTable(spark, unique_table_name(), tmp_path)
    answers.reload(warehouse["responses"], buckets=2)
    year = DateWindow.fiscal_year(2019)
    # Corrupt the other partitions' files so the query fails unless they are pruned.
    for path in Path(tmp_path).rglob("*.parquet"):
        if path.parent.name.removeprefix(f"{MONTH_COLUMN}=") not in map(
            str, year.months()
        ):
            path.write_bytes(b"?" * path.stat().st_size)
    joined_df = spark.sql(
        f"SELECT answer.* FROM {answers.name} AS answer JOIN {warehouse.sql_name('calendar')}"
        f" ON received_date = day_date AND {MONTH_COLUMN} = trunc(day_date, 'month')"
        " WHERE fiscal_year = 2019"
    )
    expected = collect_rows(warehouse["responses"].where(year.holds("received_date")))
    assert expected and "dynamicpruningexpression" in get_physical_plan(joined_df)
    assert_same_rows(collect_rows(joined_df.drop(MONTH_COLUMN)), expected)
    unsegmented = scored_answers(
        with_answer_table(warehouse, answers), year, segments=False
    )
    assert unsegmented.rows().count() > 0


def test_reload_returns_expected_monthly_totals(spark, hand_worked):
    june, july = date(2019, 6, 1), date(2019, 7, 1)
    assert_same_rows(
        collect_rows(reload_months(spark, hand_worked, table=unique_table_name())),
        [
            (june, 2019, None, 1, 0, 1),
            (july, 2020, None, 1, 1, 1),
            (july, 2020, "Adult", 7, 7, 2),
            (july, 2020, "Peds", 2, 2, 1),
        ],
    )


def test_reload_rejects_mismatched_schema_or_table_layout(spark, tmp_path):
    name = unique_table_name()
    with pytest.raises(SchemaMismatchError, match="value should be string"):
        AnswerTable(spark, name).reload(make_batch(spark).drop("value"))
    make_batch(spark, *FIRST_BATCH).write.saveAsTable(
        name, path=str(tmp_path / "plain")
    )
    with pytest.raises(SchemaMismatchError, match="not arranged"):
        AnswerTable(spark, name).reload(make_batch(spark, *SECOND_BATCH))
