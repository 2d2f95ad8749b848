"""Tests for the answer parsing, date, label and statistics helpers."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pulsecard import DateWindow, SurveyProgram
from pulsecard.functions import answers, dates, labels
from pulsecard.functions.statistics import pearson, share
from pulsecard.sources.schemas import create_inline_table
from tests.comparing import collect_rows


def test_answers_are_scaled_and_flagged(spark):
    expected = [
        ("1", 0, 0, 1),
        ("4", 75, 0, 1),
        ("5", 100, 1, 1),
        ("05", 5, 1, 1),
        (" +5 ", 5, 1, 1),
        ("7", 7, 0, 1),
        ("-999999999", -999999999, 0, 1),
        ("0000000005", None, 0, 1),
        ("5\n", None, 0, 1),
        ("5.0", None, 0, 1),
        ("５", None, 0, 1),
        ("", None, 0, 1),
        (None, None, 0, 0),
    ]
    value = col("value")
    result_df = create_inline_table(
        spark, [row[:1] for row in expected], {"value": "string"}
    ).select(
        value,
        answers.scaled_value(value),
        answers.top_box_flag(value),
        answers.answered_flag(value),
    )
    assert collect_rows(result_df) == expected


def test_share_is_rounded_half_up_for_counts_of_any_size(spark):
    pairs = [(part, whole) for whole in range(1, 200) for part in range(whole + 1)]
    pairs += [(10**15 - 1, 2 * 10**18), (10**15, 2 * 10**18), (2**63 - 1, 2**63 - 1)]
    df = create_inline_table(
        spark, [*pairs, (0, 0)], {"part": "bigint", "whole": "bigint"}
    )
    expected = [
        Decimal(int(Fraction(*pair) * 1000 + Fraction(1, 2))) / 1000 for pair in pairs
    ]
    assert [row[0] for row in collect_rows(df.select(share("part", "whole")))] == [
        *expected,
        None,
    ]


def test_pearson_handles_large_sums_without_overflow(spark):
    scale = 10**15
    schema = dict.fromkeys(
        ("pairs", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"), "bigint"
    )
    anticorrelated = (
        2 * scale,
        6 * scale,
        6 * scale,
        26 * scale,
        26 * scale,
        10 * scale,
    )
    zero_variance = (
        2 * scale,
        10 * scale,
        6 * scale,
        50 * scale,
        26 * scale,
        30 * scale,
    )
    result_df = create_inline_table(
        spark, [anticorrelated, zero_variance], schema
    ).select(pearson())
    assert collect_rows(result_df) == [(pytest.approx(-1.0),), (None,)]


def test_translate_maps_labels_once_and_supports_null_keys(spark):
    df = create_inline_table(
        spark, [("a",), ("b",), ("A",), (None,)], {"label": "string"}
    )
    translated_df = df.select(
        labels.translate(col("label"), {"a": "b", "b": "c", None: "none"})
    )
    assert collect_rows(translated_df) == [("b",), ("c",), ("A",), ("none",)]


def test_rolling_window_includes_leap_day():
    assert DateWindow.rolling(date(2020, 2, 6), 24) == DateWindow(
        date(2018, 2, 1), date(2020, 2, 29)
    )


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)))
def test_date_windows_contain_reference_date(day):
    rolling = DateWindow.rolling(day, 24)
    fiscal = DateWindow.fiscal_year(dates.fiscal_year_of(day))
    assert rolling.start <= day <= rolling.end and len(rolling.months()) == 25
    assert fiscal.start <= day <= fiscal.end and len(fiscal.months()) == 12


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        ("2020-01-06 08:15:29.999999", "2020-01-06 08:15"),
        ("2020-01-06 08:15:30", "2020-01-06 08:16"),
        ("2019-12-31 23:59:45", "2020-01-01 00:00"),
    ],
)
def test_load_timestamps_round_to_nearest_minute(moment, expected):
    assert dates.round_to_minute(
        datetime.fromisoformat(moment)
    ) == datetime.fromisoformat(expected)


def test_survey_program_rejects_duplicate_questions():
    with pytest.raises(ValueError, match="twice"):
        SurveyProgram(questions=(1, 2, 1))
