"""Test totals computed from stored survey bitmaps against recounts of the raw answers."""

from datetime import date

import pytest
from pulsecard.jobs.filter_totals import chosen_totals, dashboard_filter_totals
from tests import tables
from tests.comparing import collect_rows

RECOUNT_SQL = """
SELECT *, {score} AS score
FROM (
    SELECT
        {keys} count(DISTINCT survey_id) AS respondents,
        coalesce(sum(top_box), 0)::BIGINT AS top_box,
        coalesce(sum(answered), 0)::BIGINT AS answered
    FROM (SELECT *, date_trunc('month', received_date)::DATE AS received_month FROM ({answers}))
    WHERE domain IS NOT NULL AND {condition}
    GROUP BY ALL
)
"""


@pytest.fixture(scope="module")
def summaries(spark, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("summaries")
    dashboard_filter_totals(spark, awkward, output=output_dir)
    return output_dir


def test_survey_ids_of_any_magnitude_are_counted_once_across_months(spark, tmp_path):
    ids = [-(2**63), -1025, -1024, -1, 0, 1, 1023, 1024, 2**15, 2**32, 2**63 - 1]
    days = [date(2019, 6, 30), date(2019, 7, 1), date(2019, 8, 1), date(2019, 10, 1)]
    answers = [
        tables.answer(survey_id, 323, "5", received_date=day)
        for survey_id in ids
        for day in days
    ]
    folder = tables.write_tables(
        tmp_path, **{**tables.hand_worked(), "responses": answers}
    )
    totals_df = dashboard_filter_totals(spark, folder)
    overall_df = totals_df.where(
        "age_segment = 'All' AND service_line IS NULL AND domain IS NULL"
    )
    rows = collect_rows(
        overall_df.select("period_kind", "period_start", "respondents", "answered")
    )
    assert len(rows) == 4 + 3 + 2 and {row[2] for row in rows} == {len(ids)}
    assert ("fiscal_year", date(2019, 7, 1), len(ids), 3 * len(ids)) in rows
    assert spark.read.parquet(*totals_df.inputFiles()).count() == len(days)
