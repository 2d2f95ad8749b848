"""Property-based tests of feed and summary invariants over generated responses."""

from datetime import date, timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from pulsecard import DateWindow, Warehouse
from pulsecard.plans.dashboard.feed import build_feed
from pulsecard.sources.schemas import RESPONSES_SCHEMA, create_inline_table
from tests.tables import EDGE_CASE_VALUES, answer

WINDOW = DateWindow(date(2019, 6, 28), date(2019, 7, 3))

_DATE_STRATEGY = st.none() | st.dates(
    WINDOW.start - timedelta(2), WINDOW.end + timedelta(2)
)
ANSWER_ROWS_STRATEGY = st.lists(
    st.builds(
        answer,
        st.integers(1, 4),
        st.sampled_from([323, 326, 433, 999, None]),
        st.sampled_from(["5", "4", "17", "18"]) | st.sampled_from(EDGE_CASE_VALUES),
        service_code=st.sampled_from(["ER", "PD", None]),
        received_date=_DATE_STRATEGY,
        discharge_date=_DATE_STRATEGY,
        department_key=st.sampled_from([0, 378, 379, None]),
    ),
    min_size=15,
    max_size=40,
)

# Skip shrinking: each example runs several Spark jobs, so it would be too slow.
fast_settings = settings(
    max_examples=4, deadline=None, database=None, phases=[Phase.generate]
)


def with_answers(spark, folder, rows):
    responses = create_inline_table(
        spark, [row.values() for row in rows], RESPONSES_SCHEMA
    )
    return Warehouse.open(spark, folder).with_tables(responses=responses)


@fast_settings
@given(ANSWER_ROWS_STRATEGY)
def test_feed_pads_exactly_the_missing_dates_in_both_date_columns(
    spark, hand_worked, rows
):
    warehouse = with_answers(spark, hand_worked, rows)
    feed = build_feed(warehouse, warehouse["goals"], WINDOW).collect()
    window_dates = {WINDOW.start + timedelta(offset) for offset in range(6)}
    for date_col in ("event_date", "event_date_discharge"):
        response_dates = {
            row[date_col] for row in feed if row.survey_id is not None
        } - {None}
        padded_dates = {row[date_col] for row in feed if row.survey_id is None} - {None}
        assert (
            response_dates <= window_dates
            and padded_dates == window_dates - response_dates
        )
