"""Tests for streaming jobs with out-of-order input, interruptions and restarts."""

from datetime import datetime

import pytest

from pulsecard import PublishedTable, Warehouse
from pulsecard.commands import COMMANDS
from pulsecard.definitions import load_definition
from pulsecard.sources.files import Location
from pulsecard.streaming.inbox import LandingZone, stage_replay_files
from pulsecard.streaming.progress import stream_low_score_alerts, stream_survey_assembly
from pulsecard.streaming.scoreboards import stream_goal_tracking
from tests import tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import answer, write_table


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_scored_answers", "scored_answers"),
        ("stream_daily_top_box", "daily_top_box"),
        ("stream_goal_tracking", "goal_scoreboard"),
        ("stream_survey_assembly", "surveys"),
        ("stream_low_score_alerts", "low_score_alerts"),
    ],
)
def test_stream_handles_out_of_order_input_and_restart(
    spark, awkward, tmp_path, stopped_before, name, table
):
    rows = tables.generate_dirty_tables()["responses"]
    for batch_index in range(3):
        write_table(
            tmp_path / "inbox" / f"{batch_index}.parquet",
            "responses",
            rows[batch_index::3],
        )
    options = {
        "inbox": LandingZone(f"{tmp_path}/inbox", files_per_batch=1),
        "output": tmp_path / "out",
    }
    with stopped_before(table, version=2):
        COMMANDS[name](spark, awkward, **options)
    assert_matches_sql(
        COMMANDS[name](spark, awkward, **options), load_definition(name), awkward
    )


@pytest.mark.parametrize(
    "name", [name for name in COMMANDS if name.startswith("stream_")]
)
def test_stream_returns_empty_table_for_empty_landing_zone(
    spark, empty, tmp_path, name
):
    result_df = COMMANDS[name](spark, empty, inbox=LandingZone(str(tmp_path)))
    assert_matches_sql(result_df, load_definition(name), empty)


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        surveys_df = stream_survey_assembly(spark, awkward, output=tmp_path)
    assert (
        len(PublishedTable(Location(spark, f"{tmp_path}/surveys")).version.changes) == 3
    )
    assert_matches_sql(surveys_df, load_definition("stream_survey_assembly"), awkward)


def test_second_replay_ingests_new_responses(spark, awkward, tmp_path):
    source_tables = tables.generate_dirty_tables()
    source_tables["responses"] = source_tables["responses"][::2]
    (tmp_path / "earlier").mkdir()
    initial_folder = tables.write_tables(tmp_path / "earlier", **source_tables)
    for folder in (initial_folder, awkward):
        surveys_df = stream_survey_assembly(spark, folder, output=tmp_path / "out")
    assert_matches_sql(surveys_df, load_definition("stream_survey_assembly"), awkward)


def test_replay_stages_new_duplicates_and_rejects_deleted_rows(spark, tmp_path):
    table = PublishedTable(Location(spark, f"{tmp_path}/out"))

    def stage_and_collect_values(*rows):
        write_table(tmp_path / "responses.parquet", "responses", list(rows))
        landing_zone = stage_replay_files(Warehouse.open(spark, tmp_path), table)
        return sorted(
            value
            for (value,) in spark.read.parquet(landing_zone.folder)[["value"]].collect()
        )

    original = answer(1, 323, "5")
    backdated = answer(2, 323, "1", loaded_at=datetime(2001, 1, 1))
    assert stage_and_collect_values(original) == ["5"]
    assert stage_and_collect_values(original, backdated, original, original) == [
        "1",
        "5",
        "5",
        "5",
    ]
    with pytest.raises(ValueError, match="changed or gone"):
        stage_and_collect_values(original, backdated, backdated, original)


def test_alert_triggers_on_third_low_scoring_question_and_is_never_retracted(
    spark, empty, tmp_path
):
    def ingest_and_collect_alerts(batch_name, *rows):
        write_table(
            tmp_path / "inbox" / f"{batch_name}.parquet", "responses", list(rows)
        )
        landing_zone = LandingZone(f"{tmp_path}/inbox")
        return collect_rows(
            stream_low_score_alerts(
                spark, empty, inbox=landing_zone, output=tmp_path / "out"
            )
        )

    def make_rating(question, value, day):
        return answer(1, question, value, loaded_at=datetime(2019, 7, day))

    assert (
        ingest_and_collect_alerts(
            "two",
            make_rating(323, "1", 2),
            make_rating(323, "2", 3),
            make_rating(324, "2", 4),
        )
        == []
    )
    assert ingest_and_collect_alerts("third", make_rating(327, "1", 5)) == [
        (1, datetime(2019, 7, 5), 327, 3)
    ]
    assert ingest_and_collect_alerts(
        "late", make_rating(327, "5", 6), make_rating(328, "2", 1)
    ) == [(1, datetime(2019, 7, 4), 324, 4)]


def test_scoreboard_updates_age_segment_on_each_new_age_response(
    spark, hand_worked, tmp_path
):
    steps = [
        (answer(1, 323, "5"), None),
        (answer(1, 326, "45"), "Adult"),
        (answer(1, 326, "9"), "Peds"),
    ]
    for batch_index, (row, expected_segment) in enumerate(steps):
        write_table(tmp_path / "inbox" / f"{batch_index}.parquet", "responses", [row])
        landing_zone = LandingZone(f"{tmp_path}/inbox")
        scoreboard_df = stream_goal_tracking(
            spark, hand_worked, inbox=landing_zone, output=tmp_path / "out"
        )
        assert_same_rows(
            collect_rows(scoreboard_df.select("age_segment", "top_box")),
            [(expected_segment, 1), ("All", 1)],
        )
