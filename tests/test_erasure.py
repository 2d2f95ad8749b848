"""Tests for patient data erasure. All people and comments are synthetic."""

import pytest

from pulsecard import PublishedTable, Warehouse
from pulsecard.jobs import erasure
from pulsecard.jobs.erasure import (
    ERASED_TABLES,
    REPORT_TABLE,
    IncompleteErasureError,
    erase_patients,
)
from pulsecard.sources.files import Location
from pulsecard.sources.schemas import create_inline_table
from tests import tables
from tests.comparing import assert_same_rows, collect_rows

# Input (survey, account, patient, value), then the last three fields after erasing patients 1 and 2.
ANSWERS = [
    ((1, 10, 1, "5"), (-1, -1, "5")),
    ((1, 10, 1, "5"), (-1, -1, "5")),
    ((1, None, None, "Nurse Pat was kind"), (-1, -1, None)),
    ((1, 30, 3, "045"), (-1, -1, "045")),
    ((1, -1, -1, None), (-1, -1, None)),
    ((2, 20, -1, "5\n"), (-1, -1, None)),
    ((2, 20, None, "1984"), (-1, -1, None)),
    ((3, -1, 2, "５"), (-1, -1, None)),
    ((4, 30, 3, "Long wait"), (30, 3, "Long wait")),
    ((5, -1, -1, "No parking"), (-1, -1, "No parking")),
    ((6, None, None, ""), (None, None, "")),
]
RETAINED_VISITS = [(30, 3), (40, -1), (50, None)]


@pytest.fixture
def folder(tmp_path):
    responses = [
        tables.answer(survey, 2001, value, account_key=account, patient_key=patient)
        for (survey, account, patient, value), _ in ANSWERS
    ]
    return tables.write_tables(
        tmp_path,
        responses=responses,
        accounts=tables.records(
            "accounts", (10, 1), (11, 1), (-1, 1), (20, 2), *RETAINED_VISITS
        ),
        patients=tables.records("patients", (-1,), (1,), (2,), (3,)),
    )


def run_erasure(spark, folder, *keys, output=None):
    requests_df = create_inline_table(
        spark, [(key,) for key in keys], {"patient_key": "bigint"}
    )
    return erase_patients(spark, folder, requests=requests_df, output=output or folder)


def assert_erased(spark, folder):
    warehouse = Warehouse.open(spark, folder)
    answers_df = warehouse["responses"].select(
        "survey_id", "account_key", "patient_key", "value"
    )
    assert_same_rows(
        collect_rows(answers_df), [(before[0], *after) for before, after in ANSWERS]
    )
    assert_same_rows(
        collect_rows(warehouse["accounts"].select("account_key", "patient_key")),
        RETAINED_VISITS,
    )
    assert_same_rows(
        collect_rows(warehouse["patients"].select("patient_key")), [(-1,), (3,)]
    )


def read_erasure_report(spark, folder):
    return sorted(
        collect_rows(PublishedTable(Location(spark, f"{folder}/{REPORT_TABLE}")).read())
    )


def test_erasure_matches_expected_rows_and_leaves_no_residual_copies(
    spark, folder, tmp_path_factory
):
    output = tmp_path_factory.mktemp("erased")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = Location(spark, f"{checkpoint_dir}/pulsecard").names()
    run_erasure(spark, folder, 1, 2, 2, 99, -1, None, output=output)
    assert_erased(spark, output)
    assert read_erasure_report(spark, output) == [
        ("accounts", 4, 0, []),
        ("patients", 2, 0, []),
        ("responses", 0, 7, []),
    ]
    assert Location(spark, f"{checkpoint_dir}/pulsecard").names() == entries_before
    all_files_df = spark.read.parquet(*map(str, output.glob("responses/data/*")))
    assert all_files_df.where("value LIKE '%Pat%'").isEmpty()


def test_erasure_is_incremental_and_idempotent(spark, folder):
    output = folder / "erased"
    for key in (2, 1, 1):
        run_erasure(spark, folder, key, output=output)
    assert_erased(spark, output)
    assert [(*row[1:3], len(row[3])) for row in read_erasure_report(spark, output)] == [
        (0, 0, 2)
    ] * 3


@pytest.mark.parametrize("table", ERASED_TABLES[1:])
def test_rerun_completes_interrupted_erasure(spark, folder, stopped_before, table):
    with stopped_before(table, 1):
        run_erasure(spark, folder, 1, 2)
    run_erasure(spark, folder, 1, 2)
    assert_erased(spark, folder)


def test_incomplete_erasure_publishes_nothing(spark, folder, monkeypatch):
    original_anonymize = erasure._anonymous
    monkeypatch.setattr(
        erasure, "_anonymous", lambda x: dict(list(original_anonymize(x).items())[1:])
    )
    with pytest.raises(IncompleteErasureError, match="responses"):
        run_erasure(spark, folder, 2)
    assert not any((folder / name / "versions").exists() for name in ERASED_TABLES)
