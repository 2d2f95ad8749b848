"""Tests for response ingestion and validation."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from pulsecard import PublishedTable
from pulsecard.jobs import validation
from pulsecard.jobs.ingest import REJECTED_TABLE, ingest_response_files
from pulsecard.sources.files import Location
from pulsecard.sources.schemas import RESPONSES_SCHEMA
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

CSV_HEADER = ",".join(RESPONSES_SCHEMA)

# Synthetic test data; the last six records are intentionally malformed.
CSV_EXTRACT = f"""{CSV_HEADER}
1,323,-1,-1,ER,7/1/2019,6/29/2019,5,378,1,2019-07-02 01:30:00.000123
2,323,,,,12/31/2019,,"",,,2019-07-02 01:30:00
3,2001,-1,-1,ER,7/1/2019,6/29/2019," two, ""odd""
lines\\",378,1,2019-07-02 01:30:00
4,323,-1,-1,ER,2/30/2019,6/29/2019,5,378,1,2019-07-02 01:30:00
5,3x3,-1,-1,ER,7/1/2019,6/29/2019,5,378,1,2019-07-02 01:30:00
6,323,-1,-1,ER,7/1/2019,6/29/2019,5,378,1,yesterday
,323,-1,-1,ER,7/1/2019,6/29/2019,5,378,1,2019-07-02 01:30:00
8,323,-1
9,323,-1,-1,ER,7/1/2019,6/29/2019,5,378,1,2019-07-02 01:30:00,surplus
"""


def stored(spark, folder, table_name):
    return PublishedTable(Location(spark, f"{folder}/{table_name}"))


def test_ingest_casts_valid_records_and_reports_rejection_reasons(
    spark, tmp_path, stopped_before
):
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(CSV_EXTRACT)
    with stopped_before("responses", version=1):
        ingest_response_files(spark, files=input_dir, output=output_dir)
    for _ in range(2):
        loaded_df = ingest_response_files(spark, files=input_dir, output=output_dir)

    assert_same_rows(
        collect_rows(
            loaded_df.select(
                "survey_id", "service_code", "received_date", "value", "loaded_at"
            )
        ),
        [
            (1, "ER", date(2019, 7, 1), "5", datetime(2019, 7, 2, 1, 30, 0, 123)),
            (2, None, date(2019, 12, 31), "", datetime(2019, 7, 2, 1, 30)),
            (
                3,
                "ER",
                date(2019, 7, 1),
                ' two, "odd"\nlines\\',
                datetime(2019, 7, 2, 1, 30),
            ),
        ],
    )
    assert set(stored(spark, output_dir, "responses").version.parts) == {
        "2019-07-01",
        "2019-12-01",
    }
    assert_same_rows(
        collect_rows(
            stored(spark, output_dir, REJECTED_TABLE)
            .read()
            .select("survey_id", "reason")
        ),
        [
            ("4", "unreadable received_date"),
            ("5", "unreadable question_id"),
            ("6", "unreadable loaded_at"),
            (None, "missing survey_id"),
            ("8", "wrong number of fields"),
            ("9", "wrong number of fields"),
        ],
    )

    (input_dir / "second.csv").write_text(
        f"{CSV_HEADER}\n10,,,,,,,,,,2019-07-03 01:00:00\n"
    )
    assert ingest_response_files(spark, files=input_dir, output=output_dir).count() == 4


def test_ingest_parses_each_field_once_and_unpersists_batch(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.debug.maxToStringFields": "100"})
    (tmp_path / "first.csv").write_text(CSV_EXTRACT)
    plans, original_append = [], PublishedTable.append

    def append_spy(table, df, change):
        plans.append(get_physical_plan(df).split("== Initial Plan ==")[0])
        original_append(table, df, change)

    monkeypatch.setattr(PublishedTable, "append", append_spy)
    spark.catalog.clearCache()
    ingest_response_files(spark, files=tmp_path)
    assert [plan.count("gettimestamp(received_date") for plan in plans] == [1, 1]
    assert all(
        plan.index("InMemoryRelation") < plan.index("gettimestamp") for plan in plans
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_ingest_preserves_duplicates_and_raw_text_of_rejected_records(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    assert ingest_response_files(spark, files=input_dir, output=output_dir).isEmpty()
    # Synthetic test data; all records but the first are intentionally malformed.
    lines = [
        "1,,,,,,,,,,2019-07-02 01:30:00",
        '02,x,,,"",0/0/0,7/1/2019, 5,,,',
        ",,,,,,,,,,",
        "4",
    ]
    (input_dir / "odd.csv").write_text("\n".join([CSV_HEADER, *lines, *lines, ""]))
    loaded_df = ingest_response_files(spark, files=input_dir, output=output_dir)
    assert loaded_df.dtypes == list(RESPONSES_SCHEMA.items())
    assert collect_rows(loaded_df) == 2 * [
        (1, *[None] * 9, datetime(2019, 7, 2, 1, 30))
    ]

    rejected_df = stored(spark, output_dir, REJECTED_TABLE).read()
    assert rejected_df.columns == [
        *RESPONSES_SCHEMA,
        "malformed_record",
        "file",
        "reason",
    ]
    assert all(
        path.endswith("/files/odd.csv")
        for (path,) in collect_rows(rejected_df.select("file"))
    )
    raw_values = ("02", "x", None, None, "", "0/0/0", "7/1/2019", " 5")
    expected = [
        (*raw_values, *[None] * 4, "unreadable question_id"),
        (*[None] * 12, "missing survey_id"),
        ("4", *[None] * 10, "4", "wrong number of fields"),
    ]
    assert_same_rows(collect_rows(rejected_df.drop("file")), 2 * expected)


def test_ingest_reports_first_error_when_record_also_has_out_of_range_date(
    spark, tmp_path
):
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    # Synthetic test data; all records are intentionally malformed.
    lines = [
        "x,,,,,1/1/+999999999,,,,,",
        "2,,,,,1/1/+999999999",
        "3,,,,,0/0/0,1/1/+999999999,,,,",
    ]
    (input_dir / "odd.csv").write_text("\n".join([CSV_HEADER, *lines, ""]))
    assert ingest_response_files(spark, files=input_dir, output=output_dir).isEmpty()
    assert_same_rows(
        collect_rows(stored(spark, output_dir, REJECTED_TABLE).read().select("reason")),
        [
            ("unreadable survey_id",),
            ("wrong number of fields",),
            ("unreadable received_date",),
        ],
    )


def test_ingest_reads_crlf_line_endings_and_preserves_them_in_quoted_fields(
    spark, tmp_path
):
    (tmp_path / "windows.csv").write_bytes(CSV_EXTRACT.replace("\n", "\r\n").encode())
    loaded_df = ingest_response_files(spark, files=tmp_path, crlf=True)
    assert_same_rows(
        collect_rows(loaded_df.select("survey_id", "value")),
        [(1, "5"), (2, ""), (3, ' two, "odd"\r\nlines\\')],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_line_mode_splits_file_across_tasks(spark, tmp_path, settings, line_end):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    valid_lines = [
        f'{n},323,,,ER,7/1/2019,,"é, ""{n}""",,,2019-07-02 01:30:00' for n in range(300)
    ]
    (input_dir / "large.csv").write_bytes(
        line_end.join([CSV_HEADER, *valid_lines, "300,323", ""]).encode()
    )
    loaded_df = ingest_response_files(
        spark,
        files=input_dir,
        single_line=True,
        crlf=line_end != "\n",
        output=output_dir,
    )
    assert_same_rows(
        collect_rows(loaded_df.select("survey_id", "value")),
        [(n, f'é, "{n}"') for n in range(300)],
    )
    assert len(loaded_df.inputFiles()) > 1
    assert collect_rows(
        stored(spark, output_dir, REJECTED_TABLE).read().select("survey_id")
    ) == [("300",)]


@pytest.mark.parametrize("single_line", [False, True])
def test_ingest_fails_on_reordered_columns(spark, tmp_path, single_line):
    swapped_csv = CSV_EXTRACT.replace(
        "account_key,patient_key", "patient_key,account_key"
    )
    (tmp_path / "swapped.csv").write_text(swapped_csv)
    with pytest.raises(StreamingQueryException, match="header"):
        ingest_response_files(spark, files=tmp_path, single_line=single_line)


def test_validation_routes_rows_by_status(spark, awkward, tmp_path):
    report_df = validation.response_validation(spark, awkward, output=tmp_path)
    counts = dict(collect_rows(report_df.groupBy("status").sum("row_count")))
    clean_df = stored(spark, tmp_path, validation.CLEAN_TABLE).read()
    assert clean_df.dtypes == list(RESPONSES_SCHEMA.items())
    assert clean_df.count() == counts.pop("valid") + counts.pop("unanswered")
    del counts["out_of_scope"]
    quarantine_df = stored(spark, tmp_path, validation.QUARANTINE_TABLE).read()
    assert (
        dict(collect_rows(quarantine_df.groupBy("status").count())) == counts
        and len(counts) == 5
    )


def test_strict_validation_fails_on_non_numeric_answers_before_writing(
    spark, awkward, hand_worked, tmp_path
):
    with pytest.raises(validation.NonNumericAnswerError):
        validation.response_validation(spark, awkward, strict=True, output=tmp_path)
    assert not list(tmp_path.iterdir())
    assert validation.response_validation(
        spark, hand_worked, strict=True, output=tmp_path
    ).count()
