"""Build scored answers, the base dataset for nearly every report.

There are two variants. :func:`scored_answers` covers the program's own service and feeds the
dashboard. :func:`placed_answers` covers every service, adds department to the grain, and feeds the
summaries. Both deduplicate on all columns exposed to reports: a redelivered row counts once,
while two different answers to the same question are both kept.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from pulsecard.config import SurveyProgram
from pulsecard.functions.answers import (
    answered_flag,
    is_question_in,
    to_flag,
    truncate_answer,
    scaled_value,
    top_box_flag,
)
from pulsecard.functions.dates import DateWindow, first_of_month, month_start
from pulsecard.functions.labels import resolve_department_key, is_program_service
from pulsecard.operators.answer_sets import AnswerSet, PackedAnswerSet
from pulsecard.operators.calendar import with_received_day
from pulsecard.operators.joins import broadcast_if_small, join_skewed
from pulsecard.operators.lookups import (
    canonicalize_physician_keys,
    with_physician,
    with_place,
    join_question_labels,
)
from pulsecard.operators.packing import Bitmap
from pulsecard.operators.segments import filter_age_answers, build_survey_segments
from pulsecard.sources.monthly import read_window
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.warehouse import Warehouse

SCORED_TABLE = "scored_responses"
SCORED_COLUMNS = (
    "survey_id",
    "account_key",
    "received_date",
    "discharge_date",
    "fiscal_year",
    "physician_name",
    "physician_dept",
    "physician_division",
    "unit",
    "value",
    "answered",
    "domain",
    "goal_domain",
    "value_scaled",
    "custom_question",
    "top_box",
    "var_name",
    "question_id",
    "question_text",
    "age_segment",
)

DEPARTMENT_SCORED_TABLE = "scored_responses_by_department"
DEPARTMENT_SCORED_COLUMNS = (
    "survey_id",
    "account_key",
    "received_date",
    "discharge_date",
    "fiscal_year",
    "physician_name",
    "physician_dept",
    "physician_division",
    "department_key",
    "survey_department_id",
    "survey_department_name",
    "department_id",
    "department_name",
    "service_line_id",
    "survey_service_line",
    "service_line",
    "unit",
    "survey_unit",
    "value",
    "answered",
    "domain",
    "goal_domain",
    "value_scaled",
    "custom_question",
    "top_box",
    "var_name",
    "question_id",
    "question_text",
    "age_segment",
    "quarter_name",
    "month_num",
    "month_name",
    "year_num",
)

# Intermediate results that can be reused across the reports of one run.
PACKED_TABLE = "packed_responses"
SEGMENT_TABLE = "survey_segments"

# Responses with their month partition column, and age segments bucketed to match them.
MONTHLY_TABLE = "responses_by_month"
BUCKETED_SEGMENT_TABLE = "bucketed_segments"

# Deduplication key columns for scored answers, in addition to survey, question and value.
_DETAIL_COLUMNS = ("account_key", "received_date", "discharge_date", "physician_key")


def filter_program_service(responses: DataFrame, program: SurveyProgram) -> DataFrame:
    """Filter to rows with the program's service code."""
    return responses.where(is_program_service(program))


def filter_program_ratings(responses: DataFrame, program: SurveyProgram) -> DataFrame:
    """Filter to the service's rating questions, whether or not the value is a valid rating."""
    return filter_program_service(responses, program).where(
        is_question_in(program.rating_questions)
    )


def filter_in_scope(
    responses: DataFrame, program: SurveyProgram, window: DateWindow | None = None
) -> DataFrame:
    """Filter to the dashboard's questions and, if given, to rows received in ``window``."""
    df = responses.where(is_question_in(program.questions))
    return df.where(window.holds("received_date")) if window else df


def filter_scoring_inputs(responses: DataFrame, program: SurveyProgram) -> DataFrame:
    """Filter to the rows needed for scoring: in-scope questions and the age question."""
    return responses.where(is_question_in([*program.questions, program.age_question]))


def filter_reportable(
    warehouse: Warehouse, responses: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Return the raw rows behind scored answers, with calendar columns but not deduplicated.

    This needs no shuffle, so prefer it when only checking which days, surveys or
    departments have answers.
    """
    df = filter_in_scope(responses, warehouse.program, window)
    df = df.join(broadcast_if_small(warehouse["questions"]), "question_id", "left_semi")
    df = df.withColumn("department_key", resolve_department_key(warehouse.program))
    return with_received_day(df, warehouse["calendar"])


def scored_answers(
    warehouse: Warehouse,
    window: DateWindow | None = None,
    *,
    responses: DataFrame | None = None,
    segments: bool = True,
) -> AnswerSet:
    """Return the service's distinct answers, with :data:`SCORED_COLUMNS` and ``received_month``.

    Reads the stored :data:`SCORED_TABLE` if the warehouse has one and ``responses`` is not given.

    Args:
        window: Keep only answers received in this date range.
        responses: Score only these rows. Ages always come from all of the warehouse's responses,
            because a survey's age answer may have a different date or service code.
        segments: Whether to add ``age_segment``, which costs a second scan and a join.
    """
    if responses is None and SCORED_TABLE in warehouse.stored:
        return _load_stored_answers(warehouse.stored[SCORED_TABLE], window)
    return _score_packed_answers(
        warehouse, _build_packed_answers(warehouse, window, responses), segments
    )


def get_scored_answers_and_dates(
    warehouse: Warehouse, window: DateWindow, date_cols: Sequence[str]
) -> tuple[AnswerSet, DataFrame]:
    """Return :func:`scored_answers` and the values of their ``date_cols``, sharing one shuffle."""
    if SCORED_TABLE in warehouse.stored:
        stored_answers = scored_answers(warehouse, window)
        return stored_answers, stored_answers.rows().select(*date_cols)
    packed = _build_packed_answers(warehouse, window, None)
    bitmap = build_question_bitmap(warehouse.program)
    packed_by_date = with_received_day(
        bitmap.merge(packed, date_cols), warehouse["calendar"]
    )
    matched = bitmap.unpack(packed_by_date).join(
        broadcast_if_small(warehouse["questions"]), "question_id"
    )
    return _score_packed_answers(warehouse, packed, segments=True), matched.select(
        *date_cols
    )


def placed_answers(
    warehouse: Warehouse,
    window: DateWindow | None = None,
    *,
    responses: DataFrame | None = None,
    segments: bool = True,
) -> AnswerSet:
    """Return the distinct answers of all services, with department attributes.

    The result has :data:`DEPARTMENT_SCORED_COLUMNS` and ``received_month``. Reads the stored
    :data:`DEPARTMENT_SCORED_TABLE` if the warehouse has one and ``responses`` is not given. See
    :func:`scored_answers` for the arguments.
    """
    if responses is None and DEPARTMENT_SCORED_TABLE in warehouse.stored:
        return _load_stored_answers(warehouse.stored[DEPARTMENT_SCORED_TABLE], window)
    program = warehouse.program
    df = _encode_in_scope_responses(warehouse, window, responses)
    df = df.withColumn("department_key", resolve_department_key(program))
    return (
        _score_packed_answers(
            warehouse,
            _pack_answers(warehouse, df, (*_DETAIL_COLUMNS, "department_key")),
            segments,
        )
        .transform(
            with_place, warehouse["departments"], warehouse["locations"], program.unit
        )
        .with_columns(survey_service_line=col("service_line"), survey_unit=col("unit"))
    )


def with_shared_answers(
    warehouse: Warehouse,
    window: DateWindow | None,
    persist: Callable[[DataFrame], DataFrame],
) -> Warehouse:
    """Precompute packed answers and segments so that reports within ``window`` share one scan.

    Args:
        persist: Persists an intermediate result for as long as those reports need it.
    """
    program = warehouse.program
    responses = warehouse["responses"]
    row_filter = col("is_age") | (
        window.holds("received_date") if window else lit(True)
    )
    encoded = _encoded(filter_scoring_inputs(responses, program), program).where(
        row_filter
    )
    keys = [
        "survey_id",
        "value",
        "is_age",
        "service_code",
        "department_key",
        *_DETAIL_COLUMNS,
    ]
    packed = persist(build_question_bitmap(program).merge(encoded, keys))
    segments = persist(build_survey_segments(packed.where("is_age"), program))
    return warehouse.with_tables(**{PACKED_TABLE: packed, SEGMENT_TABLE: segments})


def get_survey_segments(warehouse: Warehouse) -> DataFrame:
    """Return ``survey_id`` and ``age_segment`` for surveys that report an age."""
    if SEGMENT_TABLE in warehouse.overrides:
        return warehouse[SEGMENT_TABLE]
    return build_survey_segments(
        filter_age_answers(warehouse["responses"], warehouse.program), warehouse.program
    )


def with_age_segment(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each survey's ``age_segment``, using a bucketed sort-merge join when available."""
    if BUCKETED_SEGMENT_TABLE in warehouse.overrides:
        return df.join(
            warehouse[BUCKETED_SEGMENT_TABLE].hint("merge"), "survey_id", "left"
        )
    return join_skewed(df, get_survey_segments(warehouse), "survey_id", "left")


def build_question_bitmap(program: SurveyProgram) -> Bitmap:
    """Build the bitmap used to pack the question IDs of scored answers."""
    return Bitmap("question_id", program.questions)


def get_distinct_answers(
    warehouse: Warehouse, df: DataFrame, detail_cols: Sequence[str]
) -> AnswerSet:
    """Deduplicate in-scope rows on survey, question, value and ``detail_cols``."""
    bitmap = build_question_bitmap(warehouse.program)
    packed = bitmap.merge(
        _encoded(df, warehouse.program), ["survey_id", "value", *detail_cols]
    )
    return PackedAnswerSet(with_age_segment(packed, warehouse), bitmap)


def _encoded(df: DataFrame, program: SurveyProgram) -> DataFrame:
    """Truncate values for reporting, flag age answers and encode questions as mergeable bitmaps."""
    # Ages are not scaled like ratings, so an age of 5 must not be packed with a rating of 5.
    is_age = col("question_id") == program.age_question
    flagged = df.withColumns({"value": truncate_answer(col("value")), "is_age": is_age})
    return build_question_bitmap(program).encode(flagged)


def _encode_in_scope_responses(
    warehouse: Warehouse, window: DateWindow | None, responses: DataFrame | None
) -> DataFrame:
    if responses is None and PACKED_TABLE in warehouse.overrides:
        packed = warehouse[PACKED_TABLE]
        return packed.where(window.holds("received_date")) if window else packed
    if responses is None and window and MONTHLY_TABLE in warehouse.overrides:
        partition_range = DateWindow(first_of_month(window.start), window.end)
        responses = warehouse[MONTHLY_TABLE].where(
            partition_range.holds("received_month")
        )
    df = warehouse["responses"] if responses is None else responses
    return _encoded(filter_in_scope(df, warehouse.program, window), warehouse.program)


def _build_packed_answers(
    warehouse: Warehouse, window: DateWindow | None, responses: DataFrame | None
) -> DataFrame:
    df = filter_program_service(
        _encode_in_scope_responses(warehouse, window, responses), warehouse.program
    )
    return _pack_answers(warehouse, df, _DETAIL_COLUMNS)


def _pack_answers(
    warehouse: Warehouse, encoded: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    df = canonicalize_physician_keys(encoded, warehouse["physicians"])
    keys = ["survey_id", "value", *detail_cols, "is_age"]
    return build_question_bitmap(warehouse.program).merge(df, keys)


def _score_packed_answers(
    warehouse: Warehouse, packed: DataFrame, segments: bool
) -> AnswerSet:
    program = warehouse.program
    physicians = warehouse["physicians"]
    value = col("value")

    def with_labels(df: DataFrame) -> DataFrame:
        labelled = join_question_labels(
            df, warehouse["questions"], warehouse["question_attrs"]
        )
        is_custom = to_flag(is_question_in(program.custom_questions))
        return labelled.withColumns(
            {"goal_domain": col("domain"), "custom_question": is_custom}
        )

    if segments:
        packed = with_age_segment(packed, warehouse)
    return (
        PackedAnswerSet(packed, build_question_bitmap(program))
        .transform_questions(with_labels)
        .transform(with_received_day, warehouse["calendar"])
        .transform(with_physician, physicians)
        .with_columns(
            unit=lit(program.unit),
            answered=answered_flag(value),
            top_box=top_box_flag(value),
            value_scaled=when(~col("is_age"), scaled_value(value)),
        )
    )


def _load_stored_answers(table: PublishedTable, window: DateWindow | None) -> AnswerSet:
    df = read_window(table, window)
    return AnswerSet(df.withColumn("received_month", month_start("received_date")))
