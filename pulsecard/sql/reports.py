"""Register and call the dashboard reports as Spark SQL table functions.

The function bodies are the ``.spark.sql`` templates in this package, rendered with the program's
rules and the table names. Spark resolves the body on every call, so each call reads the current
data, pushes its date filters down to the scans, and runs without Python::

    SELECT * FROM dashboard_feed()
    SELECT * FROM response_summary('2019-07-01', '2019-12-29') WHERE age_segment = 'All'
    SELECT * FROM drilldown_rows('2019-07-01', '2019-07-31', 'MAIN EMERGENCY DEPT', 'Arrival')
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsecard import config
from pulsecard.config import DEFAULT_RUN_DATE, SurveyProgram
from pulsecard.functions import answers, labels
from pulsecard.functions.dates import (
    resolve_run_date,
    fiscal_year_of,
    make_optional_window,
)
from pulsecard.functions.literals import sql_text
from pulsecard.operators.calendar import get_bounding_window
from pulsecard.plans.dashboard.drilldowns import DEFAULT_CELL, DashboardCell
from pulsecard.plans.dashboard.feed import resolve_dashboard_window
from pulsecard.plans.dashboard.summaries import SUMMARY_LOOKUPS, summary_window
from pulsecard.plans.scoring import build_question_bitmap
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

FEED_FUNCTION = "dashboard_feed"
SUMMARY_FUNCTION = "response_summary"
PREVIEW_FUNCTION = "dashboard_feed_staging"
DRILLDOWN_FUNCTION = "drilldown_rows"

_RUN_DATE_EXPR = "coalesce(run_date, current_date())"

_DATE_RANGE_FUNCTION_SQL = """
CREATE OR REPLACE {scope} FUNCTION {name}_between(first_day DATE, last_day DATE) RETURNS TABLE
RETURN {body}
"""

_DEFAULT_WINDOW_FUNCTION_SQL = """
CREATE OR REPLACE {scope} FUNCTION {name}(
    start_date DATE DEFAULT NULL, end_date DATE DEFAULT NULL, run_date DATE DEFAULT {run_date}
) RETURNS TABLE
COMMENT 'The report between two days inclusive, or with neither as it stands on the run date'
RETURN SELECT * FROM {name}_between(
    CASE
        WHEN start_date IS NULL AND end_date IS NULL THEN {first_day}
        WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN start_date
        ELSE raise_error('give both a start and an end date, or neither')
    END,
    coalesce(end_date, {last_day})
)
"""

_DRILLDOWN_FUNCTION_SQL = """
CREATE OR REPLACE {scope} FUNCTION {name}(
    first_day DATE, last_day DATE,
    cell_department STRING, cell_domain STRING, cell_segment STRING DEFAULT {all_ages}
) RETURNS TABLE
COMMENT 'The scored answers of a department, domain and age segment, between two days inclusive'
RETURN {body}
"""

_TOTALS_SQL = """
SELECT
    '{name}' AS report_name, DATE'{window.start}' AS window_start, DATE'{window.end}' AS window_end,
    fiscal_year, age_segment, goal_domain, goal, count(*) AS row_count,
    coalesce(sum(top_box), 0) AS top_box, coalesce(sum(answered), 0) AS answered
FROM {name}({dates})
GROUP BY fiscal_year, age_segment, goal_domain, goal
"""


def sql_report_calls(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    database: str | None = None,
    run_date: date | None = DEFAULT_RUN_DATE,
    start: date | str = date(2019, 7, 1),
    end: date | str = date(2019, 12, 29),
) -> DataFrame:
    """Register the feed and summary SQL functions, and return the totals from sample calls.

    Each is called twice: with its default window as of the run date, and from ``start`` to
    ``end``. The registered functions themselves default to the current date at call time.

    Args:
        database: The catalog database to create the functions in. If omitted, they are temporary.
    """
    warehouse = Warehouse.open(spark, source)
    as_of_date = resolve_run_date(run_date)
    explicit_window = make_optional_window(start, end)
    create_report_functions(warehouse, database)
    default_windows = {
        FEED_FUNCTION: resolve_dashboard_window(warehouse.program, as_of_date),
        SUMMARY_FUNCTION: summary_window(warehouse.program, run_date=as_of_date),
    }
    queries = [
        _TOTALS_SQL.format(name=name, window=window, dates=date_args)
        for name in default_windows
        for window, date_args in (
            (default_windows[name], f"NULL, NULL, DATE'{as_of_date}'"),
            (
                explicit_window,
                f"DATE'{explicit_window.start}', DATE'{explicit_window.end}'",
            ),
        )
    ]
    with _use_database(spark, database):
        return spark.sql("UNION ALL".join(queries))


def sql_feed_preview(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    database: str | None = None,
    run_date: date | None = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Register the feed SQL function for staging goals, and return its result as of the run date.

    Args:
        database: The catalog database to create the function in. If omitted, it is temporary.
    """
    create_preview_function(Warehouse.open(spark, source), database)
    with _use_database(spark, database):
        return spark.sql(
            f"SELECT * FROM {PREVIEW_FUNCTION}(NULL, NULL, DATE'{resolve_run_date(run_date)}')"
        )


def sql_drilldown(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    database: str | None = None,
    cell: DashboardCell = DEFAULT_CELL,
) -> DataFrame:
    """Register the drilldown SQL function, and return the answers for one dashboard cell.

    Args:
        database: The catalog database to create the function in. If omitted, it is temporary.
    """
    warehouse = Warehouse.open(spark, source)
    create_drilldown_function(warehouse, database)
    year_window = get_bounding_window(
        warehouse["calendar"], col("fiscal_year") == cell.fiscal_year
    )
    date_args = f"DATE'{year_window.start}', DATE'{year_window.end}'"
    cell_args = ", ".join(
        map(sql_text, (cell.department_name, cell.domain, cell.age_segment))
    )
    with _use_database(spark, database):
        return spark.sql(
            f"SELECT * FROM {DRILLDOWN_FUNCTION}({date_args}, {cell_args})"
        )


def create_report_functions(
    warehouse: Warehouse, database: str | None = None, run_date: date | None = None
) -> None:
    """Create or replace the functions ``dashboard_feed`` and ``response_summary``.

    Each function takes ``start_date`` and ``end_date`` (both or neither) and a ``run_date``.

    Args:
        database: The catalog database to create the functions in. If omitted, they are temporary.
            Spark resolves table functions by unqualified name, so callers must ``USE`` it first.
        run_date: The default for calls that omit a run date, instead of the current date.
    """
    body = _render_report_sql("summary", warehouse)
    summary = (
        body,
        f"DATE'{warehouse.program.reporting_start}'",
        f"date_sub({_RUN_DATE_EXPR}, 1)",
    )
    _register_reports(
        warehouse,
        {
            FEED_FUNCTION: _build_feed_definition(warehouse, "goals"),
            SUMMARY_FUNCTION: summary,
        },
        database,
        run_date,
    )


def create_preview_function(
    warehouse: Warehouse, database: str | None = None, run_date: date | None = None
) -> None:
    """Create or replace ``dashboard_feed_staging``, which runs the feed against the staging goals.

    It is defined and called like the functions from :func:`create_report_functions`.
    """
    _register_reports(
        warehouse,
        {PREVIEW_FUNCTION: _build_feed_definition(warehouse, "goals_staging")},
        database,
        run_date,
    )


def create_drilldown_function(
    warehouse: Warehouse, database: str | None = None
) -> None:
    """Create or replace ``drilldown_rows``, which returns the answers behind a dashboard metric.

    It takes a start and end date, the department name from ``departments``, the domain and an
    age segment. The segment defaults to all ages, which includes surveys with an unknown age.
    A null argument matches no rows. Only answers for that department and domain are shuffled.
    """
    statement = _DRILLDOWN_FUNCTION_SQL.format(
        scope="" if database else "TEMPORARY",
        name=DRILLDOWN_FUNCTION,
        all_ages=sql_text(config.ALL_AGES),
        body=_render_report_sql("drilldown", warehouse, candidates="candidates"),
    )
    with _use_database(warehouse.spark, database):
        warehouse.spark.sql(statement)


def _build_feed_definition(
    warehouse: Warehouse, goal_table: str
) -> tuple[str, str, str]:
    program = warehouse.program
    body = _render_report_sql(
        "feed",
        warehouse,
        goals=warehouse.sql_name(goal_table),
        service=_build_service_predicate(program),
        department="CAST(NULL AS INT)",
    )
    first_day = (
        f"trunc(add_months({_RUN_DATE_EXPR}, -{program.rolling_months:d}), 'month')"
    )
    return body, first_day, f"last_day({_RUN_DATE_EXPR})"


def _register_reports(
    warehouse: Warehouse,
    reports: dict[str, tuple[str, str, str]],
    database: str | None,
    run_date: date | None,
) -> None:
    """Create the SQL functions for each report from its body and default start and end dates."""
    common_params = {
        "scope": "" if database else "TEMPORARY",
        "run_date": f"DATE'{run_date}'" if run_date else "NULL",
    }
    with _use_database(warehouse.spark, database):
        for name, (body, first_day, last_day) in reports.items():
            report_params = {
                "name": name,
                "body": body,
                "first_day": first_day,
                "last_day": last_day,
            }
            for statement in (_DATE_RANGE_FUNCTION_SQL, _DEFAULT_WINDOW_FUNCTION_SQL):
                warehouse.spark.sql(statement.format(**common_params, **report_params))


@contextmanager
def _use_database(spark: SparkSession, database: str | None) -> Iterator[None]:
    original_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database or original_database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(original_database)


def _render_report_sql(report: str, warehouse: Warehouse, **overrides: str) -> str:
    """Render a report's SQL template. Unless overridden, it scores all answers by department."""
    program = warehouse.program
    tables = {
        name: warehouse.sql_name(name) for name in ("responses", *SUMMARY_LOOKUPS)
    }
    params = {
        **tables,
        **_build_program_params(program),
        **_build_bitmap_params(program),
    }
    params.update(
        candidates=params["responses"],
        service="true",
        department=params["home_department"],
    )

    def render_template(name: str, **fragments: str) -> str:
        text = Path(__file__).with_name(f"{name}.spark.sql").read_text(encoding="utf-8")
        return Template(text).substitute(params, **overrides, **fragments)

    return render_template(report, scoring=render_template("scoring"))


def _build_service_predicate(program: SurveyProgram) -> str:
    operand_template = "lower(rtrim({}))" if program.loose_service_code else "{}"
    return " = ".join(
        map(operand_template.format, ("service_code", sql_text(program.service_code)))
    )


def _build_program_params(program: SurveyProgram) -> dict[str, object]:
    def format_id_list(question_ids: Iterable[int]) -> str:
        return ", ".join(f"{question_id:d}L" for question_id in question_ids) or "NULL"

    string_params = {
        "unit": program.unit,
        "adult": config.ADULT,
        "child": config.CHILD,
        "all_ages": config.ALL_AGES,
        "overall_domain": config.OVERALL_DOMAIN,
        "unknown": labels.UNKNOWN,
        "other_line": labels.OTHER_SERVICE_LINE,
        "whole_number": answers.INTEGER_PATTERN,
    }
    unassigned_key = config.UNASSIGNED_DEPARTMENT
    main_key = program.main_department_key
    ratings = ", ".join(f"'{rating}'" for rating in answers.RATINGS)
    return {
        **{name: sql_text(text) for name, text in string_params.items()},
        "questions_in_scope": format_id_list(program.questions),
        "custom_questions": format_id_list(program.custom_questions),
        "age_question": program.age_question,
        "adult_age": program.adult_age,
        "first_fiscal_year": fiscal_year_of(program.reporting_start),
        "answer_width": config.MAX_ANSWER_LENGTH,
        "top_rating": answers.TOP_RATING,
        "home_department": f"if(department_key = {unassigned_key}, {main_key:d}, department_key)",
        "scaled_value": f"CASE WHEN question_id = {program.age_question:d} THEN NULL"
        f" WHEN value IN ({ratings}) THEN (number - 1) * {answers.POINTS_PER_STEP} ELSE number END",
    }


def _build_bitmap_params(program: SurveyProgram) -> dict[str, str]:
    """Build the SQL fragments that need one expression per column of the question bitmap."""
    bitmap = build_question_bitmap(program)

    def format_per_word(template: str, separator: str = ", ") -> str:
        return separator.join(map(template.format, bitmap.words))

    return {
        "bits": format_per_word("{0}"),
        "encoded_bits": ", ".join(
            f"{sql} AS {word}" for word, sql in bitmap.encode_sql().items()
        ),
        "merged_bits": format_per_word("bit_or({0}) AS {0}"),
        "unpacked_bits": bitmap.unpack_sql(),
        "earlier_bits": format_per_word(
            "coalesce(bit_or({0}) OVER earlier, 0) AS earlier_{0}"
        ),
        "no_earlier_bits": format_per_word("{0} & earlier_{0} = 0", " AND "),
    }
