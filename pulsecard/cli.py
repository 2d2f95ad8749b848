"""Command-line interface: one subcommand per job or report, plus one for table maintenance.

A command's options are the keyword arguments of its function. Dates are year-month-day or
month/day/year. Structured settings are JSON, passed inline or as ``@file``.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from pulsecard.commands import COMMANDS, COMMAND_GROUPS, Command
from pulsecard.config import SurveyProgram
from pulsecard.functions.dates import (
    DateWindow,
    fiscal_year_of,
    parse_day,
    recent_fiscal_years,
)
from pulsecard.jobs.dashboard import with_stored_scores
from pulsecard.jobs.month_reload import with_answer_table
from pulsecard.plans.goals.coverage import with_loose_goal_labels
from pulsecard.session import build_session
from pulsecard.sources.answer_table import AnswerTable
from pulsecard.sources.catalog import export_csv, publish_view
from pulsecard.sources.files import Location
from pulsecard.sources.handover import replace_tables
from pulsecard.sources.jdbc import Database
from pulsecard.sources.live import live_warehouse
from pulsecard.sources.mapping import TableMapping
from pulsecard.sources.published import PublishedTable, publish
from pulsecard.sources.warehouse import Warehouse

_TYPE_PARSERS = {
    date: parse_day,
    datetime: datetime.fromisoformat,
    Decimal: lambda number: Decimal(str(number)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = build_parser(date.today()).parse_args(argv)
    spark = build_session(args.master)
    if args.command == "table":
        _run_table_maintenance(spark, args)
        return
    command = COMMANDS[args.command]
    inputs = [_open_warehouse(spark, args)] if _requires_warehouse(command) else []
    options = {
        option.name: getattr(args, option.name)
        for option in _get_keyword_params(command)
    }
    _write_result(command(spark, *inputs, **options), args)


def build_parser(today: date) -> argparse.ArgumentParser:
    """Build the parser for all commands, defaulting to the periods that contain ``today``."""
    epilog = "\n\n".join(
        "\n  ".join([f"{group_name}:", *(command.__name__ for command in commands)])
        for group_name, commands in COMMAND_GROUPS.items()
    )
    help_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="pulsecard", description=__doc__, epilog=epilog, **help_kwargs
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(command), **help_kwargs
        )
        for parameter in _get_keyword_params(command):
            _add_option(subparser, parameter, _current_period_defaults(today))
        if _requires_warehouse(command):
            _add_input_options(subparser)
        _add_result_options(subparser)

    table_parser = subparsers.add_parser("table", help="look after a published table")
    table_parser.add_argument("folder")
    table_parser.add_argument(
        "--compact", action="store_true", help="rewrite it as few, large files"
    )
    table_parser.add_argument(
        "--view", help="point this catalog view at its current files"
    )
    table_parser.add_argument(
        "--superseded", action="store_true", help="list unused folders, not current"
    )
    return parser


def _current_period_defaults(today: date) -> dict[str, object]:
    """Return overrides for the library's fixed date defaults, based on ``today``."""
    year = fiscal_year_of(today)
    return {
        "run_date": today,
        "run_time": None,
        "first_run_date": None,
        "received_before": today,
        "cutoffs": (),
        "fiscal_year": year,
        "fiscal_years": recent_fiscal_years(today),
        "since": DateWindow.fiscal_year(year).start,
    }


def _get_keyword_params(command: Command) -> list[inspect.Parameter]:
    parameters = inspect.signature(command).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _requires_warehouse(command: Command) -> bool:
    return "source" in inspect.signature(command).parameters


def _add_option(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    period_defaults: Mapping[str, object],
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = _unwrap_optional(parameter.annotation)
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_list = get_origin(param_type) is Sequence
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    if default is not None:
        default = period_defaults.get(parameter.name, default)
    parser.add_argument(
        flag,
        type=_make_arg_parser(get_args(param_type)[0] if is_list else param_type),
        nargs="*" if is_list else None,
        required=required,
        default=default,
        help=None if default is None else "default: %(default)s",
    )


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("input")
    source = group.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", metavar="FOLDER", help="folder of the input tables")
    source.add_argument(
        "--databases", nargs="+", help="catalog databases that hold them instead"
    )
    source.add_argument(
        "--live",
        nargs="+",
        type=_make_arg_parser(Database),
        metavar="JSON",
        help="relational databases that hold them instead",
    )
    group.add_argument(
        "--program",
        type=_make_arg_parser(SurveyProgram),
        metavar="JSON",
        help="survey rules to change",
    )
    group.add_argument(
        "--mapping",
        type=_make_arg_parser(TableMapping),
        metavar="JSON",
        help="the warehouse's own names for the input tables and their columns",
    )
    group.add_argument(
        "--answers", metavar="TABLE", help="read the answers kept by reload_months"
    )
    group.add_argument(
        "--scores", metavar="FOLDER", help="reuse the scored answers stored here"
    )
    group.add_argument(
        "--loose-labels",
        action="store_true",
        help="match goals ignoring case and trailing spaces",
    )
    group.add_argument(
        "--loose-service", action="store_true", help="match the service code likewise"
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("result")
    target = group.add_mutually_exclusive_group()
    target.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print its first rows"
    )
    target.add_argument(
        "--save", metavar="FOLDER", help="publish it as a Parquet table"
    )
    target.add_argument(
        "--save-csv", metavar="FOLDER", help="publish it as comma-separated files"
    )
    target.add_argument(
        "--save-jdbc",
        type=_make_arg_parser(Database),
        metavar="JSON",
        help="replace the database table named like the command, in one transaction",
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.data:
        warehouse = Warehouse.open(spark, args.data)
    elif args.live:
        warehouse = live_warehouse(spark, *args.live)
    else:
        warehouse = Warehouse.from_catalog(spark, *args.databases)
    if args.mapping:
        warehouse = warehouse.with_mapping(args.mapping)
    if args.program:
        warehouse = warehouse.with_program(args.program)
    if args.loose_service:
        warehouse = warehouse.with_program(
            replace(warehouse.program, loose_service_code=True)
        )
    if args.loose_labels:
        warehouse = with_loose_goal_labels(warehouse)
    if args.answers:
        warehouse = with_answer_table(warehouse, AnswerTable(spark, args.answers))
    return with_stored_scores(warehouse, args.scores) if args.scores else warehouse


def _write_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        publish(result, Location(result.sparkSession, args.save))
    elif args.save_csv:
        export_csv(result, Location(result.sparkSession, args.save_csv))
    elif args.save_jdbc:
        replace_tables(args.save_jdbc, {args.command: result})
    else:
        result.show(args.show, truncate=40)


def _run_table_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    table = PublishedTable(Location(spark, args.folder))
    if not table.exists():
        raise SystemExit(f"no table has been published in {args.folder}")
    if args.compact:
        table.compact()
    if args.view:
        publish_view(table, args.view)
    for path in table.superseded_paths() if args.superseded else table.paths():
        print(path)


def _unwrap_optional(annotation: Any) -> Any:
    """Return the first non-``None`` member of a union, or the type itself if it is not a union."""
    members = (
        get_args(annotation) if get_origin(annotation) is UnionType else (annotation,)
    )
    return next(member for member in members if member is not NoneType)


def _make_arg_parser(target_type: Any) -> Callable[[str], object]:
    """Return an argparse ``type`` callable that parses one argument as ``target_type``."""

    def option(text: str) -> object:
        if is_dataclass(target_type) or get_origin(target_type) is Mapping:
            json_text = (
                Path(text[1:]).read_text(encoding="utf-8")
                if text.startswith("@")
                else text
            )
            return _convert_value(json.loads(json_text), target_type)
        return _convert_value(text, target_type)

    return option


def _convert_value(value: Any, target_type: Any) -> object:
    target_type = _unwrap_optional(target_type)
    if value is None:
        return None
    if is_dataclass(target_type):
        fields = get_type_hints(target_type)
        return target_type(
            **{
                name: _convert_value(item, fields.get(name, str))
                for name, item in value.items()
            }
        )
    if get_origin(target_type) is Mapping:
        key_type, item_type = get_args(target_type)
        return {
            _convert_value(key, key_type): _convert_value(item, item_type)
            for key, item in value.items()
        }
    if get_origin(target_type) is Sequence:
        return tuple(_convert_value(item, get_args(target_type)[0]) for item in value)
    return _TYPE_PARSERS.get(target_type, target_type)(value)
