"""Normalize and map the labels and keys that reports group by."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, rtrim, when

from pulsecard.config import UNASSIGNED_DEPARTMENT, SurveyProgram

UNKNOWN = "Unknown"
OTHER_SERVICE_LINE = "Other"


def map_values(key: Column, mapping: Mapping, default: Column) -> Column:
    """Look up ``key`` in a small mapping, falling back to ``default``; ``None`` matches null."""
    result = default
    for source, target in mapping.items():
        result = when(key.eqNullSafe(source), target).otherwise(result)
    return result


def translate(label: Column, mapping: Mapping[str | None, str]) -> Column:
    """Replace labels found in ``mapping``, without chaining; other labels are unchanged."""
    return map_values(label, mapping, default=label)


def normalize_label(label: Column) -> Column:
    """Lowercase a label and trim trailing spaces, for matching manually entered text."""
    return lower(rtrim(label))


def is_program_service(program: SurveyProgram) -> Column:
    """Return whether a row's ``service_code`` matches the program's."""
    code = col("service_code")
    expected_code = lit(program.service_code)
    if program.loose_service_code:
        return normalize_label(code) == normalize_label(expected_code)
    return code == expected_code


def resolve_department_key(program: SurveyProgram) -> Column:
    """Return ``department_key``, mapping the 'unassigned' sentinel to the main department."""
    key = col("department_key")
    return when(key == UNASSIGNED_DEPARTMENT, program.main_department_key).otherwise(
        key
    )


def resolve_service_line(
    service_line: Column, operational_service: Column, unit: str
) -> Column:
    """Return a location's service line, deriving it from the operational service if unknown."""
    return (
        when(service_line != UNKNOWN, service_line)
        .when(operational_service == unit, unit)
        .otherwise(OTHER_SERVICE_LINE)
    )
