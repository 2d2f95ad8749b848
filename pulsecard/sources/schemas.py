"""Declared schemas for the input tables and the stored goal tables."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, raise_error, substring, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ordered mapping of column name to Spark SQL type.
TableSchema = Mapping[str, str]

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def get_varchar_length(column_type: str) -> int | None:
    """Return the maximum length of a ``varchar(n)`` type, or None for any other type."""
    match = _VARCHAR_PATTERN.fullmatch(column_type)
    return int(match.group(1)) if match else None


def varchar_to_string(schema: TableSchema) -> TableSchema:
    """Replace ``varchar(n)`` types with ``string``, which is how DataFrames report them."""
    return {
        name: "string" if get_varchar_length(dtype) else dtype
        for name, dtype in schema.items()
    }


GOAL_TABLE_SCHEMA: TableSchema = {
    "service_code": "varchar(2)",
    "fiscal_year": "int",
    "service_line": "varchar(150)",
    "unit": "varchar(150)",
    "department_id": "varchar(255)",
    "department_name": "varchar(255)",
    "age_segment": "varchar(150)",
    "domain": "varchar(150)",
    "goal": "decimal(4,3)",
    "loaded_at": "timestamp_ntz",
}

# The legacy schema stores goals as percentages.
LEGACY_GOAL_TABLE_SCHEMA: TableSchema = {
    "service_code": "varchar(2)",
    "goal_year": "int",
    "age_segment": "varchar(150)",
    "domain": "varchar(150)",
    "goal": "decimal(3,1)",
    "loaded_at": "timestamp_ntz",
}

RESPONSES_SCHEMA: TableSchema = {
    "survey_id": "bigint",
    "question_id": "bigint",
    "account_key": "bigint",
    "patient_key": "bigint",
    "service_code": "string",
    "received_date": "date",
    "discharge_date": "date",
    "value": "string",
    "department_key": "bigint",
    "physician_key": "bigint",
    "loaded_at": "timestamp_ntz",
}

INPUT_SCHEMAS: Mapping[str, TableSchema] = {
    "responses": RESPONSES_SCHEMA,
    "accounts": {
        "account_key": "bigint",
        "patient_key": "bigint",
        "department_key": "bigint",
        "discharge_date": "date",
        "stay_minutes": "int",
    },
    "patients": {"patient_key": "bigint", "birth_date": "date", "sex": "string"},
    "questions": {"question_id": "bigint", "var_name": "string"},
    "question_attrs": {
        "question_id": "bigint",
        "domain": "string",
        "question_text": "string",
        "service_code": "string",
    },
    "calendar": {
        "day_date": "date",
        "fiscal_year": "int",
        "quarter_name": "string",
        "month_num": "int",
        "month_name": "string",
        "year_num": "int",
    },
    "physicians": {
        "physician_key": "bigint",
        "physician_name": "string",
        "physician_dept": "string",
        "physician_division": "string",
    },
    "departments": {
        "department_key": "bigint",
        "department_id": "bigint",
        "survey_department_name": "string",
    },
    "locations": {
        "department_id": "bigint",
        "department_name": "string",
        "service_line_id": "bigint",
        "service_line": "string",
        "operational_service": "string",
        "area_id": "bigint",
        "area_name": "string",
    },
    "raw_goals": {
        "service": "string",
        "goal_year": "int",
        "service_line": "string",
        "unit": "string",
        "domain": "string",
        "goal": "decimal(4,3)",
    },
    "goals": varchar_to_string(GOAL_TABLE_SCHEMA),
    "goals_staging": varchar_to_string(GOAL_TABLE_SCHEMA),
}


def to_ddl(schema: TableSchema) -> str:
    """Format the schema as a DDL column list for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def find_schema_mismatches(df: DataFrame, schema: TableSchema) -> list[str]:
    """Return a message for each declared column that is missing or has the wrong type in ``df``."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    return [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in varchar_to_string(schema).items()
        if actual_types.get(name) != dtype
    ]


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``, as an ``INSERT`` would.

    Missing columns are filled with nulls. A string that exceeds its varchar length fails the job.
    """
    if df.dtypes == list(schema.items()):
        return df
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        [
            _cast_to_declared_type(
                col(name) if name in existing_columns else lit(None), name, dtype
            ).alias(name)
            for name, dtype in schema.items()
        ]
    )


def truncate_varchar_columns(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Truncate strings to the varchar lengths declared in ``schema``."""
    max_lengths = {
        name: get_varchar_length(dtype)
        for name, dtype in schema.items()
        if name in df.columns
    }
    return df.withColumns(
        {
            name: substring(name, 1, max_length)
            for name, max_length in max_lengths.items()
            if max_length
        }
    )


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: TableSchema
) -> DataFrame:
    """Create a small typed DataFrame from local rows, with a size known to the optimizer."""
    spark_schema = StructType.fromDDL(to_ddl(varchar_to_string(schema)))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _cast_to_declared_type(value: Column, name: str, dtype: str) -> Column:
    max_length = get_varchar_length(dtype)
    if max_length is None:
        return value.cast(dtype)
    text = value.cast("string")
    length_error = raise_error(lit(f"text is too long for column {name} {dtype}"))
    return when(length(text) > max_length, length_error).otherwise(text)
