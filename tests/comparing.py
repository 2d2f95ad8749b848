"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def nulls_first_key(row: tuple) -> list:
    """Return a sort key that matches Spark's nulls-first ordering."""
    return [(value is not None, value) for value in row]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    if not any(isinstance(value, float) for row in expected for value in row):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert not extra and not missing, (
            f"{extra.total()} surplus rows such as {list(extra)[:2]}; "
            f"{missing.total()} missing rows such as {list(missing)[:2]}"
        )
        return

    def non_float_key(row: tuple) -> list:
        return nulls_first_key(
            tuple(None if isinstance(value, float) else value for value in row)
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key), sorted(expected, key=non_float_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> list[tuple]:
    """Assert that the schema and rows match a DuckDB query over `data_dir`, and return the rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        rows = collect_rows(df)
        assert_same_rows(rows, expected.fetchall())
    return rows
