"""Map a source warehouse's table names, column names and types to the declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from pulsecard.sources.schemas import TableSchema, SchemaMismatchError


@dataclass(frozen=True)
class SourceTable:
    """The source table name and column mapping for one input table.

    Attributes:
        columns: Source name for every declared column, or None if the names already match.
    """

    name: str
    columns: Mapping[str, str] | None = None

    def column(self, declared_name: str) -> str | None:
        """Return the source name of a declared column, or None if it is unmapped."""
        return (
            declared_name if self.columns is None else self.columns.get(declared_name)
        )

    def faults(self, source_columns: Sequence[str], schema: TableSchema) -> list[str]:
        """Return an error for each declared column that is unmapped or missing from the source."""
        available_columns = {name.lower() for name in source_columns}
        errors = []
        for declared_name in schema:
            if (name := self.column(declared_name)) is None:
                errors.append(f"no column is mapped to {declared_name}")
            elif name.lower() not in available_columns:
                errors.append(f"{self.name} has no column {name}")
        return errors

    def translate(self, df: DataFrame, schema: TableSchema) -> DataFrame:
        """Rename and cast source columns to ``schema``; an invalid value fails the query."""
        if errors := self.faults(df.columns, schema):
            raise SchemaMismatchError("; ".join(errors))
        source_columns = {
            name: col(f"`{self.column(name).replace('`', '``')}`") for name in schema
        }
        renamed_df = df.select(
            *(column.alias(name) for name, column in source_columns.items())
        )
        columns_to_cast = [
            name for name, dtype in renamed_df.dtypes if dtype != schema[name]
        ]
        return renamed_df.withColumns(
            {name: _cast_or_raise(name, schema[name]) for name in columns_to_cast}
        )


# Keyed by declared table name. Unlisted tables use the declared table and column names.
TableMapping = Mapping[str, SourceTable]


def resolve_source_table(mapping: TableMapping | None, name: str) -> SourceTable:
    """Look up the source of a declared table, defaulting to the declared names."""
    return (mapping or {}).get(name, SourceTable(name))


def _cast_or_raise(name: str, dtype: str) -> Column:
    value = col(name)
    cast_value = col(name).try_cast(dtype)
    is_valid = cast_value.isNotNull()
    if dtype in ("int", "bigint"):
        # A plain cast would truncate fractional values, making distinct IDs collide.
        is_valid = cast_value == value.try_cast("decimal(38,18)")
    cast_error = raise_error(lit(f"a value of {name} does not fit the type {dtype}"))
    return when(value.isNull() | is_valid, cast_value).otherwise(cast_error)
