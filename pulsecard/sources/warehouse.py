"""Storage-independent access to the reports' input tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from hashlib import sha256
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsecard.config import SurveyProgram
from pulsecard.operators.digests import multiset_digest
from pulsecard.sources.catalog import TypedTable
from pulsecard.sources.files import Location
from pulsecard.sources.mapping import TableMapping, resolve_source_table
from pulsecard.sources.published import PublishedTable
from pulsecard.sources.schemas import (
    INPUT_SCHEMAS,
    TableSchema,
    SchemaMismatchError,
    conform_to_schema,
    to_ddl,
    find_schema_mismatches,
)

# Reads a table by name. Takes the expected schema, or None to infer the stored schema.
TableReader = Callable[[str, TableSchema | None], DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """Typed input tables and the rules of the survey program they belong to.

    ``warehouse["responses"]`` returns that table conformed to its declared schema.

    Attributes:
        stored: Published results that reports read instead of recomputing.
        namer: Resolves a table name to its SQL identifier, if it has one.
    """

    spark: SparkSession
    reader: TableReader
    program: SurveyProgram = field(default_factory=SurveyProgram)
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    stored: Mapping[str, PublishedTable] = field(default_factory=dict)
    namer: Callable[[str], str | None] | None = None

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Warehouse":
        """Open a folder of tables, or return ``source`` unchanged if it is already a warehouse.

        Each table is read from the published table ``NAME`` if it exists, else ``NAME.parquet``.
        """
        if isinstance(source, Warehouse):
            return source
        folder = Location(spark, str(source))

        def read_table(name: str, schema: TableSchema | None) -> DataFrame:
            published = PublishedTable(folder / name)
            if published.exists():
                return published.read()
            ddl = to_ddl(schema) if schema else None
            return spark.read.load((folder / f"{name}.parquet").path, "parquet", ddl)

        def resolve_sql_name(name: str) -> str | None:
            if not PublishedTable(folder / name).exists():
                path = (folder / f"{name}.parquet").qualified()
                return f"parquet.`{path.replace('`', '``')}`"
            return TypedTable(folder, name).name if name.startswith("goals") else None

        return cls(spark, read_table, namer=resolve_sql_name)

    @classmethod
    def from_catalog(cls, spark: SparkSession, *databases: str) -> "Warehouse":
        """Read each table or view from the first of ``databases`` that contains it."""

        def resolve_sql_name(name: str) -> str:
            qualified_names = [f"{database}.{name}" for database in databases]
            return next(
                filter(spark.catalog.tableExists, qualified_names), qualified_names[0]
            )

        return cls(
            spark,
            lambda name, schema: spark.table(resolve_sql_name(name)),
            namer=resolve_sql_name,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        schema = INPUT_SCHEMAS[name]
        df = self.reader(name, schema)
        return conform_to_schema(
            df if df.columns == list(schema) else df.select(*schema), schema
        )

    def sql_name(self, name: str) -> str:
        """Return a SQL identifier that resolves to an input table's current data at query time."""
        identifier = (
            self.namer(name) if self.namer and name not in self.overrides else None
        )
        if identifier is None:
            raise ValueError(
                f"SQL cannot follow {name}; make it a table or view of the catalog"
            )
        return identifier

    def has(self, name: str) -> bool:
        """Return whether an input table exists."""
        try:
            self[name]
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                return False
            raise
        return True

    def with_program(self, program: SurveyProgram) -> "Warehouse":
        """Return a copy that uses ``program``, without the results stored for the previous one."""
        return replace(self, program=program, stored={})

    def with_mapping(self, mapping: TableMapping) -> "Warehouse":
        """Return a copy that maps source table names, columns and types to the input schemas."""
        if unknown_tables := mapping.keys() - INPUT_SCHEMAS.keys():
            raise SchemaMismatchError(
                f"there is no input table {', '.join(sorted(unknown_tables))}"
            )

        def read_table(name: str, schema: TableSchema | None) -> DataFrame:
            source = resolve_source_table(mapping, name)
            return source.translate(self.reader(source.name, None), INPUT_SCHEMAS[name])

        return replace(self, reader=read_table, namer=None)

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """Override input tables with DataFrames, or supply stored results for reports to share.

        Overriding an input discards previously supplied results, since they may be stale.
        """
        inputs_changed = not INPUT_SCHEMAS.keys().isdisjoint(tables)
        retained_overrides = {
            name: df
            for name, df in self.overrides.items()
            if name in INPUT_SCHEMAS or not inputs_changed
        }
        stored = {} if inputs_changed else self.stored
        return replace(self, overrides={**retained_overrides, **tables}, stored=stored)

    def check(self, *names: str) -> None:
        """Validate table schemas, raising a :class:`SchemaMismatchError` that lists every error."""
        errors = [f"{name}: {error}" for name in names for error in self._faults(name)]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the program and the given tables, used to detect stale stored results."""
        digest_dfs = (
            self[name].agg(lit(name), multiset_digest(*INPUT_SCHEMAS[name]))
            for name in names
        )
        digests = sorted(map(tuple, reduce(DataFrame.union, digest_dfs).collect()))
        return sha256(f"{self.program} {digests}".encode()).hexdigest()

    def _faults(self, name: str) -> list[str]:
        try:
            df = (
                self.overrides[name]
                if name in self.overrides
                else self.reader(name, None)
            )
        except AnalysisException as error:
            return [f"cannot be read ({error.getCondition()})"]
        except SchemaMismatchError as error:
            return [str(error)]
        return find_schema_mismatches(df, INPUT_SCHEMAS[name])


# The input to every report: a path to a folder of tables, or a preconfigured warehouse.
WarehouseSource = str | PathLike | Warehouse
