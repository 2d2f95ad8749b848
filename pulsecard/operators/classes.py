"""Helpers for fitting one parameter per category of a column without collecting the rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pulsecard.functions.literals import typed_literal
from pulsecard.operators.joins import broadcast_if_small, join_null_safe


@dataclass(frozen=True)
class Classes:
    """The distinct values of a column, including null, in the order used by a model's vectors."""

    column: str
    values: pa.Table

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "Classes":
        """Collect the sorted distinct values of ``column``."""
        return cls(column, rows.select(column).distinct().toArrow().sort_by(column))

    def __len__(self) -> int:
        return len(self.values)

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add the class index column required by :meth:`pick` and :meth:`sums`."""
        indexed = self.values.append_column(
            self._place, [np.arange(len(self), dtype=np.int32)]
        )
        lookup = broadcast_if_small(rows.sparkSession.createDataFrame(indexed))
        return join_null_safe(rows, lookup, [self.column])

    def pick(self, vector: np.ndarray) -> Column:
        """Return the element of ``vector`` at each row's class index."""
        return typed_literal(vector.tolist(), "array<double>")[col(self._place)]

    def sums(self, rows: DataFrame, amount: Column) -> np.ndarray:
        """Sum ``amount`` per class and return the totals as a vector."""
        totals = np.zeros(len(self))
        for index, total in (
            rows.groupBy(self._place).agg(F.sum(amount).alias("total")).collect()
        ):
            totals[index] = total
        return totals

    @property
    def _place(self) -> str:
        return f"{self.column}_place"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of an iterative fit; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
