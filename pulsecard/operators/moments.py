"""Pairwise column sums for computing covariances and correlations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsecard.operators.tallies import sums


def compute_pairwise_sums(ratings: DataFrame) -> DataFrame:
    """Compute sums for each pair of small-integer columns, over rows where both are non-null.

    The result has the column indices ``first <= second`` and the columns of
    :func:`pulsecard.functions.statistics.correlation_aggregates`. Each partition is reduced to one
    set of sums by matrix multiplication, so rows are never exploded into pairs.
    """
    num_cols = len(ratings.columns)
    measures = ("pairs", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
    names = ("first", "second", *measures)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals, squares, products = np.zeros(
            (4, num_cols, num_cols), dtype=np.int64
        )
        for batch in batches:
            values = batch.to_tensor(null_to_nan=True).to_numpy().astype(float)
            not_null = (~np.isnan(values)).astype(float)
            values = np.nan_to_num(values)
            counts += (not_null.T @ not_null).astype(np.int64)
            totals += (values.T @ not_null).astype(np.int64)
            squares += ((values**2).T @ not_null).astype(np.int64)
            products += (values.T @ values).astype(np.int64)
        upper = np.triu_indices(num_cols)
        matrices = (counts, totals, totals.T, squares, squares.T, products)
        yield pa.record_batch(
            [*upper, *(matrix[upper] for matrix in matrices)], names=names
        )

    partial_sums = ratings.mapInArrow(
        sum_partition, ", ".join(f"{name} bigint" for name in names)
    )
    return partial_sums.groupBy("first", "second").agg(*sums(*measures))
