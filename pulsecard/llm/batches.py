"""Helpers for processing text with NumPy and Arrow in size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024

# Intermediate arrays for a slice use tens of times as much memory as the slice itself.
SLICE_BYTES = 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks.

    The Arrow and NumPy allocators both retain freed memory, and neither can reuse the other's.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield one or more slices of about ``limit`` bytes each, without splitting any text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // limit
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    compute: Callable[..., pa.Array], result: pa.DataType, text: Column, *others: Column
) -> Column:
    """Apply ``compute`` as an Arrow UDF to slices of a non-null text column and ``others``."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = [
            compute(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        ]
        return pa.concat_arrays(chunks).cast(result)

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and run it twice.
    return arrow_udf(apply_in_slices, from_arrow_type(result)).asNondeterministic()(
        text, *others
    )
