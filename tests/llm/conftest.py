"""Shared DataFrame fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from pulsecard.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_from_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Documents with nulls, blank and very long texts, duplicate rows and ids, and conflicting column names."""
    return materialize(
        with_conflicting_columns(
            make_documents_from_rows(spark, EDGE_CASE_ROWS)
        ).coalesce(2),
        "odd",
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents_from_rows(spark, [])
