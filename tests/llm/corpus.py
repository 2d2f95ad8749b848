"""Small test corpora. All texts are synthetic."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

from pulsecard.sources.schemas import create_inline_table

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

WORDS = [
    "".join(parts)
    for parts in product("bdfklmnprst", ["a", "e", "io", "ü"], "lmnrs", "aiou")
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id key row score fingerprint component_id group kept leaks item_id spans span tokens shard "
    "slot size count label toxic perplexity n_tokens node features start end phrases Scan a.b"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text from the synthetic vocabulary."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return make_documents_from_rows(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def make_documents_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return create_inline_table(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, using a map type that cannot be sorted or hashed."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, create_map(lit("extra"), lit(1)))
    )


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    """Collect one column's values, sorted by `order_by` with nulls last."""
    table: pa.Table = df.select(*dict.fromkeys([order_by, name])).toArrow()
    return table.sort_by(order_by)[name].to_pylist()


LONG_TEXT = generate_text(200_000, seed=99)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \n\t ", None, "web"),
    (4, generate_text(60, seed=1), "en", "web"),
    (4, generate_text(60, seed=1), "en", "web"),
    (5, generate_text(60, seed=2), "en", "web"),
    (5, generate_text(60, seed=3), "fr", "web"),
    (6, "﻿İ😀\x00 ▁ 漢字 ǅ", "zh", "web"),
    (7, LONG_TEXT, "en", "web"),
    (8, "x" * 100_000, "en", "web"),
    (None, generate_text(60, seed=4), "en", "web"),
]
EDGE_CASE_IDS = [row[0] for row in EDGE_CASE_ROWS]
