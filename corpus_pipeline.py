"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus
tables. All but the last preserve the input columns, regardless of their names. Every stage handles
nulls in any column, text of any length, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from pulsecard.llm import (
    decontamination,
    pieces,
    secret_scan,
    simhash,
    starter_examples,
    toxicity,
)
from pulsecard.llm.rows import read_table
from pulsecard.sources.scratch import materialize, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Rows are classified on text alone. Null and empty texts are kept, as are non-toxic duplicates.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.train(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate group.

    Identical rows count as duplicates, and all null and blank texts form one group.
    """
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item; null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update ``n_chars``; other rows are unchanged."""
    model = secret_scan.train(starter_examples.generate_secret_examples(spark))
    return secret_scan.redact_secrets(docs, model, path="source", length="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, language, source and token ids; null and empty texts have no tokens."""
    return pieces.encode(docs, pieces.Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor never recomputes an earlier stage. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with temporary_tables(spark, "stages") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
