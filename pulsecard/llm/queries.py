"""Queries that run each operator on a folder of corpus tables with production settings.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from pulsecard.llm import (
    collocations,
    decontamination,
    divergence,
    embedding_dedup,
    kneser_ney,
    licenses,
    pieces,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
    starter_examples,
    substring_dedup,
    term_counts,
    toxicity,
)
from pulsecard.llm.rows import read_table, text_of

NUM_SHARDS = 40


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with the matching window."""
    docs = read_table(spark, folder, "documents")
    return decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the ids from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    score = toxicity.toxicity_score(toxicity.train(docs, labels.where(~is_held_out)))
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int"))


def dropout_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document with BPE dropout and check that the ids decode back to its text."""
    docs = read_table(spark, folder, "documents")
    return pieces.encode(docs, pieces.Vocabulary.load(), verify=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Locate credentials in each document, using ``source`` as the file path."""
    model = secret_scan.train(starter_examples.generate_secret_examples(spark))
    scanned = secret_scan.with_secrets(
        read_table(spark, folder, "documents"), model, path="source"
    )
    return scanned.select(
        "doc_id", size("secrets").cast("long").alias("n_secrets"), "secrets"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document's licenses, scoring 1 for a phrase match or else the max containment."""
    phrases = col("phrases")
    notices = col("notices")
    max_containment = coalesce(array_max(notices["containment"]), lit(0.0))
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["first_word"]).alias("first_word"),
        array_max(phrases["first_word"]).alias("last_word"),
        _format_labels(phrases["label"]).alias("base_labels"),
        _format_labels(concat(phrases["label"], notices["label"])).alias("labels"),
        when(size(phrases) > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def perplexity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, training on all trusted documents."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = kneser_ney.train(quality.select_trusted_documents(docs, labels))
    return quality.score_quality(
        docs, model, seen=labels.where(col("quality").cast("int") == 1)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the ``certain`` spans."""
    model = pii.train(starter_examples.generate_pii_examples(spark))
    scanned = pii.with_personal_data(read_table(spark, folder, "documents"), model)
    certain_spans = F.filter("personal_data", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return scanned.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("personal_data")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        (col("doc_id") == col("component_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot; ``law`` names the balancing criterion (bytes)."""
    return sharding.assign_shards(
        read_table(spark, folder, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        col("crc32").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings; return each document's removed word count and a digest of the rest."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(text_of("text"), r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from others in its language and its overrepresented terms."""
    return divergence.audit_sources(
        term_counts.count_terms(read_table(spark, folder, "documents"))
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top collocations, with counts for the phrase and its two parts."""
    return collocations.top_collocations(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "lang", "rank", "phrase", "count AS a", "left AS l", "right AS r", "n", "score"
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by PII type and then position."""

    def with_sort_key(span: Column) -> Column:
        offsets = [span["start"], span["end"]]
        formatted = concat_ws(":", span["kind"], *offsets).alias("written")
        return struct(
            array_position(lit(list(pii.PII_TYPES)), span["kind"]), *offsets, formatted
        )

    return array_join(sort_array(transform(spans, with_sort_key))["written"], ",")
