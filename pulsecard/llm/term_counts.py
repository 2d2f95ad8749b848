"""Exact per-source counts of each language's common terms, computed in two passes over the texts.

The first pass computes document frequencies to build the vocabulary, which is broadcast as minimal
perfect hashes. In the second pass, each task looks up every term and increments its slot in a dense
counter array for the document's language and source. Only the compressed counters are shuffled.

If the vocabulary exceeds the broadcast size limit, its rarest terms get no slot. The second pass
then emits lookup misses as strings, and a semi join keeps those that are in the vocabulary.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from pulsecard.llm.batches import limit_arrow_batch_size
from pulsecard.llm.lexing import (
    tokenize_by_language,
    iter_equal_runs,
    batch_with_constants,
)
from pulsecard.llm.perfect_hash import NOT_FOUND, LEXICON_BYTES, Lexicon, build_lexicon
from pulsecard.llm.rows import text_of
from pulsecard.sources.scratch import materialize, temporary_tables

# A term is a run of ASCII letters and non-ASCII characters.
_SEPARATORS = bytes(sorted(set(range(128)) - set(string.ascii_letters.encode())))

_COUNTERS_PER_TASK = 2**23
_COUNTERS_PER_ROW = 2**15
_TASKS_PER_LANE = 512

# Each row holds either a chunk of counters starting at ``first_slot``, or one term without a slot.
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "first_slot": pa.int64(),
        "counters": pa.binary(),
        "term": pa.string(),
        "count": pa.int64(),
    }
)


@dataclass(frozen=True)
class TermCounts:
    """Materialized term counts and their per-group totals.

    Attributes:
        counts: One row per ``lang``, ``source`` and ``term`` with a non-zero ``count``.
        groups: One row per ``lang`` and ``source`` pair in the input, with the ``total`` of its
            counts and the number of ``terms`` in the language's vocabulary.
    """

    counts: DataFrame
    groups: DataFrame


def count_terms(
    docs: DataFrame,
    min_documents: int = 30,
    *,
    lexicon_bytes: int = LEXICON_BYTES,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> TermCounts:
    """Count, by source, the terms that appear in at least ``min_documents`` documents of a language.

    Only A to Z are lower-cased. A null text, language or source is treated as an empty string.
    Every row counts as a document, including duplicates, and long texts are never truncated. Other
    columns are ignored, and an empty input produces two empty tables.

    Args:
        lexicon_bytes: Maximum size of the broadcast lexicon. Does not affect the counts.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(*map(text_of, (lang, source, text))).toDF(
        "lang", "source", "text"
    )
    with temporary_tables(spark, "terms") as materialize_temp:
        vocabulary = materialize_temp(
            compute_document_frequencies(texts).where(col("count") >= min_documents)
        )
        lexicon_broadcast = build_lexicon(vocabulary, lexicon_bytes).share(spark)
        partial_counts = materialize_temp(
            texts.mapInArrow(
                lambda batches: _count_lexicon_terms(
                    batches, Lexicon(**lexicon_broadcast.value)
                ),
                from_arrow_schema(_PARTIAL_COUNTS_SCHEMA),
            ).withColumn("lane", floor(spark_partition_id() / _TASKS_PER_LANE))
        )

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _merge_partial_counts(batches, Lexicon(**lexicon_broadcast.value))

        # Salt the grouping key with ``lane`` to avoid skew when a source appears in every task.
        lexicon_counts = (
            partial_counts.where(col("term").isNull())
            .groupBy("lang", "source", "first_slot", "lane")
            .applyInArrow(
                merge_counts, "lang string, source string, term string, count long"
            )
        )
        terms = vocabulary.select("lang", col("word").alias("term")).hint("merge")
        overflow_counts = partial_counts.join(
            terms, ["lang", "term"], "left_semi"
        ).select(*lexicon_counts.columns)
        counts = lexicon_counts.union(overflow_counts).groupBy("lang", "source", "term")
        counts = materialize(counts.agg(F.sum("count").alias("count")), "term-counts")
        lexicon_broadcast.destroy()
        return TermCounts(
            counts,
            materialize(
                _compute_group_totals(texts, counts, vocabulary), "term-groups"
            ),
        )


def compute_document_frequencies(texts: DataFrame) -> DataFrame:
    """Return each ``lang`` and ``word`` with the ``count`` of texts that contain it."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, words in tokenize_by_language(batches, _SEPARATORS):
            doc_word_keys = np.sort(words.owners() << 32 | words.codes)
            deduped_codes = (
                doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0] & 2**32 - 1
            )
            yield batch_with_constants(
                {"lang": lang}, word=words.spellings, count=np.bincount(deduped_codes)
            )

    partial_counts = texts.select("lang", "text").mapInArrow(
        count_documents, "lang string, word string, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _count_lexicon_terms(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    counters: dict[tuple[str, str], np.ndarray] = {}
    num_buffered = 0
    for lang, rows, words in tokenize_by_language(batches, _SEPARATORS, "source"):
        lang_slots = lexicon.slots(lang)
        slot_by_code = lexicon.find(lang, words.spellings)
        for source, run in iter_equal_runs(rows["source"]):
            codes = words.codes[
                words.first_words[run.start] : words.first_words[run.stop]
            ]
            slots = slot_by_code[codes]
            if (lang, source) not in counters:
                counters[lang, source], num_buffered = (
                    np.zeros(len(lang_slots), np.int64),
                    num_buffered + len(lang_slots) + 1,
                )
            np.add.at(
                counters[lang, source], slots[slots != NOT_FOUND] - lang_slots.start, 1
            )
            if not lexicon.complete:
                missing_codes, counts = np.unique(
                    codes[slots == NOT_FOUND], return_counts=True
                )
                constants = {
                    "lang": lang,
                    "source": source,
                    "first_slot": None,
                    "counters": None,
                }
                terms = words.spellings.take(missing_codes)
                yield batch_with_constants(constants, term=terms, count=counts).cast(
                    _PARTIAL_COUNTS_SCHEMA
                )
            if num_buffered >= _COUNTERS_PER_TASK:
                yield _serialize_counters(counters, lexicon)
                counters, num_buffered = {}, 0
    yield _serialize_counters(counters, lexicon)


def _serialize_counters(
    counters: dict[tuple[str, str], np.ndarray], lexicon: Lexicon
) -> pa.RecordBatch:
    rows = [
        {
            "lang": lang,
            "source": source,
            "first_slot": lexicon.slots(lang)[offset],
            "counters": zstandard.compress(chunk.tobytes(), 1),
        }
        for (lang, source), counts in counters.items()
        for offset in range(0, len(counts), _COUNTERS_PER_ROW)
        if (chunk := counts[offset : offset + _COUNTERS_PER_ROW]).any()
    ]
    return pa.RecordBatch.from_pylist(rows, _PARTIAL_COUNTS_SCHEMA)


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> pa.RecordBatch:
    totals = 0
    for batch in batches:
        for compressed in batch["counters"]:
            totals = totals + np.frombuffer(
                zstandard.decompress(compressed.as_buffer()), np.int64
            )
    nonzero_indices = np.flatnonzero(totals)
    terms = lexicon.words.take(nonzero_indices + batch["first_slot"][0].as_py())
    group_key = {name: batch[name][0] for name in ("lang", "source")}
    return batch_with_constants(group_key, term=terms, count=totals[nonzero_indices])


def _compute_group_totals(
    texts: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    zero_counts = texts.select("lang", "source", lit(0).alias("count"))
    grouped = zero_counts.union(counts.drop("term")).groupBy("lang", "source")
    vocab_sizes = vocabulary.groupBy("lang").agg(count("*").alias("terms"))
    return (
        grouped.agg(F.sum("count").alias("total"))
        .join(vocab_sizes, "lang", "left")
        .fillna(0, "terms")
    )
