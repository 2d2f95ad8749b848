"""Collocation extraction from exact word and phrase counts over the whole corpus.

The first pass counts words. A phrase is never more frequent than any of its words, so only frequent
words are assigned ids. The second pass packs each n-gram of ids into one integer key and counts the
keys in quotient filters that are merged across the cluster.

If the frequent words exceed the id space or the broadcast size limit, the rarest are left out of
the lexicon. A third pass then counts the phrases containing those words, using string keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from pulsecard.llm.arrays import to_list_array
from pulsecard.llm.batches import limit_arrow_batch_size
from pulsecard.llm.lexing import (
    WHITESPACE,
    TokenizedTexts,
    tokenize_by_language,
    batch_with_constants,
)
from pulsecard.llm.perfect_hash import NOT_FOUND, LEXICON_BYTES, Lexicon, build_lexicon
from pulsecard.llm.quotient_filter import FILTER_SCHEMA, ShardedCounter
from pulsecard.llm.rows import text_of
from pulsecard.operators.joins import broadcast_if_small
from pulsecard.operators.sizes import get_shuffle_partitions
from pulsecard.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 10**6

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_SEPARATORS = _PHRASE_DELIMITERS + WHITESPACE
_PHRASE_COUNT_SCHEMA = "lang string, phrase string, count long"
_MIN_KEY_BITS = 32
_PARTITIONS_PER_MERGE = 16


@dataclass(frozen=True)
class PhraseConfig:
    """Candidate phrase thresholds and memory settings for counting.

    Attributes:
        max_words, min_count: The maximum length and minimum frequency of a candidate.
        absorbed_percent: A candidate is dropped if a longer candidate containing it accounts for
            at least this percentage of its count.
        lexicon_bytes: The maximum size of the broadcast lexicon. Does not affect results.
        shard_keys: The approximate number of occurrences per shard. Does not affect results.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    lexicon_bytes: int = LEXICON_BYTES
    shard_keys: int = 2**21

    def __post_init__(self) -> None:
        if not 2 <= self.max_words <= 8:
            raise ValueError("phrases may have from 2 to 8 words")


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized counts (``lang``, ``phrase``, ``count``) and word totals (``lang``, ``n``)."""

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame


def top_collocations(
    docs_df: DataFrame,
    top_k: int = 2000,
    config: PhraseConfig = PhraseConfig(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the ``top_k`` rows of :func:`score_collocations` per language, ranked from 1.

    ``rank`` orders by score, then count, then phrase in UTF-8 order, so there are no ties. See
    :func:`count_phrases` for how edge cases are handled. Empty input gives an empty result.
    """
    counts = count_phrases(docs_df, config, text=text, lang=lang)
    scored_df = score_collocations(counts, config)
    num_buckets = counts.phrases.count() // max(top_k, 1) + 1
    # Multi-stage top-k: each task ranks the top rows of a few buckets, never an entire language.
    while True:
        num_buckets = -(-num_buckets // _PARTITIONS_PER_MERGE)
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("count"), "phrase")
        )
        scored_df = scored_df.withColumn("rank", rank.cast("long")).where(
            col("rank") <= top_k
        )
        if num_buckets == 1:
            return scored_df


def score_collocations(
    counts: PhraseCounts, config: PhraseConfig = PhraseConfig()
) -> DataFrame:
    """Score each candidate by its lowest-scoring split, dropping those subsumed by a longer one.

    A split's ``score`` is ``count**2 / (left * right)`` in integer millionths, where ``left`` and
    ``right`` are the counts of its two parts. It is one million if the parts only occur together.
    Ties are resolved in favor of the earliest split.
    """
    phrase = col("phrase")
    length = col("length")
    split_pos = col("cut")
    candidates_df = counts.phrases.withColumn("length", size(split(phrase, " ")))

    def take_words(num_words: Column) -> Column:
        return call_function("substring_index", phrase, lit(" "), num_words)

    def get_part_counts(side: str) -> DataFrame:
        return (
            counts.words.union(counts.phrases)
            .toDF("lang", f"{side}_part", side)
            .hint("merge")
        )

    # Any subphrase of a candidate is also contained in a candidate exactly one word longer than it.
    subphrase = explode(array(take_words(length - 1), take_words(1 - length)))
    superphrase_counts_df = (
        candidates_df.where(length > 2)
        .select("lang", subphrase.alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    count, left_count, right_count = (
        col(name).cast("decimal(19,0)") for name in ("count", "left", "right")
    )
    superphrase_count = col("longer").cast("decimal(19,0)")
    score = call_function(
        "div", count * count * SCORE_SCALE, left_count * right_count
    ).alias("score")
    return (
        candidates_df.join(
            superphrase_counts_df.hint("merge"), ["lang", "phrase"], "left"
        )
        .where(
            superphrase_count.isNull()
            | (superphrase_count * 100 < count * config.absorbed_percent)
        )
        .withColumn("cut", explode(sequence(lit(1), length - 1)))
        .withColumns(
            {
                "left_part": take_words(split_pos),
                "right_part": take_words(split_pos - length),
            }
        )
        .join(get_part_counts("left"), ["lang", "left_part"])
        .join(get_part_counts("right"), ["lang", "right_part"])
        .groupBy("lang", "phrase", "count")
        .agg(F.min(struct(score, "cut", "left", "right")).alias("weakest"))
        .join(broadcast_if_small(counts.totals), "lang")
        .select(
            "lang",
            "phrase",
            "count",
            "weakest.left",
            "weakest.right",
            "n",
            "weakest.score",
        )
    )


def count_phrases(
    docs_df: DataFrame,
    config: PhraseConfig = PhraseConfig(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> PhraseCounts:
    """Count frequent words and phrases per language, including overlapping occurrences.

    Only ASCII letters are lowercased, and punctuation or a line break ends a phrase. Null text is
    treated as empty and a null language as ``und``. Rows are not deduplicated and texts are never
    truncated. Other columns are ignored, and empty input gives empty tables.
    """
    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    language = when(col(lang).isNull(), UNKNOWN_LANGUAGE).otherwise(text_of(lang))
    texts_df = docs_df.select(language.alias("lang"), text_of(text).alias("text"))
    is_total = col("phrase").isNull()
    is_frequent = col("count") >= config.min_count
    counts_df = _sum_counts(texts_df.mapInArrow(_count_words, _PHRASE_COUNT_SCHEMA))
    counts_df = materialize(counts_df.where(is_total | is_frequent), "words")
    words_df = counts_df.where(~is_total)
    totals_df = materialize(
        counts_df.where(is_total).selectExpr("lang", "count AS n"), "word-totals"
    )

    max_ids = 2 ** (64 // config.max_words) - 1
    lexicon = build_lexicon(
        words_df.toDF("lang", "word", "count"), config.lexicon_bytes, max_ids
    )
    max_occurrences = (totals_df.agg(F.sum("n")).first()[0] or 0) * (
        config.max_words - 1
    )
    num_shards = max(
        max_occurrences // config.shard_keys + 1, get_shuffle_partitions(spark)
    )
    lexicon_broadcast = lexicon.share(spark)
    phrases_df = _count_by_ids(
        texts_df, lexicon_broadcast, len(lexicon.words).bit_length(), num_shards, config
    )
    if not lexicon.complete:
        phrases_df = phrases_df.union(
            _count_by_text(texts_df, lexicon_broadcast, config).where(is_frequent)
        )
    phrases_df = materialize(phrases_df, "phrases")
    lexicon_broadcast.destroy()
    return PhraseCounts(words_df, phrases_df, totals_df)


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-word counts, plus a row with a null phrase that holds the total word count."""
    for lang, _, tokens in tokenize_by_language(batches, _SEPARATORS):
        vocabulary = pa.concat_arrays([tokens.spellings, pa.nulls(1, pa.string())])
        counts = np.append(np.bincount(tokens.codes), len(tokens))
        yield batch_with_constants({"lang": lang}, phrase=vocabulary, count=counts)


def _iter_phrases(
    tokens: TokenizedTexts, is_known: np.ndarray, max_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length from 2, yield masks of valid phrase starts and of all-known-word n-grams."""
    segment_ids = tokens.pieces(_PHRASE_DELIMITERS)
    all_known = is_known
    for offset in range(1, max_words):
        all_known = all_known[:-1] & is_known[offset:]
        yield segment_ids[:-offset] == segment_ids[offset:], all_known


def _count_by_ids(
    texts_df: DataFrame,
    lexicon_broadcast: Broadcast,
    id_bits: int,
    num_shards: int,
    config: PhraseConfig,
) -> DataFrame:
    """Count phrases by their word ids, packed into an integer key starting from the low bits.

    Ids start at 1 and also identify the language.
    """
    max_words = config.max_words
    counter = ShardedCounter(
        max(id_bits * max_words, _MIN_KEY_BITS), (num_shards - 1).bit_length()
    )

    def encode_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        lexicon = Lexicon(**lexicon_broadcast.value)
        for lang, _, tokens in tokenize_by_language(batches, _SEPARATORS):
            keys = ids = (lexicon.find(lang, tokens.spellings) + 1).astype(np.uint64)[
                tokens.codes
            ]
            for offset, (is_start, all_known) in enumerate(
                _iter_phrases(tokens, ids > 0, max_words), start=1
            ):
                keys = keys[:-1] | ids[offset:] << id_bits * offset
                yield keys[is_start & all_known]

    def decode_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(**lexicon_broadcast.value)
        shifts = id_bits * np.arange(max_words)
        for batch in batches:
            ids = batch["key"].to_numpy()[:, None] >> shifts & 2**id_bits - 1
            words = to_list_array(
                lexicon.words.take(ids[ids > 0] - 1), (ids > 0).sum(axis=1)
            )
            langs = lexicon.languages(ids[:, 0] - 1)
            phrases = pc.binary_join(words, " ")
            yield pa.record_batch(
                {"lang": langs, "phrase": phrases, "count": batch["count"]}
            )

    filters_df = texts_df.mapInArrow(
        lambda batches: counter.filters(encode_phrases(batches)), FILTER_SCHEMA
    )
    # Materialize here, since two Python operators in one task would each hold a Python worker.
    frequent_keys_df = materialize(
        counter.frequent(filters_df, config.min_count), "frequent-keys"
    )
    return frequent_keys_df.mapInArrow(decode_phrases, _PHRASE_COUNT_SCHEMA)


def _count_by_text(
    texts_df: DataFrame, lexicon_broadcast: Broadcast, config: PhraseConfig
) -> DataFrame:
    max_words = config.max_words

    def count_out_of_vocabulary_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(**lexicon_broadcast.value)
        for lang, _, tokens in tokenize_by_language(batches, _SEPARATORS):
            has_id = (lexicon.find(lang, tokens.spellings) != NOT_FOUND)[tokens.codes]
            for length, (is_start, all_known) in enumerate(
                _iter_phrases(tokens, has_id, max_words), start=2
            ):
                starts = np.flatnonzero(is_start & ~all_known)
                word_arrays = (
                    tokens.spellings.take(tokens.codes[starts + offset])
                    for offset in range(length)
                )
                phrases, counts = (
                    pc.binary_join_element_wise(*word_arrays, " ")
                    .value_counts()
                    .flatten()
                )
                yield batch_with_constants({"lang": lang}, phrase=phrases, count=counts)

    return _sum_counts(
        texts_df.mapInArrow(count_out_of_vocabulary_phrases, _PHRASE_COUNT_SCHEMA)
    )
