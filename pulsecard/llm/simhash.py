"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): if two
fingerprints differ in at most ``radius`` bits, some mask excludes all those bits, so the two share
a bucket. Fingerprints are deduplicated before the search. A bucket too large for one task is split
recursively on the bits its mask excluded, which preserves the guarantee. Each task emits a spanning
forest of its matches instead of every matching pair.
"""

import random
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    create_map,
    explode,
    lit,
    struct,
    xxhash64,
)

from pulsecard.llm.arrays import UnionFind, enumerate_runs, from_bits, to_bits
from pulsecard.llm.batches import limit_arrow_batch_size, map_texts
from pulsecard.llm.linking import components
from pulsecard.llm.rows import semi_join_and_deduplicate, row_key, text_of
from pulsecard.operators.joins import broadcast_if_small, join_skewed
from pulsecard.operators.tallies import row_count
from pulsecard.sources.scratch import materialize, temporary_tables

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
MAX_BUCKET_SIZE = 1024
HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero and so form one group. Texts are never truncated, and duplicate rows are
    preserved. Rows with a null id are linked as usual; ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input gives empty output.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, radius, doc_id, text)
    component_ids = grouped.groupBy("group").agg(F.min("key.id").alias("component_id"))
    return join_skewed(grouped, component_ids, "group").select(
        F.col("key.id").alias(doc_id), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all columns, per group of :func:`find_near_duplicate_groups`.

    The smallest id is kept, with nulls ordered last and ties broken by row hash. Duplicates are
    removed by key, so the texts are not shuffled as long as those keys are small enough to
    broadcast.
    """
    sort_key = struct(F.col("key.id").isNull(), "key")
    grouped = _assign_duplicate_groups(docs, shingle_words, radius, doc_id, text)
    canonical_keys = grouped.groupBy("group").agg(
        F.min(sort_key)["key"].alias("first"), row_count()
    )
    key_counts = (
        join_skewed(grouped, canonical_keys.where(F.col("row_count") > 1), "group")
        .groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where(~F.col("stays") | (F.col("count") > 1)), "duplicates"
    )

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("key"))
        return docs.join(keys, row_key(doc_id, text) == keys["key"], how)

    # Rows with the same id and text as the canonical row share its key, so they need a shuffle.
    unique_df = join_on_keys(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.where("stays").select("key")
    if tied_keys.isEmpty():
        return unique_df
    return unique_df.union(
        semi_join_and_deduplicate(
            join_on_keys(tied_keys, "left_semi"), row_key(doc_id, text), tied_keys
        )
    )


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words), pa.int64(), text_of(text)
    )


def build_covering_masks(bits: list[int], radius: int) -> list[int]:
    """Build masks over ``bits`` such that any ``radius`` of them are all excluded by some mask.

    Each bit position gets a non-zero code of ``radius + 1`` bits, and each non-zero vector defines
    the mask of the positions whose codes have an odd dot product with it. Any ``radius`` codes are
    orthogonal to some such vector. Unit codes are assigned first so that no mask is empty.
    """
    vectors = range(1, 2 ** (radius + 1))
    codes = sorted(
        random.Random(0).sample(vectors, len(vectors)), key=lambda c: c.bit_count() > 1
    )
    bit_codes = [
        (1 << bit, codes[index % len(codes)]) for index, bit in enumerate(bits)
    ]
    return sorted(
        {
            sum(bit for bit, code in bit_codes if (code & v).bit_count() % 2)
            for v in vectors
        }
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the ``component`` of each ``fingerprint`` that has a neighbour within ``radius``."""
    limit_arrow_batch_size(fingerprints.sparkSession)
    with temporary_tables(fingerprints.sparkSession, "buckets") as materialize_temp:
        distinct_df = materialize_temp(fingerprints.select("fingerprint").distinct())
        members = _build_candidate_buckets(
            distinct_df, radius, max(max_bucket, 2**radius), materialize_temp
        )
        buckets = (
            members.groupBy("bucket").agg(collect_list("fingerprint")).drop("bucket")
        )
        edges = buckets.mapInArrow(
            partial(_find_spanning_edges, radius), "node long, root long"
        )
        return components(edges).withColumnRenamed("node", "fingerprint")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (a representative fingerprint)."""
    fingerprints = docs.select(row_key(doc_id, text), fingerprint(text, shingle_words))
    fingerprints = materialize(fingerprints.toDF("key", "fingerprint"), "fingerprints")
    clusters = cluster_fingerprints(fingerprints, radius)
    return join_skewed(fingerprints, clusters, "fingerprint", "left").select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(digests, np.uint64)
        majority_bits[row] = (
            to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        )
    return pa.array(from_bits(majority_bits).view(np.int64))


def _build_candidate_buckets(
    distinct_df: DataFrame,
    radius: int,
    max_bucket: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (``bucket``, ``fingerprint``) rows; every pair within ``radius`` shares a bucket."""
    zero = lit(0).cast("long")
    oversized, masks, levels = (
        distinct_df.withColumns({"mask": zero, "bucket": zero}),
        [0],
        [],
    )
    while masks:
        refined_masks = create_map(
            *(col for mask in masks for col in _refine_mask(mask, radius))
        )
        members = oversized.withColumn(
            "mask", explode(refined_masks[F.col("mask")])
        ).withColumn(
            "bucket",
            xxhash64("bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))),
        )
        shared_buckets = members.groupBy("bucket").count().where(F.col("count") > 1)
        members = materialize_temp(join_skewed(members, shared_buckets, "bucket"))
        levels.append(
            members.where(F.col("count") <= max_bucket).select("bucket", "fingerprint")
        )
        oversized = members.where(F.col("count") > max_bucket).drop("count")
        masks = oversized.agg(collect_set("mask")).first()[0]
    return reduce(DataFrame.union, levels)


def _refine_mask(mask: int, radius: int) -> tuple[Column, Column]:
    """Return literals for ``mask`` and the array of its extensions covering the excluded bits."""
    excluded_bits = [bit for bit in range(64) if not mask >> bit & 1]
    signed_masks = [
        ((mask | extension) + 2**63) % 2**64 - 2**63
        for extension in build_covering_masks(excluded_bits, radius)
    ]
    return lit(mask).cast("long"), lit(signed_masks).cast("array<long>")


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket, one offset at a time, and yield spanning forest edges."""
    for batch in batches:
        members = batch[0].flatten().to_numpy()
        sizes = batch[0].value_lengths().to_numpy()
        fingerprints, nodes = np.unique(members, return_inverse=True)
        bucket, position = enumerate_runs(sizes)
        max_offsets = sizes[bucket] - position - 1
        forest = UnionFind(len(fingerprints))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[max_offsets[left] >= offset]
            differing_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(differing_bits) <= radius]
            forest.link(nodes[matches], nodes[matches + offset])
        yield pa.record_batch(
            {"node": fingerprints, "root": fingerprints[forest.roots()]}
        )
