"""A sharded trigram language model with interpolated modified Kneser-Ney smoothing.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). The vocabulary includes every word in the training texts, and no count is pruned.
The counts stay in Spark, partitioned as described in :mod:`pulsecard.llm.ngrams`, and texts are
scored by routing their trigrams to the shards that store them.

``P(w | u v)`` is a sum of three products, one per order: an interpolation *weight* that depends
only on the context, and a *word term* derived from the discounted count. For a common word, the
context shard has both and returns summed costs (negative log probabilities). For a rare word, the
context shard returns the weights and the word shard returns the word terms. A single join therefore
covers all orders and all words.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pulsecard.functions.literals import typed_literal
from pulsecard.llm import packets
from pulsecard.llm.arrays import prefix_sums
from pulsecard.llm.batches import limit_arrow_batch_size, release_memory, iter_slices
from pulsecard.llm.ngrams import (
    BOUNDARY_ID,
    FIRST_RARE_ID,
    MAX_COMMON_WORDS,
    Layout,
    tokenize,
)
from pulsecard.llm.rows import text_of
from pulsecard.sources.scratch import materialize, temporary_tables

COMMON_WORDS = 500_000
SHARD_TOKENS = 1_000_000
TASK_TOKENS = 8_000_000
NUM_PASSES = 3

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The intermediate trigram arrays for a slice of texts use about 25 times the slice's size.
_SLICE_BYTES = 3 * 1024 * 1024

# Log probabilities are summed as fixed-point integers, so results do not depend on summation order.
_STEPS_PER_NAT = 2**14

# Sentinels: the ``order`` of a request row (counts use 2 and 3) and the ``shard`` of a manifest row.
_REQUEST_TAG = 0
_MANIFEST_TAG = -1

# Placeholder word id that requests only the weights from a context shard.
_WILDCARD_WORD = 0


@dataclass(frozen=True)
class Smoothing:
    """Per-order discounts for counts of 0, 1, 2 and 3+, and the unigram distribution.

    A word's unigram probability is ``floor`` plus ``scale`` times its discounted count. ``common``
    holds the discounted counts of the common words. An unseen word has probability ``floor``.
    """

    discounts: dict[int, np.ndarray]
    common: Broadcast[np.ndarray]
    scale: float
    floor: float


@dataclass(frozen=True)
class LanguageModel:
    """The parameters sent to every task, and the n-gram counts by ``shard`` and ``order``."""

    layout: Layout
    smoothing: Smoothing
    counts: DataFrame


def train(
    training_df: DataFrame,
    *,
    common_words: int = COMMON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
    text: str = "text",
) -> LanguageModel:
    """Train a trigram model on all texts. Tokens are lowercased words and runs of punctuation.

    Null texts are treated as empty, and duplicate rows are all counted. Empty input produces a
    uniform model. ``training_df`` is evaluated only once, since selecting it may require a join
    over the whole corpus.

    Args:
        common_words: Number of most frequent words to broadcast, so that they are shuffled as
            compact ids. Does not affect results.
        shard_tokens: Approximate number of training tokens per shard. Does not affect results.
    """
    if common_words > MAX_COMMON_WORDS:
        raise ValueError(f"there are short ids for at most {MAX_COMMON_WORDS} words")
    spark = training_df.sparkSession
    limit_arrow_batch_size(spark)
    with _eager_shuffle_cleanup(spark), temporary_tables(spark, "ngrams") as persist:
        texts = persist(training_df.select(text_of(text).alias("text")))
        word_counts = texts.mapInArrow(_count_words, "word long, count long")
        word_counts = persist(
            word_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_words, n_tokens = word_counts.agg(
            F.count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        common_counts = (
            word_counts.orderBy(desc("count"), "word").limit(common_words).toArrow()
        )
        n_rare_tokens = n_tokens - int(common_counts["count"].to_numpy().sum())
        layout = Layout.even(common_counts, n_rare_tokens, texts.count(), shard_tokens)

        partial_counts = texts.mapInArrow(
            partial(_count_trigrams, layout), packets.SCHEMA
        )
        trigrams = materialize(packets.aggregate_packets(partial_counts), "trigrams")
        bigrams = persist(
            _reaggregate(trigrams, partial(_continuation_counts, 2), layout, 2)
        )
        unigrams = persist(
            _reaggregate(bigrams, partial(_continuation_counts, 1), layout, 1)
        )
        discounts = _estimate_discounts({1: unigrams, 2: bigrams, 3: trigrams})

        is_rare = col("shard") >= layout.first_word_shard
        rare_stats = {
            order: _reaggregate(df.where(is_rare), _rare_follower_stats, layout, order)
            for order, df in {1: unigrams, 2: bigrams, 3: trigrams}.items()
        }
        smoothing = _smoothing(
            unigrams.where(~is_rare).union(rare_stats[1]), discounts, n_words
        )
        # Aggregating and replicating in the same task would need two Python workers per core.
        replicas = _map_packets(
            bigrams.where(~is_rare).union(persist(rare_stats[2])), layout.copy_bigrams
        )
        context_counts = materialize(
            _union_orders({2: replicas, 3: rare_stats[3]}), "contexts"
        )
    return LanguageModel(
        layout, smoothing, context_counts.union(_union_orders({3: trigrams}))
    )


def compute_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    *,
    passes: int = NUM_PASSES,
    task_tokens: int = TASK_TOKENS,
    text: str = "text",
) -> DataFrame:
    """Return each row with its text column replaced by ``n_tokens`` and ``perplexity``.

    Existing columns with those names are overwritten. The end-of-text marker counts as a token, so
    null and empty texts have one token. Texts are never truncated, and rows are scored
    independently.

    Args:
        passes: Number of sequential passes to split the corpus into. Each pass's shuffle files are
            released before the next starts, which reduces peak disk usage.
        task_tokens: Approximate maximum number of trigrams sent to one task.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    passthrough_df = docs.drop(text, "n_tokens", "perplexity")
    fields = [col(f"`{name}`") for name in passthrough_df.columns]
    rows = docs.select(struct(*fields).alias("row"), text_of(text).alias("text"))
    lanes = _estimate_tasks_per_shard(rows, model.layout, task_tokens * passes)
    shard_lanes = sequence(
        lit(1), typed_literal(lanes.tolist(), "array<long>")[col("shard")]
    )
    counts = model.counts.withColumn("batch", lit(0)).withColumn(
        "lane", explode(shard_lanes)
    )
    request_schema = StructType.fromDDL(f"{packets.SCHEMA}, lane long, batch long")
    result_schema = StructType(
        [
            *passthrough_df.schema,
            *StructType.fromDDL("n_tokens long, perplexity double"),
        ]
    )
    smoothing = model.smoothing
    row_hash = xxhash64("row", "text")
    scored_dfs = []
    assigned_pass = pmod(row_hash, lit(passes))

    def serve_shard(shard_rows: pa.Table) -> pa.Table:
        return _serve_requests(smoothing, shard_rows)

    with _eager_shuffle_cleanup(spark):
        for pass_index in range(passes):
            # Sort deterministically so that a retried task produces the same batches.
            sorted_df = rows.where(assigned_pass == pass_index).sortWithinPartitions(
                row_hash
            )
            requests = sorted_df.mapInArrow(
                partial(_build_requests, model.layout, lanes), request_schema
            )
            combined_df = counts.unionByName(
                requests.withColumn("order", lit(_REQUEST_TAG))
            )
            responses = _group_by_shard_task(combined_df, lanes).applyInArrow(
                serve_shard, request_schema
            )
            scores = responses.groupBy("batch").applyInArrow(
                _aggregate_responses, result_schema
            )
            scored_dfs.append(materialize(scores, "perplexities"))
    return reduce(DataFrame.union, scored_dfs)


class _NgramTable:
    """Lookup table for the n-grams of one order. Each n-gram must appear in only one of ``parts``.

    Attributes:
        kept: Maps an n-gram key to its discounted count.
        shares: Maps a context key to its normalizer (the reciprocal of its total count) and its
            backoff weight (the probability mass that discounting reserves for the next lower order).
    """

    def __init__(self, parts: Iterable[packets.Entries], discounts: np.ndarray) -> None:
        # Summarize each part before unpacking the next to limit memory use.
        summaries = map(
            partial(_apply_discounts, discounts), chain(parts, [packets.total([])])
        )
        keys, discounted_counts, contexts, totals, discount_sums = map(
            list, zip(*summaries)
        )
        self.kept = _make_lookup(
            *_concat_and_sort_columns(keys, discounted_counts), np.float32([0])
        )
        contexts, totals, discount_sums = _concat_and_sort_columns(
            contexts, totals, discount_sums
        )
        run_starts = packets.find_run_starts(contexts)
        contexts = contexts[run_starts]
        weights = np.ones((2, len(run_starts)))
        weights[1] = np.add.reduceat(discount_sums, run_starts)
        weights /= np.add.reduceat(totals, run_starts)
        del totals, discount_sums, run_starts
        self.shares = _make_lookup(contexts, weights, np.array([[0], [1]]))


class _Shard:
    """Serves lookup requests from one shard's counts.

    All trigrams ending in the same rare word are co-located, so that word's lower-order counts are
    derived from them instead of being stored.
    """

    def __init__(self, smoothing: Smoothing, counts: pa.Table) -> None:
        def iter_entries(order: int) -> Iterator[packets.Entries]:
            order_packets = _filter_packets(counts, counts["order"].to_numpy() == order)
            return chain.from_iterable(map(packets.unpack_blocks, order_packets))

        self._rare_bigrams, self._rare_words = _build_lower_order_lookups(
            iter_entries(3), smoothing.discounts
        )
        self._trigrams = _NgramTable(iter_entries(3), smoothing.discounts[3])
        self._bigrams = _NgramTable(iter_entries(2), smoothing.discounts[2])
        self._smoothing = smoothing

    def reply(self, request: packets.Entries) -> packets.Entries:
        """Return each slot with its three factors as int32 bits, or two zeros and its summed cost."""
        v, u, w, slots = request
        if w[0] >= FIRST_RARE_ID:
            word_terms = self._evidence(
                v, u, w, self._rare_bigrams, self._rare_words(w)
            )
            return np.vstack([slots, word_terms.view(np.int32)])
        weights = self._weights(v, u)
        is_wildcard = w == _WILDCARD_WORD
        word_terms = self._evidence(
            v, u, w, self._bigrams.kept, self._smoothing.common.value[w]
        )
        costs = _compute_token_costs(weights, word_terms)
        slot_costs = np.bincount(slots[~is_wildcard], costs[~is_wildcard]).astype(
            np.int64
        )
        nonzero_slots = np.flatnonzero(slot_costs)
        return np.hstack(
            [
                np.vstack(
                    [
                        nonzero_slots,
                        np.zeros((2, len(nonzero_slots)), np.int64),
                        slot_costs[nonzero_slots],
                    ]
                ),
                np.vstack([slots[is_wildcard], weights.view(np.int32)[:, is_wildcard]]),
            ]
        )

    def _weights(self, v: np.ndarray, u: np.ndarray) -> np.ndarray:
        scale, backoff = self._trigrams.shares(packets.names(v, u, 0))
        return np.array(
            [scale, *backoff * self._bigrams.shares(packets.names(v, 0, 0))], np.float32
        )

    def _evidence(
        self,
        v: np.ndarray,
        u: np.ndarray,
        w: np.ndarray,
        bigram_lookup: Callable,
        unigram_counts: np.ndarray,
    ) -> np.ndarray:
        trigram_counts = self._trigrams.kept(packets.names(v, u, w))
        bigram_counts = bigram_lookup(packets.names(v, 0, w))
        unigram_probs = unigram_counts * self._smoothing.scale + self._smoothing.floor
        return np.array([trigram_counts, bigram_counts, unigram_probs], np.float32)


def _compute_token_costs(weights: np.ndarray, word_terms: np.ndarray) -> np.ndarray:
    """Return each token's negative log probability, rounded to fixed-point units."""
    probs = np.einsum("ij,ij->j", weights, word_terms, dtype=np.float64)
    return np.rint(-np.log(probs) * _STEPS_PER_NAT)


def _apply_discounts(
    discounts: np.ndarray, entries: packets.Entries
) -> tuple[np.ndarray, ...]:
    """Return n-gram keys and discounted counts, then each context run's key, count and discount sum.

    Word shards never receive context lookups, so their runs are omitted.
    """
    v, u, w, values = entries
    counts = values.copy()
    discount_amounts = discounts[np.minimum(values, 3)]
    stat_indices = np.flatnonzero(w < BOUNDARY_ID)
    counts[stat_indices] *= np.maximum(w[stat_indices], 1)
    discount_amounts[stat_indices] = discounts[w[stat_indices]] * values[stat_indices]
    contexts = packets.names(v, u, 0)
    run_starts = packets.find_run_starts(contexts)
    is_common = w[run_starts] < FIRST_RARE_ID
    sums = (
        np.add.reduceat(amounts, run_starts)[is_common]
        for amounts in (counts, discount_amounts)
    )
    return (
        contexts + w,
        (counts - discount_amounts).astype(np.float32),
        contexts[run_starts[is_common]],
        *sums,
    )


def _build_lower_order_lookups(
    trigrams: Iterable[packets.Entries], discounts: dict[int, np.ndarray]
) -> tuple[Callable, Callable]:
    """Build discounted-count lookups for bigrams ending in a rare word, and for the rare words."""

    def build_lookup(keys: np.ndarray, order: int) -> Callable:
        run_starts = packets.find_run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        discounted_counts = (counts - discounts[order][np.minimum(counts, 3)]).astype(
            np.float32
        )
        return _make_lookup(keys[run_starts], discounted_counts, np.float32([0]))

    bigram_keys, unigram_keys = [], []
    for block in chain(trigrams, [packets.total([])]):
        v, _, w, _ = block[:, block[2] >= FIRST_RARE_ID]
        bigram_keys.append(packets.names(v, 0, w))
        unigram_keys.append(packets.names(0, 0, w))
    bigram_keys, unigram_keys = _concat_and_sort_columns(bigram_keys, unigram_keys)
    unigram_keys = np.sort(unigram_keys[packets.find_run_starts(bigram_keys)])
    return build_lookup(bigram_keys, 2), build_lookup(unigram_keys, 1)


def _concat_and_sort_columns(*columns: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate each column's chunks and sort by the first column. Clears the input lists."""
    sort_indices = np.argsort(np.concatenate(columns[0]), kind="stable")
    for chunks in columns:
        column = np.concatenate(chunks)
        chunks.clear()
        yield column[sort_indices]


def _make_lookup(keys: np.ndarray, values: np.ndarray, default: np.ndarray) -> Callable:
    """Build a binary-search lookup over sorted ``keys``, indexing the last axis of ``values``."""
    keys, values = np.append(keys, np.iinfo(np.int64).max), np.append(
        values, default, axis=-1
    )

    def lookup(query_keys: np.ndarray | int) -> np.ndarray:
        indices = np.searchsorted(keys, query_keys)
        return values.take(np.where(keys[indices] == query_keys, indices, -1), axis=-1)

    return lookup


def _iter_bounded_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
    )
    release_memory()


def _filter_packets(rows: pa.Table, mask: np.ndarray) -> Iterator[pa.BinaryScalar]:
    """Iterate over the packets selected by ``mask``, avoiding the copy an Arrow filter would make."""
    return compress(rows["packet"], mask)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _iter_bounded_batches(batches):
        words, counts = np.unique(tokenize(batch["text"]).hashes, return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _count_trigrams(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_bounded_batches(batches):
        yield layout.deal(packets.sum_by_key(layout.trigrams(batch["text"])[0]))


def _map_packets(
    df: DataFrame,
    func: Callable[[packets.Entries], pa.RecordBatch],
    schema: str = packets.SCHEMA,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: (
            func(packets.unpack(packet))
            for batch in batches
            for packet in batch["packet"]
        ),
        schema,
    )


def _reaggregate(
    df: DataFrame, transform: Callable, layout: Layout, order: int
) -> DataFrame:
    """Apply ``transform`` to the entries, then sum the resulting n-grams of ``order`` by key."""
    partial_sums = _map_packets(
        df, lambda entries: layout.deal(packets.sum_by_key(transform(entries)), order)
    )
    return packets.aggregate_packets(partial_sums)


def _continuation_counts(order: int, longer: packets.Entries) -> packets.Entries:
    """Drop each n-gram's first word, so that summing counts each suffix's distinct predecessors."""
    v, u, w, _ = longer
    return np.stack([v * (order == 2), np.zeros_like(u), w, np.ones_like(w)])


def _rare_follower_stats(rare: packets.Entries) -> packets.Entries:
    """Return per-context statistics on the rare words that follow it, keyed by reserved ids.

    Ids 1, 2 and 3 count the followers seen once, twice and three or more times. Id 0 counts the
    occurrences beyond the third.
    """
    v, u, _, counts = rare
    followers = np.stack([v, u, np.minimum(counts, 3), np.ones_like(v)])
    excess_counts = np.stack([v, u, np.zeros_like(v), counts - 3])
    return np.hstack([followers, excess_counts[:, counts > 3]])


def _union_orders(dfs_by_order: dict[int, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("order", lit(order)) for order, df in dfs_by_order.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def _estimate_discounts(dfs_by_order: dict[int, DataFrame]) -> dict[int, np.ndarray]:
    """Estimate discounts from the counts of counts 1-4, falling back to ``count / 2`` if too sparse."""

    def build_histogram(entries: packets.Entries) -> pa.RecordBatch:
        histogram = np.bincount(np.minimum(entries[3], 5), minlength=5)
        return pa.record_batch({"times": np.arange(1, 5), "ngrams": histogram[1:5]})

    histograms = {
        n: _map_packets(df, build_histogram, "times long, ngrams long")
        for n, df in dfs_by_order.items()
    }
    counts_of_counts = {order: np.zeros(5) for order in dfs_by_order}
    for order, count, n in (
        _union_orders(histograms).groupBy("order", "times").sum("ngrams").collect()
    ):
        counts_of_counts[order][count] = n

    def estimate(n: np.ndarray) -> np.ndarray:
        counts = np.arange(1, 4)
        if n[1:].all():
            estimated = (
                counts - (counts + 1) * n[1] / (n[1] + 2 * n[2]) * n[2:] / n[1:-1]
            )
            if (estimated > 0).all():
                return np.append(0, estimated)
        return np.append(0, counts / 2)

    return {order: estimate(n) for order, n in counts_of_counts.items()}


def _smoothing(
    unigrams: DataFrame, discounts: dict[int, np.ndarray], n_words: int
) -> Smoothing:
    """Build the smoothing parameters, collecting only common-word counts and rare-word statistics."""
    entries = packets.total(map(packets.unpack, unigrams.toArrow()["packet"]))
    unigram_table = _NgramTable([entries], discounts[1])
    scale, backoff = unigram_table.shares(0)
    ids = np.arange(entries[2].max(initial=BOUNDARY_ID) + 1)
    common_counts = unigrams.sparkSession.sparkContext.broadcast(
        unigram_table.kept(ids)
    )
    # The backoff mass is spread over the vocabulary plus the end-of-text and unknown-word tokens.
    return Smoothing(discounts, common_counts, scale, backoff / (n_words + 2))


def _estimate_tasks_per_shard(
    rows: DataFrame, layout: Layout, task_tokens: int, fraction: float = 0.02
) -> np.ndarray:
    """Estimate from a sample how many tasks (lanes) each shard needs. Does not affect results."""

    def count_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_bounded_batches(batches):
            shards = np.hstack(
                [*map(layout.shards, _build_lookup_keys(layout, batch["text"])[0])]
            )
            yield pa.record_batch(
                list(np.unique(shards, return_counts=True)), ["shard", "asked"]
            )

    lookup_counts = (
        rows.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_lookups, "shard long, asked long")
    )
    lanes = np.ones(len(layout.bounds) - 1, np.int64)
    for shard, n_lookups in lookup_counts.groupBy("shard").sum("asked").collect():
        lanes[shard] = math.ceil(n_lookups / fraction / task_tokens)
    return lanes


def _group_by_shard_task(rows: DataFrame, lanes: np.ndarray) -> GroupedData:
    """Assign each (shard, lane) pair its own task. Hash partitioning would collide and cause skew."""
    task_offsets = prefix_sums(lanes).tolist()
    lane_task = get(
        typed_literal(task_offsets, "array<long>"), col("shard").cast("int")
    ) + col("lane")
    task_id = pmod(coalesce(lane_task, xxhash64("batch")), lit(task_offsets[-1])).cast(
        "int"
    )
    partitioned_df = rows.withColumn("task", task_id).repartitionById(
        task_offsets[-1], "task"
    )
    return partitioned_df.groupBy("task", "shard", "lane")


def _build_lookup_keys(
    layout: Layout, texts: pa.Array
) -> tuple[list[packets.Entries], dict]:
    """Return the context-shard and word-shard lookups, and each text's total and rare token counts.

    An entry's value is the slot index for its response. There is one slot per text for its common
    words, then one per rare token for its weights, then one per rare token for its word terms.
    """
    context_keys, counts = layout.trigrams(texts)
    context_keys[3] = np.repeat(np.arange(len(texts)), counts)
    rare_indices = np.flatnonzero(context_keys[2] >= FIRST_RARE_ID)
    word_keys = context_keys.take(rare_indices, axis=1)
    token_counts = {
        "n": counts,
        "rare": np.bincount(word_keys[3], minlength=len(texts)),
    }
    context_keys[2, rare_indices] = _WILDCARD_WORD
    context_keys[3, rare_indices], word_keys[3] = np.split(
        len(texts) + np.arange(2 * len(rare_indices)), 2
    )
    return [context_keys, word_keys], token_counts


def _build_requests(
    layout: Layout, lanes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each batch's per-shard lookup requests and a manifest of its rows."""
    partition_id = TaskContext.get().partitionId()

    def build_batch_requests(batch_index: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        lookup_keys, token_counts = _build_lookup_keys(layout, batch["text"])
        shards, payloads = pa.concat_batches(map(layout.deal, lookup_keys)).columns
        manifest = pa.record_batch({"row": batch["row"], **token_counts})
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), manifest.schema
        ) as writer:
            writer.write(manifest)
        batch_id = partition_id << 32 | batch_index
        return pa.record_batch(
            {
                "shard": np.append(shards, _MANIFEST_TAG),
                "packet": pa.concat_arrays(
                    [payloads, pa.array([sink.getvalue().to_pybytes()])]
                ),
                "lane": np.append(
                    (partition_id + batch_index) % lanes[shards.to_numpy()] + 1,
                    batch_id,
                ),
                "batch": np.full(len(shards) + 1, batch_id),
            }
        )

    return (
        build_batch_requests(*indexed_batch)
        for indexed_batch in enumerate(_iter_bounded_batches(batches))
    )


def _serve_requests(smoothing: Smoothing, rows: pa.Table) -> pa.Table:
    """Return a response for each request to one shard. Manifest rows are passed through."""
    is_request = rows["order"].to_numpy() == _REQUEST_TAG
    if rows["shard"][0].as_py() == _MANIFEST_TAG:
        return rows.drop_columns(["order", "task"])
    responses = []
    if is_request.any():
        requests = map(packets.unpack, _filter_packets(rows, is_request))
        responses += map(packets.pack, map(_Shard(smoothing, rows).reply, requests))
        release_memory()
    routing_keys = rows.drop_columns(["packet", "order", "task"]).filter(is_request)
    return routing_keys.add_column(1, "packet", pa.array(responses, pa.binary()))


def _aggregate_responses(batch: pa.Table) -> pa.Table:
    is_manifest = batch["shard"].to_numpy() == _MANIFEST_TAG
    manifest = pa.ipc.open_stream(
        next(_filter_packets(batch, is_manifest)).as_py()
    ).read_next_batch()
    n_rows = len(manifest)
    rare_token_rows = np.repeat(np.arange(n_rows), manifest["rare"])
    slots = np.zeros((3, n_rows + 2 * len(rare_token_rows)), np.int64)
    for response in map(packets.unpack, _filter_packets(batch, ~is_manifest)):
        slots[:, response[0]] += response[1:]
    factors = np.hsplit(slots[:, n_rows:].astype(np.int32).view(np.float32), 2)
    costs = slots[2, :n_rows] + np.bincount(
        rare_token_rows, _compute_token_costs(*factors), n_rows
    )
    perplexity = np.exp(costs / _STEPS_PER_NAT / manifest["n"].to_numpy())
    passthrough_columns = dict(
        zip(manifest["row"].type.names, manifest["row"].flatten(), strict=True)
    )
    return pa.table(
        {**passthrough_columns, "n_tokens": manifest["n"], "perplexity": perplexity}
    )
