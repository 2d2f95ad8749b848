"""Measure how term distributions diverge between sources of the same language.

Each source is represented by its smoothed share of each term in the language's vocabulary, stored
as integer parts per billion so that all arithmetic is exact. The distance between two sources is
the L1 distance between their shares, which is twice the total variation distance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from pulsecard.llm.lexing import batch_with_constants
from pulsecard.llm.term_counts import TermCounts
from pulsecard.operators.joins import broadcast_if_small

SCALE = 10**9
SMOOTHING = 5
TOP_TERMS = 50

# Approximate sources per tile and terms per band. Each task compares two tiles on one band.
_TILE_SOURCES = 64
_BAND_TERMS = 512


def audit_sources(
    terms: TermCounts, smoothing: int = SMOOTHING, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return two rankings (``item``, ``value``, ``rank``) for each ``lang`` and ``source``.

    Rows whose ``part`` is ``pair`` hold all results of :func:`compute_source_distances`, and rows
    whose ``part`` is ``term`` hold the top results of :func:`find_overrepresented_terms`. Ranks
    start at 1 and follow descending value, with ties broken by the item's UTF-8 order. A language
    with a single source has no pairs, and one with an empty vocabulary has distances of 0. The
    result is empty if there are no groups.
    """
    rank_window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")

    def with_rank(rows: DataFrame, part: str) -> DataFrame:
        rank = row_number().over(rank_window).alias("rank")
        rows = rows.toDF("lang", "source", "item", "value")
        return rows.select(
            "lang", "source", lit(part).alias("part"), "item", "value", rank
        )

    # Spark pushes the rank limit down into each task before the shuffle.
    top_terms_df = with_rank(
        find_overrepresented_terms(terms, smoothing), "term"
    ).where(col("rank") <= top_terms)
    return with_rank(compute_source_distances(terms, smoothing), "pair").union(
        top_terms_df
    )


def find_overrepresented_terms(
    terms: TermCounts, smoothing: int = SMOOTHING
) -> DataFrame:
    """Return each source's terms whose share exceeds the language-wide share, with the ``excess``."""
    totals_df = terms.groups.groupBy("lang", "terms").agg(F.sum("total").alias("total"))
    baseline_df = (
        terms.counts.groupBy("lang", "term")
        .agg(F.sum("count").alias("count"))
        .join(broadcast_if_small(totals_df), "lang")
        .select("lang", "term", share(col("count"), smoothing).alias("usual"))
    )
    excess = share(col("count"), smoothing) - col("usual")
    return (
        terms.counts.join(baseline_df.hint("merge"), ["lang", "term"])
        .join(broadcast_if_small(terms.groups), ["lang", "source"])
        .select("lang", "source", "term", excess.alias("excess"))
        .where(col("excess") > 0)
    )


def compute_source_distances(
    terms: TermCounts, smoothing: int = SMOOTHING
) -> DataFrame:
    """Compute the ``distance`` from each ``source`` to every ``other`` source in its ``lang``.

    The output is quadratic in the number of sources, so this suits thousands of them, not millions.
    """
    tiles_df = terms.groups.groupBy("lang").agg(
        ceil(F.count("*") / _TILE_SOURCES).alias("tiles")
    )
    groups_df = terms.groups.withColumn("bands", floor(col("terms") / _BAND_TERMS) + 1)
    observed_df = terms.counts.join(broadcast_if_small(groups_df), ["lang", "source"])
    observed_df = observed_df.withColumn("band", pmod(xxhash64("term"), "bands"))
    # In each band, a row with a null term carries the source's smoothed share for unseen terms.
    unseen_df = groups_df.withColumns(
        {"count": lit(0), "band": _explode_range("bands")}
    )
    tile = pmod(xxhash64("source"), "tiles")
    other_tile = col("facing")
    return (
        observed_df.unionByName(unseen_df, allowMissingColumns=True)
        .join(broadcast_if_small(tiles_df), "lang")
        .withColumns(
            {"share": share(col("count"), smoothing), "facing": _explode_range("tiles")}
        )
        .select(
            *("lang", "band", "source", "term", "share", "terms"),
            tile.alias("tile"),
            least(tile, other_tile).alias("low"),
            greatest(tile, other_tile).alias("high"),
        )
        .groupBy("lang", "band", "low", "high")
        .applyInArrow(
            _compute_partial_distances,
            "lang string, source string, other string, distance long",
        )
        .groupBy("lang", "source", "other")
        .agg(F.sum("distance").alias("distance"))
    )


def share(count: Column, smoothing: int) -> Column:
    """Return a count's additively smoothed share of ``total``, in parts per billion (at least 1).

    The row's ``terms`` column gives the vocabulary size.
    """
    numerator = (count.cast("decimal(19,0)") + smoothing) * SCALE
    denominator = col("total").cast("decimal(19,0)") + col("terms") * smoothing
    return call_function("div", numerator, greatest(denominator, lit(1))) + 1


def _explode_range(column: str) -> Column:
    return explode(sequence(lit(0), col(column) - 1))


def _compute_partial_distances(rows: pa.Table) -> pa.Table:
    """Compute one band's contribution to the source distances across two tiles, or within one.

    The first band counts every vocabulary term as unseen in both sources, and each band then
    corrects for the terms it contains.
    """
    (first_row,) = rows[:1].to_pylist()
    sources, terms = (
        rows[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    source_idx = sources.indices.to_numpy()
    term_idx = terms.indices.fill_null(-1).to_numpy()
    shares = np.zeros((len(sources.dictionary), len(terms.dictionary) + 1), np.int64)
    shares[source_idx, term_idx] = rows["share"].to_numpy()
    shares = np.maximum(shares, shares[:, -1:])
    tile_ids = np.zeros(len(shares), np.int64)
    tile_ids[source_idx] = rows["tile"].to_numpy()

    weights = np.ones(shares.shape[1], np.int64)
    weights[-1] = first_row["terms"] * (first_row["band"] == 0) - len(terms.dictionary)
    distances = np.array(
        [np.abs(shares - source_shares) @ weights for source_shares in shares]
    )
    pair_mask = (tile_ids[:, None] != tile_ids) | (
        first_row["low"] == first_row["high"]
    )
    left, right = np.nonzero(pair_mask & ~np.eye(len(shares), dtype=bool))
    source_names = sources.dictionary
    pairs = {"source": source_names.take(left), "other": source_names.take(right)}
    return pa.table(
        batch_with_constants(
            {"lang": first_row["lang"]}, **pairs, distance=distances[left, right]
        )
    )
