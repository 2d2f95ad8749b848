"""Respondent segmentation using k-means on the mean rating of each section.

Surveys are aggregated into distinct points weighted by count, and each iteration is one Spark
aggregation over those points. MLlib's k-means is not used because it does not accept initial
centroids, and quantile initialization guarantees a result no worse than plain quantile binning.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_min, array_position, col, lit

from pulsecard.functions.literals import typed_literal
from pulsecard.operators.classes import cached
from pulsecard.operators.tallies import row_count
from pulsecard.plans.surveys import section_mean_columns, survey_wide_table
from pulsecard.sources.scratch import materialize
from pulsecard.sources.warehouse import WarehouseSource, Warehouse

PROFILE_SECTIONS = ("arrival", "nurses", "doctors")

_MAX_ITERATIONS = 300


def respondent_segments(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    sections: Sequence[str] = PROFILE_SECTIONS,
    profiles: int = 4,
) -> DataFrame:
    """Cluster the surveys that rated every section into segments, numbered by ascending rating."""
    warehouse = Warehouse.open(spark, source)
    section_means = survey_wide_table(spark, warehouse).select(
        "survey_id", *section_mean_columns(warehouse.program, sections)
    )
    surveys = materialize(section_means.dropna(), "section-means")
    if surveys.isEmpty():
        return surveys.withColumn("segment", lit(1))
    points = surveys.groupBy(array(*sections).alias("point")).agg(row_count("weight"))
    with cached(materialize(points, "points")) as points:
        centroids = fit_centroids(points, profiles)
    distances = _squared_distances(
        array(*sections), centroids[np.argsort(centroids.sum(axis=1))]
    )
    return surveys.withColumn("segment", _nearest_centroid(distances))


def fit_centroids(points: DataFrame, k: int) -> np.ndarray:
    """Run Lloyd's algorithm on a non-empty DataFrame of distinct ``point`` and ``weight`` rows.

    An empty cluster is reinitialized at the point farthest from its nearest centroid.
    """
    sample = np.array([row.point for row in points.take(k + 1)])
    if len(sample) <= k:
        return sample
    point, weight = col("point"), col("weight")
    weighted_mean = array(
        *(F.sum(weight * point[dim]) / F.sum(weight) for dim in range(sample.shape[1]))
    )
    centroids = _init_centroids_by_quantile(points, weighted_mean, k)
    for _ in range(_MAX_ITERATIONS):
        distances_df = points.withColumn(
            "distances", _squared_distances(point, centroids)
        )
        clusters = (
            distances_df.groupBy(_nearest_centroid(col("distances")))
            .agg(weighted_mean)
            .collect()
        )
        new_centroids = centroids.copy()
        for segment, centroid in clusters:
            new_centroids[segment - 1] = centroid
        if empty_clusters := set(range(k)) - {segment - 1 for segment, _ in clusters}:
            farthest_row = distances_df.orderBy(
                array_min("distances").desc(), point
            ).first()
            new_centroids[min(empty_clusters)] = farthest_row.point
        elif np.allclose(new_centroids, centroids, rtol=0, atol=1e-12):
            break
        centroids = new_centroids
    return centroids


def _squared_distances(point: Column, centroids: np.ndarray) -> Column:
    centroids_lit, (k, num_dims) = (
        typed_literal(centroids.tolist(), "array<array<double>>"),
        centroids.shape,
    )
    return array(
        *(
            sum((point[dim] - centroids_lit[i][dim]) ** 2 for dim in range(num_dims))
            for i in range(k)
        )
    )


def _nearest_centroid(distances: Column) -> Column:
    return array_position(distances, array_min(distances)).cast("int")


def _init_centroids_by_quantile(
    points: DataFrame, weighted_mean: Column, k: int
) -> np.ndarray:
    """Return the means of ``k`` equal-weight bins by total rating, splitting ties across bins.

    The collect is small: each coordinate is a mean of a few ratings, so there are only a few
    hundred distinct totals regardless of the number of points.
    """
    total = F.round(aggregate("point", lit(0.0), lambda acc, x: acc + x), 6)
    _, weights, means = zip(
        *sorted(points.groupBy(total).agg(F.sum("weight"), weighted_mean).collect())
    )
    cum_weights = np.cumsum(weights)
    bin_edges = np.linspace(0, cum_weights[-1], k + 1)[:, None]
    bin_weights = np.diff(
        np.clip(bin_edges, cum_weights - weights, cum_weights), axis=0
    )
    return bin_weights @ np.array(means) / bin_weights.sum(axis=1, keepdims=True)
