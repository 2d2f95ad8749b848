"""Connected components for graphs of any size and shape.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length,
the edge count never increases, and a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from pulsecard.operators.joins import join_skewed
from pulsecard.sources.scratch import materialize, temporary_tables


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node id.

    Args:
        raw_edges: Two integer columns; each row is an undirected edge.
    """
    cols = raw_edges.columns
    edges = raw_edges.select(
        greatest(*cols).alias("node"), least(*cols).alias("parent")
    )
    with temporary_tables(raw_edges.sparkSession, "edges") as checkpoint:
        edges = checkpoint(edges.where(col("node") != col("parent")).distinct())
        while not _is_forest_of_stars(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        members = edges.select(explode(array("node", "parent")), "parent").distinct()
        return materialize(members.toDF("node", "component"), "components")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return (
        join_skewed(edges, grandparents, "parent", "left")
        .select("node", coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and reattach its other parents to that one."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        join_skewed(edges, _get_min_parents(edges), "node")
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = array(
        struct("node", lit(True).alias("is_child")),
        struct(col("parent").alias("node"), lit(False).alias("is_child")),
    )
    return (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg((bool_or("is_child") & (count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
