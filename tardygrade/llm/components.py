"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count. Each is an aggregation followed by a join with its
materialized result, so high-degree nodes are handled by map-side aggregation and adaptive skew
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tardygrade.llm.tasks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (node, root) to the smallest node in its connected component.

    That smallest node is the component's root and has no row of its own.
    """
    edges = materialize(_orient_edges(edges), "links")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "links")
        edges = materialize(_small_star(edges), "links")
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.select(*endpoints).filter("node > root").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest-links"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").count() == 0
