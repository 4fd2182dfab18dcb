"""Distributed connected components for graphs of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from snaplake.operators.skew import splittable_join
from snaplake.workspace import materialize


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each `node` with an edge to another node to its `component`, labelled by its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration halves path lengths and never increases the edge
    count. Neighbours are aggregated rather than collected, so high-degree nodes need no special
    handling.
    """
    links = edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    links = materialize(links.filter(col("high") != col("low")).distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    roots = links.select("low", "low").distinct()
    return links.union(roots).toDF("node", "component")


def _min_neighbours(links: DataFrame, node_column: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = splittable_join(links, _min_neighbours(links, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = splittable_join(links, _min_neighbours(links, "high"), ["high"])
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    endpoints = links.select(posexplode(array("high", "low")).alias("end", "node"))
    node_stats = endpoints.groupBy("node").agg(
        bool_or(col("end") == 0).alias("has_lesser"), count("*").alias("degree")
    )
    return node_stats.filter(col("has_lesser") & (col("degree") > 1)).isEmpty()
