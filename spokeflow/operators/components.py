"""Compute connected components by alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, regardless of its diameter, and the edge count never increases.
A node's neighbours are only aggregated to their minimum, never collected into a list.
"""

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

from spokeflow.operators.joins import lookup_join
from spokeflow.sinks.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with the minimum ID of its component as `parent`.

    Root nodes, which have the minimum ID themselves, are omitted.
    """
    id_columns = input_edges.columns
    directed_edges = input_edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("parent")
    )
    edges = materialize(directed_edges.filter("node != parent").distinct())
    while not is_forest_of_stars(edges):
        edges = materialize(star_round(edges))
    return edges


def star_round(edges: DataFrame) -> DataFrame:
    """Run one iteration over edges from `node` to a smaller `parent`, shortening paths while preserving components."""
    return _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, min_parents, "parent").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its smaller neighbours, to the smallest of them."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    node_states = endpoints.groupBy("id").agg(
        ((F.max("is_child") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return node_states.filter("unsettled").isEmpty()
