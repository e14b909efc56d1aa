"""Graph algorithms that resolve paths of any length in a logarithmic number of joins.

Each iteration is checkpointed to shared storage. This truncates the lineage, so losing an
executor reruns one iteration rather than the whole computation.
"""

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
    lit,
    posexplode,
    struct,
    when,
)

from apronlake.operators.frames import join_lookup
from apronlake.sources.scratch import IterationStore


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Add the terminal node (``end``) and distance (``hops``) to each ``(node, successor)`` edge.

    Requires an acyclic graph with at most one successor per node. Uses pointer jumping: each
    iteration joins an unresolved path to the path starting at its end, doubling its length.
    """
    store = IterationStore(edges.sparkSession, "chains")
    is_unresolved = col("_open")
    paths = store.save(
        edges.withColumns({"end": col("successor"), "hops": lit(1), "_open": lit(True)})
    )
    while not paths.filter(is_unresolved).isEmpty():
        next_paths = paths.select(
            col("node").alias("end"), struct("end", "hops", "_open").alias("onward")
        )
        extended = join_lookup(
            paths.filter(is_unresolved), next_paths, ["end"], "left"
        ).select(
            *edges.columns,
            coalesce("onward.end", "end").alias("end"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward._open", lit(False)).alias("_open"),
        )
        paths = store.save(paths.filter(~is_unresolved).unionByName(extended))
    return paths.drop("_open")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``(node, other)`` edges with its smallest reachable node.

    Returns ``(node, component)`` for all nodes except the smallest in each component. The algorithm
    alternates large-star and small-star steps until the graph is a star forest (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014); the number of edges never grows.
    """
    store = IterationStore(edges.sparkSession, "components")
    directed_edges = store.save(_orient_edges(edges).distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = store.save(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("other", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger ``node`` to the smaller ``other``."""
    return edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "other")
    return join_lookup(edges, min_neighbours, ["other"], "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        join_lookup(edges, _get_min_neighbours(edges), ["node"])
        .select(source_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("side") == 0).alias("points_down")
    )
    return degrees.filter(col("points_down") & (col("edges") > 1)).isEmpty()
