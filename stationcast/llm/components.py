"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.salting import join_salted, salt, collect_salts
from stationcast.llm.storage import ScratchDir


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, its component's smallest node.

    Roots themselves are omitted. Nodes may be of any orderable type, and the input may contain
    duplicate edges, reversed edges and self-loops. The number of iterations is logarithmic in the
    component size. No step collects an adjacency list, so nodes may have any degree.
    """
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = scratch.store(input_edges.where("a != b").select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "other")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of each node and its neighbours."""
    edges = edges.select("*", salt("other"))
    min_neighbour = F.least(F.min("other"), "node").alias("smallest")
    return join_salted(
        edges, edges.groupBy("node").agg(min_neighbour, collect_salts()), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrise_edges(edges)).where("other > node")
    return larger.select(
        F.col("other").alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    smaller = _with_min_neighbour(edges.toDF("node", "other"))
    return smaller.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("other") < F.col("node")).alias("has_smaller"),
        )
    )
    return degrees.where("has_smaller and degree > 1").count() == 0
