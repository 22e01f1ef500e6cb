"""Triangle enumeration and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.graph.model import Graph
from kinwatch.graph.neighborhoods import neighbor_counts
from kinwatch.sources.scratch import Snapshot


def find_triangles(graph: Graph, degrees: DataFrame) -> DataFrame:
    """Return each triangle once as vertices ``a``, ``b``, ``c``; ``degrees`` has ``n_neighbors``.

    Every edge is oriented toward its higher-degree endpoint. With m edges, this bounds each node's
    out-degree by sqrt(2m) and leaves hubs with almost no outgoing edges, so the adjacency lists
    being intersected stay short regardless of degree skew.
    """
    keep_direction = F.col("src_n_neighbors") <= F.col("dst_n_neighbors")
    oriented = graph.attach_both(graph.pairs.rows, degrees).select(
        F.when(keep_direction, F.col("src")).otherwise(F.col("dst")).alias("node_id"),
        F.when(keep_direction, F.col("dst")).otherwise(F.col("src")).alias("target"),
    )
    adjacency = Snapshot(
        oriented.groupBy("node_id").agg(F.collect_list("target").alias("targets"))
    ).rows
    candidate_edges = adjacency.filter(F.size("targets") > 1).selectExpr(
        "node_id AS a", "targets AS a_targets", "explode(targets) AS b"
    )
    third_vertex = F.explode(F.array_intersect("a_targets", "targets")).alias("c")
    return graph.attach(candidate_edges, adjacency, "b").select("a", "b", third_vertex)


def local_clustering(graph: Graph) -> DataFrame:
    """Compute every node's degree, triangle count and local clustering coefficient."""
    degrees = Snapshot(neighbor_counts(graph)).rows
    vertices = find_triangles(graph, degrees).selectExpr(
        "explode(array(a, b, c)) AS node_id", "1 AS triangles"
    )
    totals = graph.totals(degrees.unionByName(vertices, allowMissingColumns=True))
    max_triangles = F.col("n_neighbors") / 2 * (F.col("n_neighbors") - 1)
    return totals.withColumn(
        "clustering", F.zeroifnull(F.try_divide("triangles", max_triangles))
    )
