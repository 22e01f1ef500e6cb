"""Compute the five graph features for each user and join them into the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.features import GRAPH_INPUTS
from kinwatch.functions.labels import is_labeled
from kinwatch.graph.flow import flow_along
from kinwatch.graph.giant import compute_component_vectors
from kinwatch.graph.model import CountedRows, Graph
from kinwatch.graph.pagerank import compute_partitioned_pagerank

_SCRATCH_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def compute_graph_measures(graph: Graph) -> DataFrame:
    """Compute each node's component, component size, PageRank and degrees.

    The edges are partitioned once for all measures, which are colocated in each node's block.
    """
    with flow_along(
        *graph.links, CountedRows(graph.ids, graph.n_nodes), _SCRATCH_COMPRESSION_CONF
    ) as partitioned:
        components = compute_component_vectors(graph.spark, partitioned)
        extra_columns = ("n_in", "n_out", "component", "component_size")
        ranks = compute_partitioned_pagerank(
            graph, partitioned, groups=components, beside=extra_columns
        )
        components.discard()
    # A null id belongs to no block, so add it back as an isolated node.
    null_ids = graph.ids.filter("node_id IS NULL").distinct()
    return null_ids.unionByName(ranks.inflows, allowMissingColumns=True).select(
        "node_id",
        F.expr("zeroifnull(n_in) AS in_degree"),
        F.expr("zeroifnull(n_out) AS out_degree"),
        F.expr("zeroifnull(n_in + n_out) AS degree"),
        "component",
        F.expr("coalesce(component_size, 1) AS component_size"),
        ranks.rank.alias("pagerank"),
    )


def graph_features(graph: Graph) -> DataFrame:
    """Build the graph feature table: one row per node, regardless of label, with no nulls."""
    return compute_graph_measures(graph).select("node_id", *GRAPH_INPUTS)


def with_graph_features(nodes: DataFrame, features: DataFrame) -> DataFrame:
    """Join the graph feature columns to ``nodes`` on ``node_id``."""
    return nodes.join(features.select("node_id", *GRAPH_INPUTS), "node_id")


def merged_features(nodes: DataFrame, features: DataFrame) -> DataFrame:
    """Build the wide training table. Background users affect the features but are dropped here."""
    return with_graph_features(nodes.filter(is_labeled()), features)
