"""Compare graph measures across label classes, connected components and subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.labels import is_labeled, is_fraud, is_normal, label_class
from kinwatch.graph.components import components_from_edges, with_components
from kinwatch.graph.degrees import degrees
from kinwatch.graph.features import compute_graph_measures
from kinwatch.graph.model import Graph
from kinwatch.graph.pagerank import compute_pagerank
from kinwatch.operators.distributions import exact_summary
from kinwatch.operators.ordering import top_n_per_group
from kinwatch.session import run_concurrently
from kinwatch.sources.scratch import Snapshot


def top_pagerank_by_class(graph: Graph, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` nodes per label class, ranked by PageRank at six decimals."""
    classes = graph.nodes.select("node_id", label_class().alias("label_class"))
    node_measures = compute_pagerank(graph).add_to(degrees(graph, graph.links.rows))
    order_by = [F.round("pagerank", 6).desc(), "node_id"]
    top_nodes = top_n_per_group(
        node_measures.join(classes, "node_id"), ["label_class"], order_by, limit
    )
    return top_nodes.select("label_class", "place", "node_id", "pagerank", "in_degree")


def measures_by_class(graph: Graph) -> DataFrame:
    """Return each graph measure's mean, median, 99th percentile and maximum per label class."""
    measure_cols = ["pagerank", "in_degree", "out_degree", "degree", "component_size"]
    classes = graph.nodes.select("node_id", label_class().alias("label_class"))
    node_measures = compute_graph_measures(graph).join(classes, "node_id")
    unpivoted = node_measures.unpivot("label_class", measure_cols, "measure", "value")
    summary = exact_summary(unpivoted, ["label_class", "measure"], "value")
    return summary.withColumnRenamed("n_values", "n_nodes")


def summarize_fraud_components(graph: Graph) -> DataFrame:
    """Return size, label counts and highest-degree node of each multi-node component with fraud."""
    links = graph.links
    members = (
        degrees(graph, links.rows)
        .join(components_from_edges(links.rows, links.n_rows), "node_id")
        .join(graph.nodes.select("node_id", "label"), "node_id")
    )
    component_stats = members.groupBy("component").agg(
        F.count("*").alias("n_nodes"),
        F.sum("out_degree").alias("n_edges"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.count_if(is_normal()).alias("n_normal"),
        F.count_if(~is_labeled()).alias("n_background"),
        F.try_divide(F.count_if(is_fraud()), F.count_if(is_labeled())).alias(
            "fraud_rate"
        ),
        F.min_by("node_id", F.struct(-F.col("degree"), "node_id")).alias("hub_node_id"),
    )
    return component_stats.filter("n_fraud > 0")


def summarize_graph(graph: Graph) -> DataFrame:
    """Return a single-row summary of a graph's size, connectivity and fraud rate."""
    links = graph.links
    members = with_components(
        degrees(graph, links.rows), components_from_edges(links.rows, links.n_rows)
    )
    return members.join(graph.nodes.select("node_id", "label"), "node_id").agg(
        F.count("*").alias("n_nodes"),
        F.zeroifnull(F.sum("out_degree")).alias("n_edges"),
        F.avg("degree").alias("mean_degree"),
        F.expr("avg(int(degree = 0)) AS isolated_share"),
        F.expr("count_if(node_id = component) AS n_components"),
        F.max("component_size").alias("largest_component"),
        F.avg(F.when(is_labeled(), F.col("label"))).alias("fraud_rate"),
    )


def compare_with_sample(graph: Graph, sampled_ids: DataFrame) -> DataFrame:
    """Summarize the full graph ('whole') and the subgraph induced by ``sampled_ids`` ('sample').

    An edge is kept only if both endpoints are sampled, so sampling 10% of the users keeps about 1%
    of the edges, and graph features computed on the sample are less informative.
    """
    sampled_nodes = graph.nodes.select("node_id", "label").join(
        sampled_ids, "node_id", "semi"
    )
    subgraph = Graph(Snapshot(sampled_nodes).rows, graph.links.rows)
    full_summary, sample_summary = run_concurrently(
        graph.spark, lambda: summarize_graph(graph), lambda: summarize_graph(subgraph)
    )
    return full_summary.selectExpr("'whole' AS scope", "*").union(
        sample_summary.selectExpr("'sample'", "*")
    )


def compare_with_labeled_subgraph(graph: Graph) -> DataFrame:
    """Return each labeled node's measures in the full graph and labeled subgraph (``sub_*``)."""
    measure_cols = ["degree", "component_size", "pagerank"]
    labeled_nodes = graph.nodes.filter(is_labeled()).select("node_id", "label")
    subgraph = Graph(labeled_nodes, graph.links.rows)
    full_measures, sub_measures = run_concurrently(
        graph.spark,
        lambda: compute_graph_measures(graph),
        lambda: compute_graph_measures(subgraph),
    )
    sub_measures = sub_measures.select(
        "node_id", *(F.col(name).alias(f"sub_{name}") for name in measure_cols)
    )
    return labeled_nodes.join(
        full_measures.select("node_id", *measure_cols), "node_id"
    ).join(sub_measures, "node_id")
