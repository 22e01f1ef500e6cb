"""Integrity checks across the nodes, contacts and masks tables, run before any analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.labels import BACKGROUND, is_labeled
from kinwatch.graph.model import NULL_END, STORED, UNKNOWN_END, Graph
from kinwatch.session import bind_to_session
from kinwatch.sources.scratch import Snapshot

N_EDGE_TYPES = 12

# Contribution to each metric from a (src, dst) pair with n_rows contact rows.
_CONTACT_COUNTS = {
    "n_edges": "if(is_edge, n_rows, 0)",
    "null_end": f"if(status = '{NULL_END}', n_rows, 0)",
    "unknown_end": f"if(status = '{UNKNOWN_END}', n_rows, 0)",
    "loops": "if(is_edge AND src = dst, n_rows, 0)",
    "parallel_edges": "if(is_edge, n_rows - 1, 0)",
    "bad_type": "if(is_edge, n_rows - n_well_typed, 0)",
}


def report(graph: Graph, masks: DataFrame) -> DataFrame:
    """Return one row with the graph's size and a count of each type of integrity issue."""
    return bind_to_session(
        graph.spark, Snapshot(_count_mismatches(graph.in_small_tasks(), masks)).rows
    )


def _count_mismatches(graph: Graph, masks: DataFrame) -> DataFrame:
    """Count integrity issues by unioning the three tables and aggregating once by node id."""
    mask_nodes = masks.groupBy("node_id").agg(
        F.expr("min(split) <> max(split) AS several")
    )
    combined = (
        graph.nodes.selectExpr("node_id", "label", "true AS as_node")
        .unionByName(_contact_endpoint_counts(graph), allowMissingColumns=True)
        .unionByName(mask_nodes, allowMissingColumns=True)
    )
    node_stats = combined.groupBy("node_id").agg(
        F.expr("max(label) AS label"),
        F.expr("count(as_node) > 0 AS is_node"),
        F.expr("count_if(is_edge) > 0 AS has_edge"),
        F.expr("count(several) > 0 AS is_listed"),
        F.expr("bool_or(several) AS in_several_lists"),
        *(F.sum(name).alias(name) for name in _CONTACT_COUNTS),
    )
    is_node = F.col("is_node")
    in_mask = F.col("is_listed")
    has_invalid_label = ~is_labeled() & ~F.col("label").eqNullSafe(BACKGROUND)
    return node_stats.agg(
        F.count_if(is_node).alias("n_nodes"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _CONTACT_COUNTS),
        F.count_if(is_node & ~F.col("has_edge")).alias("isolated"),
        F.count_if(is_node & has_invalid_label).alias("bad_label"),
        F.count_if(~is_node & in_mask).alias("unknown_masked"),
        F.count_if(is_node & F.col("in_several_lists")).alias("multi_masked"),
        F.count_if(is_node & in_mask & ~is_labeled()).alias("masked_unlabelled"),
        F.count_if(~in_mask & is_labeled()).alias("labelled_unmasked"),
    )


def _contact_endpoint_counts(graph: Graph) -> DataFrame:
    """Return a row per endpoint of each distinct contact, with counts attributed to src only."""
    pairs = graph.contacts.groupBy("src", "dst").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("edge_type").between(0, N_EDGE_TYPES - 1)).alias(
            "n_well_typed"
        ),
    )
    endpoints = graph.with_status(pairs).selectExpr(
        "*",
        f"status = '{STORED}' AS is_edge",
        "posexplode(array(src, dst)) AS (side, node_id)",
    )
    counts = [
        f"if(side = 0, {expr}, 0) AS {name}" for name, expr in _CONTACT_COUNTS.items()
    ]
    return endpoints.selectExpr("node_id", "is_edge", *counts)
