"""One-hop and two-hop neighborhood features for each user.

Pairs of users that share a contact are never enumerated. Counts or sketches are aggregated per
contact and joined back to its edges, so the cost is linear in a contact's degree, not quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.features import (
    PROFILE_WIDTH,
    has_valid_profile,
    profile_column_exprs,
    profile_input_names,
)
from kinwatch.functions.labels import is_labeled, is_fraud
from kinwatch.graph.model import Graph, symmetrize_edges
from kinwatch.operators.joins import get_broadcast_threshold
from kinwatch.session import run_concurrently, bind_to_session
from kinwatch.sources.scratch import Snapshot

EXPOSURE_INPUTS = ("n_known", "n_fraud", "n_links", "n_fraud_links")

# Above this degree, a node's sketch is too large to shuffle once per neighbor.
_MAX_SHUFFLED_NEIGHBORS = 64
# Merge sketches with a streaming sort aggregate over already sorted rows; a hash aggregate would
# fall back to sorting every copy of the sketches.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": False}


def neighbor_counts(graph: Graph) -> DataFrame:
    """Count the distinct neighbors of every node."""
    endpoints = graph.pairs.rows.selectExpr(
        "explode(array(src, dst)) AS node_id", "1 AS n_neighbors"
    )
    return graph.totals(endpoints)


def fraud_exposure(graph: Graph, known_labels: DataFrame) -> DataFrame:
    """Count each node's labeled and fraudulent neighbors according to ``known_labels``."""
    edges = symmetrize_edges(graph.pairs.rows)
    labeled_edges = graph.attach(
        edges, known_labels.select("node_id", "label"), "src", "left"
    )
    counts = labeled_edges.select(
        F.col("dst").alias("node_id"),
        F.lit(1).alias("n_neighbors"),
        F.isnotnull("label").cast("int").alias("n_known"),
        is_fraud().cast("int").alias("n_fraud"),
    )
    return graph.totals(counts).withColumn(
        "fraud_share", F.try_divide("n_fraud", "n_known")
    )


def fraud_rate_by_exposure(
    graph: Graph, known_labels: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute the fraud rate of ``holdout`` users by the worst known label among their neighbors.

    The rates indicate whether neighbor labels are worth adding to the model.
    """
    exposure = (
        F.when(F.col("n_fraud") > 0, "fraud_neighbor")
        .when(F.col("n_known") > 0, "normal_neighbors")
        .otherwise("no_known_neighbor")
    )
    joined = fraud_exposure(graph, known_labels).join(
        holdout.filter(is_labeled()), "node_id"
    )
    return joined.groupBy("split", exposure.alias("exposure")).agg(
        F.count("*").alias("n_nodes"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.avg("label").alias("fraud_rate"),
    )


def shared_contacts(graph: Graph, fraud_nodes: DataFrame) -> DataFrame:
    """Count how often each node's contacts are listed by other nodes and other ``fraud_nodes``."""
    edges = graph.between_nodes(
        graph.contacts.filter("src <> dst").select("src", "dst").distinct()
    )
    joined = graph.attach(
        edges, fraud_nodes.select("node_id", F.lit(1).alias("fraud")), "src", "left"
    )
    flagged_edges = Snapshot(joined.fillna({"fraud": 0})).rows
    in_degrees = flagged_edges.groupBy(F.col("dst").alias("node_id")).agg(
        F.count("*").alias("n_namers"), F.sum("fraud").alias("n_fraud_namers")
    )
    return graph.totals(
        graph.attach(flagged_edges, in_degrees, "dst").selectExpr(
            "src AS node_id",
            "1 AS n_contacts",
            "int(n_namers > 1) AS n_shared",
            "n_namers - 1 AS n_links",
            "n_fraud_namers - fraud AS n_fraud_links",
        )
    )


def exposure_features(graph: Graph, known_labels: DataFrame) -> DataFrame:
    """Compute each node's ``EXPOSURE_INPUTS`` from other users' labels, never from its own."""
    exposure, shared_counts = run_concurrently(
        graph.spark,
        lambda: fraud_exposure(graph, known_labels),
        lambda: shared_contacts(graph, known_labels.filter(is_fraud())),
    )
    return exposure.join(shared_counts, "node_id").select("node_id", *EXPOSURE_INPUTS)


def feature_means(graph: Graph, width: int = PROFILE_WIDTH) -> DataFrame:
    """Average the profile features of each node's neighbors, ignoring invalid profiles."""
    profiles = graph.nodes.filter(has_valid_profile(width))
    profiles = profiles.selectExpr("node_id", *profile_column_exprs(width))
    neighbor_profiles = graph.attach(
        symmetrize_edges(graph.pairs.rows), profiles, "src"
    )
    # Sums that share one count shuffle half as many bytes as separate averages.
    mean_exprs = ", ".join(
        f"sum({name}) / count(*)" for name in profile_input_names(width)
    )
    return neighbor_profiles.groupBy(F.expr("dst AS node_id")).agg(
        F.expr("count(*) AS n_neighbors"),
        F.expr(f"array({mean_exprs}) AS mean_features"),
    )


def estimate_two_hop_reach(graph: Graph, precision: int = 12) -> DataFrame:
    """Estimate the number of other nodes within two hops of each node.

    Each node's neighbors go into a HyperLogLog sketch of ``2 ** precision`` registers (1.6 percent
    standard error at 12, nearly exact for small sets), and each node merges its own sketch with
    those of its neighbors. The large sketches of high-degree nodes are broadcast, up to the
    session's broadcast threshold; the rest are joined to the edges and shuffled.
    """
    spark = graph.spark
    graph = graph.in_small_tasks(_SORT_AGGREGATE_CONF)
    edges = symmetrize_edges(graph.pairs.rows)
    sketches = Snapshot(
        edges.groupBy(F.col("src").alias("node_id")).agg(
            F.count("*").alias("n_neighbors"),
            F.hll_sketch_agg("dst", precision).alias("sketch"),
        )
    ).rows
    hubs = sketches.filter(F.col("n_neighbors") > _MAX_SHUFFLED_NEIGHBORS)
    max_broadcast_rows = max(get_broadcast_threshold(spark), 0) // 2**precision
    top_hubs = hubs.orderBy(F.desc("n_neighbors"), "node_id").limit(max_broadcast_rows)
    hub_sketches = F.broadcast(
        Snapshot(top_hubs.selectExpr("node_id AS src", "sketch AS far")).rows
    )

    non_hub_edges = graph.attach(
        edges.join(hub_sketches, "src", "anti"), sketches.drop("n_neighbors"), "src"
    )
    messages = non_hub_edges.select(F.col("dst").alias("node_id"), "sketch")
    partials = _merge_sketches(
        messages.unionByName(sketches, allowMissingColumns=True), F.col("sketch")
    )
    hub_edges = edges.join(hub_sketches, "src", "semi").withColumnRenamed(
        "dst", "node_id"
    )
    # The rows are already sorted by node_id, so the large sketches are merged without a shuffle.
    joined = partials.join(hub_edges.hint("merge"), "node_id", "left").join(
        hub_sketches, "src", "left"
    )
    merged = _merge_sketches(joined, F.coalesce(F.hll_union("sketch", "far"), "sketch"))
    n_other_nodes = F.hll_sketch_estimate("sketch") - 1
    reach = F.greatest("n_neighbors", n_other_nodes).alias("reach")
    estimates = Snapshot(graph.totals(merged.select("node_id", "n_neighbors", reach)))
    return bind_to_session(spark, estimates.rows)


def _merge_sketches(df: DataFrame, sketch: Column) -> DataFrame:
    return df.groupBy("node_id").agg(
        F.max("n_neighbors").alias("n_neighbors"),
        F.hll_union_agg(sketch).alias("sketch"),
    )
