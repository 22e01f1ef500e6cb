"""Reports on the contacts table: label mixing, cardinality, reciprocity and activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinwatch.functions.labels import is_fraud, label_class
from kinwatch.graph.degrees import edge_ends
from kinwatch.graph.model import Graph
from kinwatch.operators.ordering import with_running_totals


def label_mixing(graph: Graph) -> DataFrame:
    """Count edges by edge type and label class pair, with each destination class's share."""
    labels = graph.nodes.select("node_id", "label")
    edge_counts = (
        graph.attach_both(graph.contacts, labels)
        .groupBy(
            "edge_type",
            label_class("src_label").alias("src_class"),
            label_class("dst_label").alias("dst_class"),
        )
        .agg(F.count("*").alias("n_edges"))
    )
    src_class_total = F.sum("n_edges").over(
        Window.partitionBy("edge_type", "src_class")
    )
    return edge_counts.withColumn("dst_share", F.col("n_edges") / src_class_total)


def estimate_distinct_counts(contacts: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct sources, contacts and pairs, per edge type and overall (scope 'all').

    HyperLogLog sketches are built once per edge type and merged for the overall row. The standard
    error is 0.8 percent at a ``precision`` of 14.
    """
    metrics = {
        "n_sources": "src",
        "n_contacts": "dst",
        "n_pairs": F.xxhash64("src", "dst"),
    }
    per_type = (
        contacts.dropna(subset=["src", "dst"])
        .groupBy("edge_type")
        .agg(
            F.count("*").alias("n_edges"),
            *(
                F.hll_sketch_agg(column, precision).alias(name)
                for name, column in metrics.items()
            ),
        )
    )
    overall = per_type.agg(
        F.zeroifnull(F.sum("n_edges")).alias("n_edges"),
        *(F.hll_union_agg(name).alias(name) for name in metrics),
    )
    sketches = per_type.withColumn("scope", F.lit("type")).unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in metrics]
    return sketches.select("scope", "edge_type", "n_edges", *estimates)


def mutual_contacts(graph: Graph) -> DataFrame:
    """Return user pairs with edges in both directions and the day each pair became mutual."""
    is_a_to_b = F.col("src") < F.col("dst")
    day = F.col("edge_timestamp")
    pairs = (
        graph.contacts.filter("src <> dst")
        .groupBy(
            F.least("src", "dst").alias("node_a"),
            F.greatest("src", "dst").alias("node_b"),
        )
        .agg(
            F.count_if(is_a_to_b).alias("n_ab"),
            F.count_if(~is_a_to_b).alias("n_ba"),
            F.min(F.when(is_a_to_b, day)).alias("day_ab"),
            F.min(F.when(~is_a_to_b, day)).alias("day_ba"),
        )
        .filter("n_ab > 0 AND n_ba > 0")
    )
    for side in ("a", "b"):
        fraud_flags = graph.nodes.select(
            "node_id", is_fraud().cast("int").alias(f"fraud_{side}")
        )
        pairs = graph.attach(pairs, fraud_flags, f"node_{side}")
    has_both_days = F.isnotnull("day_ab") & F.isnotnull("day_ba")
    return pairs.select(
        "node_a",
        "node_b",
        "n_ab",
        "n_ba",
        F.when(has_both_days, F.greatest("day_ab", "day_ba")).alias("mutual_day"),
        (F.col("fraud_a") + F.col("fraud_b")).alias("n_fraud"),
    )


def naming_bursts(graph: Graph, n_days: int = 7) -> DataFrame:
    """Return each source user's peak distinct contact count in a sliding window of ``n_days`` days.

    Adding many contacts at once is a sign of a synthetic identity. ``burst_day`` is the start of
    the earliest peak window that begins on a day with an outgoing edge, and ``n_contacts`` counts
    distinct contacts over all days. Self-loops and edges with a null timestamp are excluded.
    """
    contact_window = Window.partitionBy("node_id", "dst").orderBy("day")
    contact_events = (
        graph.edges.filter("edge_timestamp IS NOT NULL AND src <> dst")
        .selectExpr("src AS node_id", "dst", "bigint(edge_timestamp) AS day")
        .distinct()
        .withColumn("before", F.lag("day").over(contact_window))
    )
    # An event counts toward the windows that contain it but no earlier event for the same contact.
    window_starts = F.sequence(
        F.greatest(F.col("before") + 1, F.col("day") - n_days + 1), "day"
    )
    window_counts = (
        contact_events.withColumn("start", F.explode(window_starts))
        .groupBy("node_id", "start")
        .agg(
            F.count("*").alias("size"),
            F.expr("bool_or(day = start) AS begins_with_naming"),
            F.expr("count_if(day = start AND before IS NULL) AS n_new"),
        )
        .filter("begins_with_naming")
    )
    return window_counts.groupBy("node_id").agg(
        F.sum("n_new").alias("n_contacts"),
        F.max("size").alias("burst_size"),
        F.expr("int(min_by(start, struct(-size, start))) AS burst_day"),
    )


def growth_by_day(graph: Graph) -> DataFrame:
    """Return daily counts of edges, first-seen users and first-seen frauds, with running totals."""
    day = "edge_timestamp"
    endpoints = edge_ends(graph.edges.filter(F.isnotnull(day)), day).withColumn(
        "seen_on", F.col(day)
    )
    aggregates = endpoints.groupingSets([["node_id"], [day]], "node_id", day).agg(
        F.min("seen_on").alias("seen_on"), F.sum("out_degree").alias("n_named")
    )
    fraud_nodes = graph.nodes.filter(is_fraud()).select("node_id", "label")
    daily = (
        aggregates.join(fraud_nodes, "node_id", "left")
        .groupBy(F.col("seen_on").alias(day))
        .agg(
            F.sum(F.when(F.isnull("node_id"), F.col("n_named"))).alias("n_edges"),
            F.count("node_id").alias("new_nodes"),
            F.count("label").alias("new_frauds"),
        )
    )
    return with_running_totals(daily, [], [day], ["n_edges", "new_nodes"]).selectExpr(
        *daily.columns,
        "running_n_edges AS total_edges",
        "running_new_nodes AS total_nodes",
    )
