"""Queries on graph neighborhoods and exposure to known fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.functions.labels import is_fraud
from kinwatch.graph import (
    comparisons,
    contacts,
    distances,
    neighborhoods,
    pagerank,
    rings,
    triangles,
)
from kinwatch.operators.splits import TEST, VALID, training_labels, with_mask_split
from kinwatch.queries.inputs import read_graph
from kinwatch.sources.tables import SPLIT_MASKS, USER_NODES


def edge_label_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by type and by each endpoint's class (fraud, normal or background)."""
    return contacts.label_mixing(read_graph(spark, data_dir))


def mutual_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who list each other as emergency contacts."""
    return contacts.mutual_contacts(read_graph(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return triangles.local_clustering(read_graph(spark, data_dir))


def neighbor_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the profile features of each user's neighbors."""
    return neighborhoods.feature_means(read_graph(spark, data_dir))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two hops of each user."""
    return neighborhoods.estimate_two_hop_reach(read_graph(spark, data_dir))


def neighbor_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure known fraud among each user's neighbors, using training labels only."""
    return neighborhoods.fraud_exposure(
        read_graph(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def held_out_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation and test fraud rates, grouped by neighbors' training labels."""
    graph = read_graph(spark, data_dir)
    masks_df = SPLIT_MASKS.read(spark, data_dir)
    held_out_df = with_mask_split(graph.nodes, masks_df).filter(
        F.col("split").isin(VALID, TEST)
    )
    return neighborhoods.fraud_rate_by_exposure(
        graph, _read_training_labels(spark, data_dir), held_out_df
    )


def shared_contact_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each user shares a contact with other users and with known fraud users."""
    fraud_df = _read_training_labels(spark, data_dir).filter(is_fraud())
    return neighborhoods.shared_contacts(read_graph(spark, data_dir), fraud_df)


def fraud_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank, seeded with the fraud users in the training split."""
    fraud_df = _read_training_labels(spark, data_dir).filter(is_fraud())
    ranks_df = pagerank.personalized_pagerank(read_graph(spark, data_dir), fraud_df)
    return ranks_df.withColumnsRenamed({"is_seed": "known_fraud", "rank": "fraud_rank"})


def hops_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's nearest fraud user and the distance in hops."""
    graph = read_graph(spark, data_dir)
    distances_df = distances.nearest_source(graph, graph.nodes.filter(is_fraud()))
    return distances_df.withColumnRenamed("nearest", "nearest_fraud")


def fraud_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize connected components with known fraud: size, label counts, highest-degree node."""
    return comparisons.summarize_fraud_components(read_graph(spark, data_dir))


def fraud_ring_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members of dense, high-fraud rings in large components, ranked for investigation."""
    return rings.find_rings(read_graph(spark, data_dir))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_labels(
        USER_NODES.read(spark, data_dir), SPLIT_MASKS.read(spark, data_dir)
    )
