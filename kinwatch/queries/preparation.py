"""Queries that validate, sample and ingest the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwatch.functions.labels import is_labeled
from kinwatch.graph import comparisons, contacts, integrity, subgraph
from kinwatch.operators import profiling, sampling, splits
from kinwatch.plans import ingest
from kinwatch.queries.inputs import create_warehouse, read_graph
from kinwatch.settings import SamplingSettings
from kinwatch.sources import archives
from kinwatch.sources.scratch import Snapshot
from kinwatch.sources.tables import (
    CONTACT_EDGES,
    GRAPH_ARCHIVES,
    SPLIT_MASKS,
    USER_NODES,
)

_NO_SAMPLING = SamplingSettings(enabled=False)


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw archive's first validation error, or 'ok' and its counts."""
    return archives.summaries(
        archives.unpack(GRAPH_ARCHIVES.read(spark, data_dir), arrays=[])
    )


def archive_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the edges of valid archives, with each edge's source file and position."""
    archives_df = GRAPH_ARCHIVES.read(spark, data_dir)
    return archives.edges(archives.unpack(archives_df, [archives.EDGE_ARRAYS_SCHEMA]))


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all valid archives and return each stored node with its origin and degrees."""
    warehouse = create_warehouse(spark, sampling=_NO_SAMPLING)
    ingest.import_archives(warehouse, GRAPH_ARCHIVES.read(spark, data_dir))
    return ingest.read_imported_nodes(warehouse).drop("stratum")


def ingest_archives_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archives, import a 10% stratified sample of users and return the stored nodes."""
    warehouse = create_warehouse(spark)
    staged_df = ingest.stage_archives(warehouse, GRAPH_ARCHIVES.read(spark, data_dir))
    ingest.import_archives(warehouse, staged_df)
    return ingest.read_imported_nodes(warehouse).drop("old_id")


def ingest_full_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the full graph from its tables and return the stored edges with endpoint labels."""
    warehouse = create_warehouse(spark, sampling=_NO_SAMPLING)
    graph = read_graph(spark, data_dir)
    ingest.import_tables(warehouse, graph.nodes, graph.contacts)
    return ingest.read_imported_edges(warehouse)


def ingest_sampled_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a reindexed 10% stratified sample of the graph and return the stored nodes."""
    warehouse = create_warehouse(spark)
    graph = read_graph(spark, data_dir)
    ingest.import_tables(
        warehouse, graph.nodes, graph.contacts, SPLIT_MASKS.read(spark, data_dir)
    )
    return ingest.read_imported_nodes(warehouse)


def graph_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the graph size and integrity issue counts for nodes, edges and masks."""
    return integrity.report(
        read_graph(spark, data_dir), SPLIT_MASKS.read(spark, data_dir)
    )


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source, destination and pair counts in the raw contact edges."""
    return contacts.estimate_distinct_counts(CONTACT_EDGES.read(spark, data_dir))


def feature_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature arrays by length and report how many are invalid for training."""
    return profiling.feature_widths(USER_NODES.read(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per profile feature for fraud, normal and background users."""
    return profiling.feature_profile(USER_NODES.read(spark, data_dir))


def approx_feature_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that split each profile feature into 32 equal-frequency bins."""
    return profiling.feature_bin_edges(USER_NODES.read(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a stratum and flag an exact, reproducible 10% sample of each stratum."""
    node_ids_df = USER_NODES.read(spark, data_dir).select("node_id")
    settings = SamplingSettings()
    strata_df = Snapshot(
        sampling.with_stratum(node_ids_df, SPLIT_MASKS.read(spark, data_dir))
    ).rows
    is_sampled = sampling.stratified_sample_condition(
        strata_df, settings.fraction, settings.seed
    )
    return strata_df.withColumn("sampled", is_sampled)


def sampling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much graph structure the 10% stratified sample of users preserves."""
    sampled_df = stratified_sample(spark, data_dir).filter("sampled")
    return comparisons.compare_with_sample(read_graph(spark, data_dir), sampled_df)


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex foreground users from 0 in ID order, keeping their original IDs and attributes."""
    foreground_df = sampling.filter_foreground(
        USER_NODES.read(spark, data_dir), SPLIT_MASKS.read(spark, data_dir)
    )
    return sampling.reindex_nodes(foreground_df).selectExpr(
        "old_id", "node_id AS new_id", "features", "label"
    )


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between foreground users, with both endpoints mapped to dense IDs."""
    graph = read_graph(spark, data_dir)
    foreground_df = sampling.filter_foreground(
        graph.ids, SPLIT_MASKS.read(spark, data_dir)
    )
    return subgraph.induced_edges(sampling.reindex_nodes(foreground_df), graph.contacts)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labeled users to a reproducible random 70/30 train/test split."""
    labeled_df = USER_NODES.read(spark, data_dir).filter(is_labeled())
    return splits.with_random_split(labeled_df.select("node_id", "label"))


def mask_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a single split from the predefined training, validation and test masks."""
    users_df = USER_NODES.read(spark, data_dir).select("node_id", "label")
    return splits.with_mask_split(users_df, SPLIT_MASKS.read(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights to offset the fraud class imbalance."""
    return splits.class_weights(USER_NODES.read(spark, data_dir))
