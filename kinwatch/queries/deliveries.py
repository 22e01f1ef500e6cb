"""Batch and streaming queries that apply incremental user, contact and score updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwatch.operators.drift import profile_drift
from kinwatch.operators.updates import get_known_user_ids, get_latest_states
from kinwatch.plans import deliveries, features, ingest, training
from kinwatch.plans.upserts import NodeStore, ResultStore
from kinwatch.queries.inputs import (
    create_merged_warehouse,
    create_warehouse,
    read_graph,
)
from kinwatch.settings import SamplingSettings
from kinwatch.sources.scratch import create_scratch_folder
from kinwatch.sources.tables import (
    CONTACT_EDGES,
    EDGE_FEED,
    MODEL_SCORES,
    NODE_UPDATES,
    USER_NODES,
)
from kinwatch.sources.warehouse import Warehouse
from kinwatch.streaming.edges import (
    ActivityMonitor,
    ComponentTracker,
    DegreeTracker,
    EdgeIngest,
)
from kinwatch.streaming.retraining import retrain
from kinwatch.streaming.scores import RunMetricsTracker, UpdateScorer


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift of new and updated profiles against the snapshot."""
    latest_df = get_latest_states(NODE_UPDATES.read(spark, data_dir))
    return profile_drift(USER_NODES.read(spark, data_dir), latest_df)


def upsert_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new users, profile changes and new labels, and return the node table."""
    store = NodeStore(
        spark,
        lambda: USER_NODES.read(spark, data_dir),
        create_scratch_folder(spark, "users"),
    )
    store.merge(NODE_UPDATES.read(spark, data_dir))
    return store.read()


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into the results table and return the latest score per user."""
    store = ResultStore(spark, create_scratch_folder(spark, "results"))
    store.merge(MODEL_SCORES.read(spark, data_dir))
    return store.read()


def refresh_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graph features after node and edge updates, with each user's previous component."""
    warehouse = _create_imported_warehouse(spark, data_dir)
    features.build_graph_features(warehouse)
    updates_df = NODE_UPDATES.read(spark, data_dir)
    edge_feed_df = EDGE_FEED.read(spark, data_dir)
    return deliveries.refresh_graph_features(warehouse, updates_df, edge_feed_df)


def retrain_on_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates, retrain the model and return the merged table with held-out scores."""
    updates_df = NODE_UPDATES.read(spark, data_dir)
    edge_stream = EDGE_FEED.stream(spark, data_dir)
    return retrain(_create_imported_warehouse(spark, data_dir), updates_df, edge_stream)


def stream_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new edge exactly once, quarantining those with an invalid endpoint."""
    job = EdgeIngest(_users(spark, data_dir), create_scratch_folder(spark, "edges"))
    return job.catch_up(EDGE_FEED.stream(spark, data_dir))


def stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the edge stream and return users' updated degrees and degree increases."""
    contacts_df = CONTACT_EDGES.read(spark, data_dir)
    job = DegreeTracker(
        _users(spark, data_dir), contacts_df, create_scratch_folder(spark, "degrees")
    )
    return job.catch_up(EDGE_FEED.stream(spark, data_dir))


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update connected components from the edge stream and flag users whose component changed."""
    contacts_df = CONTACT_EDGES.read(spark, data_dir)
    job = ComponentTracker(
        _users(spark, data_dir), contacts_df, create_scratch_folder(spark, "components")
    )
    return job.catch_up(EDGE_FEED.stream(spark, data_dir))


def stream_edge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily stream volume per edge type, handling late and duplicate messages."""
    job = ActivityMonitor(spark, create_scratch_folder(spark, "activity"))
    return job.catch_up(EDGE_FEED.stream(spark, data_dir))


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts, accuracy and weighted F1 from streamed predictions."""
    job = RunMetricsTracker(spark, create_scratch_folder(spark, "metrics"))
    return job.catch_up(MODEL_SCORES.stream(spark, data_dir))


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score the stream of new and updated profiles."""
    warehouse = create_merged_warehouse(spark, data_dir)
    training.train_final_model(warehouse)
    job = UpdateScorer(warehouse, create_scratch_folder(spark, "scores"))
    return job.catch_up(NODE_UPDATES.stream(spark, data_dir))


def _create_imported_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark, sampling=SamplingSettings(enabled=False))
    graph = read_graph(spark, data_dir)
    ingest.import_tables(warehouse, graph.nodes, graph.contacts)
    return warehouse


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_known_user_ids(
        USER_NODES.read(spark, data_dir), NODE_UPDATES.read(spark, data_dir)
    )
