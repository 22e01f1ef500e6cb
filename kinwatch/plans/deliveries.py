"""Incremental loads of users, verdicts and contacts into the analysis input tables.

All jobs require a graph imported from tables with sampling disabled. Applying a delivery is
idempotent, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.graph.model import STORED, Graph
from kinwatch.plans.features import save_graph_features, load_graph
from kinwatch.plans.ingest import get_deliveries_folder, require_original_ids
from kinwatch.plans.upserts import NodeStore
from kinwatch.session import run_concurrently
from kinwatch.sources.scratch import Snapshot, scratch_scope
from kinwatch.sources.tables import NODE_SCHEMA
from kinwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def apply_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert new users, profile changes and new verdicts into the node table.

    The table is overwritten from a store that tracks each user's latest update. Updates with a null
    ``node_id`` are written to the rejected updates table.
    """
    names = warehouse.names
    store = NodeStore(
        warehouse.spark,
        partial(warehouse.read, names.nodes),
        get_deliveries_folder(warehouse),
    )
    store.merge(updates)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(names.nodes, store.read(), NODE_SCHEMA),
        lambda: warehouse.overwrite(names.rejected_updates, store.rejected.read()),
    )


def append_contacts(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append new contacts to the edge table, or to the rejected edges if an endpoint is unknown."""
    require_original_ids(warehouse)
    names = warehouse.names
    new_contacts = feed.drop("logged_at").distinct()
    for table in (names.edges, names.rejected_edges):
        new_contacts = warehouse.lacking(table, new_contacts, "edge_id")
    with scratch_scope():
        graph = Graph(warehouse.read(names.nodes), Snapshot(new_contacts).rows)
        validated = graph.with_status(graph.contacts)
        is_stored = F.col("status") == STORED
        n_stored = warehouse.append(
            names.edges, validated.filter(is_stored).drop("status")
        )
        n_rejected = warehouse.append(
            names.rejected_edges, validated.filter(~is_stored)
        )
    log.info("Added %d contacts and set %d aside.", n_stored, n_rejected)


def refresh_graph_features(
    warehouse: Warehouse, updates: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply user updates and new contacts, then recompute the graph features if they are stale.

    Returns the feature table with ``old_component``: each node's component before the last refresh
    that changed the graph, or null for new users.
    """
    apply_updates(warehouse, updates)
    append_contacts(warehouse, feed)

    names = warehouse.names
    graph = load_graph(warehouse)
    if not warehouse.has(names.graph_features):
        # A previous refresh was interrupted mid-overwrite; the old components are already saved.
        save_graph_features(warehouse, graph)
    elif not _features_match_graph(warehouse.read(names.graph_features), graph):
        previous = warehouse.read(names.graph_features).select("node_id", "component")
        warehouse.overwrite(names.earlier_components, previous)
        save_graph_features(warehouse, graph)

    features = warehouse.read(names.graph_features)
    has_previous = warehouse.has(names.earlier_components)
    previous = warehouse.read(names.earlier_components) if has_previous else features
    old_components = previous.selectExpr("node_id", "component AS old_component")
    return features.join(old_components, "node_id", "left").select(
        "node_id",
        "component",
        "old_component",
        "pagerank",
        "in_degree",
        "out_degree",
        "degree",
    )


def _features_match_graph(features: DataFrame, graph: Graph) -> bool:
    """Check that node and edge counts match, which suffices because the graph is append-only."""
    n_nodes, n_edges = features.agg(
        F.count("*"), F.zeroifnull(F.sum("out_degree"))
    ).first()
    return (n_nodes, n_edges) == (graph.n_nodes, graph.links.n_rows)
