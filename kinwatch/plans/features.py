"""Jobs that compute graph features and join them into the training table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from kinwatch.graph.features import graph_features, merged_features
from kinwatch.graph.model import ValidatedGraph, Graph
from kinwatch.plans.ingest import is_imported, is_renumbered
from kinwatch.sources.scratch import Snapshot, scratch_scope
from kinwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_graph(warehouse: Warehouse, edge_filter: Column | str = "true") -> Graph:
    """Load the graph from the catalog, keeping only the contacts that match ``edge_filter``.

    Imported edges are assumed valid. Rejected contacts are revalidated, since a later delivery may
    have added their missing endpoints.
    """
    names = warehouse.names
    interval = warehouse.settings.checkpoint_interval
    nodes = warehouse.read(names.nodes)
    edges = warehouse.read(names.edges).filter(edge_filter)
    if not is_imported(warehouse):
        return Graph(nodes, edges, interval)
    if not is_renumbered(warehouse):
        rejected = (
            warehouse.read(names.rejected_edges).filter(edge_filter).drop("status")
        )
        recovered_edges = Snapshot(Graph(nodes, rejected).edges)
        edges = edges.unionByName(recovered_edges.rows, allowMissingColumns=True)
    return ValidatedGraph(nodes, edges, interval)


@scratch_scope()
def build_graph_features(warehouse: Warehouse) -> DataFrame:
    """Compute every user's component, PageRank and degrees; save and return the table."""
    return save_graph_features(warehouse, load_graph(warehouse))


def save_graph_features(warehouse: Warehouse, graph: Graph) -> DataFrame:
    """Overwrite the graph feature table with the features of ``graph`` and return it."""
    log.info("The graph has %d nodes and %d edges.", graph.n_nodes, graph.links.n_rows)
    with scratch_scope():
        warehouse.overwrite(warehouse.names.graph_features, graph_features(graph))
    return warehouse.read(warehouse.names.graph_features)


def merge_features(warehouse: Warehouse) -> DataFrame:
    """Join the labeled users with their saved graph features; save and return the table."""
    names = warehouse.names
    merged = merged_features(
        warehouse.read(names.nodes), warehouse.read(names.graph_features)
    )
    log.info("Merged %d labelled users.", warehouse.overwrite(names.merged, merged))
    return warehouse.read(names.merged)
