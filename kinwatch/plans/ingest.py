"""Import jobs that load raw archives or source tables into the node and edge tables."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.graph.degrees import degrees
from kinwatch.graph.model import Graph
from kinwatch.graph.subgraph import induced_edges
from kinwatch.operators.joins import lookup_join
from kinwatch.operators.ordering import with_running_totals
from kinwatch.operators.sampling import (
    reindex_nodes,
    stratified_sample_condition,
    stratum,
    with_stratum,
)
from kinwatch.session import run_concurrently
from kinwatch.sources import archives, files, npz
from kinwatch.sources.scratch import Snapshot, scratch_scope
from kinwatch.sources.tables import EDGE_SCHEMA, NODE_SCHEMA
from kinwatch.sources.warehouse import MissingTableError, Warehouse

log = logging.getLogger(__name__)

_IMPORT_ID = "import-id.txt"


@dataclass(frozen=True)
class ImportCounts:
    """Counts of the nodes and edges read and written by an import."""

    nodes_read: int
    edges_read: int
    nodes_stored: int
    edges_stored: int


def stage_archives(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Append new archives to the raw table and return all staged archives."""
    table = warehouse.names.raw_archives
    n_new = warehouse.append(table, warehouse.lacking(table, incoming, "archive_id"))
    log.info("Staged %d new archives.", n_new)
    return warehouse.read(table)


def import_archives(warehouse: Warehouse, raw: DataFrame) -> ImportCounts:
    """Combine the valid archives into one graph, sample it if configured, and save it.

    Node ids are assigned in order of archive id, then index within the archive. Invalid archives
    are recorded in the rejected archives table with their status.
    """
    blocks = archives.unpack_and_rebalance(
        raw, warehouse.settings.model.profile_width
    ).persist()
    try:
        with scratch_scope():
            return _import_blocks(warehouse, blocks)
    finally:
        blocks.unpersist()


def _import_blocks(warehouse: Warehouse, blocks: DataFrame) -> ImportCounts:
    archive_stats = archives.summaries(blocks).fillna(0, ["n_nodes"])
    summaries = Snapshot(
        with_running_totals(archive_stats, [], ["archive_id"], ["n_nodes"]),
        n_nodes=F.zeroifnull(F.sum("n_nodes")),
        n_edges=F.zeroifnull(F.sum("n_edges")),
    )
    id_offsets = summaries.rows.selectExpr(
        "archive_id", "running_n_nodes - n_nodes AS first_id"
    )
    offset_blocks = lookup_join(
        blocks, id_offsets, "archive_id", max_table_rows=summaries.n_rows
    )
    nodes = archives.nodes(offset_blocks, "first_id").select(
        F.expr("first_id + node_index AS node_id"),
        "archive_id",
        "node_index",
        stratum(F.col("is_listed")),
        "features",
        "label",
    )
    edges = archives.edges(offset_blocks, "first_id").selectExpr(
        "first_id + src AS src", "first_id + dst AS dst", "edge_type", "edge_timestamp"
    )
    if warehouse.settings.sampling.enabled:
        nodes, edges = _sample_graph(warehouse, nodes, edges)
    statuses = summaries.rows.select("archive_id", "file_name", "status")
    rejected = {
        warehouse.names.rejected_archives: statuses.filter(F.col("status") != npz.OK)
    }
    input_counts = summaries.measures["n_nodes"], summaries.measures["n_edges"]
    return _write_graph(warehouse, nodes, edges, input_counts, rejected)


@scratch_scope()
def import_tables(
    warehouse: Warehouse,
    nodes: DataFrame,
    contacts: DataFrame,
    masks: DataFrame | None = None,
) -> ImportCounts:
    """Import a graph from node and contact tables.

    With sampling enabled, ``masks`` define the strata and the sampled nodes are reindexed.
    Otherwise ids are preserved, and contacts with a null or unknown endpoint are written to the
    rejected edges table with their status.
    """
    graph = Graph(nodes, contacts)
    if warehouse.settings.sampling.enabled:
        if masks is None:
            raise ValueError("Sampling needs the split masks, which define its strata.")
        sampled, edges = _sample_graph(warehouse, with_stratum(nodes, masks), contacts)
        return _write_graph(
            warehouse, sampled, edges, (graph.n_nodes, contacts.count()), set_aside={}
        )

    edges, rejected = graph.sorted_out()
    input_counts = graph.n_nodes, contacts.count()
    return _write_graph(
        warehouse,
        nodes,
        edges,
        input_counts,
        {warehouse.names.rejected_edges: rejected},
    )


def _sample_graph(
    warehouse: Warehouse, nodes: DataFrame, contacts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    sampling = warehouse.settings.sampling
    strata = Snapshot(nodes.select("node_id", "stratum"))
    is_sampled = stratified_sample_condition(
        strata.rows, sampling.fraction, sampling.seed
    )
    strata.discard()
    sampled = reindex_nodes(nodes.filter(is_sampled))
    return sampled, induced_edges(sampled, contacts)


def _write_graph(
    warehouse: Warehouse,
    nodes: DataFrame,
    edges: DataFrame,
    input_counts: tuple[int, int],
    set_aside: dict[str, DataFrame],
) -> ImportCounts:
    """Overwrite the graph tables, saving the lineage columns of ``nodes`` to the origins table."""
    names = warehouse.names
    files.write_text(
        warehouse.spark, f"{warehouse.settings.root}/{_IMPORT_ID}", uuid.uuid4().hex
    )
    nodes_stored, edges_stored, *_ = run_concurrently(
        warehouse.spark,
        partial(warehouse.overwrite, names.nodes, nodes, NODE_SCHEMA),
        partial(warehouse.overwrite, names.edges, edges, EDGE_SCHEMA),
        partial(
            warehouse.overwrite, names.node_origins, nodes.drop("features", "label")
        ),
        *(partial(warehouse.overwrite, table, df) for table, df in set_aside.items()),
    )
    counts = ImportCounts(*input_counts, nodes_stored, edges_stored)
    log.info("Imported the graph: %s.", counts)
    return counts


def is_imported(warehouse: Warehouse) -> bool:
    """Return whether an import wrote the graph, meaning its edge endpoints were validated."""
    return warehouse.has(warehouse.names.node_origins)


def is_renumbered(warehouse: Warehouse) -> bool:
    """Return whether the import assigned new ids to the stored users."""
    columns = (
        warehouse.read(warehouse.names.node_origins).columns
        if is_imported(warehouse)
        else []
    )
    return "old_id" in columns or "archive_id" in columns


def require_original_ids(warehouse: Warehouse) -> None:
    """Raise if the graph was reindexed, since incoming ids would refer to the wrong users."""
    if is_renumbered(warehouse):
        raise ValueError(
            "Deliveries need a graph that was imported from tables, sampling off."
        )


def get_deliveries_folder(warehouse: Warehouse) -> str:
    """Return the folder holding the graph's incremental load state. Each import uses a new one."""
    require_original_ids(warehouse)
    root = warehouse.settings.root
    if not files.exists(warehouse.spark, f"{root}/{_IMPORT_ID}"):
        raise MissingTableError(f"{root} holds no imported graph; run an import first.")
    return (
        f"{root}/deliveries/{files.read_text(warehouse.spark, f'{root}/{_IMPORT_ID}')}"
    )


def read_imported_nodes(warehouse: Warehouse) -> DataFrame:
    """Return the stored nodes with their lineage and degrees computed from the stored edges."""
    names = warehouse.names
    nodes = warehouse.read(names.nodes)
    edges = warehouse.read(names.edges)
    node_degrees = degrees(Graph(nodes, edges), edges).drop("degree")
    return (
        warehouse.read(names.node_origins)
        .join(nodes, "node_id")
        .join(node_degrees, "node_id")
    )


def read_imported_edges(warehouse: Warehouse) -> DataFrame:
    """Return the stored edges with their source and destination node labels."""
    names = warehouse.names
    nodes = warehouse.read(names.nodes)
    edges = warehouse.read(names.edges)
    labeled_edges = Graph(nodes, edges).attach_both(
        edges, nodes.select("node_id", "label")
    )
    return labeled_edges.select(*edges.columns, "src_label", "dst_label")
