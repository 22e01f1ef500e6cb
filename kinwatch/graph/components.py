"""Connected components by randomized contraction.

At each level, arcs are partitioned by src and every task computes local components in bounded
chunks, picking a random member of each as its root. Local components that share a node become
the edges of the next, smaller level. The random choice removes a constant fraction of the nodes per
level, so the number of levels grows with the logarithm of the graph's size and not with its
diameter (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinwatch.functions.vectors import distinct
from kinwatch.graph.model import Graph, symmetrize_edges, distinct_pairs
from kinwatch.operators.joins import lookup_join
from kinwatch.session import bind_to_session, create_sized_session
from kinwatch.sources.scratch import Snapshot

# Each task sorts its arcs. At 5 to 15 shuffle bytes per distinct arc, this is a few million arcs.
_BOUNDED_TASK_CONF = {
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": True,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
}
# Maximum arcs a Python worker holds in memory, regardless of partition size or compression ratio.
_ARCS_PER_PORTION = 1_000_000
_ROWS_PER_BATCH = 10_000


def connected_components(graph: Graph) -> DataFrame:
    """Return each node's ``component`` (the smallest id connected to it) and ``component_size``."""
    # The first level also validates the edges against the nodes, so size it for both tables.
    n_rows = max(graph.contacts.count(), graph.n_nodes)
    return with_components(graph.ids, components_from_edges(graph.edges, n_rows))


def with_components(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Join :func:`components_from_edges` output to ``nodes``; unmatched nodes become singletons."""
    return nodes.join(groups, "node_id", "left").withColumns(
        {
            "component": F.coalesce("component", "node_id"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def components_from_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    """Return ``component`` and ``component_size`` for each node with an edge to another node."""
    spark = edges.sparkSession
    levels: list[Snapshot] = []
    while max_edges or not levels:
        session = create_sized_session(
            spark, 2 * max_edges, _BOUNDED_TASK_CONF, _ARCS_PER_PORTION
        )
        level = _contract(
            distinct_pairs(bind_to_session(session, edges)), seed=len(levels)
        )
        levels.append(level)
        edges = level.rows.selectExpr("root AS src", "parent AS dst")
        max_edges = level.n_rows - level.measures["n_nodes"]

    members = Snapshot(_resolve_roots(levels))
    for level in levels:
        level.discard()
    return assign_component_ids(
        bind_to_session(spark, members.rows), "root", members.n_rows // 2
    )


def assign_component_ids(members: DataFrame, group: str, max_groups: int) -> DataFrame:
    """Replace the ``group`` column with ``component`` (its smallest id) and ``component_size``."""
    components = members.groupBy(group).agg(
        F.min("node_id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, group, max_table_rows=max_groups).drop(
        group
    )


def _contract(pairs: DataFrame, seed: int) -> Snapshot:
    """Contract one level: a row per node with its ``parent``, plus one per additional ``root``."""
    # Rebalancing splits skewed partitions. Any split is correct because shared nodes reconnect it.
    # It uses compressed size, which undercounts duplicate rows, so the pairs must be distinct.
    arcs = (
        symmetrize_edges(pairs)
        .hint("rebalance", "src")
        .sortWithinPartitions("src", "dst")
    )
    local_roots = _merge_within_tasks(arcs, seed)
    # A node has at most one row per chunk here, regardless of its degree.
    node_window = Window.partitionBy("node_id").orderBy(F.desc("at_home"), "root")
    ranked = local_roots.select(
        "node_id",
        "root",
        F.first("root")
        .over(node_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("parent"),
        (F.row_number().over(node_window) == 1).alias("is_first"),
    )
    return Snapshot(
        ranked.filter("is_first OR root <> parent"), n_nodes=F.count_if("is_first")
    )


def _merge_within_tasks(arcs: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``root`` per chunk; ``at_home`` marks chunks with its outgoing arcs.

    Sorted ``arcs`` keep each node's arcs together and make chunks deterministic on task retry.
    """
    contract_partition = partial(_contract_chunks, seed, _ARCS_PER_PORTION)
    return arcs.mapInArrow(
        contract_partition, "node_id bigint, root bigint, at_home boolean"
    )


def _contract_chunks(
    seed: int, per_portion: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of ``per_portion`` arcs independently, ignoring batch boundaries."""
    arcs, remaining = [], per_portion
    for batch in batches:
        while batch.num_rows:
            head, batch = batch[:remaining], batch[remaining:]
            arcs.append(np.stack([head["src"], head["dst"]]))
            remaining -= head.num_rows
            if not remaining:
                yield from _merge(seed, arcs)
                arcs, remaining = [], per_portion
    if arcs:
        yield from _merge(seed, arcs)


def _merge(seed: int, arcs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a chunk. Arcs stay batched as int32 indices to keep copies batch-sized."""
    src_ids = distinct(*(src for src, _ in arcs))
    ids = distinct(src_ids, *(dst for _, dst in arcs))
    is_src = np.zeros(len(ids), bool)
    is_src[np.searchsorted(ids, src_ids)] = True
    for i, endpoints in enumerate(arcs):
        arcs[i] = np.searchsorted(ids, endpoints).astype(np.int32)

    priority_order = np.argsort(_random_priorities(ids, seed)).astype(np.int32)
    root = np.arange(len(ids), dtype=np.int32)
    rank = np.empty_like(root)
    rank[priority_order] = root
    for endpoints in arcs:
        endpoints[:] = rank[endpoints]
    while any(endpoints.size for endpoints in arcs):
        for endpoints in arcs:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        for i, endpoints in enumerate(arcs):
            roots = root[endpoints]
            arcs[i] = roots[:, roots[0] != roots[1]]

    for start in range(0, len(ids), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        # Copy the slice: a view would keep all ids in memory while the next chunk is merged.
        columns = [
            ids[rows].copy(),
            ids[priority_order[root[rank[rows]]]],
            is_src[rows],
        ]
        yield pa.record_batch(columns, names=["node_id", "root", "at_home"])


def _random_priorities(ids: np.ndarray, seed: int) -> np.ndarray:
    hashes = ids.view(np.uint64) + np.uint64(seed + 1)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9 + 2 * seed)
    return hashes


def _resolve_roots(levels: list[Snapshot]) -> DataFrame:
    """Resolve each node's final root by following its parent pointers through the levels."""
    roots, n_roots = None, 0
    for level in reversed(levels):
        parents = level.rows.filter("is_first").select("node_id", "parent")
        if roots is None:
            roots = parents.withColumnRenamed("parent", "root")
        else:
            parent_roots = roots.withColumnRenamed("node_id", "parent")
            joined = lookup_join(
                parents, parent_roots, "parent", "left", max_table_rows=n_roots
            )
            roots = joined.select("node_id", F.coalesce("root", "parent").alias("root"))
        n_roots = level.measures["n_nodes"]
    return roots


def largest_components(members: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` largest components, ranked from 1; ties go to the smaller id."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n_nodes"))
    top = sizes.orderBy(F.desc("n_nodes"), "component").limit(limit)
    ranked = top.selectExpr(
        "sort_array(collect_list(struct(-n_nodes, component, n_nodes))) AS top"
    )
    return ranked.selectExpr("posexplode(top) AS (position, entry)").selectExpr(
        "position + 1 AS place",
        "entry.component AS component",
        "entry.n_nodes AS n_nodes",
    )


def size_distribution(graph: Graph) -> DataFrame:
    """Return the number of components of each size and their share of all nodes."""
    representatives = connected_components(graph).filter("node_id = component")
    size_counts = representatives.groupBy("component_size").agg(
        F.count("*").alias("n_components")
    )
    n_members = F.col("component_size") * F.col("n_components")
    return size_counts.withColumn("node_share", n_members / graph.n_nodes)
