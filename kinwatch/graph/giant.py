"""Connected components of a partitioned graph, starting with the giant component.

In a social graph most arcs are within a few hops of the highest-degree node. A breadth-first search
(BFS) from that pivot follows arcs in both directions, sending one flag per arc and step. Visited
nodes are contracted into one, and the general algorithm finds the components of the remaining
graph. The result is therefore exact wherever the search starts and however early it stops.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.functions.vectors import sum_by_index
from kinwatch.graph.adjacency import repeat
from kinwatch.graph.blocks import Block, reported_metric
from kinwatch.graph.components import components_from_edges
from kinwatch.graph.flow import (
    PartitionedGraph,
    sum_incoming,
    gather_src_values,
    gather_dst_values,
    get_received_values,
    to_node_table,
    send_to_sources,
    send_to_targets,
)
from kinwatch.session import bind_to_session
from kinwatch.sources.scratch import Snapshot

_STEPS_PER_ROUND = 4
_LABEL_PROPAGATION_STEPS = 2
# BFS continues while the last step of a round discovers more than this share of all visited nodes.
_MIN_GROWTH = 0.1
# Even a clique of this size has only a small fraction of the distinct arcs that a block can hold.
_MAX_SMALL_COMPONENT_SIZE = 250


def compute_component_vectors(spark: SparkSession, graph: PartitionedGraph) -> Snapshot:
    """Compute the ``component`` and ``component_size`` vectors for the nodes of each block."""
    candidates = graph.unpack(_max_degree_node, None, "node_id bigint, degree bigint")
    pivot = candidates.agg(F.expr("max_by(node_id, (degree, node_id))")).first()[0] or 0
    bfs_state = _run_bfs(graph, pivot)
    visited = graph.unpack(_visited_nodes, bfs_state.rows, "node_id bigint")
    min_visited_id, n_visited = visited.agg(F.min("node_id"), F.count("*")).first()

    labels = graph.step(partial(_init_labels, pivot), bfs_state.rows)
    labels = repeat(
        partial(graph.step, partial(_propagate_min_labels, pivot)),
        labels,
        _LABEL_PROPAGATION_STEPS,
    )
    remaining = Snapshot(
        graph.unpack(partial(_remaining_arcs, pivot), labels, "src bigint, dst bigint")
    )
    pivot_metrics = {
        column: F.max(F.when(F.col("node_id") == pivot, F.col(column)))
        for column in ("component", "component_size")
    }
    components = Snapshot(
        components_from_edges(bind_to_session(spark, remaining.rows), remaining.n_rows),
        **pivot_metrics,
    )
    pivot_component = components.measures["component"]
    giant_id = min({pivot, min_visited_id, pivot_component} - {None})
    giant_size = n_visited + (components.measures["component_size"] or 1) - 1

    state = bfs_state.rows.filter("name = 'is_met'").union(
        graph.hand_out(components.rows)
    )
    result = Snapshot(
        graph.step(
            partial(_assign_components, pivot_component, giant_id, giant_size), state
        )
    )
    for snapshot in (bfs_state, remaining, components):
        snapshot.discard()
    return result


def in_small_component(block: Block) -> np.ndarray:
    """Return a mask of nodes in components small enough that many fit in a single block."""
    return block["component_size"] <= _MAX_SMALL_COMPONENT_SIZE


def colocate_small_components(
    graph: PartitionedGraph, components: DataFrame
) -> DataFrame:
    """Send each small component's distinct arcs to one block as ``src``, ``dst``, ``copies``."""
    return graph.step(
        _send_small_component_arcs,
        graph.step(_send_small_component_node_ids, components),
    )


def _run_bfs(graph: PartitionedGraph, pivot: int) -> Snapshot:
    """Run BFS from ``pivot`` until growth slows; ``is_met`` flags each block's visited nodes."""
    state = graph.step(partial(_init_bfs, pivot))
    snapshot = None
    while True:
        state = repeat(partial(graph.step, _advance_bfs), state, _STEPS_PER_ROUND)
        metrics = {
            name: F.zeroifnull(F.sum(reported_metric(name)))
            for name in ("n_met", "n_new")
        }
        previous = snapshot
        snapshot = Snapshot(state, **metrics)
        if previous:
            previous.discard()
        if snapshot.measures["n_new"] <= _MIN_GROWTH * snapshot.measures["n_met"]:
            return snapshot
        state = snapshot.rows


def _max_degree_node(block: Block) -> pa.Table:
    nodes = to_node_table(block, degree=block["n_in"] + block["n_out"])
    return nodes.take(np.argsort(nodes["degree"].to_numpy())[-1:])


def _init_bfs(pivot: int, block: Block) -> None:
    _send_visited_flags(block, block["ids"] == pivot)


def _advance_bfs(block: Block) -> None:
    ids = block["ids"]
    was_visited = block["is_met"] > 0
    has_visited_dst = np.zeros(len(ids), bool)
    has_visited_dst[
        gather_src_values(block, np.arange(len(ids)))[gather_dst_values(block) > 0]
    ] = True
    # Hub replicas must stay consistent, so broadcast a discovered hub and mark it in the next step.
    is_hub = np.isin(ids, block["hubs"])
    block.send_to_all(found_hubs=ids[has_visited_dst & is_hub])
    has_visited_dst = np.where(
        is_hub, np.isin(ids, block["found_hubs"]), has_visited_dst
    )
    is_visited = was_visited | has_visited_dst | (sum_incoming(block) > 0)
    _send_visited_flags(block, is_visited)
    block.report(n_met=is_visited.sum(), n_new=is_visited.sum() - was_visited.sum())


def _send_visited_flags(block: Block, is_visited: np.ndarray) -> None:
    block.keep(is_met=is_visited)
    send_to_targets(block, is_visited)
    send_to_sources(block, is_visited)


def _visited_nodes(block: Block) -> pa.Table:
    nodes = to_node_table(block, is_met=block["is_met"] > 0)
    return nodes.filter(nodes["is_met"]).select(["node_id"])


def _init_labels(pivot: int, block: Block) -> None:
    _send_labels(pivot, block, np.where(block["is_met"], pivot, block["ids"]))


def _propagate_min_labels(pivot: int, block: Block) -> None:
    """Propagate the minimum dst label to unvisited nodes, reducing dense subgraphs to stars."""
    labels = block["names"] ^ pivot
    np.minimum.at(
        labels,
        gather_src_values(block, np.arange(len(labels))),
        gather_dst_values(block) ^ pivot,
    )
    _send_labels(pivot, block, np.where(block["is_met"], pivot, labels))


def _send_labels(pivot: int, block: Block, labels: np.ndarray) -> None:
    """Send labels XORed with ``pivot``. Most equal it and become zeros, which compress well."""
    block.keep(is_met=block["is_met"] > 0, names=labels ^ pivot)
    send_to_sources(block, labels ^ pivot)


def _remaining_arcs(pivot: int, block: Block) -> pa.Table:
    """Return the arcs between different labels, plus one from each unvisited node to its label."""
    labels = block["names"] ^ pivot
    is_unvisited = block["is_met"] == 0
    src = np.concatenate([gather_src_values(block, labels), block["ids"][is_unvisited]])
    dst = np.concatenate([gather_dst_values(block) ^ pivot, labels[is_unvisited]])
    return pa.table({"src": src, "dst": dst}).filter(src != dst)


def _assign_components(joined: int | None, name: int, size: int, block: Block) -> None:
    """Assign components, merging visited nodes and component ``joined`` (if any) into ``name``."""
    ids = block["ids"]
    labels = get_received_values(block, "component", ids)
    sizes = get_received_values(block, "component_size", np.ones_like(ids))
    in_giant = (block["is_met"] > 0) | np.isin(
        labels, [] if joined is None else [joined]
    )
    labels[in_giant], sizes[in_giant] = name, size
    block.keep(component=labels, component_size=sizes)


def _send_small_component_node_ids(block: Block) -> None:
    is_small = in_small_component(block)
    block.keep(is_shown=is_small, component=block["component"])
    send_to_sources(block, block["ids"] * is_small)


def _send_small_component_arcs(block: Block) -> None:
    slots = block["slots"]
    src_idx = gather_src_values(block, np.arange(len(block["ids"])))
    arc_idx = np.flatnonzero(block["is_shown"][src_idx])
    _, first_idx, inverse = np.unique(
        src_idx[arc_idx] << 32 | slots[arc_idx], return_index=True, return_inverse=True
    )
    copies = sum_by_index(inverse, block["n_copies"][arc_idx], len(first_idx))
    src_idx = src_idx[arc_idx[first_idx]]
    dst = gather_dst_values(block)[arc_idx[first_idx]]
    block.send_home(
        block["component"][src_idx], src=block["ids"][src_idx], dst=dst, copies=copies
    )
