"""PageRank: a user ranks higher when more high-ranking users list them as a contact.

Each iteration sets a node's rank to ``reset * weight + (1 - reset) * inflow``. The inflow is the
sum, over incoming edges, of the source's rank divided by its out-degree; dangling nodes (those
without outgoing edges) contribute nothing. Only inflows are carried between iterations, so the node
table is joined just once, at the end, when the ranks are normalized to sum to the total weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.graph.adjacency import Adjacency, repeat
from kinwatch.graph.blocks import Block, reported_metric
from kinwatch.graph.flow import (
    PartitionedGraph,
    sum_incoming,
    flow_along,
    hand_over,
    get_received_values,
    to_node_table,
    send_to_targets,
)
from kinwatch.graph.giant import in_small_component, colocate_small_components
from kinwatch.graph.model import Graph
from kinwatch.sources.scratch import Snapshot

RESET_PROBABILITY = 0.15
ITERATIONS = 10

_INFLOW_SCHEMA = "node_id bigint, inflow double"


@dataclass(frozen=True)
class PageRankResult:
    """The final ``inflows`` of nodes that have any, and the ``rank`` expression based on them."""

    inflows: DataFrame
    rank: Column

    def add_to(self, nodes: DataFrame, name: str = "pagerank") -> DataFrame:
        joined = nodes.join(self.inflows, "node_id", "left")
        return joined.select(*nodes.columns, self.rank.alias(name))


def compute_pagerank(
    graph: Graph, iterations: int = ITERATIONS, reset: float = RESET_PROBABILITY
) -> PageRankResult:
    """Run fixed-iteration PageRank from ranks of 1. The result can be joined to any node table."""
    with flow_along(*graph.links) as partitioned:
        return compute_partitioned_pagerank(graph, partitioned, iterations, reset)


def compute_partitioned_pagerank(
    graph: Graph,
    partitioned: PartitionedGraph,
    iterations: int = ITERATIONS,
    reset: float = RESET_PROBABILITY,
    groups: Snapshot | None = None,
    beside: tuple[str, ...] = (),
) -> PageRankResult:
    """Run :func:`compute_pagerank` on a ``partitioned`` graph, with one row for each of its nodes.

    If its component ``groups`` are given, each small component runs all iterations in a single
    task, which avoids shuffling its ranks between iterations. ``beside`` names integer vectors of
    the partitioned graph or the groups to include as extra columns of the inflows.
    """
    _validate_reset_probability(reset)
    _validate_iterations(iterations)
    group_vectors = [groups.rows] if groups else []
    schema = ", ".join([_INFLOW_SCHEMA, *(f"{name} bigint" for name in beside)])
    interval = graph.checkpoint_interval
    checkpoint = None
    for n_completed in range(0, iterations, interval):
        restored = (
            [partitioned.hand_out(checkpoint.rows.select("node_id", "inflow"))]
            if checkpoint
            else []
        )
        state = partitioned.step(
            partial(_start_round, reset, n_completed == 0),
            _union_all(group_vectors + restored),
        )
        n_steps = min(interval, iterations - n_completed) - 1
        final_states = [
            repeat(
                partial(partitioned.step, partial(_run_iteration, reset)),
                state,
                n_steps,
            )
        ]
        if groups and n_completed + interval >= iterations:
            edges = colocate_small_components(partitioned, groups.rows)
            final_states.append(
                partitioned.step(
                    partial(_iterate_small_components, reset, iterations), edges
                )
            )
        inflows = partitioned.unpack(
            partial(_final_inflows, beside),
            _union_all(final_states + group_vectors),
            schema,
        )
        previous, checkpoint = checkpoint, _save(inflows)
        if previous:
            previous.discard()
    return _normalize_ranks(checkpoint, F.lit(1.0), graph.n_nodes, reset)


def pagerank(
    graph: Graph, iterations: int = ITERATIONS, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Return every node's ``pagerank`` after a fixed number of iterations, starting from 1."""
    return compute_pagerank(graph, iterations, reset).add_to(graph.ids)


def converged_pagerank(
    graph: Graph, tolerance: float = 1e-3, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Iterate until every node's ``pagerank`` is within the relative ``tolerance`` of its limit.

    Convergence is checked once per round, i.e. once per checkpoint interval. Ranks start at 0 and
    increase monotonically. The limit is the first round's rank propagated indefinitely, and the
    residual is the latest round's growth propagated in the same way. So once that growth is at most
    a small fraction of the first round's rank at every node, the same fraction bounds every node's
    relative error.
    """
    _validate_reset_probability(reset)
    interval = graph.checkpoint_interval
    checkpoint = None
    is_convergence_state = F.col("name").isin("inflow", "first_rank")
    with flow_along(*graph.links) as partitioned:
        run_step = partial(partitioned.step, partial(_run_iteration, reset))
        state = partitioned.step(partial(_init_ranks, reset))
        for round_index in count():
            state = repeat(run_step, state, interval - (1 if round_index else 2))
            if checkpoint:
                state = state.union(checkpoint.rows.filter(is_convergence_state))
            state = partitioned.step(
                partial(_end_round, reset, round_index == 0), state
            )
            previous, checkpoint = checkpoint, Snapshot(
                state, growth=F.zeroifnull(F.max(reported_metric("growth")))
            )
            state = checkpoint.rows.filter(~is_convergence_state)
            if previous:
                previous.discard()
                if checkpoint.measures["growth"] <= tolerance / (1 + tolerance):
                    break
        inflow_vectors = checkpoint.rows.filter("name = 'inflow'")
        inflows = _save(
            partitioned.unpack(_round_inflows, inflow_vectors, _INFLOW_SCHEMA)
        )
        checkpoint.discard()
    return _normalize_ranks(inflows, F.lit(1.0), graph.n_nodes, reset).add_to(graph.ids)


def personalized_pagerank(
    graph: Graph,
    seeds: DataFrame,
    iterations: int = ITERATIONS,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return every node's ``rank`` for a random walk that starts at and resets to the ``seeds``."""
    seed_flags = Snapshot(seeds.select("node_id", F.lit(True).alias("is_seed")))
    with _build_out_adjacency(graph, seed_flags) as adjacency:
        walk = _RandomWalk(
            adjacency, F.isnotnull("is_seed").cast("double"), seed_flags.n_rows, reset
        )
        ranks = walk.scaled(walk.iterate(iterations, graph.checkpoint_interval))
    ranked = ranks.add_to(graph.ids.join(seed_flags.rows, "node_id", "left"), "rank")
    return ranked.withColumn("is_seed", F.isnotnull("is_seed"))


def _build_out_adjacency(graph: Graph, node_attrs: Snapshot) -> Adjacency:
    """Build an adjacency whose edges include the out-degree and ``node_attrs`` of their source."""
    edges = graph.links
    src_attrs = edges.rows.groupBy(F.expr("src AS node_id")).agg(
        F.expr("count(*) AS n_out")
    )
    src_attrs = src_attrs.join(node_attrs.rows.hint("shuffle_hash"), "node_id", "left")
    return Adjacency(edges.rows, max(edges.n_rows, node_attrs.n_rows), src_attrs)


class _RandomWalk:
    """Propagates rank over ``adjacency`` from nodes whose ``weight`` sums to ``total_weight``."""

    def __init__(
        self, adjacency: Adjacency, weight: Column, total_weight: int, reset: float
    ):
        _validate_reset_probability(reset)
        self._links = adjacency
        self._weight = weight
        self._total_weight = total_weight
        self._reset = reset
        self._receiver = F.expr("dst AS node_id")
        self._inflow = _sum_contributions(_rank_expr(weight, reset))

    def iterate(self, iterations: int, checkpoint_interval: int) -> Snapshot:
        """Return the inflows after ``iterations`` steps, with ranks initialized to the weights."""
        _validate_iterations(iterations)
        checkpoint = _save(
            self._from_ranks(self._weight, min(iterations, checkpoint_interval))
        )
        for n_completed in range(checkpoint_interval, iterations, checkpoint_interval):
            n_steps = min(checkpoint_interval, iterations - n_completed)
            previous = checkpoint
            checkpoint = _save(repeat(self._step, checkpoint.rows, n_steps))
            previous.discard()
        return checkpoint

    def scaled(self, inflows: Snapshot) -> PageRankResult:
        return _normalize_ranks(inflows, self._weight, self._total_weight, self._reset)

    def _from_ranks(self, start: Column, n_steps: int) -> DataFrame:
        first_inflows = self._links.arcs.groupBy(self._receiver).agg(
            _sum_contributions(start)
        )
        return repeat(self._step, first_inflows, n_steps - 1)

    def _step(self, inflows: DataFrame) -> DataFrame:
        return (
            self._links.deliver(inflows, "left")
            .groupBy(self._receiver)
            .agg(self._inflow)
        )


def _init_ranks(reset: float, block: Block) -> None:
    _send_ranks(reset, block, np.zeros(len(block["ids"])))


def _start_round(reset: float, is_first: bool, block: Block) -> None:
    inflow = get_received_values(block, "inflow", np.zeros(len(block["ids"])))
    ranks = np.ones_like(inflow) if is_first else reset + (1 - reset) * inflow
    _send_contributions(block, ranks, in_small_component(block))


def _run_iteration(reset: float, block: Block) -> None:
    _send_ranks(reset, block, sum_incoming(block))


def _end_round(reset: float, is_first: bool, block: Block) -> None:
    """Run one iteration, store the inflows, and report their growth since the previous round."""
    inflow = sum_incoming(block)
    _send_ranks(reset, block, inflow)
    first_rank = reset + (1 - reset) * inflow if is_first else block["first_rank"]
    block.keep(inflow=inflow, first_rank=first_rank)
    if not is_first:
        block.report(
            growth=(1 - reset)
            * ((inflow - block["inflow"]) / first_rank).max(initial=0)
        )


def _send_ranks(reset: float, block: Block, inflow: np.ndarray) -> None:
    _send_contributions(block, reset + (1 - reset) * inflow, block["is_silent"] > 0)


def _send_contributions(block: Block, ranks: np.ndarray, is_silent: np.ndarray) -> None:
    """Send each node's rank divided by its out-degree to its targets.

    Nodes flagged ``is_silent`` are computed separately and send zeros, which take almost no space.
    """
    contributions = ranks / np.maximum(block["n_out"], 1)
    contributions[np.flatnonzero(is_silent)] = 0
    block.keep(is_silent=is_silent)
    send_to_targets(block, contributions)


def _iterate_small_components(reset: float, iterations: int, block: Block) -> None:
    """Run all iterations on the components colocated in this block and send back the inflows."""
    ids, endpoint_indices = np.unique(
        np.concatenate([block["src"], block["dst"]]), return_inverse=True
    )
    (src, dst), edge_counts = endpoint_indices.reshape(2, -1), block["copies"]
    out_degrees = np.maximum(np.bincount(src, edge_counts, len(ids)), 1)
    ranks = np.ones(len(ids))
    for _ in range(iterations):
        inflow = np.bincount(dst, edge_counts * (ranks / out_degrees)[src], len(ids))
        ranks = reset + (1 - reset) * inflow
    hand_over(block["hubs"], block, pa.table({"node_id": ids, "inflow": inflow}))


def _round_inflows(block: Block) -> pa.Table:
    return to_node_table(block, inflow=block["inflow"].astype(float))


def _final_inflows(beside: tuple[str, ...], block: Block) -> pa.Table:
    inflow = get_received_values(block, "inflow", sum_incoming(block))
    return to_node_table(block, inflow=inflow, **{name: block[name] for name in beside})


def _union_all(dfs: list[DataFrame]) -> DataFrame | None:
    return reduce(lambda left, right: left.union(right), dfs) if dfs else None


def _validate_iterations(iterations: int) -> None:
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")


def _validate_reset_probability(reset: float) -> None:
    if not 0 < reset <= 1:
        raise ValueError(
            f"The reset probability must be above 0 and at most 1, not {reset}."
        )


def _rank_expr(weight: Column, reset: float) -> Column:
    return reset * weight + (1 - reset) * F.zeroifnull("inflow")


def _normalize_ranks(
    inflows: Snapshot, weight: Column, total_weight: int, reset: float
) -> PageRankResult:
    total_rank = reset * total_weight + (1 - reset) * inflows.measures["inflow"]
    scale = total_weight / total_rank if total_rank else 0.0
    return PageRankResult(inflows.rows, _rank_expr(weight, reset) * scale)


def _sum_contributions(rank: Column) -> Column:
    return F.sum(rank / F.col("n_out")).alias("inflow")


def _save(inflows: DataFrame, **measures: Column) -> Snapshot:
    return Snapshot(inflows, inflow=F.zeroifnull(F.sum("inflow")), **measures)
