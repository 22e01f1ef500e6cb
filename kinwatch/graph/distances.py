"""Distance to the nearest source node, computed by a multi-source shortest-path search.

Chains of degree-2 nodes drive up the iteration count, so pointer doubling first builds shortcut
arcs that link each chain node directly to both ends of its chain. The search then joins its
frontier to an arc table, pruning settled nodes after each block of iterations.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.graph.adjacency import Adjacency, self_loops, repeat
from kinwatch.graph.model import Graph, symmetrize_edges
from kinwatch.session import bind_to_session, create_sized_session
from kinwatch.sources.scratch import Snapshot, scratch_scope

# Most users are only a few hops apart, so far fewer arcs remain after this many steps.
_STEPS_PER_BLOCK = 5


def nearest_source(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return each node's ``nearest`` source and the ``hops`` to it; ties go to the smallest id.

    Both are null if no source is reachable. There is no limit on the distance.
    """
    state = sources.selectExpr(
        "node_id", "0 AS hops", "node_id AS nearest", "true AS is_new"
    )
    n_arcs = 2 * graph.pairs.n_rows + graph.n_nodes
    settled_dfs = []
    with scratch_scope() as scope:
        arcs = _build_shortcut_arcs(graph, sources).union(
            self_loops(graph.ids).selectExpr("*", "0")
        )
        while True:
            with Adjacency(arcs, n_arcs) as adjacency:
                expanded = repeat(
                    partial(_expand_frontier, adjacency), state, _STEPS_PER_BLOCK
                )
                min_frontier_hops = F.expr("min(if(is_new, hops, NULL))")
                visited = scope.keep(Snapshot(expanded, horizon=min_frontier_hops))
            if visited.measures["horizon"] is None:
                break
            # Any future update has a greater distance than the nearest frontier node.
            is_settled = ~F.col("is_new") & (
                F.col("hops") <= visited.measures["horizon"]
            )
            settled_dfs.append(visited.rows.filter(is_settled))
            settled = settled_dfs[-1].select("node_id")
            pruned = Snapshot(
                Graph(settled, arcs).attach_both(arcs, settled, "anti", visited.n_rows)
            )
            arcs, n_arcs, state = (
                pruned.rows,
                pruned.n_rows,
                visited.rows.filter(~is_settled),
            )
    distances = reduce(DataFrame.unionByName, settled_dfs, visited.rows).drop("is_new")
    return graph.ids.join(distances, "node_id", "left")


def _expand_frontier(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    """Relax the arcs leaving the frontier and keep the shortest distance for each node."""
    best = "min(struct(hops + length AS hops, nearest, length > 0 AS is_new)) AS best"
    messages = adjacency.deliver(state).filter("is_new OR length = 0")
    return (
        messages.groupBy(F.expr("dst AS node_id"))
        .agg(F.expr(best))
        .select("node_id", "best.*")
    )


def _build_shortcut_arcs(graph: Graph, sources: DataFrame) -> DataFrame:
    """Extend each arc backwards until its src is not a chain node, and record its ``length``.

    While an arc still starts in a chain, ``behind`` holds the other neighbor of its src. The arc is
    merged with the one that enters its src ``via`` that neighbor, which doubles its length.
    """
    arcs = symmetrize_edges(graph.pairs.rows)
    neighbor_stats = arcs.groupBy(F.expr("src AS node_id")).agg(
        F.count("*").alias("n_neighbors"), F.bit_xor("dst").alias("neighbors")
    )
    chain_stats = neighbor_stats.filter("n_neighbors = 2").join(
        sources, "node_id", "anti"
    )
    chain_nodes = Snapshot(chain_stats.select("node_id", "neighbors"))
    annotated = Snapshot(
        graph.attach_both(arcs, chain_nodes.rows, "left", chain_nodes.n_rows)
    ).rows
    touches_chain = F.isnotnull("src_neighbors") | F.isnotnull("dst_neighbors")
    session = create_sized_session(graph.spark, 4 * chain_nodes.n_rows)
    shortcuts = bind_to_session(session, annotated.filter(touches_chain)).selectExpr(
        "src",
        "dst",
        "src AS via",
        "src_neighbors ^ dst AS behind",
        "1 AS length",
        "src AS lowest",
    )
    snapshot, n_open = None, chain_nodes.n_rows
    while n_open:
        previous = snapshot
        snapshot = Snapshot(_double_shortcuts(shortcuts), n_open=F.count("behind"))
        shortcuts = snapshot.rows
        n_open = snapshot.measures["n_open"]
        if previous:
            previous.discard()
    direct_arcs = annotated.filter(~touches_chain).selectExpr(
        "src", "dst", "1 AS length"
    )
    return direct_arcs.union(shortcuts.filter("src <> dst").select(direct_arcs.columns))


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, dropping shortcuts that cycle back to their ``lowest`` id."""
    predecessors = shortcuts.selectExpr(
        "dst AS src", "via AS behind", "struct(*) AS earlier"
    )
    joined = shortcuts.join(predecessors.hint("shuffle_hash"), ["src", "behind"])
    extended = joined.filter("lowest <> earlier.lowest").selectExpr(
        "earlier.src AS src",
        "dst",
        "via",
        "earlier.behind AS behind",
        "length + earlier.length AS length",
        "least(lowest, earlier.lowest) AS lowest",
    )
    return shortcuts.filter("behind IS NULL").unionByName(extended)
