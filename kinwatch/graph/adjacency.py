"""Cached, pre-partitioned arcs for iterative message passing between nodes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from kinwatch.operators.joins import ROWS_PER_SALT, HotKeys
from kinwatch.session import (
    bind_to_session,
    get_shuffle_partitions,
    create_sized_session,
)

Step = Callable[[DataFrame], DataFrame]


class Adjacency:
    """About ``n_arcs`` (src, dst) rows, partitioned once by src and cached inside a ``with`` block.

    Each step joins per-node state to the arcs and aggregates by dst. The aggregate is already
    partitioned for the next join, so a step costs one shuffle of partial sums and the arcs are
    never reshuffled. Arcs from hubs (hot keys) are salted, and their state is replicated per salt.
    ``src_attributes`` holds source node attributes that are joined once, before caching. If
    ``hubs`` is not provided, they are detected from a sample of the arcs.
    """

    def __init__(
        self,
        arcs: DataFrame,
        n_arcs: int,
        src_attributes: DataFrame | None = None,
        hubs: HotKeys | None = None,
    ):
        session = create_sized_session(arcs.sparkSession, n_arcs)
        arcs = bind_to_session(session, arcs)
        rows_per_salt = max(
            ROWS_PER_SALT, n_arcs // get_shuffle_partitions(session) // 2
        )
        if hubs is None and n_arcs > rows_per_salt:
            hubs = HotKeys.find(arcs, "src", rows_per_salt)
        self._hubs = hubs or HotKeys.none()
        self._keys = self._hubs.join_keys("src")
        self.arcs = self._hubs.scatter(arcs, "src").repartition(*self._keys)
        if src_attributes is not None:
            self.arcs = self.deliver(src_attributes)

    def __enter__(self) -> Adjacency:
        self.arcs.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.arcs.unpersist()

    def deliver(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``state`` to the arcs, matching its ``node_id`` to their ``src``."""
        src_state = self._hubs.replicate(
            state.withColumnRenamed("node_id", "src"), "src"
        )
        return self.arcs.join(src_state.hint("shuffle_hash"), self._keys, how)

    @contextmanager
    def alongside(self, nodes: DataFrame) -> Iterator[DataFrame]:
        """Cache ``nodes`` co-partitioned with a step's aggregate so they join without a shuffle."""
        cached_nodes = (
            bind_to_session(self.arcs.sparkSession, nodes)
            .repartition("node_id")
            .persist()
        )
        try:
            yield cached_nodes
        finally:
            cached_nodes.unpersist()


def self_loops(ids: DataFrame) -> DataFrame:
    """Return a self-loop for each node, which carries its state into the next step."""
    return ids.selectExpr("node_id AS src", "node_id AS dst")


def repeat(step: Step, state: DataFrame, n_steps: int) -> DataFrame:
    """Chain ``n_steps`` applications of ``step`` into a single query plan."""
    for _ in range(n_steps):
        state = step(state)
    return state
