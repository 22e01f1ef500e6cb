"""Message passing with sum aggregation, as a block-partitioned sparse matrix-vector product.

Arcs are partitioned by src, and each block pre-aggregates by dst before sending, so a node with
high in-degree receives one value per block. The arcs of a hub (a node with very high out-degree)
are partitioned by dst instead, and the hub is replicated to every block. Hash partitioning cannot
spread duplicate arcs, so they are collapsed into one arc with a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinwatch.functions.vectors import distinct, is_run_start, sum_by_index
from kinwatch.graph.blocks import Block, Blocks, CompressingBlock
from kinwatch.graph.model import CountedRows
from kinwatch.operators.joins import ROWS_PER_SALT, HotKeys
from kinwatch.session import bind_to_session


class PartitionedGraph(Blocks):
    """Blocks sized for ``arcs`` and ``n_nodes`` nodes, with ``hubs`` replicated to every block."""

    _block_type = CompressingBlock

    def __init__(
        self, arcs: CountedRows, n_nodes: int, overrides: dict[str, Any] | None
    ):
        super().__init__(arcs.rows.sparkSession, max(arcs.n_rows, n_nodes), overrides)
        hot_keys = HotKeys.none()
        if arcs.n_rows > ROWS_PER_SALT:
            # The number of hot keys depends on the partition count, so use the blocks' session.
            hot_keys = HotKeys.find(bind_to_session(self._session, arcs.rows), "src")
        self.hubs = np.array(sorted(hot_keys.salts), np.int64)

    def hand_out(self, nodes: DataFrame) -> DataFrame:
        """Send a subset of the graph's ``nodes`` to their blocks for :func:`get_received_values`."""
        return self.deal(nodes, partial(hand_over, self.hubs))


@contextmanager
def flow_along(
    arcs: DataFrame,
    n_arcs: int,
    nodes: CountedRows | None = None,
    overrides: dict[str, Any] | None = None,
) -> Iterator[PartitionedGraph]:
    """Yield a partitioned graph whose blocks store node ``ids`` and degrees (``n_in``, ``n_out``).

    The graph contains all arc endpoints and any extra ``nodes``. ``overrides`` are session settings.
    """
    graph = PartitionedGraph(
        CountedRows(arcs, n_arcs), nodes.n_rows if nodes else 0, overrides
    )
    endpoints = arcs.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
    with graph.rereading(graph.deal(endpoints, partial(_partition_arcs, graph.hubs))):
        messages = graph.step(partial(_send_slot_mapping, graph.hubs))
        if nodes:
            ids = nodes.rows.selectExpr("bigint(node_id) AS node_id").dropna()
            messages = messages.union(graph.deal(ids, _partition_nodes))
        indexed = graph.step(partial(_build_local_index, graph.hubs), messages)
    with graph.holding(indexed):
        yield graph


def send_to_targets(block: Block, values: np.ndarray) -> None:
    """Send the value of each node in the block along its outgoing arcs."""
    sizes = block["n_targets"]
    n_non_hubs = sizes.sum()
    n_hubs = len(block["hubs"])
    weights = gather_src_values(block, values) * block["n_copies"]
    sums = np.bincount(block["slots"], weights, n_non_hubs + n_hubs).astype(
        values.dtype, copy=False
    )
    block.send(sizes, sums=sums[:n_non_hubs])
    block.send_to_all(hub_sums=sums[n_non_hubs:])


def sum_incoming(block: Block) -> np.ndarray:
    """Sum the values sent to each node in the block during the previous step."""
    sums = np.concatenate([block["sums"], block["hub_sums"]])
    return np.bincount(block["receivers"], sums, block.sizes("ids").sum()).astype(
        float, copy=False
    )


def send_to_sources(block: Block, values: np.ndarray) -> None:
    """Send the value of each node in the block to the blocks that store its incoming arcs."""
    sizes = block["n_sums"]
    block.send(sizes, shown=values[block["receivers"][: sizes.sum()]])
    block.keep(hubs_shown=values[np.searchsorted(block["ids"], block["hubs"])])


def gather_dst_values(block: Block) -> np.ndarray:
    """Return, for each arc in the block, the value its dst sent back in the previous step."""
    return np.concatenate([block["shown"], block["hubs_shown"]])[block["slots"]]


def gather_src_values(block: Block, values: np.ndarray) -> np.ndarray:
    """Return the src value for each arc in the block."""
    return np.repeat(values, block["n_arcs"])


def hand_over(hubs: np.ndarray, block: Block, nodes: pa.Table) -> None:
    """Send each row to every block that holds its ``node_id``."""
    nodes = nodes.sort_by("node_id")
    ids = nodes["node_id"].to_numpy()
    is_hub = np.isin(ids, hubs)
    for name in nodes.column_names:
        values = nodes[name].to_numpy()
        block.send_home(ids[~is_hub], **{f"handed_{name}": values[~is_hub]})
        block.send_to_all(**{f"hub_handed_{name}": values[is_hub]})


def get_received_values(block: Block, name: str, defaults: np.ndarray) -> np.ndarray:
    """Return each node's received value for column ``name``, falling back to ``defaults``."""
    values = defaults.copy()
    for prefix in ("handed", "hub_handed"):
        values[np.searchsorted(block["ids"], block[f"{prefix}_node_id"])] = block[
            f"{prefix}_{name}"
        ]
    return values


def to_node_table(block: Block, **vectors: np.ndarray) -> pa.Table:
    """Build a table of ``node_id`` and ``vectors``; only a hub's owning block emits its row."""
    ids = block["ids"]
    return pa.table({"node_id": ids, **vectors}).filter(block.home(ids) == block.number)


def _partition_arcs(hubs: np.ndarray, dealer: Block, arcs: pa.Table) -> None:
    src = arcs["src"].to_numpy()
    dst = arcs["dst"].to_numpy()
    # Sorting makes duplicates adjacent, and sorted ids compress far better.
    order = np.lexsort((dst, src))
    starts = np.flatnonzero(is_run_start(src[order]) | is_run_start(dst[order]))
    src = src[order[starts]]
    dst = dst[order[starts]]
    n_copies = np.diff(starts, append=len(order))
    dealer.send_home(
        np.where(np.isin(src, hubs), dst, src), src=src, dst=dst, n_copies=n_copies
    )


def _partition_nodes(dealer: Block, nodes: pa.Table) -> None:
    ids = distinct(nodes["node_id"].to_numpy())
    dealer.send_home(ids, nodes=ids)


def _assign_dst_slots(
    hubs: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each dst a slot in the block's sums: non-hubs ordered by owning block, then hubs.

    Returns each arc's slot, the non-hub dst ids in slot order, and their count per block.
    """
    dst = block["dst"]
    targets, inverse = np.unique(np.concatenate([dst, hubs]), return_inverse=True)
    is_hub = np.isin(targets, hubs)
    order, sizes = block.by_home(targets[~is_hub])
    non_hub_idx = np.flatnonzero(~is_hub)[order]
    target_slots = np.empty(len(targets), np.int64)
    target_slots[np.concatenate([non_hub_idx, np.flatnonzero(is_hub)])] = np.arange(
        len(targets)
    )
    return target_slots[inverse[: len(dst)]], targets[non_hub_idx], sizes


def _send_slot_mapping(hubs: np.ndarray, block: Block) -> None:
    """Send each slot's node id and incoming arc count to the receiving blocks."""
    slots, non_hub_ids, sizes = _assign_dst_slots(hubs, block)
    src, n_copies = block["src"], block["n_copies"]
    n_incoming = sum_by_index(slots, n_copies, len(non_hub_ids) + len(hubs))
    block.send(sizes, targets=non_hub_ids, n_ends=n_incoming[: len(non_hub_ids)])
    block.send_to_all(hub_targets=hubs, n_hub_ends=n_incoming[len(non_hub_ids) :])
    is_hub = np.isin(src, hubs)
    n_arcs = sum_by_index(
        np.searchsorted(hubs, src[is_hub]), n_copies[is_hub], len(hubs)
    )
    block.send_to_all(hub_senders=hubs, hub_arcs=n_arcs)


def _build_local_index(hubs: np.ndarray, block: Block) -> None:
    """Replace src and dst ids with indices into the block's node array."""
    slots, _, sizes = _assign_dst_slots(hubs, block)
    order = np.argsort(block["src"])
    block.keep(
        slots=slots[order],
        n_copies=block["n_copies"][order],
        n_targets=sizes,
        hubs=hubs,
    )
    del slots, order
    targets = np.concatenate([block["targets"], block["hub_targets"]])
    ids = distinct(distinct(block["src"]), targets, block["nodes"])
    n_arcs, n_out = _count_outgoing(block, ids)
    dst_idx = np.searchsorted(ids, targets)
    n_in = sum_by_index(
        dst_idx, np.concatenate([block["n_ends"], block["n_hub_ends"]]), len(ids)
    )
    block.keep(ids=ids, n_arcs=n_arcs, n_in=n_in, n_out=n_out)
    block.keep(receivers=dst_idx, n_sums=block.sizes("targets"))


def _count_outgoing(block: Block, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's arc count in this block, and its total out-degree including duplicates."""
    src_idx = np.searchsorted(ids, block["src"])
    n_local_out = sum_by_index(src_idx, block["n_copies"], len(ids))
    n_hub_out = sum_by_index(
        np.searchsorted(ids, block["hub_senders"]), block["hub_arcs"], len(ids)
    )
    return np.bincount(src_idx, minlength=len(ids)), np.maximum(n_local_out, n_hub_out)
