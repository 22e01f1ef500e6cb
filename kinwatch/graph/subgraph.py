"""Extract the subgraph induced by a set of reindexed users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinwatch.graph.model import Graph


def induced_edges(reindexed_nodes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the ``contacts`` between selected nodes, with endpoints remapped to the new IDs.

    ``reindexed_nodes`` maps each selected ``old_id`` to its new ``node_id``. The original IDs are
    kept as ``old_src`` and ``old_dst``. Duplicate edges and self-loops are preserved.
    """
    id_map = reindexed_nodes.selectExpr("old_id AS node_id", "node_id AS new_id")
    extra_cols = [name for name in contacts.columns if name not in ("src", "dst")]
    return (
        Graph(id_map, contacts)
        .attach_both(contacts, id_map)
        .selectExpr(
            "src_new_id AS src",
            "dst_new_id AS dst",
            "src AS old_src",
            "dst AS old_dst",
            *extra_cols,
        )
    )
