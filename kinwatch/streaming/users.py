"""Look up a small batch's users in a large table, which is scanned but not shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.operators.joins import HotKeys, can_broadcast, lookup_join
from kinwatch.sources.scratch import Snapshot


def filter_by_batch_ids(
    table: DataFrame, batch: Snapshot, *id_columns: str
) -> DataFrame:
    """Return rows of ``table`` whose ``node_id`` appears in any of the batch's ``id_columns``."""
    ids = batch.rows.select(F.explode(F.array(*id_columns)).alias("node_id")).distinct()
    max_ids = len(id_columns) * batch.n_rows
    return lookup_join(
        table, ids, "node_id", "semi", max_table_rows=max_ids, hot_keys=HotKeys.none
    )


def prune_for_batch(table: Snapshot, batch: Snapshot, *id_columns: str) -> Snapshot:
    """Filter a per-user ``table`` to the ids in ``batch``, unless it can already be broadcast."""
    if can_broadcast(table.rows, table.n_rows):
        return table
    return Snapshot(filter_by_batch_ids(table.rows, batch, *id_columns))
