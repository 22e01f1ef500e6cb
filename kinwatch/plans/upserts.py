"""Idempotent upserts into stored tables. Results do not depend on batching or arrival order."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.operators.updates import get_latest_states, newest_scores
from kinwatch.sources.files import COMPRESSION_OPTIONS
from kinwatch.sources.incremental import IncrementalTable
from kinwatch.sources.tables import MODEL_SCORES, NODE_UPDATES

log = logging.getLogger(__name__)


class NodeStore:
    """A persisted copy of the node table, maintained by upserting user updates.

    Each row records its source update, so a late-arriving older update cannot overwrite it.
    ``load_snapshot`` is called only if no copy exists in ``folder`` yet.
    """

    def __init__(
        self, spark: SparkSession, load_snapshot: Callable[[], DataFrame], folder: str
    ):
        schema = f"{NODE_UPDATES.schema}, in_snapshot boolean"
        self.table = IncrementalTable(
            spark,
            f"{folder}/nodes",
            schema,
            _merge_states,
            key="node_id",
            options=COMPRESSION_OPTIONS,
        )
        self.rejected = IncrementalTable(
            spark,
            f"{folder}/rejected_updates",
            NODE_UPDATES.schema,
            _deduplicate_updates,
        )
        snapshot_exprs = [
            "*",
            "NULL AS update_id",
            "NULL AS changed_at",
            "true AS in_snapshot",
        ]
        self.table.start_from(lambda: load_snapshot().selectExpr(snapshot_exprs))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Rows with a null ``node_id`` go to the rejected table."""
        n_rejected = self.rejected.add(
            _deduplicate_updates(updates.filter("node_id IS NULL"))
        )
        n_users = self.table.add(
            get_latest_states(updates).withColumn("in_snapshot", F.lit(False))
        )
        log.info(
            "Merged updates of %d users and set %d updates aside.", n_users, n_rejected
        )

    def read(self) -> DataFrame:
        """Return each user's current state and merge outcome: 'kept', 'updated' or 'inserted'."""
        outcome = (
            F.when(F.isnull("update_id"), "kept")
            .when(F.col("in_snapshot"), "updated")
            .otherwise("inserted")
        )
        columns = [
            "node_id",
            "features",
            "label",
            "update_id",
            outcome.alias("outcome"),
        ]
        return self.table.read().select(columns)


class ResultStore:
    """A results table holding the latest fraud score for each user."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = IncrementalTable(
            spark,
            f"{folder}/results",
            MODEL_SCORES.schema,
            newest_scores,
            key="node_id",
        )

    def merge(self, scores: DataFrame) -> None:
        """Upsert scores from one or more runs. Users not in the batch keep their existing score."""
        log.info("Merged scores of %d users.", self.table.add(newest_scores(scores)))

    def read(self) -> DataFrame:
        return self.table.read()


def _merge_states(rows: DataFrame) -> DataFrame:
    return get_latest_states(rows, F.bool_or("in_snapshot").alias("in_snapshot"))


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])
