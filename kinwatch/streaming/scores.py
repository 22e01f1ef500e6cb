"""Streaming jobs that score user updates and track evaluation metrics per model run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.functions.features import has_valid_profile
from kinwatch.operators.forest import with_scores
from kinwatch.operators.joins import lookup_join
from kinwatch.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    with_accuracy_and_f1,
)
from kinwatch.plans.ingest import require_original_ids
from kinwatch.plans.training import load_model
from kinwatch.sources.incremental import IncrementalTable
from kinwatch.sources.scratch import Snapshot
from kinwatch.sources.tables import NODE_UPDATES
from kinwatch.sources.warehouse import Warehouse
from kinwatch.streaming.job import StreamJob, deduplicate_stream
from kinwatch.streaming.users import prune_for_batch


class UpdateScorer(StreamJob):
    """Score each user update once, using the model and graph features in ``warehouse``.

    Users missing from the feature table are scored as having no contacts. Updates with a null
    ``node_id`` or an invalid profile are written to the rejected table.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, folder)
        require_original_ids(warehouse)
        self._model = load_model(warehouse)
        # Snapshot the features so the graph job can overwrite its table while this stream runs.
        features = warehouse.read(warehouse.names.graph_features)
        self._features = Snapshot(features, lowest_rank=F.min("pagerank"))
        self._lowest_rank = self._features.measures["lowest_rank"]
        width = warehouse.settings.model.profile_width
        self._is_scorable = F.isnotnull("node_id") & has_valid_profile(width)
        schema = "update_id bigint, node_id bigint, label int, score double, prediction double"
        self.results = IncrementalTable(self.spark, f"{folder}/results", schema)
        self.rejected = IncrementalTable(
            self.spark, f"{folder}/rejected", NODE_UPDATES.schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "update_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = Snapshot(batch_df)
        self.rejected.add(updates.rows.filter(~self._is_scorable), batch_id)
        scorable = updates.rows.filter(self._is_scorable)
        features = prune_for_batch(self._features, updates, "node_id")
        joined = lookup_join(
            scorable, features.rows, "node_id", "left", max_table_rows=features.n_rows
        )
        defaults = {
            "pagerank": self._lowest_rank,
            "in_degree": 0,
            "out_degree": 0,
            "degree": 0,
        }
        inputs = joined.withColumn(
            "component", F.coalesce("component", "node_id")
        ).fillna(defaults)
        self.results.add(with_scores(self._model, inputs), batch_id)

    def read(self) -> DataFrame:
        return self.results.read()


class RunMetricsTracker(StreamJob):
    """Incrementally update each model run's confusion counts, accuracy and weighted F1."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
        schema = f"run_id bigint, {counts_schema}, accuracy double, f1 double"
        self.table = IncrementalTable(spark, f"{folder}/metrics", schema, self._newest)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = confusion_counts(batch_df, ["run_id"])
        counts = batch_counts.union(
            self.table.read(before=batch_id).select(batch_counts.columns)
        )
        totals = counts.groupBy("run_id").agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
        )
        self.table.add(with_accuracy_and_f1(totals), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _newest(stored: DataFrame) -> DataFrame:
        """Return each run's latest row, which has the highest total as counts only increase."""
        latest = F.max_by(F.struct("*"), F.expr(" + ".join(CONFUSION_CELLS))).alias(
            "newest"
        )
        return stored.groupBy("run_id").agg(latest).select("newest.*")
