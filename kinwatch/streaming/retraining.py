"""Stream new contacts into the warehouse and retrain the model on all data received so far."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinwatch.plans.deliveries import append_contacts, apply_updates
from kinwatch.plans.features import build_graph_features, merge_features
from kinwatch.plans.ingest import get_deliveries_folder
from kinwatch.plans.training import train_model, with_outcomes
from kinwatch.sources.warehouse import Warehouse
from kinwatch.streaming.job import StreamJob


class ContactDelivery(StreamJob):
    """Append the contact feed to the edge table of ``warehouse``.

    Duplicates and replays are detected from the stored message ids, so the stream is stateless.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark, f"{get_deliveries_folder(warehouse)}/contacts"
        )
        self._warehouse = warehouse

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_contacts(self._warehouse, batch_df)

    def read(self) -> DataFrame:
        return self._warehouse.read(self._warehouse.names.edges)


def retrain(warehouse: Warehouse, updates: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply ``updates``, drain the stream ``feed``, then run the graph, merge and training jobs.

    Returns the saved merged table with each row's ``split`` and, if held out, its ``score``.
    """
    apply_updates(warehouse, updates)
    ContactDelivery(warehouse).catch_up(feed)
    build_graph_features(warehouse)
    merged = merge_features(warehouse)
    train_model(warehouse)
    return with_outcomes(warehouse, merged)
