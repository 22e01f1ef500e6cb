"""Streaming jobs on the feed of new contacts. Duplicates of an ``edge_id`` are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.functions.dates import utc_date
from kinwatch.graph.components import connected_components, components_from_edges
from kinwatch.graph.degrees import edge_ends
from kinwatch.graph.model import STORED, Graph, distinct_pairs
from kinwatch.operators.joins import lookup_join
from kinwatch.sources.incremental import IncrementalTable
from kinwatch.sources.scratch import Snapshot
from kinwatch.sources.tables import EDGE_SCHEMA
from kinwatch.streaming.job import StreamJob, deduplicate_stream
from kinwatch.streaming.users import filter_by_batch_ids, prune_for_batch


class EdgeIngest(StreamJob):
    """Append contacts between known ``users`` to an edge table and quarantine the rest."""

    def __init__(self, users: DataFrame, folder: str):
        super().__init__(users.sparkSession, folder)
        self._users = Snapshot(users.select("node_id"))
        schema = f"edge_id bigint, {EDGE_SCHEMA}"
        self.edges = IncrementalTable(self.spark, f"{folder}/edges", schema)
        self.quarantine = IncrementalTable(
            self.spark, f"{folder}/quarantine", f"{schema}, status string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.drop("logged_at"), "edge_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        graph = _build_batch_graph(self._users, batch_df)
        validated = graph.with_status(graph.contacts)
        self.edges.add(validated.filter(F.col("status") == STORED), batch_id)
        self.quarantine.add(validated.filter(F.col("status") != STORED), batch_id)

    def read(self) -> DataFrame:
        stored = self.edges.read().withColumn("status", F.lit(STORED))
        return stored.unionByName(self.quarantine.read())


class DegreeTracker(StreamJob):
    """Incrementally update the degrees of ``users``, starting from the snapshot's ``contacts``."""

    def __init__(self, users: DataFrame, contacts: DataFrame, folder: str):
        super().__init__(users.sparkSession, folder)
        self._users = Snapshot(users.select("node_id"))
        schema = "node_id bigint, in_degree bigint, out_degree bigint, degree bigint, gained bigint"
        self.table = IncrementalTable(
            self.spark, f"{folder}/degrees", schema, self._add_up, key="node_id"
        )
        self.table.start_from(
            lambda: self._count(Graph(self._users.rows, contacts), gained=0)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.select("edge_id", "src", "dst"), "edge_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(
            self._count(_build_batch_graph(self._users, batch_df), gained=1), batch_id
        )

    def read(self) -> DataFrame:
        """Return the degrees of users with an edge; ``gained`` is the degree added by the feed."""
        return self.table.read()

    def _count(self, graph: Graph, gained: int) -> DataFrame:
        endpoints = edge_ends(graph.edges)
        return self._add_up(
            endpoints.withColumns({"degree": F.lit(1), "gained": F.lit(gained)})
        )

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        columns = ("in_degree", "out_degree", "degree", "gained")
        return counts.groupBy("node_id").agg(
            *(F.sum(name).alias(name) for name in columns)
        )


class ActivityMonitor(StreamJob):
    """Track message and distinct sender counts per UTC day and edge type.

    A sender is counted only in the batch where it first appears, so all counts are additive: a
    late row updates its day's totals without rereading that day.
    """

    _KEY = ("logged_day", "edge_type")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "logged_day date, edge_type int, n_edges bigint, n_sources bigint, oldest_day int"
        self.table = IncrementalTable(spark, f"{folder}/activity", schema, self._add_up)

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_day = stream.withColumn("logged_day", utc_date("logged_at"))
        # Unpivot each row into a message row and a sender row, deduplicated independently.
        unpivoted = with_day.selectExpr(
            *self._KEY,
            "stack(2, edge_id, 1, 0, edge_timestamp, src, 0, 1, NULL)"
            " AS (id, n_edges, n_sources, oldest_day)",
        )
        return deduplicate_stream(
            unpivoted.filter("id IS NOT NULL"), *self._KEY, "id", "n_edges"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(self._add_up(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._KEY).agg(
            F.sum("n_edges").alias("n_edges"),
            F.sum("n_sources").alias("n_sources"),
            F.min("oldest_day").alias("oldest_day"),
        )


class ComponentTracker(StreamJob):
    """Maintain the connected components of ``users``, starting from the snapshot's contacts.

    Each batch is contracted to a small graph of the components it affects, and only members of
    relabeled components are rewritten. Component ids only decrease, so a user's current component
    is the minimum stored id, and duplicate messages need no deduplication state.
    """

    def __init__(self, users: DataFrame, contacts: DataFrame, folder: str):
        super().__init__(users.sparkSession, folder)
        schema = "node_id bigint, component bigint, moved boolean"
        self.table = IncrementalTable(
            self.spark, f"{folder}/components", schema, self._current, key="node_id"
        )
        self.table.start_from(lambda: self._initial(users, contacts))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        stored = self.table.parts(before=batch_id)
        pairs = Snapshot(distinct_pairs(batch_df))
        assignments = Snapshot(
            self._current(filter_by_batch_ids(stored, pairs, "src", "dst")).drop(
                "moved"
            )
        ).rows
        joined = Graph(assignments, pairs.rows).attach_both(pairs.rows, assignments)
        component_edges = Snapshot(
            distinct_pairs(
                joined.selectExpr("src_component AS src", "dst_component AS dst")
            )
        )
        merged = components_from_edges(
            component_edges.rows, component_edges.n_rows
        ).filter("node_id <> component")
        mapping = merged.selectExpr("node_id AS component", "component AS new_name")
        relabeled = lookup_join(
            stored, mapping, "component", max_table_rows=component_edges.n_rows
        )
        updates = relabeled.selectExpr(
            "node_id", "new_name AS component", "true AS moved"
        )
        self.table.add(updates, batch_id)

    def read(self) -> DataFrame:
        """Return each user's ``component`` and whether it changed since the snapshot (``moved``)."""
        return self.table.read()

    @staticmethod
    def _initial(users: DataFrame, contacts: DataFrame) -> DataFrame:
        graph = Graph(Snapshot(users.select("node_id")).rows, contacts)
        return connected_components(graph).withColumn("moved", F.lit(False))

    @staticmethod
    def _current(stored: DataFrame) -> DataFrame:
        return stored.groupBy("node_id").agg(
            F.min("component").alias("component"), F.bool_or("moved").alias("moved")
        )


def _build_batch_graph(users: Snapshot, batch_df: DataFrame) -> Graph:
    contacts = Snapshot(batch_df)
    return Graph(prune_for_batch(users, contacts, "src", "dst").rows, contacts.rows)
