"""Contact graph model: a node table of users and an edge table of the contacts they list."""

from __future__ import annotations

from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.operators.joins import (
    HotKeys,
    can_broadcast,
    lookup_join,
    split_by_bloom_filter,
)
from kinwatch.session import bind_to_session, create_sized_session
from kinwatch.settings import CHECKPOINT_INTERVAL
from kinwatch.sources.scratch import Snapshot

STORED = "stored"
NULL_END = "null_end"
UNKNOWN_END = "unknown_end"

# IDs take about a tenth as much space in storage and shuffles as in a hash table or sort buffer, so
# Spark's default byte-based partition sizing would put far more rows than this in each task.
_ROWS_PER_SMALL_TASK = 500_000
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each (src, dst) row in both directions."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))", *extra_cols
    )


def distinct_pairs(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges without self-loops, with the smaller ID as src."""
    non_loops = edges.filter("src <> dst")
    return non_loops.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


class CountedRows(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    n_rows: int


class Graph:
    """A graph of ``nodes`` (unique ``node_id``) and raw ``contacts`` (``src``, ``dst``).

    A contact row is a valid edge only if both endpoints are nodes. Duplicates and self-loops are
    kept. Derived tables are computed lazily and shared by all operators on this graph.
    Iterative operators checkpoint their state every ``checkpoint_interval`` steps.
    """

    def __init__(
        self,
        nodes: DataFrame,
        contacts: DataFrame,
        checkpoint_interval: int = CHECKPOINT_INTERVAL,
    ):
        if checkpoint_interval < 2:
            raise ValueError("The checkpoint interval must be at least 2.")
        self.spark: SparkSession = nodes.sparkSession
        self.nodes = nodes
        self.contacts = contacts
        self.checkpoint_interval = checkpoint_interval

    @cached_property
    def ids(self) -> DataFrame:
        return self.nodes.select("node_id")

    @cached_property
    def n_nodes(self) -> int:
        return self.nodes.count()

    @cached_property
    def hubs(self) -> HotKeys:
        """Hot keys: IDs that appear as an endpoint of a very large number of contact rows."""
        endpoints = self.contacts.selectExpr("explode(array(src, dst)) AS node_id")
        return HotKeys.find(endpoints, "node_id")

    @cached_property
    def edges(self) -> DataFrame:
        """The contact rows whose endpoints are both nodes, with all their columns."""
        return self.between_nodes(self.contacts)

    @cached_property
    def links(self) -> CountedRows:
        """The (src, dst) edge list, materialized for operators that read it repeatedly."""
        snapshot = Snapshot(self.between_nodes(self.contacts.select("src", "dst")))
        return CountedRows(snapshot.rows, snapshot.n_rows)

    @cached_property
    def pairs(self) -> Snapshot:
        """The deduplicated undirected edges, one row per pair of neighbors."""
        return Snapshot(self.between_nodes(distinct_pairs(self.contacts)))

    def in_small_tasks(self, overrides: dict[str, Any] | None = None) -> Graph:
        """Return this graph in a session that scales task count, not task size, with row count."""
        n_rows = max(2 * self.contacts.count(), self.n_nodes)
        conf = _SMALL_TASK_CONF | (overrides or {})
        session = create_sized_session(self.spark, n_rows, conf, _ROWS_PER_SMALL_TASK)
        tables = (
            bind_to_session(session, table) for table in (self.nodes, self.contacts)
        )
        return type(self)(*tables, self.checkpoint_interval)

    def attach(
        self,
        df: DataFrame,
        node_attrs: DataFrame,
        join_key: str,
        how: str = "inner",
        max_facts: int | None = None,
    ) -> DataFrame:
        """Join ``node_attrs`` (at most one row per node) to ``df`` on the endpoint ``join_key``.

        ``max_facts`` is an upper bound on the rows in ``node_attrs``. Pass it when it is far below
        the node count, so that the table can be broadcast.
        """
        return lookup_join(
            df,
            node_attrs.withColumnRenamed("node_id", join_key),
            join_key,
            how,
            max_table_rows=self.n_nodes if max_facts is None else max_facts,
            hot_keys=lambda: self.hubs,
        )

    def attach_both(
        self,
        df: DataFrame,
        node_attrs: DataFrame,
        how: str = "inner",
        max_facts: int | None = None,
    ) -> DataFrame:
        """Join ``node_attrs`` to both endpoints; column ``x`` becomes ``src_x`` and ``dst_x``."""
        for key in ("src", "dst"):
            renames = {
                name: f"{key}_{name}"
                for name in node_attrs.columns
                if name != "node_id"
            }
            df = self.attach(
                df, node_attrs.withColumnsRenamed(renames), key, how, max_facts
            )
        return df

    def between_nodes(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose endpoints are both nodes. Endpoints must come from ``contacts``."""
        non_null = df.filter("src IS NOT NULL AND dst IS NOT NULL")
        ids, n_ids, are_nodes = self._telling_ids
        valid_edges = self.attach_both(
            non_null, ids, "semi" if are_nodes else "anti", n_ids
        )
        return valid_edges.select(df.columns)

    def with_status(self, df: DataFrame) -> DataFrame:
        """Add ``status`` to contact rows: 'stored' for valid edges, else the rejection reason."""
        ids, n_ids, are_nodes = self._telling_ids
        joined = self.attach_both(
            df, ids.withColumn("found", F.lit(True)), "left", n_ids
        )
        src_known, dst_known = (
            F.isnotnull(f"{key}_found") == are_nodes for key in ("src", "dst")
        )
        status = (
            F.when(F.isnull("src") | F.isnull("dst"), NULL_END)
            .when(src_known & dst_known, STORED)
            .otherwise(UNKNOWN_END)
        )
        return joined.select(*df.columns, status.alias("status"))

    def sorted_out(self) -> tuple[DataFrame, DataFrame]:
        """Split the contacts into valid edges and rejected rows with their ``status``.

        Intended for callers that read both outputs. In a large graph, only rows that may have an
        invalid endpoint are validated and materialized.
        """
        ids, n_ids, are_nodes = self._telling_ids
        to_check = self.contacts
        valid = self.contacts.limit(0)
        if not are_nodes:
            to_check, valid = split_by_bloom_filter(
                self.contacts, ["src", "dst"], ids, n_ids
            )
        checked = Snapshot(self.with_status(to_check)).rows
        is_valid = F.col("status") == STORED
        return valid.unionByName(
            checked.filter(is_valid).drop("status")
        ), checked.filter(~is_valid)

    def totals(self, counts: DataFrame) -> DataFrame:
        """Sum every column of ``counts`` by ``node_id``, filling in zeros for missing nodes."""
        cols = [name for name in counts.columns if name != "node_id"]
        padded = counts.unionByName(self.ids, allowMissingColumns=True)
        return padded.groupBy("node_id").agg(
            *(F.zeroifnull(F.sum(c)).alias(c) for c in cols)
        )

    @cached_property
    def _telling_ids(self) -> tuple[DataFrame, int, bool]:
        """The lookup IDs for endpoint validation, their count, and whether they are the node IDs.

        If the node IDs are too large to broadcast, the orphan IDs (endpoints with no matching node)
        are used instead, provided there are fewer of them. Orphans are usually rare, and finding
        them shuffles only distinct IDs, whereas a join would shuffle every edge.
        """
        if not can_broadcast(self.ids, self.n_nodes):
            endpoints = self.contacts.selectExpr(
                "explode(array(src, dst)) AS node_id"
            ).dropna()
            orphan_ids = Snapshot(
                endpoints.distinct().join(self.ids, "node_id", "anti")
            )
            if orphan_ids.n_rows < self.n_nodes:
                return orphan_ids.rows, orphan_ids.n_rows, False
        return self.ids, self.n_nodes, True


class ValidatedGraph(Graph):
    """A graph whose contacts are already validated and materialized, so both steps are skipped."""

    @cached_property
    def links(self) -> CountedRows:
        return CountedRows(self.contacts.select("src", "dst"), self.contacts.count())

    def between_nodes(self, df: DataFrame) -> DataFrame:
        return df
