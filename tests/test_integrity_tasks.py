"""The integrity report scales task count, rather than task size, with the graph."""

from kinwatch.graph import integrity
from kinwatch.graph.model import Graph
from kinwatch.session import create_child_session
from tests.costs import run_with_stage_metrics


def test_ids_are_spread_across_tasks_when_shuffle_partitions_is_one(spark):
    session = create_child_session(spark, {"spark.sql.shuffle.partitions": 1})
    size = 1_200_000
    nodes = session.range(size).selectExpr("id AS node_id", "-1 AS label")
    contacts = session.range(size).selectExpr(
        "id AS src", "id + 1 AS dst", "0 AS edge_type"
    )
    masks = session.range(0).selectExpr("id AS node_id", "'train' AS split")
    row, stages = run_with_stage_metrics(
        spark, lambda: integrity.report(Graph(nodes, contacts), masks).first()
    )
    assert (row.n_nodes, row.n_edges, row.unknown_end) == (size, size - 1, 1)
    executed_stages = [stage for stage in stages if stage.numCompleteTasks()]
    assert (
        max(
            stage.shuffleReadRecords() / stage.numCompleteTasks()
            for stage in executed_stages
        )
        < size / 2
    )
