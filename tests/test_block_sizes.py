"""Test that blocks stay small under edge skew, since a Python worker loads each one in full."""

import pyarrow as pa

from kinwatch.graph.features import compute_graph_measures
from kinwatch.graph.flow import flow_along
from kinwatch.graph.model import ValidatedGraph
from kinwatch.session import create_child_session
from tests.compare import assert_same_rows
from tests.datasets import make_graph
from tests.test_graph_job_volume import expected_measures


def arcs_in_largest_block(arcs_df):
    def count_arcs(block):
        return pa.table({"n_arcs": [len(block["slots"])]})

    with flow_along(arcs_df, arcs_df.count()) as flow:
        return max(
            row.n_arcs
            for row in flow.unpack(count_arcs, None, "n_arcs bigint").collect()
        )


def test_duplicate_edges_do_not_inflate_block_size(spark):
    duplicates_df = spark.range(400_000, numPartitions=4).selectExpr(
        "1L AS src", "2L AS dst"
    )
    assert arcs_in_largest_block(duplicates_df) <= 4


def test_hubs_are_split_across_blocks_with_one_shuffle_partition(spark, monkeypatch):
    monkeypatch.setattr("kinwatch.graph.blocks.ARCS_PER_BLOCK", 50_000)
    single_partition_spark = create_child_session(
        spark, {"spark.sql.shuffle.partitions": 1}
    )
    arcs_df = single_partition_spark.range(600_000).selectExpr(
        "id % 6 AS src", "id + 6 AS dst"
    )
    assert arcs_in_largest_block(arcs_df) < 55_000


def test_duplicate_edges_count_toward_degrees_and_ranks(split_spark):
    """Cover hub and non-hub duplicate edges in large and small components across three partitions."""
    edges = [(src, 0) for src in range(1, 300) for _ in range(1 + src % 3)]
    edges += [(1, 2)] * 70_000 + [(2, 1)] * 500 + [(2, 3)] * 128 + [(3, 3)] * 2
    edges += [(1000, 1001)] * 70_000 + [(1000, 1002)] * 900 + [(1001, 1000)]
    edges += [(2000, 2001)] * 5 + [(2000, 2002)]
    ids = sorted({node_id for edge in edges for node_id in edge})
    graph = make_graph(split_spark, ids, edges)
    result_df = compute_graph_measures(
        ValidatedGraph(graph.nodes, graph.contacts.repartition(3))
    )
    assert_same_rows(result_df.collect(), expected_measures(ids, edges))
