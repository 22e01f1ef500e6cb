"""Shuffle and write volume of the graph and import jobs, and correctness of their optimizations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from kinwatch.graph.blocks import CompressingBlock, _coalesce_batches
from kinwatch.graph.features import compute_graph_measures
from kinwatch.graph.model import ValidatedGraph, Graph
from kinwatch.plans import ingest
from kinwatch.session import create_child_session
from kinwatch.settings import SamplingSettings
from kinwatch.sources.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_same_rows
from tests.costs import shuffled_bytes, run_with_stage_metrics
from tests.datasets import make_graph


def expected_measures(ids, edges):
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    ranks = brute_force.pagerank(ids, edges, 10)
    return [
        (
            node,
            in_degree[node],
            out_degree[node],
            in_degree[node] + out_degree[node],
            component_id,
            size,
            ranks[node],
        )
        for node, component_id, size in brute_force.components(ids, edges)
    ]


def test_graph_job_shuffle_and_output_bytes_per_edge_are_bounded(spark):
    n_nodes, n_edges = 100_000, 400_000
    endpoint_exprs = [
        f"pmod(xxhash64(id, '{column}'), {n_nodes}) AS {column}"
        for column in ("src", "dst")
    ]
    contacts = spark.range(n_edges).selectExpr(endpoint_exprs)
    graph = ValidatedGraph(spark.range(n_nodes).toDF("node_id"), contacts)
    measures, stages = run_with_stage_metrics(
        spark, lambda: compute_graph_measures(graph).toArrow()
    )
    assert measures.num_rows == n_nodes
    assert (
        shuffled_bytes(stages) + sum(stage.outputBytes() for stage in stages)
        < 80 * n_edges
    )


def test_measures_are_correct_beyond_search_depth_and_across_checkpoints(split_spark):
    """Cover a chain beyond the search depth, a second large component, small ones, and two hubs."""
    min_id, max_id = -(2**63), 2**63 - 1
    edges = [(spoke, 1000) for spoke in range(1001, 1400)] * 500
    edges += [(2000, 1001 + i % 2 * 1000) for i in range(70_000)]
    edges += [*pairwise([min_id, *range(40), 1399]), *pairwise(range(3000, 3300))]
    edges += [(max_id, 4000)] * 70_000 + [(4000, max_id), (4001, 4000), (4002, 4002)]
    ids = sorted({5000, *(node for edge in edges for node in edge)})
    graph = make_graph(split_spark, ids, edges)
    actual = compute_graph_measures(
        Graph(graph.nodes, graph.contacts, checkpoint_interval=4)
    )
    assert_same_rows(actual.collect(), expected_measures(ids, edges))


def test_null_and_duplicate_ids_produce_one_row_each(spark):
    actual = compute_graph_measures(
        make_graph(spark, [1, 1, 2, None, None], [(1, 2), (None, 2)])
    )
    expected = [(1, 0, 1, 1, 1, 2), (2, 1, 0, 1, 1, 2), (None, 0, 0, 0, None, 1)]
    assert_same_rows(actual.drop("pagerank").collect(), expected)


@pytest.mark.parametrize(
    "vector",
    [
        np.random.default_rng(0).random(1000),
        np.tile([1 / 3, 0.0, -0.0, np.inf, np.nan], 100),
        np.zeros(10),
        np.arange(-5000, 5000, 3)[::2] * 2**40,
        np.array([True, False, True]),
    ],
    ids=["random", "repeated", "zeros", "long", "flags"],
)
def test_vector_compression_is_lossless(vector):
    sender = CompressingBlock(0, 1)
    sender.send_to_all(values=vector)
    received = CompressingBlock(0, 1, sender.sent())["values"]
    assert received.astype(vector.dtype).tobytes() == vector.tobytes()


def test_batches_are_coalesced_into_bounded_chunks():
    batch = pa.record_batch({"src": np.zeros(10_000, np.int64)})
    sizes = [chunk.num_rows for chunk in _coalesce_batches(iter([batch] * 250))]
    assert sizes == [1_000_000, 1_000_000, 500_000]


def test_import_writes_valid_edges_once_with_many_unknown_endpoints(
    spark, open_warehouse
):
    session = create_child_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    )
    settings = open_warehouse(sampling=SamplingSettings(enabled=False)).settings
    warehouse = Warehouse(session, settings)
    nodes = session.range(1000).selectExpr(
        "id AS node_id", "array(1F) AS features", "0 AS label"
    )
    dst_expr = "nullif(if(id % 100 = 0, -1 - id, id % 997), 5) AS dst"
    contacts = session.range(50_000).selectExpr(
        "id % 1000 AS src", dst_expr, "0 AS edge_type", "int(id) AS edge_timestamp"
    )
    counts, stages = run_with_stage_metrics(
        session, lambda: ingest.import_tables(warehouse, nodes, contacts)
    )

    assert_same_rows(
        warehouse.read("edges").collect(), contacts.filter("dst >= 0").collect()
    )
    rejected = contacts.filter("dst IS NULL OR dst < 0")
    expected = rejected.selectExpr("*", "if(dst IS NULL, 'null_end', 'unknown_end')")
    assert_same_rows(warehouse.read("rejected_edges").collect(), expected.collect())
    assert sum(stage.outputRecords() for stage in stages) < 1.2 * counts.edges_read
