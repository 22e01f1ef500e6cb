"""PageRank propagation between node blocks."""

import pytest

from kinwatch.graph.pagerank import converged_pagerank
from tests import brute_force
from tests.compare import column_by_key
from tests.costs import shuffled_rows, run_with_stage_metrics
from tests.datasets import make_graph


def test_pagerank_converges_on_hub_graph_without_shuffling_edges_every_iteration(spark):
    ids = list(range(70_000))
    edges = [(0, spoke) for spoke in ids] + [
        (spoke, spoke // 2 % 500) for spoke in ids[::3]
    ]
    graph = make_graph(spark, ids, edges)
    ranks, stages = run_with_stage_metrics(
        spark, lambda: converged_pagerank(graph, reset=0.6)
    )
    expected = brute_force.pagerank(ids, edges, 30, 0.6)
    assert ranks.count() == len(ids)
    assert column_by_key(ranks, "pagerank") == pytest.approx(expected, rel=1e-3)
    assert shuffled_rows(stages) < 2 * len(edges)
