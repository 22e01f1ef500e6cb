"""Test that a high-degree node's sketch is propagated without shuffling one copy per neighbor."""

import pytest

from kinwatch.graph.neighborhoods import estimate_two_hop_reach
from tests.compare import column_by_key
from tests.costs import shuffled_bytes, run_with_stage_metrics
from tests.datasets import make_graph


def test_large_sketches_are_not_shuffled_once_per_neighbor(spark):
    n_hubs, leaves_per_hub = 40, 2000
    ids = range(n_hubs * (leaves_per_hub + 1))
    graph = make_graph(spark, ids, [(leaf, leaf % n_hubs) for leaf in ids[n_hubs:]])
    reach, stages = run_with_stage_metrics(
        spark, lambda: column_by_key(estimate_two_hop_reach(graph), "reach")
    )
    assert reach == pytest.approx(dict.fromkeys(ids, leaves_per_hub), rel=0.1)
    assert shuffled_bytes(stages) < 200 * len(ids)
