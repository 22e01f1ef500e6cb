"""Check graph operators against known answers and brute-force results on edge-case topologies."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from kinwatch.graph.components import connected_components
from kinwatch.graph.distances import nearest_source
from kinwatch.graph.features import graph_features
from kinwatch.graph.neighborhoods import estimate_two_hop_reach
from kinwatch.graph.pagerank import converged_pagerank, pagerank
from kinwatch.queries import exposure, structure
from tests import brute_force
from tests.compare import assert_same_rows, index_by_key, column_by_key
from tests.datasets import make_graph, read_graph_lists


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def shuffled_ids(n_nodes):
    return random.Random(1).sample(range(n_nodes), n_nodes)


def test_features_with_sink_self_loop_and_duplicate_edge(spark):
    edges = [
        (0, 1),
        (0, 2),
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 2),
        (4, 4),
        (2, 5),
        (5, 9),
        (None, 1),
    ]
    rows = sorted(graph_features(make_graph(spark, range(6), edges)).collect())
    expected_ranks = [0.898972, 0.656743, 1.45424, 0.272749, 1.818324, 0.898972]
    assert [row.pagerank for row in rows] == pytest.approx(expected_ranks, abs=1e-6)
    assert [row.component for row in rows] == [0, 0, 0, 0, 4, 0]
    assert [row.in_degree for row in rows] == [1, 1, 4, 0, 1, 1]
    assert [row.degree for row in rows] == [3, 3, 6, 1, 2, 1]


def test_features_without_valid_edges(spark):
    rows = graph_features(make_graph(spark, [3, 8], [(3, 7), (8, 7)])).collect()
    assert_same_rows(rows, [(3, 3, 1.0, 0, 0, 0), (8, 8, 1.0, 0, 0, 0)])


def test_components_of_long_chains_and_a_random_graph(split_spark):
    ids, edges = brute_force.random_graph(seed=1, n_nodes=1500, n_edges=900)
    ids += range(4000)
    edges += [*pairwise(shuffled_ids(2000)), *pairwise(range(2000, 4000))]
    actual = connected_components(make_graph(split_spark, ids, edges))
    assert_same_rows(actual.collect(), brute_force.components(ids, edges))


@pytest.mark.parametrize("iterations", [1, 13])
def test_pagerank_with_custom_iterations_and_reset_probability(split_spark, iterations):
    ids, edges = brute_force.random_graph(seed=2, n_nodes=60, n_edges=120)
    ranks = pagerank(make_graph(split_spark, ids, edges), iterations, reset=0.3)
    assert_same_rows(
        ranks.collect(), brute_force.pagerank(ids, edges, iterations, 0.3).items()
    )


def test_converged_pagerank_matches_reference(spark, data_dir):
    ranks = column_by_key(structure.pagerank_converged(spark, data_dir), "pagerank")
    assert ranks == pytest.approx(
        brute_force.pagerank(*read_graph_lists(data_dir), 300), rel=1e-3
    )


def test_converged_pagerank_propagates_hub_rank_along_a_long_chain(spark):
    edges = [(spoke, 0) for spoke in range(100, 3000)] + list(pairwise(range(70)))
    ids = list(range(3000))
    ranks = column_by_key(converged_pagerank(make_graph(spark, ids, edges)), "pagerank")
    assert ranks == pytest.approx(brute_force.pagerank(ids, edges, 100), rel=1e-3)


def test_nearest_source_along_a_long_chain_and_with_ties(split_spark):
    ids, edges = brute_force.random_graph(seed=3, n_nodes=200, n_edges=220)
    chain = shuffled_ids(45)
    sources = [*ids[::25], chain[0]]
    ids = ids + chain
    edges = edges + list(pairwise(chain))
    graph = make_graph(split_spark, ids, edges, dict.fromkeys(sources, 1))
    actual = nearest_source(graph, graph.nodes.filter("label = 1"))
    assert_same_rows(actual.collect(), brute_force.nearest_sources(ids, edges, sources))


def test_nearest_source_thousands_of_hops_away(spark):
    chain = shuffled_ids(6001)
    sources = [chain[0], chain[2000], chain[4000]]
    edges = list(pairwise(chain))
    graph = make_graph(spark, chain, edges, dict.fromkeys(sources, 1))
    actual = nearest_source(graph, graph.nodes.filter("label = 1"))
    assert_same_rows(
        actual.collect(), brute_force.nearest_sources(chain, edges, sources)
    )


def test_nearest_source_on_cycle_and_ladder_graphs(spark):
    left, right = range(100, 114), range(200, 214)
    cycles = [
        [*range(start, start + size), start]
        for start, size in ((0, 7), (10, 8), (20, 16))
    ]
    paths = [*cycles, left, right, [113, 30, 31, 32, 113], [213, 40, 41]]
    edges = [pair for path in paths for pair in pairwise(path)]
    edges += zip(left, right, strict=True)
    ids = sorted({node for edge in edges for node in edge})
    sources = [13, 100, 200]
    graph = make_graph(spark, ids, edges, dict.fromkeys(sources, 1))
    actual = nearest_source(graph, graph.nodes.filter("label = 1"))
    assert_same_rows(actual.collect(), brute_force.nearest_sources(ids, edges, sources))


def test_strongly_connected_components(spark, data_dir):
    expected = brute_force.strong_components(*read_graph_lists(data_dir))
    assert_same_rows(structure.strong_components(spark, data_dir).collect(), expected)


def test_core_numbers(spark, data_dir):
    expected = brute_force.core_numbers(*read_graph_lists(data_dir))
    assert_same_rows(structure.core_numbers(spark, data_dir).collect(), expected)


def assert_reach_is_close(estimates, ids, edges):
    exact = brute_force.two_hop_reach(ids, edges)
    neighbors = brute_force.neighbors(ids, edges)
    assert sorted(estimates) == sorted(ids)
    for node, row in estimates.items():
        assert row.n_neighbors == len(neighbors[node]) <= row.reach
        assert abs(row.reach - exact[node]) <= 0.1 * exact[node]


def test_two_hop_reach(spark, data_dir):
    estimates = index_by_key(exposure.approx_two_hop_reach(spark, data_dir))
    assert_reach_is_close(estimates, *read_graph_lists(data_dir))


def test_two_hop_reach_through_overlapping_hubs(split_spark):
    ids = list(range(3000))
    spokes = {
        0: range(10, 2000),
        1: range(1500, 3000),
        2: range(0, 3000, 7),
        3: range(1990, 2060),
    }
    edges = [(spoke, hub) for hub in spokes for spoke in spokes[hub]]
    assert_reach_is_close(
        index_by_key(estimate_two_hop_reach(make_graph(split_spark, ids, edges))),
        ids,
        edges,
    )


def test_communities_are_well_formed(spark, data_dir):
    ids, edges = read_graph_lists(data_dir)
    rows = index_by_key(structure.contact_communities(spark, data_dir))
    component = {
        node: component_id
        for node, component_id, _ in brute_force.components(ids, edges)
    }
    sizes = Counter(row.community for row in rows.values())
    assert sorted(rows) == ids
    for node, row in rows.items():
        assert rows[row.community].community == row.community <= node
        assert component[row.community] == component[node]
        assert row.community_size == sizes[row.community]


def max_modularity_gain(ids, edges, community):
    neighbors = brute_force.neighbors(ids, edges)
    edge_counts = Counter(
        (community[node], community[neighbor])
        for node in ids
        for neighbor in neighbors[node]
    )
    volume = Counter(a for a, _ in edge_counts.elements())
    total_degree = edge_counts.total()
    return max(
        2 * (n - volume[a] * volume[b] / total_degree) / total_degree
        for (a, b), n in edge_counts.items()
        if a != b
    )
