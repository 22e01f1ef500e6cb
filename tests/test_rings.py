"""Test that ring detection finds planted fraud rings with no false positives. All rings are synthetic."""

import math
import random
from itertools import combinations, groupby, product
from types import SimpleNamespace

import pytest

from kinwatch.graph.neighborhoods import neighbor_counts
from kinwatch.graph.rings import RingCriteria, _shared_contact_edges, find_rings
from kinwatch.queries import exposure
from tests import brute_force
from tests.datasets import make_graph, read_graph_lists, read_rows


def collect_rings(df):
    """Return one object per ring, ordered by rank, with lists of its members and leads."""
    rings = []
    for _, rows in groupby(sorted(df.collect()), lambda row: row.place):
        rows = list(rows)
        members = [row.node_id for row in rows]
        leads = [row.node_id for row in rows if row.is_lead]
        rings.append(SimpleNamespace(**rows[0].asDict(), members=members, leads=leads))
    return rings


def find_rings_in_tree(spark, ring_edges, fraud_ids):
    """Attach the first node of each ring in ``ring_edges`` to a tree of 150 normal users and detect rings."""
    edges = [*ring_edges, *((node, node // 2) for node in range(1, 150))]
    edges += [
        (first_id, first_id // 1000)
        for first_id in {src // 1000 * 1000 for src, _ in ring_edges}
    ]
    labels = dict.fromkeys(range(150), 0) | dict.fromkeys(fraud_ids, 1)
    ids = sorted({node for edge in edges for node in edge})
    return collect_rings(find_rings(make_graph(spark, ids, edges, labels)))


def test_oversized_rings_are_reported_and_flagged(spark):
    planted_rings = [range(1000, 1200), range(2000, 2041), range(3000, 3040)]
    edges = [pair for members in planted_rings for pair in combinations(members, 2)]
    rings = find_rings_in_tree(
        spark, edges, [node for members in planted_rings for node in members]
    )
    assert [ring.members for ring in rings] == list(map(list, planted_rings))
    assert [ring.oversized for ring in rings] == [True, True, False]


def sample_edges(node_ids, density, seed):
    rng = random.Random(seed)
    return [pair for pair in combinations(node_ids, 2) if rng.random() < density]


def test_large_rings_with_uneven_overlaps_keep_all_members(spark):
    sizes = [41, 60, 100] * 3
    planted_rings = [
        range(1000 * n, 1000 * n + size) for n, size in enumerate(sizes, 1)
    ]
    edges = [
        pair
        for members in planted_rings
        for pair in sample_edges(members, 0.5, members[0])
    ]
    rings = find_rings_in_tree(
        spark, edges, [node for members in planted_rings for node in members]
    )
    assert sorted(ring.members for ring in rings) == list(map(list, planted_rings))
    assert all(ring.oversized for ring in rings)


def test_sparse_group_yields_both_cliques_and_low_density_ring(spark):
    cliques = [range(first_id, first_id + 8) for first_id in (0, 8, 16)]
    sparse_ring = range(24, 33)
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [
        (node, sparse_ring[(i + step) % 9])
        for i, node in enumerate(sparse_ring)
        for step in (1, 2)
    ]
    edges += [(clique[-1], clique[-1] + step) for clique in cliques for step in (1, 2)]
    graph = make_graph(spark, range(34), edges, dict.fromkeys(range(33), 1) | {33: 0})
    criteria = RingCriteria(max_members=10, min_component_size=1, overlaps=(0.3, 0.89))
    rings = collect_rings(find_rings(graph, criteria))
    assert sorted(ring.members for ring in rings) == list(
        map(list, [*cliques, sparse_ring])
    )


def test_bipartite_rings_are_found_by_shared_contacts(spark):
    ring_specs = [(1000, 5, 5), (2000, 4, 3), (3000, 30, 30)]
    edges = [
        (first_id + a, first_id + n_src + b)
        for first_id, n_src, n_dst in ring_specs
        for a, b in product(range(n_src), range(n_dst))
    ]
    fraud_ids = [*range(1000, 1010), *range(2000, 2004), *range(3000, 3060)]
    large, fully_labeled, partly_labeled = find_rings_in_tree(spark, edges, fraud_ids)
    assert (large.members, large.oversized) == (list(range(3000, 3060)), True)
    assert (fully_labeled.members, fully_labeled.density) == (
        list(range(1000, 1010)),
        25 / 45,
    )
    assert (partly_labeled.members, partly_labeled.leads) == (
        list(range(2000, 2007)),
        [2004, 2005, 2006],
    )


def test_ring_is_found_when_external_fraud_nodes_share_its_contacts(spark):
    edges = [*product(range(2000, 2004), range(2004, 2007)), (1000, 2004), (1001, 2005)]
    (ring,) = find_rings_in_tree(spark, edges, [1000, 1001, *range(2000, 2004)])
    assert (ring.members, ring.leads) == (list(range(2000, 2007)), [2004, 2005, 2006])


def test_shared_contact_edges_match_brute_force(shuffling_spark):
    ids = list(range(200))
    fraud_ids = set(range(0, 200, 3))
    edges = sample_edges(ids, 0.025, 1) + sample_edges(ids[:45], 0.6, 2)
    edges += [(node, 199) for node in ids[:199] if node % 6]
    neighbors = brute_force.neighbors(ids, edges)
    expected = {}
    for a, b in combinations(fraud_ids, 2):
        common = neighbors[a] & neighbors[b]
        cosine = len(common) / math.sqrt(len(neighbors[a]) * len(neighbors[b]))
        for fraud_id, contact in product((a, b), common if len(common) > 1 else ()):
            overlap = min(
                cosine, len(neighbors[contact] & fraud_ids) / len(neighbors[contact])
            )
            if overlap >= expected.get((fraud_id, contact), 0.3):
                expected[fraud_id, contact] = overlap

    graph = make_graph(shuffling_spark, ids, edges, dict.fromkeys(fraud_ids, 1))
    actual = _shared_contact_edges(graph, neighbor_counts(graph), 0.3).collect()
    assert len(expected) > 100
    assert {(src, dst): overlap for src, dst, overlap in actual} == pytest.approx(
        expected
    )


def test_planted_rings_are_found_and_ranked(spark):
    rng = random.Random(5)
    ids = list(range(400))
    high_risk = range(300, 308)
    low_risk = range(320, 326)
    normal = range(340, 348)
    isolated = range(390, 395)
    edges = [(node, rng.randrange(min(node, 300))) for node in range(1, 390)]
    edges += [(node, 0) for node in range(1, 390, 2)]
    edges += [
        pair
        for clique in (high_risk, low_risk, normal, isolated)
        for pair in combinations(clique, 2)
    ]
    labels = dict.fromkeys([*range(300), *low_risk, *normal], 0)
    labels |= dict.fromkeys([17, 250, *high_risk[:6], *low_risk[:3], *isolated], 1)

    first, second = collect_rings(find_rings(make_graph(spark, ids, edges, labels)))

    assert (first.place, first.members, first.leads) == (
        1,
        list(high_risk),
        list(high_risk[6:]),
    )
    assert (second.place, second.members, second.leads) == (2, list(low_risk), [])
    assert (first.density, first.fraud_rate, first.component_size) == (1.0, 1.0, 390)
    assert first.score > second.score > 0


def test_oversized_group_is_split_at_weakest_edges(spark):
    left, right = range(8), range(8, 16)
    edges = [
        *combinations(left, 2),
        *combinations(right, 2),
        (0, 8),
        (0, 9),
        (0, 16),
        (16, 17),
    ]
    graph = make_graph(
        spark, range(18), edges, dict.fromkeys(range(16), 1) | {16: 0, 17: 0}
    )
    rings = collect_rings(
        find_rings(graph, RingCriteria(max_members=10, min_component_size=1))
    )
    assert sorted(ring.members for ring in rings) == [list(left), list(right)]


def test_ring_statistics_match_brute_force_on_sample_tables(spark, medium_dir):
    ids, edges = read_graph_lists(medium_dir)
    neighbors = brute_force.neighbors(ids, edges)
    component_by_node = {
        node: (component, size)
        for node, component, size in brute_force.components(ids, edges)
    }
    labels = {node: label for node, _, label in read_rows(medium_dir, "user_nodes")}
    rings = collect_rings(exposure.fraud_ring_search(spark, medium_dir))

    assert len(rings) >= 10
    assert [ring.place for ring in rings] == list(range(1, len(rings) + 1))
    scores = [ring.score for ring in rings]
    assert scores == pytest.approx(sorted(scores, reverse=True))
    all_members = [node for ring in rings for node in ring.members]
    assert len(all_members) == len(set(all_members))
    for ring in rings:
        members = set(ring.members)
        assert (
            ring.n_inner_ties
            == sum(len(neighbors[node] & members) for node in members) / 2
        )
        assert ring.n_outer_ties == sum(
            len(neighbors[node] - members) for node in members
        )
        assert ring.n_fraud == sum(labels[node] == 1 for node in members) >= 2
        assert (ring.component, ring.component_size) == component_by_node[min(members)]


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_finds_no_rings_without_large_component(spark, request, tables):
    assert (
        exposure.fraud_ring_search(spark, request.getfixturevalue(tables)).collect()
        == []
    )
