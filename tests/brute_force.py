"""Brute-force reference implementations that follow each algorithm's definition."""

import random
from collections import Counter

import numpy as np


def random_graph(seed, n_nodes, n_edges):
    """Generate a graph with sparse 64-bit node ids, duplicate edges and self-loops."""
    rng = random.Random(seed)
    ids = sorted({rng.randrange(-(2**62), 2**62) for _ in range(n_nodes)})
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]
    return ids, edges + edges[:5] + [(ids[0], ids[0])]


def successors(ids, edges):
    adjacency = {node: set() for node in ids}
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
    return adjacency


def neighbors(ids, edges):
    return successors(ids, edges + [(dst, src) for src, dst in edges])


def shortest_distances(start, adjacency):
    distance, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbor in adjacency[node]:
            if neighbor not in distance:
                distance[neighbor] = distance[node] + 1
                frontier.append(neighbor)
    return distance


def components(ids, edges):
    adjacency, assignments = neighbors(ids, edges), {}
    for node in sorted(ids):
        if node not in assignments:
            members = shortest_distances(node, adjacency)
            assignments.update(dict.fromkeys(members, (node, len(members))))
    return [(node, *assignments[node]) for node in ids]


def strong_components(ids, edges):
    forward = successors(ids, edges)
    backward = successors(ids, [edge[::-1] for edge in edges])
    assignments = {}
    for node in sorted(ids):
        if node not in assignments:
            members = (
                shortest_distances(node, forward).keys()
                & shortest_distances(node, backward).keys()
            )
            assignments.update(dict.fromkeys(members, (node, len(members))))
    return [(node, *assignments[node]) for node in ids]


def nearest_sources(ids, edges, sources):
    adjacency = neighbors(ids, edges)
    distances = {source: shortest_distances(source, adjacency) for source in sources}
    return [
        (
            node,
            *min(
                ((d[node], s) for s, d in distances.items() if node in d),
                default=(None, None),
            ),
        )
        for node in ids
    ]


def core_numbers(ids, edges):
    adjacency = neighbors(ids, edges)
    core, remaining, k = dict.fromkeys(ids, 0), set(ids), 0
    while remaining:
        k += 1
        while low_degree := {
            node for node in remaining if len(adjacency[node] & remaining) < k
        }:
            remaining -= low_degree
        core.update(dict.fromkeys(remaining, k))
    return [(node, len(adjacency[node]), core[node]) for node in ids]


def pagerank(ids, edges, iterations, reset=0.15):
    out_degree = Counter(src for src, _ in edges)
    rank = dict.fromkeys(ids, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += rank[src] / out_degree[src]
        rank = {node: reset + (1 - reset) * contributions[node] for node in ids}
    total = sum(rank.values())
    return {node: value * len(ids) / total for node, value in rank.items()}


def two_hop_reach(ids, edges):
    adjacency = neighbors(ids, edges)
    return {
        node: len(
            adjacency[node].union(
                *(adjacency[neighbor] for neighbor in adjacency[node])
            )
            - {node}
        )
        for node in ids
    }


def modularity(ids, edges, community):
    adjacency = neighbors(ids, edges)
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        community[node] == community[neighbor]
        for node in ids
        for neighbor in adjacency[node]
    )
    volumes = Counter()
    for node in ids:
        volumes[community[node]] += len(adjacency[node])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def roc_auc(rows):
    """Compute ROC AUC from (label, score) rows by comparing every fraud/non-fraud pair."""
    positives = np.array([score for label, score in rows if label == 1])
    negatives = np.array([score for label, score in rows if label == 0])
    if not len(positives) or not len(negatives):
        return None
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)
