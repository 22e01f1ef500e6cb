"""Per-task memory usage when merging connected components."""

import tracemalloc
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from kinwatch.graph.components import (
    _contract_chunks,
    _merge_within_tasks,
    connected_components,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.datasets import make_graph

N_ARCS = 500_000


def test_merge_peak_memory_is_a_small_multiple_of_input_size():
    merge = _merge_within_tasks(
        SimpleNamespace(mapInArrow=lambda func, schema: func), seed=0
    )
    randint = np.random.default_rng(0).integers
    arcs = pa.table(
        {"src": randint(N_ARCS // 7, size=N_ARCS), "dst": randint(10**7, size=N_ARCS)}
    )
    tracemalloc.start()
    try:
        n_output_rows = sum(
            batch.num_rows for batch in merge(iter(arcs.to_batches(10_000)))
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_output_rows == len(np.union1d(arcs["src"], arcs["dst"]))
    assert peak < 3 * arcs.nbytes


def test_merge_peak_memory_does_not_grow_with_arc_count():
    merge = _merge_within_tasks(
        SimpleNamespace(mapInArrow=lambda func, schema: func), seed=0
    )
    randint = np.random.default_rng(0).integers

    def measure_peak_bytes(n_arcs):
        endpoints = (randint(10**8, size=(2, 10_000)) for _ in range(n_arcs // 10_000))
        batches = (pa.record_batch({"src": src, "dst": dst}) for src, dst in endpoints)
        tracemalloc.start()
        try:
            assert sum(batch.num_rows for batch in merge(batches)) > n_arcs
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(6 * N_ARCS) < 1.1 * measure_peak_bytes(2 * N_ARCS)


def test_chunks_do_not_depend_on_batch_boundaries():
    arcs = pa.table({"src": range(100), "dst": range(1, 101)})

    def contract(batch_size):
        return pa.Table.from_batches(
            _contract_chunks(0, 30, iter(arcs.to_batches(batch_size)))
        )

    assert contract(7) == contract(30) == contract(100)
    assert contract(7).num_rows == 31 + 31 + 31 + 11


def test_components_are_merged_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("kinwatch.graph.components._ARCS_PER_PORTION", 301)
    ids, edges = brute_force.random_graph(seed=1, n_nodes=500, n_edges=400)
    ids += range(1200)
    edges += [*pairwise(range(500)), *((spoke, 500) for spoke in range(501, 1200))]
    actual = connected_components(make_graph(spark, ids, edges))
    assert_same_rows(actual.collect(), brute_force.components(ids, edges))
