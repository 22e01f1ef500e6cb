"""Test that samples and splits are uniform, independent of data layout, and exact where guaranteed."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinwatch.functions.chance import sampling_hash
from kinwatch.operators.sampling import stratified_sample_condition
from kinwatch.operators.splits import with_random_split
from kinwatch.queries import preparation
from tests import brute_force
from tests.compare import assert_same_rows, index_by_key
from tests.datasets import read_graph_lists, read_rows, write_tables


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    n_nodes=st.integers(0, 60_000), percent=st.integers(0, 100), seed=st.integers(0, 99)
)
@example(n_nodes=300, percent=29, seed=0)
@example(n_nodes=50, percent=100, seed=0)
@example(n_nodes=60_000, percent=10, seed=42)
def test_sample_selects_lowest_hashes_per_stratum(spark, n_nodes, percent, seed):
    nodes = spark.range(n_nodes).selectExpr(
        "id * 7 AS node_id", "string(id % 3 = 0) AS stratum"
    )
    is_sampled = stratified_sample_condition(nodes, percent / 100, seed)
    rows = nodes.select(
        "stratum", sampling_hash("node_id", "sample", seed), is_sampled
    ).collect()
    for stratum in ("true", "false"):
        sampled_flags = [
            sampled for name, _, sampled in sorted(rows) if name == stratum
        ]
        quota = math.floor(len(sampled_flags) * Fraction(percent, 100))
        assert sampled_flags == [True] * quota + [False] * (len(sampled_flags) - quota)


def test_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_sample_condition(spark.range(1), 10, 42)


def test_samples_ten_percent_of_each_stratum_uniformly(spark, data_dir):
    rows = index_by_key(preparation.stratified_sample(spark, data_dir))
    mask_ids = {node for node, _ in read_rows(data_dir, "split_masks")}
    assert set(rows) == {row[0] for row in read_rows(data_dir, "user_nodes")}
    assert all(
        (row.stratum == "foreground") == (node in mask_ids)
        for node, row in rows.items()
    )
    for stratum in ("foreground", "background"):
        sampled = [
            row.sampled for _, row in sorted(rows.items()) if row.stratum == stratum
        ]
        assert sum(sampled) == len(sampled) // 10
        assert abs(
            sum(sampled[: len(sampled) // 2]) - sum(sampled) / 2
        ) <= 2.5 * math.sqrt(sum(sampled))


def test_sampled_ingest_stores_induced_subgraph(shuffling_spark, data_dir):
    nodes_by_id = index_by_key(preparation.stratified_sample(shuffling_spark, data_dir))
    sampled_ids = sorted(node for node, row in nodes_by_id.items() if row.sampled)
    attributes = {node: rest for node, *rest in read_rows(data_dir, "user_nodes")}
    all_sampled = set(sampled_ids).issuperset
    edges = [
        row for row in read_rows(data_dir, "contact_edges") if all_sampled(row[:2])
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    expected = [
        (
            new_id,
            old_id,
            nodes_by_id[old_id].stratum,
            *attributes[old_id],
            in_degree[old_id],
            out_degree[old_id],
        )
        for new_id, old_id in enumerate(sampled_ids)
    ]
    result = preparation.ingest_sampled_graph(shuffling_spark, data_dir)
    assert_same_rows(result.collect(), expected)


def test_sampling_effect_is_measured_on_induced_subgraph(spark, data_dir):
    labels = {node: label for node, _, label in read_rows(data_dir, "user_nodes")}
    all_ids, all_edges = read_graph_lists(data_dir)
    sampled_nodes = index_by_key(
        preparation.stratified_sample(spark, data_dir).filter("sampled")
    )

    def mean(values):
        return sum(values) / len(values) if values else None

    def summarize_subgraph(ids):
        edges = [(src, dst) for src, dst in all_edges if src in ids and dst in ids]
        degree = Counter(endpoint for edge in edges for endpoint in edge)
        component_sizes = {
            component: size for _, component, size in brute_force.components(ids, edges)
        }
        return (
            len(ids),
            len(edges),
            mean([degree[node] for node in ids]),
            mean([degree[node] == 0 for node in ids]),
            len(component_sizes),
            max(component_sizes.values(), default=None),
            mean([labels[node] for node in ids if labels[node] in (0, 1)]),
        )

    expected = [
        ("whole", *summarize_subgraph(set(all_ids))),
        ("sample", *summarize_subgraph(set(sampled_nodes))),
    ]
    assert_same_rows(preparation.sampling_effect(spark, data_dir).collect(), expected)


def test_split_holds_out_thirty_percent_uniformly(spark, data_dir):
    rows = sorted(preparation.train_test_split(spark, data_dir).collect())
    labeled = [
        (n, label)
        for n, _, label in read_rows(data_dir, "user_nodes")
        if label in (0, 1)
    ]
    assert [row[:2] for row in rows] == sorted(labeled)
    for subset in (
        rows,
        rows[: len(rows) // 2],
        [row for row in rows if row.label == 1],
    ):
        n_test = sum(row.split == "test" for row in subset)
        assert abs(n_test - 0.3 * len(subset)) <= 1 + 4 * math.sqrt(0.21 * len(subset))


def test_split_is_independent_of_sample(spark):
    nodes = spark.range(50_000).selectExpr("id AS node_id", "'all' AS stratum")
    split = with_random_split(
        nodes.filter(stratified_sample_condition(nodes, 0.1, 42)), seed=42
    )
    assert split.agg(F.expr("avg(int(split = 'test'))")).first()[0] == pytest.approx(
        0.3, abs=0.03
    )


@pytest.mark.parametrize(
    "query", [preparation.stratified_sample, preparation.train_test_split]
)
def test_result_is_independent_of_row_order(
    spark, shuffling_spark, small_dir, tmp_path, query
):
    tables = {
        name: read_rows(small_dir, name)[::-1] for name in ("user_nodes", "split_masks")
    }
    reordered = query(shuffling_spark, write_tables(tmp_path, **tables))
    assert_same_rows(reordered.collect(), query(spark, small_dir).collect())
