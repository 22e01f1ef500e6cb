"""Scalability tests for operators on large and skewed data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kinwatch.graph import components
from kinwatch.graph.adjacency import Adjacency
from kinwatch.graph.features import graph_features, merged_features
from kinwatch.graph.model import Graph
from kinwatch.graph.neighborhoods import shared_contacts
from kinwatch.graph.triangles import local_clustering
from kinwatch.operators.joins import HotKeys, get_broadcast_threshold, lookup_join
from kinwatch.operators.ordering import with_row_index, with_running_totals
from kinwatch.operators.sampling import stratified_sample_condition, with_stratum
from kinwatch.queries import structure
from kinwatch.session import create_child_session, choose_num_partitions
from kinwatch.sources import files, scratch
from kinwatch.sources.tables import SPLIT_MASKS, USER_NODES
from kinwatch.streaming.users import filter_by_batch_ids, prune_for_batch
from tests.compare import assert_same_rows

N_HUB_NEIGHBORS = 200_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(scope="module")
def wide_spark(shuffling_spark):
    return create_child_session(shuffling_spark, {"spark.sql.shuffle.partitions": 32})


@pytest.fixture(scope="module")
def star(shuffling_spark):
    """Build a star graph with edges in both directions between node 0 and every other node."""
    leaves = shuffling_spark.range(1, N_HUB_NEIGHBORS + 1, numPartitions=8)
    contacts = leaves.selectExpr("stack(2, id, 0L, 0L, id) AS (src, dst)")
    return Graph(shuffling_spark.range(N_HUB_NEIGHBORS + 1).toDF("node_id"), contacts)


@pytest.mark.parametrize("hot_key", ["-9223372036854775808L", "NULL"])
def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(
    wide_spark, hot_key
):
    df = wide_spark.range(1_200_000, numPartitions=16)
    df = df.selectExpr(f"if(id % 3 = 0, {hot_key}, id % 50000) AS key")
    lookup_df = wide_spark.range(40_000).selectExpr(
        f"if(id = 0, {-(2**63)}L, id) AS key", "id"
    )
    assert len(HotKeys.find(df, "key").salts) == 1
    for how in ("inner", "semi", "anti", "left"):
        joined = lookup_join(df, lookup_df, "key", how, max_table_rows=40_000)
        checksum_aggs = [F.count("*"), F.sum(F.hash("*"))]
        assert (
            joined.agg(*checksum_aggs).first()
            == df.join(lookup_df, "key", how).agg(*checksum_aggs).first()
        )
    assert max_partition_rows(joined) < 200_000


@pytest.mark.parametrize("other", ["id", "0L"], ids=["distinct_rows", "identical_rows"])
def test_hot_key_in_single_input_partition_is_redistributed(wide_spark, other):
    session = create_child_session(wide_spark, {"spark.sql.adaptive.enabled": False})
    df = session.range(1_200_000, numPartitions=3)
    df = df.selectExpr("if(id < 400000, 0, id % 50000) AS key", f"{other} AS other")
    joined = lookup_join(
        df, session.range(50_000).toDF("key"), "key", max_table_rows=50_000
    )
    sizes = sorted(
        n_rows for _, n_rows in joined.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(sizes) == 1_200_000 and sizes[-1] <= 3 * sizes[len(sizes) // 2]


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark):
    def collect_salted_rows(ids):
        df = ids.selectExpr("id % 3 AS key", "id DIV 6 AS copied")
        return HotKeys({0: 8, 1: 4}).scatter(df, "key").collect()

    assert_same_rows(
        collect_salted_rows(spark.range(0, 600, 1, 1)),
        collect_salted_rows(spark.range(599, -1, -1, 1)),
    )


def test_salts_thousands_of_keys_with_many_shuffle_partitions(spark):
    session = create_child_session(spark, {"spark.sql.shuffle.partitions": 8000})
    counts = session.range(3000).selectExpr("id AS key", "1000000 + id AS n_rows")
    assert len(HotKeys.from_counts(counts, "key", "n_rows").salts) == 3000


def test_lookup_join_broadcasts_only_within_threshold(spark):
    session = create_child_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    df = session.range(1000).toDF("key")

    def uses_broadcast(lookup_df, max_rows):
        return "Broadcast" in get_executed_plan(
            lookup_join(df, lookup_df, "key", max_table_rows=max_rows)
        )

    assert get_broadcast_threshold(session) == 1024
    assert uses_broadcast(df, 64)
    assert not uses_broadcast(df, 65)
    assert not uses_broadcast(df.selectExpr("key", "string(key) AS of_any_length"), 1)


def test_lookup_join_uses_sort_merge_only_if_partitions_are_too_large_to_hash(
    shuffling_spark,
):
    df = shuffling_spark.range(1000).toDF("key")
    assert "ShuffledHashJoin" in get_executed_plan(
        lookup_join(df, df, "key", max_table_rows=10**6)
    )
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(df, df, "key", max_table_rows=10**9)
    )


def test_salt_count_is_capped_based_on_shuffle_partitions(shuffling_spark):
    df = shuffling_spark.range(100_000).selectExpr("7L AS key")
    assert HotKeys.find(df, "key", rows_per_salt=10).salts == {7: 12}


def test_edge_validation_does_not_shuffle_edges(spark):
    session = create_child_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    contacts = session.range(5000).selectExpr("id AS src", "nullif(id + 3, 9) AS dst")
    graph = Graph(session.range(5000).toDF("node_id"), contacts)
    assert "Exchange hashpartitioning" not in get_executed_plan(graph.edges)
    status_counts = dict(
        graph.with_status(contacts).groupBy("status").count().collect()
    )
    assert status_counts == {
        "stored": graph.edges.count(),
        "null_end": 1,
        "unknown_end": 3,
    }


def test_sample_filter_is_pushed_below_mask_join(shuffling_spark, small_dir):
    masks = SPLIT_MASKS.read(shuffling_spark, small_dir)
    nodes = with_stratum(USER_NODES.read(shuffling_spark, small_dir), masks)
    plan = get_executed_plan(
        nodes.filter(stratified_sample_condition(nodes, 0.1, seed=42))
    )
    assert "xxhash64" in plan.partition("Exchange")[2]


def test_batch_user_lookup_uses_broadcast_join(spark):
    session = create_child_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    users = scratch.Snapshot(session.range(5000).toDF("node_id"))
    contacts = session.createDataFrame(
        [(1, 2), (2, None), (9999, 1)], "src bigint, dst bigint"
    )
    batch = scratch.Snapshot(contacts)
    assert "BroadcastHashJoin" in get_executed_plan(
        filter_by_batch_ids(users.rows, batch, "src", "dst")
    )
    assert_same_rows(
        prune_for_batch(users, batch, "src", "dst").rows.collect(), [(1,), (2,)]
    )


def test_adjacency_salts_hub_nodes(wide_spark):
    arcs = wide_spark.range(900_000, numPartitions=16)
    with Adjacency(
        arcs.selectExpr("if(id % 3 = 0, 0, id) AS src", "id AS dst"), 900_000
    ) as adjacency:
        assert max_partition_rows(adjacency.arcs) < 200_000


def test_edges_are_deduplicated_before_merging_components(wide_spark, monkeypatch):
    original_merge = components._merge_within_tasks
    arc_counts = []

    def counting_merge(arcs, seed):
        arc_counts.append(arcs.count())
        return original_merge(arcs, seed)

    monkeypatch.setattr(components, "_merge_within_tasks", counting_merge)
    edges = wide_spark.range(300_000).selectExpr("id % 2 AS src", "2L AS dst")
    result = components.components_from_edges(edges, 300_000)
    assert_same_rows(result.collect(), [(node, 0, 3) for node in range(3)])
    assert max(arc_counts) == 4


def test_graph_features_on_large_star_graph(star):
    hub_rank, leaf_rank = 1.0, 1.0
    for _ in range(10):
        hub_rank, leaf_rank = (
            0.15 + 0.85 * N_HUB_NEIGHBORS * leaf_rank,
            0.15 + 0.85 * hub_rank / N_HUB_NEIGHBORS,
        )
    features = graph_features(star).groupBy("component", "degree")
    actual = features.agg(F.count("*"), F.min("pagerank"), F.max("pagerank")).collect()
    assert_same_rows(
        actual,
        [
            (0, 2 * N_HUB_NEIGHBORS, 1, hub_rank, hub_rank),
            (0, 2, N_HUB_NEIGHBORS, leaf_rank, leaf_rank),
        ],
    )


def test_hub_counts_are_exact_without_enumerating_neighbor_pairs(star):
    shared = shared_contacts(star, star.ids.filter("node_id BETWEEN 1 AND 10"))
    assert shared.filter("node_id = 1").first()[1:] == (1, 1, N_HUB_NEIGHBORS - 1, 9)
    assert local_clustering(star).filter("node_id = 0").first()[1:] == (
        N_HUB_NEIGHBORS,
        0,
        0.0,
    )


def test_row_index_and_running_totals_across_partitions(wide_spark):
    df = wide_spark.range(5000).selectExpr(
        "xxhash64(id) AS key", "id % 7 > 0 AS big", "id AS n"
    )
    indexed_rows = with_row_index(df, "key", "number").orderBy("key").collect()
    assert [row.number for row in indexed_rows] == list(range(5000))

    window = Window.partitionBy("big")
    expected = df.select(
        "key", F.sum("n").over(window.orderBy("key")), F.sum("n").over(window)
    )
    totals = with_running_totals(df, ["big"], ["key"], ["n"]).select(
        "key", "running_n", "all_n"
    )
    assert_same_rows(totals.collect(), expected.collect())


def test_running_totals_of_single_large_group_are_evenly_partitioned(wide_spark):
    df = wide_spark.range(320_000).selectExpr("id AS key", "1 AS n")
    totals = with_running_totals(df, [], ["key"], ["n"])
    assert max_partition_rows(totals.filter("running_n = key + 1")) < 18_000


def test_partition_count_scales_with_row_count(spark):
    counts = (0, 120_000, 10**7, 10**12)
    assert [choose_num_partitions(spark, n_rows) for n_rows in counts] == [
        1,
        3,
        8,
        250_000,
    ]


def test_node_degrees_reads_only_id_columns(spark, small_dir):
    plan = get_executed_plan(structure.node_degrees(spark, small_dir))
    assert "features" not in plan and "edge_type" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_label_filter_is_pushed_down_to_scan(spark, small_dir):
    session = create_child_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    features = session.range(1).selectExpr(
        "id node_id",
        "id component",
        "1D pagerank",
        "id in_degree",
        "id out_degree",
        "id degree",
    )
    training_df = merged_features(USER_NODES.read(session, small_dir), features)
    assert "In(label, [0,1])" in get_executed_plan(training_df)


def test_top_n_limits_are_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        structure.top_components(spark, small_dir)
    )
    assert "row_number(), 20, Partial" in get_executed_plan(
        structure.top_pagerank_nodes(spark, small_dir)
    )


def test_pagerank_does_not_leak_config_or_cached_rdds(spark, small_dir):
    original_conf = spark.conf.getAll
    n_cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    structure.pagerank(spark, small_dir).collect()
    assert spark.conf.getAll == original_conf
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached


def test_snapshots_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    outer_snapshot = scratch.Snapshot(spark.range(3))
    with scratch.scratch_scope():
        snapshot_file = scratch.Snapshot(spark.range(3)).rows.inputFiles()[0]
        assert files.qualify_path(spark, snapshot_file).startswith(
            files.qualify_path(spark, scratch.get_scratch_root(spark))
        )
    assert not files.exists(spark, snapshot_file)
    assert outer_snapshot.rows.count() == 3


def test_keep_transfers_snapshot_to_enclosing_scope(spark):
    with scratch.scratch_scope():
        with scratch.scratch_scope() as inner_scope:
            snapshot_file = inner_scope.keep(
                scratch.Snapshot(spark.range(3))
            ).rows.inputFiles()[0]
        assert files.exists(spark, snapshot_file)
    assert not files.exists(spark, snapshot_file)


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": "file:/tables/"}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_scratch_root(spark) == "file:/tables/scratch"
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)
