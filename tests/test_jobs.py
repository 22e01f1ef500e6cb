"""Batch jobs recover from interruptions and are idempotent under duplicate deliveries."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kinwatch import cli
from kinwatch.graph import pagerank
from kinwatch.plans import deliveries, features, ingest, study
from kinwatch.plans.upserts import NodeStore, ResultStore
from kinwatch.queries import deliveries_sql, modeling, modeling_sql
from kinwatch.queries.inputs import create_graph_warehouse, read_graph
from kinwatch.settings import ModelSettings, SamplingSettings, Settings
from kinwatch.sources.tables import (
    EDGE_FEED,
    MODEL_SCORES,
    NODE_UPDATES,
    SPLIT_MASKS,
    USER_NODES,
)
from kinwatch.sources.warehouse import MissingTableError, Warehouse
from kinwatch.streaming.scores import UpdateScorer
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, index_by_key
from tests.datasets import read_graph_lists, read_rows, write_tables

FULL_GRAPH_SETTINGS = {
    "sampling": SamplingSettings(enabled=False),
    "model": ModelSettings(5, 3),
}


def interrupt_overwrite(warehouse, table):
    failing_df = warehouse.spark.range(1).select(
        F.raise_error("stopped").cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.overwrite(table, failing_df)


def test_stored_and_rejected_edges_together_match_input(spark, odd_dir, open_warehouse):
    graph = read_graph(spark, odd_dir)
    warehouse = open_warehouse(**FULL_GRAPH_SETTINGS)
    ingest.import_tables(warehouse, graph.nodes, graph.contacts)
    interrupt_overwrite(warehouse, "edges")
    warehouse = open_warehouse(**FULL_GRAPH_SETTINGS)
    counts = ingest.import_tables(warehouse, graph.nodes, graph.contacts)

    all_edges = warehouse.read("edges").union(
        warehouse.read("rejected_edges").drop("status")
    )
    assert_same_rows(all_edges.collect(), read_rows(odd_dir, "contact_edges"))
    assert_same_rows(
        warehouse.read("nodes").collect(), read_rows(odd_dir, "user_nodes")
    )
    ids, edges = read_graph_lists(odd_dir)
    assert counts == ingest.ImportCounts(
        len(ids), all_edges.count(), len(ids), len(edges)
    )
    assert spark.catalog.getTable(warehouse.full_name("edges")).tableType == "EXTERNAL"


def test_imported_edges_are_not_revalidated(shuffling_spark, odd_dir, open_warehouse):
    graph = read_graph(shuffling_spark, odd_dir)
    warehouse = Warehouse(
        shuffling_spark, open_warehouse(**FULL_GRAPH_SETTINGS).settings
    )
    counts = ingest.import_tables(warehouse, graph.nodes, graph.contacts)
    links = features.load_graph(warehouse).links
    plan = links.rows._jdf.queryExecution().executedPlan().toString()
    assert ".edges[" in plan and "Join" not in plan and "Exchange" not in plan
    assert links.n_rows == counts.edges_stored == len(read_graph_lists(odd_dir)[1])


def test_checkpoint_interval_is_configurable(spark, odd_dir, monkeypatch):
    original_save, checkpoints = pagerank._save, []
    monkeypatch.setattr(
        pagerank, "_save", lambda df: checkpoints.append(df) or original_save(df)
    )
    actual = features.build_graph_features(
        create_graph_warehouse(spark, odd_dir, checkpoint_interval=4)
    )
    assert_matches_sql(actual, modeling_sql.GRAPH_FEATURES, odd_dir)
    assert len(checkpoints) == 3


def test_analysis_resumes_from_saved_tables(spark, odd_dir, open_warehouse):
    graph = read_graph(spark, odd_dir)
    warehouse = open_warehouse(**FULL_GRAPH_SETTINGS)
    ingest.import_tables(warehouse, graph.nodes, graph.contacts)
    baseline = study.run_analysis(warehouse).first()
    interrupt_overwrite(warehouse, "merged_features")

    # Use an unregistered database to simulate a new session without a metastore.
    restarted = Warehouse(
        spark, replace(warehouse.settings, database=f"new_{uuid.uuid4().hex}")
    )
    with pytest.raises(MissingTableError, match="merged_features"):
        study.run_analysis(restarted, start_at="train")
    assert study.run_analysis(restarted, start_at="merge").first() == baseline

    ids, edges = read_graph_lists(odd_dir)
    sizes = {
        component_id: size
        for _, component_id, size in brute_force.components(ids, edges)
    }
    assert baseline[:3] == (len(ids), len(edges), len(sizes))
    assert baseline.largest_component == max(sizes.values())
    ranks = brute_force.pagerank(ids, edges, 10)
    assert baseline.max_pagerank == pytest.approx(max(ranks.values()))


def test_end_to_end_study_uses_only_the_sampled_subgraph(spark, medium_dir):
    rows = sorted(modeling.run_end_to_end(spark, medium_dir).collect())
    id_map = {row.old_id: row.node_id for row in rows}
    assert list(id_map) == sorted(id_map) and list(id_map.values()) == list(
        range(len(rows))
    )
    original_edges = read_graph_lists(medium_dir)[1]
    edges = [
        (id_map[src], id_map[dst])
        for src, dst in original_edges
        if src in id_map and dst in id_map
    ]
    ids = list(id_map.values())
    assert [row.component for row in rows] == [
        c for _, c, _ in brute_force.components(ids, edges)
    ]
    ranks = brute_force.pagerank(ids, edges, 10)
    assert {row.node_id: row.pagerank for row in rows} == pytest.approx(ranks)
    assert {row.split for row in rows} == {"train", "test", "none"}
    assert all((row.score is not None) == (row.split == "test") for row in rows)
    assert all(row.split == "none" for row in rows if row.label not in (0, 1))


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, odd_dir, open_warehouse
):
    graph = read_graph(spark, odd_dir)
    warehouse = open_warehouse(**FULL_GRAPH_SETTINGS)
    ingest.import_tables(warehouse, graph.nodes, graph.contacts)
    features.build_graph_features(warehouse)
    updates = NODE_UPDATES.read(spark, odd_dir), EDGE_FEED.read(spark, odd_dir)
    deliveries.refresh_graph_features(warehouse, *updates)
    interrupt_overwrite(warehouse, "nodes")
    interrupt_overwrite(warehouse, "graph_features")
    for _ in range(2):
        refreshed = deliveries.refresh_graph_features(
            open_warehouse(**FULL_GRAPH_SETTINGS), *updates
        )
        assert_matches_sql(refreshed, deliveries_sql.REFRESHED_GRAPH_FEATURES, odd_dir)

    warehouse = open_warehouse(**FULL_GRAPH_SETTINGS)
    ingest.import_tables(warehouse, graph.nodes, graph.contacts)
    rebuilt = features.build_graph_features(warehouse)
    assert_matches_sql(rebuilt, modeling_sql.GRAPH_FEATURES, odd_dir)


def test_updates_are_rejected_for_a_renumbered_graph(
    spark, odd_dir, open_warehouse, tmp_path
):
    graph = read_graph(spark, odd_dir)
    warehouse = open_warehouse()
    ingest.import_tables(
        warehouse, graph.nodes, graph.contacts, SPLIT_MASKS.read(spark, odd_dir)
    )
    updates = NODE_UPDATES.read(spark, odd_dir), EDGE_FEED.read(spark, odd_dir)
    with pytest.raises(ValueError, match="sampling off"):
        deliveries.refresh_graph_features(warehouse, *updates)
    with pytest.raises(ValueError, match="sampling off"):
        UpdateScorer(warehouse, str(tmp_path / "scores"))


def test_node_upserts_are_order_independent(spark, odd_dir, tmp_path):
    updates = NODE_UPDATES.read(spark, odd_dir)
    for batch_filter in (
        "update_id > 30",
        "update_id <= 30",
        "changed_at IS NULL",
        "update_id > 20",
    ):
        store = NodeStore(spark, lambda: USER_NODES.read(spark, odd_dir), str(tmp_path))
        store.merge(updates.filter(batch_filter))
    assert_matches_sql(store.read(), deliveries_sql.UPDATED_NODES, odd_dir)
    null_key_update_ids = {
        row[0] for row in read_rows(odd_dir, "node_updates") if row[1] is None
    }
    assert (
        null_key_update_ids
        and set(index_by_key(store.rejected.read(), "update_id")) == null_key_update_ids
    )


def test_result_upserts_are_order_independent(spark, odd_dir, tmp_path):
    scores = MODEL_SCORES.read(spark, odd_dir)
    for run_id in (5, 2**40, -1, 5, 4):
        store = ResultStore(spark, str(tmp_path))
        store.merge(scores.filter(F.col("run_id") == run_id))
    assert_matches_sql(store.read(), deliveries_sql.LATEST_RESULTS, odd_dir)


def test_schema_change_updates_the_catalog(spark, open_warehouse):
    open_warehouse().overwrite("results", spark.range(2))
    open_warehouse().overwrite("results", spark.range(1).selectExpr("'x' AS name"))
    assert spark.table(open_warehouse().full_name("results")).first().asDict() == {
        "name": "x"
    }


def test_existing_managed_table_is_not_overwritten(spark, open_warehouse):
    warehouse = open_warehouse()
    warehouse.overwrite("nodes", spark.range(1))
    spark.range(3).write.saveAsTable(warehouse.full_name("results"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.overwrite("results", spark.range(1))
    assert spark.table(warehouse.full_name("results")).count() == 3


def test_example_settings_match_defaults():
    settings = Settings.from_toml(Path(__file__).parents[1] / "settings.example.toml")
    assert settings == Settings(settings.root)


def test_unknown_setting_raises(tmp_path):
    (tmp_path / "settings.toml").write_text('root = "x"\n[model]\ntrees = 3\n')
    with pytest.raises(TypeError, match="trees"):
        Settings.from_toml(tmp_path / "settings.toml")


def test_cli_runs_study_with_custom_settings(spark, small_dir, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text(
        f'root = "{tmp_path}/tables"\ndatabase = "from_cli"\nreport_dir = "{tmp_path}/figures"\n'
        '[tables]\nresults = "verdicts"\n[sampling]\nfraction = 0.5\n'
        "[model]\nnum_trees = 3\nmax_depth = 2\n[report]\nbins = 7\n"
    )
    settings_args = ["--settings", str(tmp_path / "settings.toml")]
    cli.main(["study", *settings_args, "--data", small_dir])
    cli.main(["train-on-masks", *settings_args, "--data", small_dir])
    cli.main(["score", *settings_args])
    cli.main(["stream", "metrics", *settings_args, "--data", small_dir])
    cli.main(
        [
            "query",
            "class_weights",
            "--data",
            small_dir,
            "--output",
            f"{tmp_path}/weights",
        ]
    )

    stdout = capsys.readouterr().out
    assert "largest_component" in stdout and "|valid|" in stdout
    assert "num_trees: 3\n" in (tmp_path / "tables" / "metrics.txt").read_text()
    assert spark.read.parquet(f"{tmp_path}/figures/degrees").count() == 3 * 7
    assert 580 < spark.table("from_cli.verdicts").count() <= 600
    assert spark.read.parquet(f"{tmp_path}/weights").count() == 2


def test_merged_table_reflects_upserted_labels_and_streamed_edges(spark, tmp_path):
    profile = [0.5] * 17
    data_dir = write_tables(
        tmp_path / "delivered",
        user_nodes=[(1, profile, 0), (2, profile, -1), (3, profile, 1)],
        contact_edges=[(1, 4, 0, 1)],
        node_updates=[
            (1, 2, profile, 1, None),
            (2, 3, profile, -1, None),
            (3, 4, None, 0, None),
        ],
        edge_feed=[(1, 2, 1, 0, 731, None)] * 2 + [(2, 2, 99, 0, 731, None)],
        model_scores=[(1, 7, 0, 0.0, 0.1), (2, 7, 1, 0.0, 0.2)],
    )
    (tmp_path / "settings.toml").write_text(
        f'root = "{tmp_path}/tables"\ndatabase = "delivered"\n[sampling]\nenabled = false\n'
    )
    settings_args = ["--settings", str(tmp_path / "settings.toml")]
    for command in ("import-tables", "stream edges", "upsert nodes", "stream metrics"):
        cli.main([*command.split(), *settings_args, "--data", data_dir])
    cli.main(["job", "graph", *settings_args])
    cli.main(["job", "merge", *settings_args])

    merged = spark.table("delivered.merged_features")
    merged = merged.select("node_id", "label", "component", "degree")
    assert_same_rows(merged.collect(), [(1, 0, 1, 2), (2, 1, 1, 1), (4, 0, 1, 1)])
    metrics = spark.table("delivered.current_metrics")
    assert_same_rows(metrics.collect(), [(7, 0, 0, 1, 1, 0.5, 1 / 3)])
