"""Tests for the output schemas and invariants of the built-in model queries."""

import math
from collections import Counter

import pytest

from kinwatch.plans import training
from kinwatch.queries import (
    deliveries,
    deliveries_sql,
    modeling,
    modeling_sql,
    preparation,
)
from tests import brute_force
from tests.compare import assert_matches_sql, index_by_key, column_by_key, connect
from tests.datasets import read_rows, write_tables

USER_SCHEMA = "node_id:bigint,label:int"
PREDICTION_SCHEMA = "score:double,prediction:double"


@pytest.fixture
def saved_forests(monkeypatch):
    """Capture each random forest that a query saves, reloaded from disk."""
    original_save, forests = training.save_model, []

    def save_and_load(warehouse, model):
        original_save(warehouse, model)
        forests.append(training.load_model(warehouse).stages[-1])

    monkeypatch.setattr(training, "save_model", save_and_load)
    return forests


@pytest.fixture(scope="module")
def examples(small_dir):
    """Map node ID to label for every user eligible for training."""
    with connect(small_dir) as connection:
        return dict(
            connection.sql(modeling_sql.TRAINING_FRAME)
            .select("node_id, label")
            .fetchall()
        )


def collect_rows(df, expected_schema):
    assert df.schema.simpleString() == f"struct<{expected_schema}>"
    return df.collect()


def assert_only_held_out_are_scored(rows):
    assert all((row.score is not None) == (row.split == "test") for row in rows)
    assert all(0 <= row.score <= 1 for row in rows if row.split == "test")


def held_out_auc(rows):
    return brute_force.roc_auc(
        [(row.label, row.score) for row in rows if row.split == "test"]
    )


def test_training_metrics_match_predictions(spark, small_dir, examples):
    rows = collect_rows(
        modeling.fraud_predictions(spark, small_dir),
        f"{USER_SCHEMA},split:string,{PREDICTION_SCHEMA}",
    )
    assert {row.node_id: row.label for row in rows} == examples
    assert_only_held_out_are_scored(rows)

    (metrics,) = modeling.train_fraud_model(spark, small_dir).collect()
    split_sizes = Counter(row.split for row in rows)
    confusion = Counter((row.label, row.prediction) for row in rows)
    assert metrics[:6] == (
        len(rows),
        split_sizes["train"],
        split_sizes["test"],
        22,
        50,
        10,
    )
    assert metrics[6:10] == (
        confusion[1, 1],
        confusion[0, 1],
        confusion[1, 0],
        confusion[0, 0],
    )
    assert metrics.auc == pytest.approx(held_out_auc(rows))


def test_balanced_model_uses_expected_class_weights_and_hyperparameters(
    spark, small_dir, saved_forests
):
    result = modeling.train_balanced_model(spark, small_dir)
    rows = collect_rows(
        result, f"{USER_SCHEMA},split:string,weight:double,{PREDICTION_SCHEMA}"
    )
    class_counts = Counter(row.label for row in rows if row.split == "train")
    weights = {row.label: row.weight for row in rows if row.split == "train"}
    assert weights == pytest.approx(
        {y: class_counts.total() / (2 * n) for y, n in class_counts.items()}
    )
    assert_only_held_out_are_scored(rows)

    (forest,) = saved_forests
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins()) == (
        50,
        10,
        32,
    )
    assert (forest.getMinInstancesPerNode(), forest.getWeightCol()) == (
        2,
        "class_weight",
    )


def test_model_queries_agree_on_predefined_splits(spark, small_dir, examples):
    split_by_node = column_by_key(preparation.mask_split(spark, small_dir), "split")
    expected_splits = {
        node: split_by_node[node] for node in examples if split_by_node[node] != "none"
    }
    rows = collect_rows(
        modeling.train_on_masks(spark, small_dir),
        f"{USER_SCHEMA},split:string,{PREDICTION_SCHEMA}",
    )
    assert {row.node_id: row.split for row in rows} == expected_splits

    def compute_auc(*splits):
        return brute_force.roc_auc(
            [(row.label, row.score) for row in rows if row.split in splits]
        )

    gains = index_by_key(modeling.graph_feature_gain(spark, small_dir), "feature_set")
    assert set(gains) == {"profile", "graph", "all"}
    assert gains["all"].auc == pytest.approx(compute_auc("valid", "test"))

    trials = {row[:2]: row for row in modeling.tune_forest(spark, small_dir).collect()}
    assert len(trials) == 4 and sum(trial.chosen for trial in trials.values()) == 1
    assert trials[50, 10].valid_auc == pytest.approx(compute_auc("valid"))


def test_importances_cover_all_features(spark, small_dir):
    result = modeling.feature_importance(spark, small_dir)
    rows = sorted(
        collect_rows(result, "feature_index:int,feature_name:string,importance:double")
    )
    assert [row.feature_index for row in rows] == list(range(22))
    assert sum(row.importance for row in rows) == pytest.approx(1)


def test_feature_contributions_sum_to_scores(spark, odd_dir):
    scores = collect_rows(
        modeling.score_all_nodes(spark, odd_dir), f"{USER_SCHEMA},{PREDICTION_SCHEMA}"
    )
    assert all(row.prediction == (row.score > 0.5) for row in scores)
    rows = collect_rows(
        modeling.explain_scores(spark, odd_dir),
        f"{USER_SCHEMA},score:double,base_score:double,contributions:array<double>,top_feature_index:int",
    )
    assert {row[:3] for row in rows} == {row[:3] for row in scores}
    for row in rows:
        assert row.base_score + math.fsum(row.contributions) == pytest.approx(
            row.score, abs=1e-9
        )
        # The last profile feature is constant in this dataset, so it contributes nothing.
        assert len(row.contributions) == 22 and row.contributions[16] == 0
        max_contribution = max(row.contributions)
        assert row.top_feature_index == (
            row.contributions.index(max_contribution) if max_contribution > 0 else None
        )


def test_streamed_profiles_are_scored_once(spark, odd_dir):
    rows = collect_rows(
        deliveries.stream_scoring(spark, odd_dir),
        f"update_id:bigint,{USER_SCHEMA},{PREDICTION_SCHEMA}",
    )
    valid_updates = {
        (update_id, node, label)
        for update_id, node, profile, label, _ in read_rows(odd_dir, "node_updates")
        if node is not None and len(profile or []) == 17
        if all(value is not None and math.isfinite(value) for value in profile)
    }
    assert Counter(row[:3] for row in rows) == Counter(valid_updates)
    assert all(row.prediction == (row.score > 0.5) for row in rows)


def test_retraining_includes_all_incremental_updates(spark, odd_dir):
    result = deliveries.retrain_on_deliveries(spark, odd_dir)
    expected_sql = f"""
        SELECT node_id, features, label, component, pagerank, in_degree, out_degree, degree
        FROM ({deliveries_sql.UPDATED_NODES})
        JOIN ({deliveries_sql.REFRESHED_GRAPH_FEATURES}) USING (node_id) WHERE label IN (0, 1)
    """
    assert_matches_sql(result.drop("split", "score"), expected_sql, odd_dir)
    assert {row.split for row in result.collect()} == {"train", "test", "none"}
    assert_only_held_out_are_scored(result.collect())


def test_archive_study_runs_end_to_end(spark, medium_dir):
    rows = collect_rows(
        modeling.run_archive_study(spark, medium_dir),
        "node_id:bigint,archive_id:bigint,node_index:bigint,label:int,component:bigint,"
        "pagerank:double,degree:bigint,split:string,score:double,auc:double",
    )
    ingested_nodes = index_by_key(preparation.ingest_archives(spark, medium_dir))
    assert len(rows) == len(ingested_nodes) == round(sum(row.pagerank for row in rows))
    for row in rows:
        node = ingested_nodes[row.node_id]
        assert row[1:4] == (node.archive_id, node.node_index, node.label)
        assert row.degree == node.in_degree + node.out_degree
        assert ingested_nodes[row.component].archive_id == row.archive_id
    assert_only_held_out_are_scored(rows)
    assert list({row.auc for row in rows}) == pytest.approx([held_out_auc(rows)])


def test_backtest_does_not_leak_post_cutoff_data(spark, tmp_path):
    def run_backtest(name, future_label_fn, future_contacts):
        labels = {
            node: node % 2 if node <= 14 else future_label_fn(node)
            for node in range(1, 22)
        }
        nodes = [
            (node, [node % 2 + node / 50] * 17, label) for node, label in labels.items()
        ]
        days = [(node, 10 * node - 25) for node in range(1, 21)]
        data_dir = write_tables(
            tmp_path / name,
            user_nodes=[*nodes, (22, None, 1), (23, [0.0] * 17, -1)],
            contact_edges=[(1, 23, 0, 115), (20, 23, 0, -1), *future_contacts],
            verdict_days=[
                *days,
                (1, 900),
                (2, None),
                (21, None),
                (22, 1),
                (23, 1),
                (99, 1),
            ],
        )
        return sorted(
            collect_rows(
                modeling.time_split_evaluation(spark, data_dir),
                f"{USER_SCHEMA},verdict_day:int,cutoff_day:int,split:string,component:bigint,"
                "pagerank:double,degree:bigint,score:double,auc:double",
            )
        )

    rows = run_backtest("true", lambda node: node % 2, [])
    assert [row[2:5] for row in rows] == [
        (10 * node - 25, 115, "train" if node <= 14 else "test")
        for node in range(1, 21)
    ]
    assert [(row.node_id, row.component) for row in rows if row.degree] == [
        (1, 1),
        (20, 1),
    ]
    assert_only_held_out_are_scored(rows)

    altered_rows = run_backtest(
        "altered", lambda node: 1 - node % 2, [(2, 3, 0, 116), (4, 5, 0, None)]
    )
    assert [row.score for row in altered_rows] == [row.score for row in rows]
    assert ({row.auc for row in rows}, {row.auc for row in altered_rows}) == (
        {1.0},
        {0.0},
    )
