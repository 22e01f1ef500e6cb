"""Random forest tests: held-out accuracy, reproducibility, label leakage and saved job outputs."""

import math
import random
from dataclasses import replace
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinwatch.operators import forest, profiling, selection
from kinwatch.operators.splits import with_mask_split, with_random_split
from kinwatch.plans import training
from kinwatch.queries import modeling
from kinwatch.queries.inputs import create_merged_warehouse
from kinwatch.settings import ModelSettings
from kinwatch.sources.tables import SPLIT_MASKS
from tests import brute_force
from tests.compare import assert_same_rows, index_by_key, column_by_key
from tests.datasets import read_rows, write_tables

FAST_MODEL_SETTINGS = ModelSettings(num_trees=10, max_depth=5)


@pytest.fixture(scope="module")
def prepared(spark, medium_dir):
    return create_merged_warehouse(spark, medium_dir)


@pytest.fixture(scope="module")
def examples(prepared):
    return forest.filter_valid_rows(prepared.read("merged_features"))


@pytest.fixture(scope="module")
def masks(spark, medium_dir):
    return SPLIT_MASKS.read(spark, medium_dir)


def compute_auc(rows):
    return brute_force.roc_auc([(row.label, row.score) for row in rows])


def is_valid_profile(profile):
    return len(profile or []) == 17 and all(
        v is not None and math.isfinite(v) for v in profile
    )


def test_training_job(prepared, open_warehouse, medium_dir):
    warehouse = open_warehouse()
    warehouse.overwrite("merged_features", prepared.read("merged_features"))
    rows = index_by_key(training.train_model(warehouse))
    held_out = [row for row in rows.values() if row.split == "test"]
    metrics = training.read_metrics(warehouse).first()

    validity_by_node = {
        n: is_valid_profile(x)
        for n, x, y in read_rows(medium_dir, "user_nodes")
        if y in (0, 1)
    }
    assert set(rows) == {
        node for node, is_valid in validity_by_node.items() if is_valid
    }
    assert set(index_by_key(warehouse.read("rejected_examples"))) == set(
        validity_by_node
    ) - set(rows)
    assert all((row.score is None) == (row.split == "train") for row in rows.values())
    assert all(row.prediction == (row.score > 0.5) for row in held_out)
    assert metrics[:6] == (
        len(rows),
        len(rows) - len(held_out),
        len(held_out),
        22,
        50,
        10,
    )
    assert metrics.tp == sum(row.label == row.prediction == 1 for row in held_out)
    assert metrics.accuracy == sum(
        row.label == row.prediction for row in held_out
    ) / len(held_out)
    assert metrics.auc == pytest.approx(compute_auc(held_out)) and metrics.auc > 0.73
    assert f"auc: {metrics.auc}\n" in Path(warehouse.settings.metrics_path).read_text()

    inputs = warehouse.read("merged_features").join(
        warehouse.read("results"), "node_id", "semi"
    )
    reloaded_scores = column_by_key(
        forest.with_scores(training.load_model(warehouse), inputs), "score"
    )
    assert reloaded_scores == {row.node_id: row.score for row in held_out}


def test_model_is_independent_of_partitioning_and_held_out_labels(
    examples, open_warehouse
):
    flipped_label = F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(
        F.col("label")
    )
    perturbed = (
        with_random_split(examples).withColumn("label", flipped_label).drop("split")
    )
    perturbed = perturbed.withColumn(
        "pagerank", F.expr("pagerank * (1 + node_id % 3 * 2e-16)")
    )
    scores = []
    for merged in (examples, perturbed.repartition(5)):
        warehouse = open_warehouse(model=FAST_MODEL_SETTINGS)
        warehouse.overwrite("merged_features", merged)
        scores.append(column_by_key(training.train_model(warehouse), "score"))
    assert scores[0] == scores[1]


def test_class_balanced_forest_detects_fraud(examples, open_warehouse):
    warehouse = open_warehouse(
        model=replace(FAST_MODEL_SETTINGS, balanced=True, min_leaf_size=2)
    )
    warehouse.overwrite("merged_features", examples)
    rows = training.train_model(warehouse).collect()
    train_rows = [row for row in rows if row.split == "train"]
    held_out = [row for row in rows if row.split == "test"]
    for label in (0, 1):
        total_weight = sum(row.weight for row in train_rows if row.label == label)
        assert total_weight == pytest.approx(len(train_rows) / 2)
    assert all(row.weight is None for row in held_out)
    fraud_predictions = [row.prediction for row in held_out if row.label == 1]
    assert (
        sum(fraud_predictions) / len(fraud_predictions) >= 0.4
        and compute_auc(held_out) > 0.73
    )


def test_training_on_predefined_splits(examples, masks, open_warehouse):
    warehouse = open_warehouse(model=FAST_MODEL_SETTINGS)
    warehouse.overwrite("merged_features", examples)
    rows = training.train_on_masks(warehouse, masks).collect()
    expected = with_mask_split(examples, masks).filter("split <> 'none'")
    assert_same_rows(
        [row[:3] for row in rows],
        expected.select("node_id", "label", "split").collect(),
    )
    assert compute_auc([row for row in rows if row.split != "train"]) > 0.73


def test_all_users_with_valid_profiles_are_scored(prepared, medium_dir):
    training.train_final_model(prepared)
    rows = index_by_key(training.score_users(prepared))
    validity_by_node = {
        node: is_valid_profile(profile)
        for node, profile, _ in read_rows(medium_dir, "user_nodes")
    }
    assert set(rows) == {node for node in validity_by_node if validity_by_node[node]}
    assert set(index_by_key(prepared.read("rejected_nodes"))) == set(
        validity_by_node
    ) - set(rows)
    assert compute_auc(rows.values()) > 0.8
    assert len({row.score for row in rows.values() if row.label == -1}) > 1


def test_importances_favor_the_most_predictive_feature(spark, examples):
    examples = examples.withColumn("out_degree", F.lit(1))
    importances = forest.get_feature_importances(spark, forest.fit_forest(examples))
    importances = column_by_key(importances, "importance", "feature_name")
    feature_aucs = profiling.univariate_feature_auc(
        forest.build_training_frame(examples)
    ).collect()
    best_feature = max(feature_aucs, key=lambda row: abs(row.auc - 0.5)).feature_name
    assert best_feature in sorted(importances, key=importances.get)[-3:]
    assert len(importances) == 22 and sum(importances.values()) == pytest.approx(1)
    assert importances["out_degree"] == 0


def test_feature_sets_are_compared_on_held_out_users(examples, masks):
    split_examples = with_mask_split(examples, masks)
    rows = index_by_key(
        selection.compare_feature_sets(split_examples, FAST_MODEL_SETTINGS),
        "feature_set",
    )
    assert {name: row.n_features for name, row in rows.items()} == {
        "profile": 17,
        "graph": 5,
        "all": 22,
    }
    assert (
        rows["all"].n_held_out
        == split_examples.filter("split IN ('valid', 'test')").count()
    )
    assert min(rows["profile"].auc, rows["all"].auc) > 0.73 and rows["graph"].auc > 0.6


def test_tuning_saves_model_with_best_validation_auc(examples, masks, open_warehouse):
    warehouse = open_warehouse()
    warehouse.overwrite("merged_features", examples)
    trials = training.tune_model(warehouse, masks).collect()
    (best_trial,) = (trial for trial in trials if trial.chosen)
    assert sorted(trial[:2] for trial in trials) == [
        (20, 5),
        (20, 10),
        (50, 5),
        (50, 10),
    ]
    assert best_trial.valid_auc == max(trial.valid_auc for trial in trials)
    assert all((trial.test_auc is not None) == trial.chosen for trial in trials)
    test_examples = with_mask_split(examples, masks).filter("split = 'test'")
    scored = forest.with_scores(training.load_model(warehouse), test_examples).collect()
    assert (
        best_trial.test_auc == pytest.approx(compute_auc(scored))
        and best_trial.test_auc > 0.73
    )


def test_tuning_without_fraud_selects_smallest_forest_and_scores_zero(
    spark, examples, masks
):
    normal_examples = with_mask_split(examples.filter("label = 0"), masks)
    best_model, trials = selection.tune_forest(
        normal_examples, tree_counts=(3, 2), depths=(2,)
    )
    assert [
        (row.num_trees, row.valid_auc) for row in trials.collect() if row.chosen
    ] == [(2, None)]
    assert set(
        column_by_key(forest.with_scores(best_model, examples), "score").values()
    ) == {0.0}
    assert {
        row.importance
        for row in forest.get_feature_importances(spark, best_model).collect()
    } == {0.0}


def test_empty_training_set_raises(examples):
    with pytest.raises(ValueError, match="no examples"):
        forest.fit_forest(examples.limit(0))


def test_exposure_features_detect_fraud_from_neighbors_without_label_leakage(
    spark, tmp_path
):
    # Synthetic cliques that are either all fraud or all normal, and otherwise indistinguishable.
    rng = random.Random(2)
    cliques = [range(start, start + 6) for start in range(1, 721, 6)]
    labels = {node: i % 2 for i, clique in enumerate(cliques) for node in clique}
    pairs = [pair for clique in cliques for pair in permutations([0, *clique], 2)]
    contacts = [(*pair, 0, 1) for pair in [*pairs, (None, 1), (1, -9)]]
    profiles = {node: [rng.random() for _ in range(17)] for node in labels}
    splits = {node: "train" if node % 3 else "test" for node in labels}

    def compute_feature_set_aucs(flip_held_out):
        nodes = [
            (node, profiles[node], label ^ (flip_held_out and splits[node] == "test"))
            for node, label in labels.items()
        ]
        data_dir = write_tables(
            tmp_path / str(flip_held_out),
            user_nodes=[*nodes, (0, None, None)],
            contact_edges=contacts,
            split_masks=list(splits.items()) * 2,
        )
        return column_by_key(
            modeling.exposure_feature_gain(spark, data_dir), "auc", "feature_set"
        )

    baseline = compute_feature_set_aucs(flip_held_out=False)
    assert baseline["standard"] < 0.65 and baseline["with_exposure"] > 0.95
    assert compute_feature_set_aucs(flip_held_out=True) == pytest.approx(
        {name: 1 - auc for name, auc in baseline.items()}
    )
