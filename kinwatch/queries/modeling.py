"""Fraud model queries: feature engineering, training, scoring and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwatch.functions.features import model_input_names
from kinwatch.graph.features import graph_features, merged_features
from kinwatch.graph.neighborhoods import EXPOSURE_INPUTS, exposure_features
from kinwatch.operators import forest, profiling, selection
from kinwatch.operators.splits import training_labels, with_mask_split
from kinwatch.plans import backtest, features, report, study, training
from kinwatch.queries.inputs import (
    create_graph_warehouse,
    create_merged_warehouse,
    create_warehouse,
    read_graph,
)
from kinwatch.settings import ModelSettings, SamplingSettings
from kinwatch.sources.scratch import Snapshot
from kinwatch.sources.tables import GRAPH_ARCHIVES, SPLIT_MASKS, VERDICT_DAYS


def build_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's component, PageRank and degrees, and save them to the catalog."""
    return features.build_graph_features(create_graph_warehouse(spark, data_dir))


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge job and return labeled users with their attributes and graph features."""
    warehouse = create_merged_warehouse(spark, data_dir)
    return warehouse.read(warehouse.names.merged)


def graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return the data points of the component, PageRank and degree plots."""
    warehouse = create_graph_warehouse(spark, data_dir)
    features.build_graph_features(warehouse)
    return report.write_report(warehouse)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 22 model features for each valid labeled user."""
    return forest.build_training_frame(
        training.load_examples(create_merged_warehouse(spark, data_dir))
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's univariate ROC AUC for fraud versus normal users."""
    return profiling.univariate_feature_auc(
        forest.build_training_frame(_build_examples(spark, data_dir))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant model features."""
    return profiling.input_correlations(
        forest.build_training_frame(_build_examples(spark, data_dir))
    )


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return one row of held-out metrics, split sizes and model settings."""
    warehouse = create_merged_warehouse(spark, data_dir)
    training.train_model(warehouse)
    return training.read_metrics(warehouse)


def fraud_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's split, with random forest scores and predictions for held-out users."""
    return training.train_model(create_merged_warehouse(spark, data_dir)).drop("weight")


def train_balanced_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest weighted for class imbalance; return training weights and held-out scores."""
    model_settings = ModelSettings(balanced=True, min_leaf_size=2)
    return training.train_model(
        create_merged_warehouse(spark, data_dir, model=model_settings)
    )


def train_on_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the predefined training split and score all users in the split masks."""
    masks_df = SPLIT_MASKS.read(spark, data_dir)
    return training.train_on_masks(create_merged_warehouse(spark, data_dir), masks_df)


def score_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score all valid users, including background users."""
    warehouse = create_merged_warehouse(spark, data_dir)
    training.train_final_model(warehouse)
    return training.score_users(warehouse)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid user's score with its per-feature contributions."""
    warehouse = create_merged_warehouse(spark, data_dir)
    training.train_final_model(warehouse)
    return training.explain_scores(warehouse)


def time_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forest by training on the earliest 70% of labels and scoring the rest."""
    label_days_df = VERDICT_DAYS.read(spark, data_dir)
    return backtest.run_backtest(create_graph_warehouse(spark, data_dir), label_days_df)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its feature importances."""
    return forest.get_feature_importances(
        spark, forest.fit_forest(_build_examples(spark, data_dir))
    )


def graph_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out ROC AUC using profile features, graph features and both."""
    examples_df = with_mask_split(
        _build_examples(spark, data_dir), SPLIT_MASKS.read(spark, data_dir)
    )
    return selection.compare_feature_sets(examples_df)


def exposure_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out ROC AUC with and without features from other users' training labels."""
    graph = read_graph(spark, data_dir)
    masks_df = SPLIT_MASKS.read(spark, data_dir)
    exposure_df = exposure_features(graph, training_labels(graph.nodes, masks_df))
    examples_df = with_mask_split(_build_examples(spark, data_dir), masks_df).join(
        exposure_df, "node_id"
    )
    feature_sets = {
        "standard": model_input_names(),
        "with_exposure": [*model_input_names(), *EXPOSURE_INPUTS],
    }
    return selection.compare_feature_sets(examples_df, sets=feature_sets)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count and depth on validation data; evaluate only the best model on test data."""
    masks_df = SPLIT_MASKS.read(spark, data_dir)
    return training.tune_model(create_merged_warehouse(spark, data_dir), masks_df)


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the graph, merge, training and report jobs on the full graph; return one summary row."""
    return study.run_analysis(create_graph_warehouse(spark, data_dir))


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on a 10% stratified sample and return one row per sampled user."""
    graph = read_graph(spark, data_dir)
    masks_df = SPLIT_MASKS.read(spark, data_dir)
    return study.run_study(
        create_warehouse(spark), graph.nodes, graph.contacts, masks_df
    )


def run_archive_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on all valid raw archives and return one row per imported user."""
    warehouse = create_warehouse(spark, sampling=SamplingSettings(enabled=False))
    return study.run_archive_study(warehouse, GRAPH_ARCHIVES.read(spark, data_dir))


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = read_graph(spark, data_dir)
    return Snapshot(
        forest.filter_valid_rows(merged_features(graph.nodes, graph_features(graph)))
    ).rows
