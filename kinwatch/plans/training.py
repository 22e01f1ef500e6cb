"""Training and scoring jobs on the saved merged table."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kinwatch.functions.features import has_valid_profile, model_input_names
from kinwatch.functions.labels import is_labeled
from kinwatch.graph.features import with_graph_features
from kinwatch.operators import explanations, forest, metrics, selection
from kinwatch.operators.splits import (
    NO_SPLIT,
    TEST,
    TRAIN,
    with_mask_split,
    with_random_split,
)
from kinwatch.session import run_concurrently
from kinwatch.sources import files
from kinwatch.sources.scratch import scratch_scope
from kinwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Name and Spark SQL type of each entry in the metrics file.
_METRIC_TYPES = {
    "n_examples": "bigint",
    "n_train": "bigint",
    "n_test": "bigint",
    "n_features": "int",
    "num_trees": "int",
    "max_depth": "int",
    "tp": "bigint",
    "fp": "bigint",
    "fn": "bigint",
    "tn": "bigint",
    "accuracy": "double",
    "f1": "double",
    "auc": "double",
}


def load_examples(warehouse: Warehouse) -> DataFrame:
    """Return the valid rows of the merged table, saving the rest with a rejection reason."""
    names = warehouse.names
    width = warehouse.settings.model.profile_width
    merged = warehouse.read(names.merged)
    n_rejected = warehouse.overwrite(
        names.rejected_examples, forest.filter_invalid_rows(merged, width)
    )
    log.info(
        "Set aside %d labelled users without %d finite features.", n_rejected, width
    )
    return forest.filter_valid_rows(merged, width)


def save_model(warehouse: Warehouse, model: PipelineModel) -> None:
    model.write().overwrite().save(warehouse.settings.model_path)


def load_model(warehouse: Warehouse) -> PipelineModel:
    return PipelineModel.load(warehouse.settings.model_path)


@scratch_scope()
def train_model(warehouse: Warehouse) -> DataFrame:
    """Fit and evaluate the forest using a random train/test split.

    Saves the model, the test set scores as the results table, and the metrics file. Returns every
    example with its ``split``, plus the class ``weight`` for training rows or the ``score`` and
    ``prediction`` for test rows.
    """
    settings = warehouse.settings.model
    examples = with_random_split(
        load_examples(warehouse), settings.test_share, settings.seed
    )
    train_df = examples.filter(F.col("split") == TRAIN)
    model = forest.fit_forest(train_df, settings)
    test_df = examples.filter(F.col("split") == TEST)
    _, test_metrics, n_train = run_concurrently(
        warehouse.spark,
        lambda: save_model(warehouse, model),
        lambda: metrics.evaluate(_save_results(warehouse, model, test_df)).first(),
        train_df.count,
    )
    _save_metrics(warehouse, test_metrics, n_train)

    weight = forest.balanced_class_weight(train_df) if settings.balanced else F.lit(1.0)
    splits = examples.select(
        "node_id",
        "label",
        "split",
        F.when(F.col("split") == TRAIN, weight).alias("weight"),
    )
    return splits.join(
        warehouse.read(warehouse.names.results).drop("label"), "node_id", "left"
    )


def with_outcomes(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Add the ``split`` from the last training run and, for test users, the saved ``score``."""
    is_example = is_labeled() & has_valid_profile(
        warehouse.settings.model.profile_width
    )
    split = (
        F.when(F.isnotnull("score"), TEST).when(is_example, TRAIN).otherwise(NO_SPLIT)
    )
    scores = warehouse.read(warehouse.names.results).select("node_id", "score")
    scored = users.join(scores, "node_id", "left")
    return scored.select(*users.columns, split.alias("split"), "score")


def train_on_masks(warehouse: Warehouse, masks: DataFrame) -> DataFrame:
    """Fit and save the forest on the predefined train split; score all examples in ``masks``."""
    examples = with_mask_split(load_examples(warehouse), masks).filter(
        F.col("split") != NO_SPLIT
    )
    model = forest.fit_forest(
        examples.filter(F.col("split") == TRAIN), warehouse.settings.model
    )
    save_model(warehouse, model)
    scored = forest.with_scores(model, examples)
    return scored.select("node_id", "label", "split", "score", "prediction")


def train_final_model(warehouse: Warehouse) -> None:
    """Fit the forest on all examples, without a holdout set, and save it for scoring."""
    save_model(
        warehouse, forest.fit_forest(load_examples(warehouse), warehouse.settings.model)
    )


def tune_model(warehouse: Warehouse, masks: DataFrame) -> DataFrame:
    """Tune tree count and depth on the validation set; save the best model, return the trials."""
    examples = with_mask_split(load_examples(warehouse), masks)
    best_model, trials = selection.tune_forest(examples, warehouse.settings.model)
    save_model(warehouse, best_model)
    return trials


def score_users(warehouse: Warehouse) -> DataFrame:
    """Score every user with the saved model; save and return the results table."""
    return _save_results(
        warehouse, load_model(warehouse), _load_scorable_users(warehouse)
    )


def explain_scores(warehouse: Warehouse) -> DataFrame:
    """Compute per-user score explanations for the saved model; save and return the table."""
    reasons = explanations.explain(
        warehouse.settings.model_path, _load_scorable_users(warehouse)
    )
    warehouse.overwrite(warehouse.names.explanations, reasons)
    return warehouse.read(warehouse.names.explanations)


def read_metrics(warehouse: Warehouse) -> DataFrame:
    """Parse the metrics file into a single row. Undefined metrics are null."""
    text_df = warehouse.spark.read.text(warehouse.settings.metrics_path, wholetext=True)
    values = F.str_to_map("value", F.lit("\n"), F.lit(": "))
    columns = [
        values[name].try_cast(dtype).alias(name)
        for name, dtype in _METRIC_TYPES.items()
    ]
    return text_df.select(columns)


def _load_scorable_users(warehouse: Warehouse) -> DataFrame:
    """Return users with a valid profile, joined to graph features; save the rest as rejected."""
    names = warehouse.names
    width = warehouse.settings.model.profile_width
    nodes = warehouse.read(names.nodes)
    n_rejected = warehouse.overwrite(
        names.rejected_nodes, forest.filter_invalid_rows(nodes, width)
    )
    log.info("Set aside %d users without %d finite features.", n_rejected, width)
    return with_graph_features(
        forest.filter_valid_rows(nodes, width), warehouse.read(names.graph_features)
    )


def _save_results(
    warehouse: Warehouse, model: PipelineModel, inputs: DataFrame
) -> DataFrame:
    scored = forest.with_scores(model, inputs).select(
        "node_id", "label", "score", "prediction"
    )
    warehouse.overwrite(warehouse.names.results, scored)
    return warehouse.read(warehouse.names.results)


def _save_metrics(warehouse: Warehouse, quality: Row, n_train: int) -> None:
    settings = warehouse.settings.model
    values = quality.asDict()
    n_test = sum(values[cell] for cell in metrics.CONFUSION_CELLS)
    values.update(
        n_examples=n_train + n_test,
        n_train=n_train,
        n_test=n_test,
        n_features=len(model_input_names(settings.profile_width)),
        num_trees=settings.num_trees,
        max_depth=settings.max_depth,
    )
    text = "".join(f"{name}: {values[name]}\n" for name in _METRIC_TYPES)
    files.write_text(warehouse.spark, warehouse.settings.metrics_path, text)
    log.info("Held-out accuracy %(accuracy)s, F1 %(f1)s, ROC area %(auc)s.", values)
