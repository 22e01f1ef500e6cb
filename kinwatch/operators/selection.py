"""Model selection. Candidate forests are fitted concurrently on examples with a ``split``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.features import (
    GRAPH_INPUTS,
    model_input_names,
    profile_input_names,
)
from kinwatch.functions.labels import is_fraud
from kinwatch.operators.forest import fit_forest, with_scores
from kinwatch.operators.metrics import roc_auc
from kinwatch.operators.splits import TEST, TRAIN, VALID
from kinwatch.session import run_concurrently
from kinwatch.settings import ModelSettings
from kinwatch.sources.scratch import Snapshot


def compare_feature_sets(
    examples: DataFrame,
    settings: ModelSettings = ModelSettings(),
    sets: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Fit one forest per named feature set in ``sets`` and report its held-out ROC AUC.

    The default sets are the profile features, the graph features, and both combined.
    """
    if sets is None:
        width = settings.profile_width
        sets = {
            "profile": profile_input_names(width),
            "graph": GRAPH_INPUTS,
            "all": model_input_names(width),
        }
    is_held_out = F.col("split").isin(VALID, TEST)
    snapshot = Snapshot(
        examples,
        n_train=F.count_if(F.col("split") == TRAIN),
        n_held_out=F.count_if(is_held_out),
        n_fraud=F.count_if(is_held_out & is_fraud()),
    )
    jobs = [
        partial(_fit_and_evaluate, snapshot.rows, settings, sets[name], (VALID, TEST))
        for name in sets
    ]
    trials = run_concurrently(examples.sparkSession, *jobs)
    counts = [snapshot.measures[name] for name in ("n_train", "n_held_out", "n_fraud")]
    return examples.sparkSession.createDataFrame(
        [
            (name, len(sets[name]), *counts, auc)
            for name, (_, auc) in zip(sets, trials, strict=True)
        ],
        "feature_set string, n_features int, n_train bigint, n_held_out bigint, n_fraud bigint,"
        " auc double",
    )


def tune_forest(
    examples: DataFrame,
    settings: ModelSettings = ModelSettings(),
    tree_counts: Sequence[int] = (20, 50),
    depths: Sequence[int] = (5, 10),
) -> tuple[PipelineModel, DataFrame]:
    """Run a grid search and return the best model by validation AUC, plus one row per candidate.

    Ties are broken by fewer trees, then lower depth. Only the best model is evaluated on the test
    split.
    """
    splits = (TRAIN, VALID, TEST)
    snapshot = Snapshot(
        examples, **{name: F.count_if(F.col("split") == name) for name in splits}
    )
    grid = sorted(product(tree_counts, depths))
    candidates = [
        replace(settings, num_trees=n_trees, max_depth=depth) for n_trees, depth in grid
    ]
    jobs = [
        partial(_fit_and_evaluate, snapshot.rows, candidate, None, (VALID,))
        for candidate in candidates
    ]
    trials = run_concurrently(examples.sparkSession, *jobs)
    best_model, _ = max(
        trials, key=lambda trial: -1.0 if trial[1] is None else trial[1]
    )
    test_auc = _evaluate_auc(best_model, snapshot.rows, (TEST,))
    counts = [snapshot.measures[name] for name in splits]
    return best_model, examples.sparkSession.createDataFrame(
        [
            (
                *params,
                *counts,
                valid_auc,
                model is best_model,
                test_auc if model is best_model else None,
            )
            for params, (model, valid_auc) in zip(grid, trials, strict=True)
        ],
        "num_trees int, max_depth int, n_train bigint, n_valid bigint, n_test bigint,"
        " valid_auc double, chosen boolean, test_auc double",
    )


def _fit_and_evaluate(
    examples: DataFrame,
    settings: ModelSettings,
    inputs: Sequence[str] | None,
    judged_on: Sequence[str],
) -> tuple[PipelineModel, float | None]:
    model = fit_forest(examples.filter(F.col("split") == TRAIN), settings, inputs)
    return model, _evaluate_auc(model, examples, judged_on)


def _evaluate_auc(
    model: PipelineModel, examples: DataFrame, splits: Sequence[str]
) -> float | None:
    return (
        roc_auc(with_scores(model, examples.filter(F.col("split").isin(*splits))))
        .first()
        .auc
    )
