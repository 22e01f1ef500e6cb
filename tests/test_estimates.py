"""Sketch-based results stay within their stated error bounds."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from kinwatch.operators import metrics
from kinwatch.queries import evaluation, preparation
from kinwatch.sources.tables import MODEL_SCORES
from tests import brute_force
from tests.compare import index_by_key
from tests.datasets import read_rows, write_tables


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_auc_is_close(spark, data_dir):
    rows_by_run = {}
    for _, run_id, label, _, score in read_rows(data_dir, "model_scores"):
        if label in (0, 1) and score is not None and math.isfinite(score):
            rows_by_run.setdefault(run_id, []).append((label, score))
    estimates = index_by_key(evaluation.approx_roc_auc(spark, data_dir), "run_id")
    assert set(estimates) == set(rows_by_run)
    for run_id, rows in rows_by_run.items():
        n_fraud = sum(label for label, _ in rows)
        assert (estimates[run_id].n_fraud, estimates[run_id].n_normal) == (
            n_fraud,
            len(rows) - n_fraud,
        )
        assert estimates[run_id].auc == pytest.approx(
            brute_force.roc_auc(rows), abs=0.001
        )


def test_approx_roc_auc(spark, data_dir):
    assert_auc_is_close(spark, data_dir)


def test_approx_roc_auc_with_narrowly_clustered_scores(spark, tmp_path):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.01) for _ in range(60_000)]
    rows = [(0, 1, label, 0.0, 0.5 + 1e-12 * rng.gauss(label, 1)) for label in labels]
    rows += [
        (0, 1, 0, 0.0, 1.0),
        (0, 1, 1, 0.0, 0.0),
        (0, 2, 0, 0.0, 0.3),
        (0, 2, 1, 0.0, 0.3),
    ]
    assert_auc_is_close(spark, write_tables(tmp_path, model_scores=rows))


def test_exact_metrics_match_mllib(spark, medium_dir):
    scored = metrics.filter_valid_scores(
        metrics.filter_valid_predictions(MODEL_SCORES.read(spark, medium_dir))
    )
    actual = metrics.evaluate(scored).first()
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert actual.auc == pytest.approx(auc_evaluator.evaluate(scored), abs=1e-12)
    for name in ("accuracy", "f1"):
        expected = MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        assert actual[name] == pytest.approx(expected, abs=1e-12)


def test_approx_feature_cuts(spark, data_dir):
    profiles = [
        row[1]
        for row in read_rows(data_dir, "user_nodes")
        if row[1] and len(row[1]) == 17
    ]
    values = np.array(profiles, dtype=float).reshape(-1, 17)
    values = values[np.isfinite(values).all(axis=1)]
    cuts = sorted(preparation.approx_feature_cuts(spark, data_dir).collect())
    expected_keys = [(feature, cut) for feature in range(17) for cut in range(1, 32)]
    assert [row[:2] for row in cuts] == (expected_keys if len(values) else [])
    for feature, cut, n_values, cut_value in cuts:
        column = values[:, feature]
        assert n_values == len(column) and cut_value in column
        assert (column < cut_value).sum() <= (cut / 32 + 0.002) * n_values + 1
        assert (column <= cut_value).sum() >= (cut / 32 - 0.002) * n_values - 1
    assert cuts == sorted(cuts, key=lambda row: (row.feature_index, row.cut_value))


def test_approx_distinct_contacts(spark, data_dir):
    rows = [row for row in read_rows(data_dir, "contact_edges") if None not in row[:2]]
    groups = {("all", None): [row[:2] for row in rows]}
    for src, dst, edge_type, _ in rows:
        groups.setdefault(("type", edge_type), []).append((src, dst))
    estimates = preparation.approx_distinct_contacts(spark, data_dir).collect()
    assert sorted((row[:2] for row in estimates), key=repr) == sorted(groups, key=repr)
    for row in estimates:
        pairs = groups[row.scope, row.edge_type]
        exact = [len({pair[part] for pair in pairs}) for part in (0, 1, slice(None))]
        assert row.n_edges == len(pairs)
        assert list(row[3:]) == pytest.approx(exact, rel=0.03)
