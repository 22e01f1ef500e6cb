"""Queries that evaluate the scores produced by model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwatch.operators import metrics, thresholds
from kinwatch.sources.tables import MODEL_SCORES

_RUN_GROUP_COLUMNS = ["run_id"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by true and predicted class."""
    return metrics.confusion_matrix(
        MODEL_SCORES.read(spark, data_dir), _RUN_GROUP_COLUMNS
    )


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, weighted F1 and exact ROC AUC."""
    return metrics.evaluate(
        MODEL_SCORES.read(spark, data_dir), _RUN_GROUP_COLUMNS
    ).selectExpr(
        "run_id",
        "tp + fp + fn + tn AS n_rows",
        "tp + fn AS n_fraud",
        "accuracy",
        "f1",
        "auc",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.001 in a single pass."""
    return metrics.approx_roc_area(
        MODEL_SCORES.read(spark, data_dir), _RUN_GROUP_COLUMNS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves for threshold selection."""
    return metrics.roc_curve(MODEL_SCORES.read(spark, data_dir), _RUN_GROUP_COLUMNS)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's average precision and the threshold that maximizes fraud-class F1."""
    return thresholds.best_thresholds(
        MODEL_SCORES.read(spark, data_dir), _RUN_GROUP_COLUMNS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed fraud rate in ten score bins."""
    return thresholds.calibration_curve(
        MODEL_SCORES.read(spark, data_dir), _RUN_GROUP_COLUMNS
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative gains and lift by score decile, highest scores first."""
    return metrics.gains_by_decile(
        MODEL_SCORES.read(spark, data_dir), _RUN_GROUP_COLUMNS
    )
