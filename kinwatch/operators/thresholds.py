"""Decision threshold selection and score calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.labels import is_fraud
from kinwatch.operators.metrics import filter_valid_scores, threshold_counts


def best_thresholds(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``threshold`` that maximizes fraud-class F1 for each group containing fraud.

    The classes are so imbalanced that a 0.5 threshold may flag no rows. Rows scoring at or above
    the threshold are flagged, and ties go to the higher threshold. ``average_precision`` evaluates
    the full ranking: the precision at each fraud row's score, averaged over all fraud rows.
    """
    candidates = (
        threshold_counts(scored, group_cols)
        .filter("frauds > 0")
        .selectExpr(
            "*", "score AS threshold", "running_frauds AS tp", "running_normals AS fp"
        )
    )
    f1_struct = "struct(2 * tp / (tp + fp + all_frauds) AS fraud_f1, threshold, tp, fp)"
    best = candidates.groupBy(*group_cols, "all_frauds").agg(
        F.expr(f"max({f1_struct}) AS best"),
        F.expr("sum(frauds * (tp / (tp + fp))) / all_frauds AS average_precision"),
    )
    return best.select("*", "best.*").selectExpr(
        *group_cols,
        "threshold",
        "tp + fp AS n_flagged",
        "tp / all_frauds AS recall",
        "tp / (tp + fp) AS flag_precision",
        "fraud_f1",
        "average_precision",
    )


def calibration_curve(
    scored: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed fraud rate for each equal-width score bin.

    Scores outside [0, 1] are not valid probabilities and are excluded. Empty bins are omitted.
    """
    bin_index = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    probabilities = filter_valid_scores(scored).filter("score BETWEEN 0 AND 1")
    return probabilities.groupBy(*group_cols, bin_index.alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("fraud_rate"),
    )
