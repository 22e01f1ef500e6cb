"""Classification and ranking metrics for any grouping of a model's scored rows.

Ranking metrics first count the rows per distinct score and then compute running totals over range
partitions, so neither a large group nor a heavily tied score ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinwatch.functions.features import is_finite
from kinwatch.functions.labels import is_labeled, is_fraud, is_normal
from kinwatch.operators.ordering import with_running_totals

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def filter_valid_predictions(scored: DataFrame) -> DataFrame:
    """Return the rows whose ``label`` and ``prediction`` are each either fraud or normal."""
    return scored.filter(is_labeled() & is_labeled("prediction"))


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Return the rows with a fraud or normal ``label`` and a finite ``score``."""
    return scored.filter(is_labeled() & is_finite("score"))


def confusion_counts(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, with fraud as the positive class."""
    predicted_fraud = is_fraud("prediction")
    return (
        filter_valid_predictions(scored)
        .groupBy(*group_by)
        .agg(
            F.count_if(is_fraud() & predicted_fraud).alias("tp"),
            F.count_if(is_normal() & predicted_fraud).alias("fp"),
            F.count_if(is_fraud() & ~predicted_fraud).alias("fn"),
            F.count_if(is_normal() & ~predicted_fraud).alias("tn"),
        )
    )


def confusion_matrix(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and confusion matrix cell, with its count and share of its label."""
    cells = confusion_counts(scored, group_by).selectExpr(
        *group_by,
        """stack(4, 0, 0, tn, tn + fp,
                    0, 1, fp, tn + fp,
                    1, 0, fn, tp + fn,
                    1, 1, tp, tp + fn) AS (label, prediction, n_rows, n_labelled)""",
    )
    return cells.withColumn("label_share", F.try_divide("n_rows", "n_labelled")).drop(
        "n_labelled"
    )


def with_accuracy_and_f1(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``f1``, the support-weighted average of both classes' F1 scores."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)

    def class_f1(correct: Column) -> Column:
        return F.zeroifnull(F.try_divide(2 * correct, 2 * correct + fp + fn))

    total = tp + fp + fn + tn
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, total),
            "f1": F.try_divide(
                (tp + fn) * class_f1(tp) + (tn + fp) * class_f1(tn), total
            ),
        }
    )


def threshold_counts(
    scored: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``frauds`` and ``normals`` per score, with running totals in descending score order.

    ``extra_aggs`` are additional aggregates to compute per score.
    """
    counts = _score_counts(scored, group_by, *extra_aggs)
    return with_running_totals(
        counts, group_by, [F.desc("score")], ["frauds", "normals"]
    )


def roc_curve(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, using that score as an inclusive threshold."""
    return threshold_counts(scored, group_by).selectExpr(
        *group_by,
        "score AS threshold",
        "running_frauds AS tp",
        "running_normals AS fp",
        "try_divide(running_frauds, all_frauds) AS recall",
        "try_divide(running_normals, all_normals) AS false_positive_rate",
        "running_frauds / (running_frauds + running_normals) AS flag_precision",
    )


def roc_auc(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC ``auc`` per group, counting tied fraud/normal pairs as one half."""
    return threshold_counts(scored, group_by).groupBy(*group_by).agg(_auc())


def evaluate(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, ``accuracy``, ``f1`` and exact ``auc`` in a single scan."""
    predicted_fraud = is_fraud("prediction")
    counts = threshold_counts(
        filter_valid_predictions(scored),
        group_by,
        F.count_if(is_fraud() & predicted_fraud).alias("flagged_frauds"),
        F.count_if(is_normal() & predicted_fraud).alias("flagged_normals"),
    )
    totals = counts.groupBy(*group_by).agg(
        F.expr("zeroifnull(sum(flagged_frauds)) AS tp"),
        F.expr("zeroifnull(sum(flagged_normals)) AS fp"),
        F.expr("zeroifnull(sum(frauds - flagged_frauds)) AS fn"),
        F.expr("zeroifnull(sum(normals - flagged_normals)) AS tn"),
        _auc(),
    )
    return with_accuracy_and_f1(totals).select(
        *group_by, *CONFUSION_CELLS, "accuracy", "f1", "auc"
    )


def approx_roc_area(
    scored: DataFrame, group_by: Sequence[str], error: float = 0.001
) -> DataFrame:
    """Approximate ``auc`` to within ``error`` in a single pass.

    Only two quantile sketches per group and task are shuffled. Each label's scores are replaced by
    equally spaced quantiles, which shifts its CDF by less than half the error at any score, however
    tightly the scores cluster.
    """
    n_quantiles = round(2 / error)
    midpoints_sql = ", ".join(
        f"{(index + 0.5) / n_quantiles}D" for index in range(n_quantiles)
    )
    midpoints = F.expr(f"array({midpoints_sql})")
    quantiles = (
        filter_valid_scores(scored)
        .groupBy(*group_by, "label")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("score", midpoints, 5 * n_quantiles).alias("quantiles"),
        )
    )
    counts = _score_counts(
        quantiles.withColumn("score", F.explode("quantiles")),
        group_by,
        F.max(F.when(is_fraud(), F.col("n_rows"))).alias("n_fraud"),
        F.max(F.when(is_normal(), F.col("n_rows"))).alias("n_normal"),
    )
    score_window = Window.partitionBy(*group_by).orderBy(F.desc("score"))
    ranked = counts.withColumn("running_frauds", F.sum("frauds").over(score_window))
    class_counts = [
        F.zeroifnull(F.max(name)).alias(name) for name in ("n_fraud", "n_normal")
    ]
    return ranked.groupBy(*group_by).agg(*class_counts, _auc())


def gains_by_decile(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute cumulative gains and lift per decile.

    Rows are ranked by descending score, with ties broken by ``node_id`` and then ``label``.
    """
    counts = (
        filter_valid_scores(scored)
        .groupBy(*group_by, "score", "node_id", "label")
        .count()
    )
    ranked = with_running_totals(
        counts, group_by, [F.desc("score"), "node_id", "label"], ["count"]
    )
    # Duplicates of a row occupy positions start to stop - 1, which can span several deciles.
    spans = ranked.selectExpr(
        "*", "running_count - count AS start", "running_count AS stop", "all_count AS n"
    ).selectExpr(
        "*", "explode(sequence(10 * start DIV n, 10 * (stop - 1) DIV n)) AS tenth"
    )
    overlap = "least(stop, ((tenth + 1) * n + 9) DIV 10) - greatest(start, (tenth * n + 9) DIV 10)"
    deciles = (
        spans.withColumn("inside", F.expr(overlap))
        .filter("inside > 0")
        .groupBy(*group_by, F.expr("int(tenth + 1) AS decile"))
        .agg(
            F.sum("inside").alias("n_rows"),
            F.sum(F.col("inside") * F.col("label")).alias("n_fraud"),
            F.min("score").alias("min_score"),
        )
    )
    window = Window.partitionBy(*group_by)
    total_frauds = F.sum("n_fraud").over(window)
    base_rate = total_frauds / F.sum("n_rows").over(window)
    return deciles.withColumns(
        {
            "caught": F.try_divide(
                F.sum("n_fraud").over(window.orderBy("decile")), total_frauds
            ),
            "lift": F.try_divide(F.col("n_fraud") / F.col("n_rows"), base_rate),
        }
    )


def _score_counts(
    scored: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    n_fraud = F.count_if(is_fraud())
    n_normal = F.count_if(is_normal())
    by_score = filter_valid_scores(scored).groupBy(*group_by, "score")
    return by_score.agg(n_fraud.alias("frauds"), n_normal.alias("normals"), *extra_aggs)


def _auc() -> Column:
    u_statistic = F.sum(
        F.col("normals") * (F.col("running_frauds") - F.col("frauds") / 2)
    )
    return F.try_divide(
        u_statistic, F.sum("frauds").cast("double") * F.sum("normals")
    ).alias("auc")
