"""Point-in-time backtest: train on data up to a cutoff day and evaluate on later verdicts.

A random split leaks future contacts and verdicts into training. These are unavailable in
production, so a temporal split gives a more realistic estimate of model performance.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.labels import is_labeled
from kinwatch.graph.features import graph_features, with_graph_features
from kinwatch.operators import forest, metrics
from kinwatch.operators.ordering import with_running_totals
from kinwatch.operators.splits import TEST, TRAIN
from kinwatch.plans.features import load_graph
from kinwatch.sources.scratch import Snapshot, scratch_scope
from kinwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_backtest(
    warehouse: Warehouse, verdict_days: DataFrame, train_percent: int = 70
) -> DataFrame:
    """Fit the forest as of the first day on which ``train_percent`` of the verdicts were known.

    Writes one row per example, with a ``score`` for those labeled after ``cutoff_day``, and one row
    of metrics. Returns the examples with the saved ``auc``. The production model is not modified.
    """
    names = warehouse.names
    with scratch_scope():
        dated_examples = Snapshot(_load_dated_examples(warehouse, verdict_days))
        cutoff_day = _find_cutoff_day(dated_examples.rows, train_percent)
        features = graph_features(
            load_graph(warehouse, F.col("edge_timestamp") <= cutoff_day)
        )
        split = F.when(F.col("verdict_day") <= cutoff_day, TRAIN).otherwise(TEST)
        examples = Snapshot(
            with_graph_features(dated_examples.rows, features).withColumn(
                "split", split
            ),
            n_train=F.count_if(F.col("split") == TRAIN),
        )
        is_test = F.col("split") == TEST
        model = forest.fit_forest(
            examples.rows.filter(~is_test), warehouse.settings.model
        )
        results = forest.with_scores(model, examples.rows).select(
            "node_id",
            "label",
            "verdict_day",
            F.lit(cutoff_day).alias("cutoff_day"),
            "split",
            "component",
            "pagerank",
            "degree",
            *(
                F.when(is_test, F.col(name)).alias(name)
                for name in ("score", "prediction")
            ),
        )
        warehouse.overwrite(names.backtest, results)

        n_train = examples.measures["n_train"]
        stats = {
            "cutoff_day": cutoff_day,
            "n_train": n_train,
            "n_test": examples.n_rows - n_train,
        }
        metrics_df = metrics.evaluate(warehouse.read(names.backtest)).select(
            *(F.lit(value).alias(name) for name, value in stats.items()),
            "accuracy",
            "f1",
            "auc",
        )
        warehouse.overwrite(names.backtest_metrics, metrics_df)
    saved_metrics = warehouse.read(names.backtest_metrics).first()
    log.info("Backtest: %s.", saved_metrics.asDict())
    auc = F.lit(saved_metrics["auc"]).cast("double")
    return warehouse.read(names.backtest).drop("prediction").withColumn("auc", auc)


def _load_dated_examples(warehouse: Warehouse, verdict_days: DataFrame) -> DataFrame:
    """Load labeled users with their earliest ``verdict_day``; reject invalid or undated rows."""
    names = warehouse.names
    width = warehouse.settings.model.profile_width
    first_days = verdict_days.groupBy("node_id").agg(
        F.min("verdict_day").alias("verdict_day")
    )
    labeled = (
        warehouse.read(names.nodes)
        .filter(is_labeled())
        .join(first_days, "node_id", "left")
    )
    valid = forest.filter_valid_rows(labeled, width)
    undated = valid.filter("verdict_day IS NULL").withColumn(
        "reason", F.lit("no_verdict_day")
    )
    n_rejected = warehouse.overwrite(
        names.rejected_backtest,
        forest.filter_invalid_rows(labeled, width).unionByName(undated),
    )
    log.info(
        "Set aside %d labelled users without a verdict day or a usable profile.",
        n_rejected,
    )
    return valid.filter("verdict_day IS NOT NULL")


def _find_cutoff_day(examples: DataFrame, train_percent: int) -> int:
    daily_counts = examples.groupBy("verdict_day").agg(F.count("*").alias("n"))
    running_totals = with_running_totals(daily_counts, [], ["verdict_day"], ["n"])
    meets_train_percent = 100 * F.col("running_n") >= train_percent * F.col("all_n")
    (cutoff_day,) = (
        running_totals.filter(meets_train_percent).agg(F.min("verdict_day")).first()
    )
    if cutoff_day is None:
        raise ValueError("There are no examples to train on.")
    return cutoff_day
