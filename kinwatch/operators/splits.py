"""Train, validation and test splits, and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.chance import uniform
from kinwatch.functions.labels import FRAUD, NORMAL, is_labeled, is_fraud, is_normal

TRAIN = "train"
VALID = "valid"
TEST = "test"
NO_SPLIT = "none"


def with_random_split(
    df: DataFrame, test_fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_fraction``, else 'train'.

    For a given seed, the assignment depends only on ``node_id``.
    """
    is_test = uniform("node_id", "split", seed) < test_fraction
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def with_mask_split(df: DataFrame, masks: DataFrame) -> DataFrame:
    """Add ``split``, the first mask that contains the node, and ``n_masks``, the number that do.

    'train' takes precedence over 'valid' and 'test', so no training node is used for evaluation.
    """
    splits = (TRAIN, VALID, TEST)
    membership_flags = [F.bool_or(F.col("split") == name) for name in splits]
    assignments = masks.groupBy("node_id").agg(
        F.coalesce(*map(F.when, membership_flags, splits)).alias("split"),
        sum(flag.cast("int") for flag in membership_flags).alias("n_masks"),
    )
    return df.join(assignments, "node_id", "left").fillna(
        {"split": NO_SPLIT, "n_masks": 0}
    )


def training_labels(nodes: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the training split's labels, which features can use without label leakage."""
    train_ids = masks.filter(F.col("split") == TRAIN).select("node_id").distinct()
    return (
        nodes.filter(is_labeled())
        .join(train_ids, "node_id", "semi")
        .select("node_id", "label")
    )


def class_weights(df: DataFrame) -> DataFrame:
    """Compute a balanced ``weight`` for each class present: labeled rows / (2 * class count)."""
    counts = df.agg(
        F.count_if(is_normal()).alias("normal"), F.count_if(is_fraud()).alias("fraud")
    )
    by_label = counts.selectExpr(
        f"stack(2, {NORMAL}, normal, {FRAUD}, fraud) AS (label, n_nodes)",
        "normal + fraud AS total",
    )
    return by_label.filter("n_nodes > 0").selectExpr(
        "label", "n_nodes", "total / (2 * n_nodes) AS weight"
    )
