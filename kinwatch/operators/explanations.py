"""Per-feature contributions to the random forest's fraud scores.

A tree node's value is the fraud rate of its training examples. Each split on a user's decision path
attributes the change in value to its feature, so the root value and the contributions sum to the
leaf value (Saabas, "Interpreting random forests", 2014). The forest averages both over its trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.functions.labels import FRAUD, NORMAL


def explain(model_path: str, df: DataFrame) -> DataFrame:
    """Return the saved model's ``score`` and feature contributions for each row of ``df``.

    Rows must have valid profiles. ``base_score`` and the ``contributions``, one per model input,
    sum to the score. ``top_feature_index`` is the first input with the largest positive
    contribution, or null if none is positive.
    """
    trees = _load_trees(df.sparkSession, model_path)

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1)
            contributions = np.zeros_like(inputs)
            for value, feature, threshold, left, right in trees:
                active_rows = np.arange(len(inputs))
                node = np.zeros(len(inputs), int)
                while (is_internal := left[node] >= 0).any():
                    active_rows = active_rows[is_internal]
                    node = node[is_internal]
                    goes_left = inputs[active_rows, feature[node]] <= threshold[node]
                    child = np.where(goes_left, left[node], right[node])
                    contributions[active_rows, feature[node]] += (
                        value[child] - value[node]
                    )
                    node = child
            offsets = np.arange(
                0, contributions.size + 1, contributions.shape[1], dtype=np.int32
            )
            list_array = pa.ListArray.from_arrays(
                offsets, contributions.ravel() / len(trees)
            )
            yield batch.drop_columns(["inputs"]).append_column(
                "contributions", list_array
            )

    scored = (
        PipelineModel.load(model_path)
        .transform(df)
        .select(
            "node_id",
            "label",
            vector_to_array("probability")[FRAUD].alias("score"),
            F.lit(float(np.mean([value[0] for value, *_ in trees]))).alias(
                "base_score"
            ),
            vector_to_array("inputs").alias("inputs"),
        )
    )
    explained = scored.mapInArrow(
        compute_contributions,
        "node_id bigint, label int, score double, base_score double, contributions array<double>",
    )
    max_contrib = F.array_max("contributions")
    top_index = F.when(
        max_contrib > 0, F.array_position("contributions", max_contrib) - 1
    )
    return explained.withColumn("top_feature_index", top_index.cast("int"))


def _load_trees(spark: SparkSession, model_path: str) -> list[list[np.ndarray]]:
    """Load each tree as arrays of value, feature, threshold, left child and right child.

    Arrays are indexed by tree node id, and a leaf's children are -1. The size collected to the
    driver is bounded by the number of trees and their depth, regardless of data volume.
    """
    model_data = spark.read.parquet(f"{model_path}/stages/*RandomForest*/data")
    fraud_rate_args = (
        f"impurityStats[{FRAUD}], impurityStats[{FRAUD}] + impurityStats[{NORMAL}]"
    )
    nodes = model_data.select("treeID", "nodeData.*").selectExpr(
        "treeID",
        "id",
        f"zeroifnull(try_divide({fraud_rate_args}))",
        "split.featureIndex",
        "zeroifnull(get(split.leftCategoriesOrThreshold, 0))",
        "leftChild",
        "rightChild",
    )
    sorted_nodes = nodes.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    _, node_ids, *columns = (column.to_numpy() for column in sorted_nodes.columns)
    roots = np.flatnonzero(node_ids == 0)
    return list(
        map(
            list, zip(*(np.split(column, roots[1:]) for column in columns), strict=True)
        )
    )
