"""The fraud model: an MLlib random forest over a user's profile and graph features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.functions.features import (
    PROFILE_WIDTH,
    has_valid_profile,
    model_input_names,
    profile_column_exprs,
    profile_input_names,
)
from kinwatch.functions.labels import FRAUD
from kinwatch.operators.profiling import feature_name_column
from kinwatch.operators.splits import class_weights
from kinwatch.session import create_child_session, bind_to_session
from kinwatch.settings import ModelSettings

FRAUD_THRESHOLD = 0.5

# Declaring both classes ensures a fraud probability even if the training data has no fraud.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_SMALL_FIT_TASKS = 8
_MIN_EXAMPLES_PER_TASK = 1_000
_MAX_EXAMPLES_PER_TASK = 500_000


def filter_valid_rows(df: DataFrame, width: int = PROFILE_WIDTH) -> DataFrame:
    """Return the rows whose profile is valid for training or scoring."""
    return df.filter(has_valid_profile(width))


def filter_invalid_rows(df: DataFrame, width: int = PROFILE_WIDTH) -> DataFrame:
    """Return the rows that fail profile validation, with a ``reason`` column."""
    reason = (
        F.when(F.isnull("features"), "no_features")
        .when(F.array_size("features") != width, "wrong_width")
        .otherwise("not_finite")
    )
    return df.filter(~has_valid_profile(width)).withColumn("reason", reason)


def build_training_frame(merged: DataFrame, width: int = PROFILE_WIDTH) -> DataFrame:
    """Return valid rows with a column per profile value and all inputs in ``assembled_features``."""
    assembled = F.array(
        *(F.col(name).cast("double") for name in model_input_names(width))
    )
    expanded = filter_valid_rows(merged, width).selectExpr(
        "*", *profile_column_exprs(width)
    )
    return expanded.select(
        "node_id",
        "label",
        *profile_input_names(width),
        assembled.alias("assembled_features"),
    )


def balanced_class_weight(examples: DataFrame) -> Column:
    """Build a class weight column from the label distribution of ``examples``."""
    weight = F.lit(None).cast("double")
    for row in class_weights(examples).collect():
        weight = F.when(F.col("label") == row.label, row.weight).otherwise(weight)
    return weight


def fit_forest(
    examples: DataFrame,
    settings: ModelSettings = ModelSettings(),
    inputs: Sequence[str] | None = None,
) -> PipelineModel:
    """Fit the feature assembly and random forest pipeline on valid rows of the merged table.

    MLlib's bootstrap sampling depends on row position. The examples are therefore partitioned and
    sorted by id, with a partition count derived only from the row count, so the same examples
    produce the same model regardless of cluster or file layout.
    """
    n_examples = examples.count()
    if not n_examples:
        raise ValueError("There are no examples to train on.")
    n_tasks = max(
        min(_SMALL_FIT_TASKS, n_examples / _MIN_EXAMPLES_PER_TASK),
        n_examples / _MAX_EXAMPLES_PER_TASK,
    )
    train_df = examples.repartition(math.ceil(n_tasks), "node_id").sortWithinPartitions(
        "node_id"
    )
    forest = RandomForestClassifier(
        featuresCol="inputs",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_size,
        seed=settings.seed,
        # Caching node ids would add a read of the ids and all examples at every tree level.
        cacheNodeIds=False,
    )
    if settings.balanced:
        # Sums of 32-bit weights are exact in 64 bits, regardless of task completion order.
        train_df = train_df.withColumn(
            "class_weight", balanced_class_weight(examples).cast("float")
        )
        forest.setWeightCol("class_weight")
    stages = [
        *_build_feature_stages(
            inputs or model_input_names(settings.profile_width), settings
        ),
        forest,
    ]
    # A fitted forest's session is serialized into tasks, and Spark 4.1 cannot serialize a session
    # that has observed metrics, so fit in a fresh session.
    train_df = bind_to_session(
        create_child_session(examples.sparkSession, {}), train_df
    )
    return Pipeline(stages=stages).fit(
        train_df.withMetadata("label", _BINARY_LABEL_METADATA)
    )


def _build_feature_stages(inputs: Sequence[str], settings: ModelSettings) -> list:
    # PageRank's low-order bits vary with summation order. Casting to float, the precision of the
    # profile values, keeps equal ranks equal, so candidate splits are the same in every run.
    columns = [
        *profile_column_exprs(settings.profile_width),
        "float(pagerank) AS pagerank_input",
    ]
    input_cols = ["pagerank_input" if name == "pagerank" else name for name in inputs]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="inputs"),
    ]


def with_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score`` (the fraud probability) and ``prediction`` (1.0 if above 0.5, else 0.0)."""
    score = vector_to_array("probability")[FRAUD].alias("score")
    scored = model.transform(df).select(*df.columns, score)
    return scored.withColumn(
        "prediction", (F.col("score") > FRAUD_THRESHOLD).cast("double")
    )


def get_feature_importances(
    spark: SparkSession, model: PipelineModel, width: int = PROFILE_WIDTH
) -> DataFrame:
    """Return the impurity-based feature importances of a forest fitted on all inputs."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.range(1).select(
        F.posexplode(F.lit(importances)).alias("feature_index", "importance")
    )
    return df.select("feature_index", feature_name_column(width), "importance")
