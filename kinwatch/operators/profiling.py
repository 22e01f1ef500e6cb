"""Data quality checks and statistics for profile features and model inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.features import (
    PROFILE_WIDTH,
    has_valid_profile,
    is_finite,
    model_input_names,
)
from kinwatch.functions.labels import label_class
from kinwatch.operators.metrics import roc_auc

# Sentinel value for a missing profile field.
MISSING_VALUE = -1


def feature_widths(nodes: DataFrame) -> DataFrame:
    """Count feature arrays by width (-1 for a null array), and those with non-finite values."""
    width = F.coalesce(F.array_size("features"), F.lit(-1)).alias("width")
    return nodes.groupBy(width).agg(
        F.count("*").alias("n_nodes"),
        F.count_if(F.exists("features", lambda x: ~is_finite(x))).alias("n_not_finite"),
        F.min("node_id").alias("first_node_id"),
    )


def feature_profile(nodes: DataFrame, width: int = PROFILE_WIDTH) -> DataFrame:
    """Compute summary statistics per feature and label class, over arrays of length ``width``."""
    exploded = nodes.filter(F.array_size("features") == width).select(
        label_class().alias("label_class"),
        F.posexplode("features").alias("feature_index", "entry"),
    )
    values = exploded.withColumn(
        "value", F.when(is_finite("entry"), F.col("entry").cast("double"))
    )
    return values.groupBy("label_class", "feature_index").agg(
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_not_finite"),
        F.count_if(F.col("value") == MISSING_VALUE).alias("n_blank"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def feature_bin_edges(
    nodes: DataFrame, bins: int = 32, error: float = 0.0005, width: int = PROFILE_WIDTH
) -> DataFrame:
    """Compute equal-frequency bin edges for each feature, within a relative rank ``error``."""
    probabilities = [i / bins for i in range(1, bins)]
    valid_nodes = nodes.filter(has_valid_profile(width))
    exploded = valid_nodes.select(
        F.posexplode("features").alias("feature_index", "value")
    )
    quantiles = exploded.groupBy("feature_index").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", probabilities, round(1 / error)).alias("cuts"),
    )
    return quantiles.selectExpr(
        "*", "posexplode(cuts) AS (position, cut_value)"
    ).selectExpr("feature_index", "position + 1 AS cut_index", "n_values", "cut_value")


def feature_name_column(width: int = PROFILE_WIDTH) -> Column:
    """Map a model input's ``feature_index`` to its ``feature_name``."""
    return F.lit(model_input_names(width))[F.col("feature_index")].alias("feature_name")


def univariate_feature_auc(df: DataFrame, width: int = PROFILE_WIDTH) -> DataFrame:
    """Compute the ROC AUC of each input in a training frame, using its value as the score.

    PageRank is rounded to six decimals, so that ranks which differ only because of summation order
    count as ties.
    """
    input_names = model_input_names(width)
    values = df.selectExpr(
        "label", "posexplode(assembled_features) AS (feature_index, value)"
    )
    is_pagerank = F.col("feature_index") == input_names.index("pagerank")
    score = F.when(is_pagerank, F.round("value", 6)).otherwise(F.col("value"))
    feature_aucs = roc_auc(values.withColumn("score", score), ["feature_index"])
    index_df = _index_range(df, len(input_names), "feature_index")
    return index_df.join(feature_aucs, "feature_index", "left").select(
        "feature_index", feature_name_column(width), "auc"
    )


def input_correlations(df: DataFrame, width: int = PROFILE_WIDTH) -> DataFrame:
    """Compute pairwise Pearson correlations of a training frame's inputs, scanning it twice.

    Values are centered before they are multiplied, so inputs as large as a component id lose no
    precision. The correlation with a constant input is null.
    """
    indexes = range(len(model_input_names(width)))
    values = [F.col("assembled_features")[index] for index in indexes]
    means = df.agg(*(F.when(F.min(v) < F.max(v), F.avg(v)) for v in values)).first()
    centered = F.array(
        *(value - F.lit(mean) for value, mean in zip(values, means, strict=True))
    )
    exploded = df.select(centered.alias("centered")).selectExpr(
        "centered", "posexplode(centered) AS (index_a, value)"
    )
    index_df = _index_range(df, len(indexes), "index_a")
    # The second term corrects for the residual means left by floating-point centering.
    comoments = ", ".join(
        f"sum(value * centered[{index}]) - sum(value) * avg(centered[{index}])"
        for index in indexes
    )
    matrix = (
        exploded.unionByName(index_df, allowMissingColumns=True)
        .groupBy("index_a")
        .agg(F.expr(f"array({comoments}) AS line"))
        .selectExpr("sort_array(collect_list(struct(index_a, line))).line AS moments")
    )
    cells = matrix.selectExpr(
        "moments", "posexplode(moments) AS (index_a, line)"
    ).selectExpr("*", "posexplode(line) AS (index_b, moment)")
    denominator = "sqrt(moments[index_a][index_a]) * sqrt(moments[index_b][index_b])"
    return cells.filter("index_a < index_b").selectExpr(
        "index_a", "index_b", f"try_divide(moment, {denominator}) AS correlation"
    )


def _index_range(df: DataFrame, count: int, index_col: str) -> DataFrame:
    return df.sparkSession.range(count, numPartitions=1).selectExpr(
        f"int(id) AS {index_col}"
    )
