"""Feature drift between current profiles and the baseline that the model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinwatch.functions.features import PROFILE_WIDTH, has_valid_profile
from kinwatch.operators.profiling import MISSING_VALUE

# Added to both counts of each bin, so that PSI stays finite when a bin is empty on one side.
_SMOOTHING = 0.5


def profile_drift(
    baseline: DataFrame, current: DataFrame, bins: int = 10, width: int = PROFILE_WIDTH
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) over valid profiles.

    Bin edges are approximate quantiles of the baseline's non-missing values. Missing values, values
    below the baseline's range and values above it each get an extra bin. By convention, PSI below
    0.1 is stable and above 0.25 calls for retraining. ``psi`` is null if ``current`` has no valid
    profiles, and the result is empty if ``baseline`` has none.
    """
    profiles = baseline.selectExpr("features", "true AS is_old").union(
        current.selectExpr("features", "false AS is_old")
    )
    exploded = profiles.filter(has_valid_profile(width)).selectExpr(
        "is_old", "posexplode(features) AS (feature_index, value)"
    )
    value = F.nullif(F.col("value"), F.lit(MISSING_VALUE))
    probabilities = [i / bins for i in range(1, bins)]
    # One row per feature. Duplicate edges are harmless, as they only produce empty bins.
    bin_edges = (
        exploded.filter("is_old")
        .groupBy("feature_index")
        .agg(
            F.min(value).alias("lowest"),
            F.percentile_approx(value, probabilities).alias("borders"),
            F.max(value).alias("highest"),
        )
    )
    edge_checks = [value >= F.col("lowest"), value > F.col("highest")]
    edge_checks += [value > F.col("borders")[i] for i in range(bins - 1)]
    bin_index = sum(F.zeroifnull(check.cast("int")) for check in edge_checks)
    bin_counts = (
        exploded.join(F.broadcast(bin_edges), "feature_index")
        .groupBy("feature_index", F.when(F.isnotnull(value), bin_index).alias("bin"))
        .agg(
            F.expr("count_if(is_old) AS n_old"), F.expr("count_if(NOT is_old) AS n_new")
        )
    )
    expected = _smoothed_share("n_old")
    actual = _smoothed_share("n_new")
    return (
        bin_counts.withColumn("term", (actual - expected) * F.log(actual / expected))
        .groupBy("feature_index")
        .agg(
            F.sum("n_old").alias("n_baseline"),
            F.sum("n_new").alias("n_current"),
            _missing_rate("n_old").alias("baseline_blank_share"),
            _missing_rate("n_new").alias("current_blank_share"),
            F.when(F.sum("n_new") > 0, F.sum("term")).alias("psi"),
        )
    )


def _smoothed_share(count_col: str) -> Column:
    smoothed = F.col(count_col) + _SMOOTHING
    return smoothed / F.sum(smoothed).over(Window.partitionBy("feature_index"))


def _missing_rate(count_col: str) -> Column:
    return F.expr(f"try_divide(sum(if(bin IS NULL, {count_col}, 0)), sum({count_col}))")
