"""Aggregate column distributions in Spark into compact summaries for plots and tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.operators.ordering import with_running_totals

# Log values that differ by less than this are treated as equal.
_MIN_SPAN = 1e-9
# Densities below this are reported as 0. Kernels are truncated at 1e-12 times this threshold.
_MIN_DENSITY = 1e-12


def log_histograms(
    df: DataFrame, measure_cols: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Compute a histogram with ``n_bins`` log-spaced bins for each column in ``measure_cols``.

    Bins span a measure's positive values, and empty bins are included. A measure with no positive
    values produces no rows. Zeros have no logarithm, so they are reported separately in
    ``zero_count`` on each of the measure's rows.
    """
    min_max_exprs = [
        F.array(F.min(F.log10(name)), F.max(F.log10(name))) for name in measure_cols
    ]
    log_ranges = dict(zip(measure_cols, df.agg(*min_max_exprs).first(), strict=True))
    log_min = _lookup_by_measure(
        {name: log_min for name, (log_min, _) in log_ranges.items()}
    )
    log_span = (
        _lookup_by_measure({name: log_max for name, (_, log_max) in log_ranges.items()})
        - log_min
    )

    # Round so that floating-point error cannot push a value on a bin edge into the bin below.
    position = F.round(n_bins * (F.log10("value") - log_min) / log_span, 9)
    in_first_bin = (log_span < _MIN_SPAN) | (F.col("value") == 0)
    bin_index = F.when(in_first_bin, 0).otherwise(
        F.least(F.floor(position), F.lit(n_bins - 1))
    )
    values_df = df.unpivot([], list(measure_cols), "measure", "value").filter(
        "value >= 0"
    )
    binned_df = values_df.withColumn("bin", bin_index.cast("int"))
    all_bins_df = df.sparkSession.range(n_bins, numPartitions=1).select(
        F.explode(F.lit(list(measure_cols))).alias("measure"),
        F.col("id").cast("int").alias("bin"),
    )
    counts_df = (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("measure", "bin")
        .agg(
            F.expr("count_if(value > 0) AS n_nodes"),
            F.expr("count_if(value = 0) AS n_zeros"),
        )
    )
    return counts_df.filter(log_min.isNotNull()).select(
        "measure",
        "bin",
        F.pow(10.0, log_min + log_span * F.col("bin") / n_bins).alias("lo"),
        F.pow(10.0, log_min + log_span * (F.col("bin") + 1) / n_bins).alias("hi"),
        "n_nodes",
        F.expr("sum(n_zeros) OVER (PARTITION BY measure) AS zero_count"),
    )


def _lookup_by_measure(measure_values: dict[str, float | None]) -> Column:
    lookup = F.map_from_arrays(
        F.lit(list(measure_values)), F.lit(list(measure_values.values()))
    )
    return lookup[F.col("measure")].cast("double")


def log_density(df: DataFrame, measure_col: str, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian KDE of log10(``measure_col``) at ``n_points`` evenly spaced grid points.

    The bandwidth follows Scott's rule. Each distinct value is exploded only to the grid points
    within its kernel radius. Returns no rows unless there are distinct positive values.
    """
    log_df = df.select(F.log10(measure_col).alias("value")).dropna()
    n, log_min, log_max, stddev = log_df.selectExpr(
        "count(*)", "min(value)", "max(value)", "stddev_samp(value)"
    ).first()
    grid_df = df.sparkSession.range(n_points, numPartitions=1).selectExpr(
        "int(id) AS point"
    )
    if n < 2 or log_max - log_min < _MIN_SPAN:
        return grid_df.limit(0).selectExpr("point", "0D AS x", "0D AS density")

    bandwidth = stddev * n**-0.2
    peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
    spacing = (log_max - log_min) / (n_points - 1)
    radius = (
        math.ceil(bandwidth * math.sqrt(2 * math.log(peak / _MIN_DENSITY**2)) / spacing)
        + 1
    )

    grid_index = F.floor((F.col("value") - log_min) / spacing).cast("int")
    first = F.greatest(grid_index - radius, F.lit(0))
    last = F.least(grid_index + radius, F.lit(n_points - 1))
    log_x = log_min + (log_max - log_min) * F.col("point") / (n_points - 1)
    distance = (log_x - F.col("value")) / bandwidth
    kernels_df = (
        log_df.groupBy("value")
        .count()
        .withColumn("point", F.explode(F.sequence(first, last)))
    )
    raw_density = F.sum(F.col("count") * F.exp(-0.5 * distance * distance)) * (peak / n)
    density = (
        F.when(raw_density >= _MIN_DENSITY, raw_density).otherwise(0.0).alias("density")
    )
    density_df = (
        kernels_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("point")
        .agg(density)
    )
    return density_df.select("point", F.pow(10.0, log_x).alias("x"), "density")


def exact_summary(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count, mean, median, 99th percentile and maximum of ``value_col`` per group.

    Percentiles are exact and not interpolated. No group is sorted in a single task.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"))
    cumulative_df = with_running_totals(counts_df, group_cols, [value_col], ["n"])

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("running_n") >= percent * F.col("all_n"), F.col(value_col)
            )
        )

    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n_values"),
        (F.sum(F.col("n") * F.col(value_col)) / F.sum("n")).alias("mean_value"),
        percentile(50).alias("median_value"),
        percentile(99).alias("p99_value"),
        F.max(value_col).alias("max_value"),
    )
