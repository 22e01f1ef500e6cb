"""Row numbers and running totals for data too large for a single-partition window.

Rows are range-partitioned. Each partition is accumulated independently and then offset by the total
of the preceding partitions, which requires only one small summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinwatch.sources.scratch import Snapshot

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_row_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Add ``index_col``, a contiguous zero-based row index ordered by the unique ``key``."""
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    indexed = Snapshot(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    ).rows
    partition_id = F.shiftright(index_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed.withColumn(index_col, offset + F.col(index_col) % 2**_POSITION_BITS)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>`` and ``all_<col>`` for each column in ``sum_cols``.

    The first is the group's running total including the current row; the second is the group total.
    ``group_by`` and ``order_by`` must uniquely identify a row, so aggregate ties first. Grouping
    columns must not be null.
    """
    ranged = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    if not group_by:
        ranged = ranged.withColumn("_whole", F.lit(0))
        group_by = ["_whole"]
    snapshot = Snapshot(ranged, n_slices=F.zeroifnull(F.max("_slice")) + 1)
    partition_cols = [*group_by, "_slice"]

    # In each partition, a group starts with an offset row holding its sums over earlier partitions.
    group_window = Window.partitionBy(*group_by)
    offset_window = group_window.orderBy("_slice")
    subtotals = snapshot.rows.groupBy(*partition_cols).agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    offsets = subtotals.select(
        *partition_cols,
        F.lit(True).alias("_opens"),
        *((F.sum(c).over(offset_window) - F.col(c)).alias(c) for c in sum_cols),
        *(F.sum(c).over(group_window).alias(f"all_{c}") for c in sum_cols),
    )

    partition_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("_opens"), *order_by
    )
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {f"running_{c}": F.sum(c).over(running_window) for c in sum_cols}
    group_totals = {
        f"all_{c}": F.first(f"all_{c}").over(running_window) for c in sum_cols
    }
    return (
        snapshot.rows.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(snapshot.measures["n_slices"], "_slice")
        .withColumns(running_totals | group_totals)
        .filter("_opens IS NULL")
        .select(*df.columns, *running_totals, *group_totals)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their one-based rank as ``place``.

    Spark applies a small limit in every task before the shuffle, so no task receives a full group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)
