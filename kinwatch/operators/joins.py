"""Lookup joins that handle data skew by broadcasting the lookup table or salting hot keys."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from kinwatch.session import get_shuffle_partitions

ROWS_PER_SALT = 50_000

_SAMPLE_FRACTION = 0.01
# A few salts per shuffle partition even out hash collisions; more would only add replication.
_SHARES_PER_PARTITION = 4
# Salt buckets are made smaller by this factor, as several may hash to the same partition.
_FINENESS = 8
_MAX_HASHED_BYTES_PER_TASK = 64 * 1024**2
_TYPICAL_COMPRESSION = 4
_SALT_COLUMN = "_salt"
_BYTES_PER_BLOOM_WORD = 24


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task. ``salts`` maps each to its number of salts."""

    salts: dict[Any, int]

    @classmethod
    def none(cls) -> HotKeys:
        """Return an empty set of hot keys, for data that is known not to be skewed."""
        return cls({})

    @classmethod
    def find(
        cls, df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
    ) -> HotKeys:
        """Estimate hot keys from a sample. They affect partitioning, never the join result."""
        sample = df.select(key).sample(_SAMPLE_FRACTION, seed=0)
        counts = sample.groupBy(key).agg(
            (F.count("*") / _SAMPLE_FRACTION).alias("_n_rows")
        )
        return cls.from_counts(counts, key, "_n_rows", rows_per_salt)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        key: str,
        count_col: str,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> HotKeys:
        """Identify hot keys from the per-key row counts in ``count_col``.

        This covers every key with more than ``rows_per_salt`` rows and more than a quarter of an
        average task's rows, since no more than four keys per shuffle partition can be that large.
        """
        n_buckets = _SHARES_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
        hot_counts = counts.filter(F.col(count_col) > rows_per_salt).orderBy(
            F.desc(count_col)
        )
        return cls(
            {
                value: min(
                    2 ** math.ceil(math.log2(_FINENESS * n_rows / rows_per_salt)),
                    n_buckets,
                )
                for value, n_rows in hot_counts.select(key, count_col).take(n_buckets)
            }
        )

    def join_keys(self, key: str) -> list[str]:
        return [key, _SALT_COLUMN] if self.salts else [key]

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        """Salt each hot key's rows round-robin, regardless of partitioning or duplicate rows.

        As in Spark's own round-robin shuffle, each partition is first sorted by row content, so
        that a retried task assigns the same salts.
        """
        if not self.salts:
            return df
        columns = [
            F.col(c).cast("string") if "map<" in dtype else c for c, dtype in df.dtypes
        ]
        row_hash = F.when(_is_in_null_safe(key, list(self.salts)), F.xxhash64(*columns))
        position = F.monotonically_increasing_id() + F.spark_partition_id()
        salt = (position % self._n_salts(key)).cast("int")
        return df.sortWithinPartitions(row_hash).withColumn(_SALT_COLUMN, salt)

    def replicate(self, table: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's lookup row once per salt."""
        if not self.salts:
            return table
        return table.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._n_salts(key) - 1))
        )

    def _n_salts(self, key: str) -> Column:
        """Return the number of salts for each row's key, or 1 if the key is not hot.

        Salt counts are powers of two, so a few set lookups cover any number of keys.
        """
        keys_by_n_salts = defaultdict(list)
        for value, n_salts in self.salts.items():
            keys_by_n_salts[n_salts].append(value)
        cases = [
            F.when(_is_in_null_safe(key, values), n)
            for n, values in keys_by_n_salts.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def _is_in_null_safe(key: str, values: list[Any]) -> Column:
    matches_non_null = F.col(key).isin([value for value in values if value is not None])
    return F.isnull(key) | matches_non_null if None in values else matches_non_null


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def can_broadcast(table: DataFrame, max_rows: int) -> bool:
    """Check whether ``max_rows`` rows of ``table`` are sure to fit the broadcast threshold."""
    return _estimate_max_bytes(table, max_rows) <= get_broadcast_threshold(
        table.sparkSession
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    max_table_rows: int,
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to a lookup ``table`` that has one row per key.

    The table is broadcast if ``max_table_rows`` rows fit the broadcast threshold. Otherwise both
    sides are shuffled, with the hot keys salted, and a sort-merge join is needed only if a table
    partition is too large for a hash join. ``hot_keys`` supplies the hot keys if they are known; by
    default they are estimated with an extra scan of the key column.
    """
    if can_broadcast(table, max_table_rows):
        return df.join(F.broadcast(table), key, how)
    skew = hot_keys() if hot_keys else HotKeys.find(df, key)
    replicated = skew.replicate(table, key)
    if _prefers_hash_join(df.sparkSession, _estimate_max_bytes(table, max_table_rows)):
        replicated = replicated.hint("shuffle_hash")
    return (
        skew.scatter(df, key)
        .join(replicated, skew.join_keys(key), how)
        .drop(_SALT_COLUMN)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: list[str], ids: DataFrame, n_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and rows whose ``keys`` are definitely not in ``ids``.

    ``df`` is not shuffled. Rows with a null key count as candidates. The Bloom filter is capped at
    the broadcast threshold, so more ``ids`` only raise the false positive rate.
    """
    n_words = min(
        n_ids + 1, get_broadcast_threshold(df.sparkSession) // _BYTES_PER_BLOOM_WORD
    )
    if n_words < 1:
        return df, df.limit(0)

    def word_index(key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(n_words))

    def bitmask(key: str) -> Column:
        positions = (
            f"shiftright(hash(bigint({key})), {shift}) & 63" for shift in (0, 6, 12)
        )
        return F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in positions)
        )

    (id_col,) = ids.columns
    bloom = ids.groupBy(word_index(id_col).alias("_word")).agg(
        F.bit_or(bitmask(id_col)).alias("_bits")
    )
    flagged = df.withColumn("_is_clear", F.lit(True))
    for key in keys:
        is_absent = F.isnotnull(key) & (
            F.zeroifnull("_bits").bitwiseAND(bitmask(key)) != bitmask(key)
        )
        joined = flagged.withColumn("_word", word_index(key)).join(
            F.broadcast(bloom), "_word", "left"
        )
        flagged = joined.withColumn("_is_clear", F.col("_is_clear") & is_absent).drop(
            "_word", "_bits"
        )
    candidates = flagged.filter("NOT _is_clear")
    unmatched = flagged.filter("_is_clear")
    return candidates.select(df.columns), unmatched.select(df.columns)


def _prefers_hash_join(spark: SparkSession, max_bytes: float) -> bool:
    """Check whether to hint a shuffle hash join for a table of up to ``max_bytes``.

    A table just above the broadcast threshold gets no hint, as Spark may find its compressed files
    small enough to broadcast.
    """
    is_large = max_bytes > _TYPICAL_COMPRESSION * get_broadcast_threshold(spark)
    return (
        is_large
        and max_bytes / get_shuffle_partitions(spark) <= _MAX_HASHED_BYTES_PER_TASK
    )


def _estimate_max_bytes(table: DataFrame, max_rows: int) -> float:
    """Return an upper bound on table size; infinite unless all columns are numeric or boolean."""
    dtypes = [field.dataType for field in table.schema]
    if not all(isinstance(dtype, (NumericType, BooleanType)) for dtype in dtypes):
        return math.inf
    return max_rows * 8 * (len(dtypes) + 1)
