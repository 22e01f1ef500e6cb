"""Deterministic hash-based sampling by id, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def sampling_hash(key: str | Column, namespace: str, seed: int) -> Column:
    """Return a uniform 64-bit hash of each id. Hashes in different namespaces are independent."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), key)


def derive_seed(spark: SparkSession, namespace: str, seed: int) -> int:
    """Return the seed that makes ``vectors.hash_ids`` match :func:`sampling_hash` inside a task."""
    return spark.sql("VALUES (xxhash64(?))", args=[f"{namespace}:{seed}"]).first()[0]


def uniform(key: str | Column, namespace: str, seed: int) -> Column:
    """Return a uniformly distributed value in [0, 1) for each id."""
    return F.shiftrightunsigned(sampling_hash(key, namespace, seed), 11) / float(2**53)
