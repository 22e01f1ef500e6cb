"""File utilities built on the Hadoop FileSystem API to support any path Spark can read."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# For wide tables only. Narrow ones compress so well that Spark would underestimate their size
# and broadcast them.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_SUCCESS_MARKER = "_SUCCESS"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def n_bytes(spark: SparkSession, folders: list[str]) -> int:
    """Return the total size in bytes of all files under ``folders``, recursively."""
    fs_and_paths = (get_fs_and_path(spark, folder) for folder in folders)
    return sum(fs.getContentSummary(path).getLength() for fs, path in fs_and_paths)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_text(spark, f"{folder}/{_SUCCESS_MARKER}", "")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subdirectories that have a ``_SUCCESS`` marker."""
    fs, pattern = get_fs_and_path(spark, f"{folder}/*/{_SUCCESS_MARKER}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def write_parquet(
    df: DataFrame,
    folder: str,
    mode: str = "overwrite",
    options: dict[str, str] | None = None,
    **metrics: Column,
) -> dict[str, Any]:
    """Write ``df`` and return ``n_rows`` and aggregate ``metrics`` observed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = df.observe(observation, F.expr("count(*) AS n_rows"), *metric_exprs)
    writer = observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**(options or {})).parquet(folder, mode=mode)
    return observation.get


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small text file, creating parent directories as needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
