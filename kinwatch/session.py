"""Helpers for the application's Spark session and child sessions tuned for iterative jobs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 4_000_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Unattended jobs need neither the Spark UI nor Python call-site capture for every expression.
APPLICATION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "kinwatch", *, hive: bool = False) -> SparkSession:
    """Get or create the application's session. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=APPLICATION_SETTINGS)
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, overrides: dict[str, Any]
) -> SparkSession:
    """Create a session with the parent's config plus ``overrides``; the parent is not modified."""
    child = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if child.conf.get(key, None) != value:
            child.conf.set(key, value)
    return child


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def choose_num_partitions(
    spark: SparkSession, n_rows: int, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> int:
    """Choose a partition count for ``n_rows``, starting from the session's shuffle partitions.

    The count is lowered for small inputs and raised as needed to respect ``max_rows_per_task``.
    """
    target_partitions = min(get_shuffle_partitions(spark), n_rows / MIN_ROWS_PER_TASK)
    return math.ceil(max(1, target_partitions, n_rows / max_rows_per_task))


def create_sized_session(
    spark: SparkSession,
    n_rows: int,
    overrides: dict[str, Any] | None = None,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> SparkSession:
    """Create a child session for jobs that repeatedly shuffle about ``n_rows`` narrow rows.

    The size is known, so adaptive query execution is unnecessary and hash joins are safe. Stages
    that generate the same code share one compiled class, which avoids repeated JIT warm-up.
    """
    return create_child_session(
        spark,
        {
            _SHUFFLE_PARTITIONS: choose_num_partitions(
                spark, n_rows, max_rows_per_task
            ),
            "spark.sql.adaptive.enabled": False,
            "spark.sql.codegen.useIdInClassName": False,
            "spark.sql.constraintPropagation.enabled": False,
            **(overrides or {}),
        },
    )


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``session`` so it is planned and executed with that session's config."""
    if df.sparkSession is session:
        return df
    view = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
