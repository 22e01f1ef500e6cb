"""Scratch tables in the cluster's shared checkpoint directory.

Materializing an intermediate result there truncates its lineage, protects it from executor loss
and gives the optimizer accurate size statistics for downstream queries. A scratch table is deleted
when its scope exits, or otherwise when the application ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from kinwatch.sources import files

# Scratch tables are short-lived and mostly IDs; dictionary encoding costs more time than it saves.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

_current_scope: ContextVar[Scope | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; its scratch tables then go to its warehouse folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the scratch root that is deleted on application exit."""
    app_id = spark.sparkContext.applicationId
    folder = f"{get_scratch_root(spark)}/kinwatch-{app_id}-{purpose}-{uuid.uuid4().hex}"
    fs, path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


class Snapshot:
    """A DataFrame materialized to a scratch table, with its row count and any aggregate metrics."""

    def __init__(self, df: DataFrame, **metrics: Column):
        self._spark = df.sparkSession
        self._folder = create_scratch_folder(self._spark, "snapshot")
        if scope := _current_scope.get():
            scope.snapshots.append(self)
        self.measures = files.write_parquet(
            df, self._folder, "append", _NO_DICTIONARY_OPTIONS, **metrics
        )
        self.n_rows: int = self.measures["n_rows"]
        self.rows: DataFrame = self._spark.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete this snapshot's scratch table. Call only when it is no longer being read."""
        fs, path = files.get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


class Scope:
    """Tracks the snapshots created within one :func:`scratch_scope`."""

    def __init__(self, outer: Scope | None):
        self._outer = outer
        self.snapshots: list[Snapshot] = []

    def keep(self, snapshot: Snapshot) -> Snapshot:
        """Exclude ``snapshot`` from this scope's cleanup and move it to the outer scope, if any."""
        self.snapshots.remove(snapshot)
        if self._outer:
            self._outer.snapshots.append(snapshot)
        return snapshot


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Open a scope that deletes its snapshots on exit. Save, collect or ``keep`` results first."""
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for snapshot in scope.snapshots:
            snapshot.discard()
