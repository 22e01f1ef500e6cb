"""Incremental tables whose amortized cost per batch is independent of table size."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinwatch.operators.joins import can_broadcast
from kinwatch.sources import files


class IncrementalTable:
    """A merge-on-read table of ``batch-<n>``, ``base-<n>`` and ``changes-<n>`` Parquet directories.

    A base holds all data before batch n, and changes hold the delta between the base and batch n.
    Batches are periodically compacted into the changes, which rewrites only the updated keys. The
    base is rewritten only once the deltas reach half its size.

    ``merge`` reduces each key's rows to one and must be associative and commutative; without it
    the table is append-only. Readers see only completed directories, and rewriting a batch
    replaces it, so a job can stop at any point and replay its last batch. Set ``key`` on large
    tables so that unchanged rows can bypass ``merge``. ``options`` are passed to the Parquet
    writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        *,
        key: str | None = None,
        batches_per_fold: int = 32,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._key = key
        self._options = options
        self._batches_per_fold = batches_per_fold
        self._own_folders: set[str] = set()

    def start_from(self, load_initial_df: Callable[[], DataFrame]) -> None:
        """Write the initial base, which must have one row per key, unless a base already exists."""
        if not self._numbers()["base"]:
            self._write("base", 0, load_initial_df())

    def add(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write ``df`` as batch ``batch_id`` (the next one by default) and return its row count."""
        ids_by_kind = self._numbers()
        last_compaction_id = max(
            ids_by_kind["base"] + ids_by_kind["changes"], default=0
        )
        if batch_id is None:
            batch_id = max(
                last_compaction_id, max(ids_by_kind["batch"], default=-1) + 1
            )
        if self._merge and batch_id - last_compaction_id >= self._batches_per_fold:
            self._fold(batch_id)
        return self._write("batch", batch_id, df)

    def parts(self, before: float = math.inf) -> DataFrame:
        """Return the stored rows, unmerged, as they were before the given batch."""
        base_paths, delta_paths = self._folders(before)
        return self._scan(base_paths + delta_paths)

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the table's current state, or its state before the given batch."""
        base_paths, delta_paths = self._folders(before)
        if self._key and base_paths:
            base_df = self._scan(base_paths)
            delta_df = self._scan(delta_paths)
            if can_broadcast(delta_df.select(self._key), delta_df.count()):
                updated_keys = F.broadcast(delta_df.select(self._key))
                merged_df = self._merge(
                    base_df.join(updated_keys, self._key, "semi").unionByName(delta_df)
                )
                return merged_df.unionByName(
                    base_df.join(updated_keys, self._key, "anti")
                )
        df = self._scan(base_paths + delta_paths)
        return self._merge(df) if self._merge else df

    def _fold(self, batch_id: int) -> None:
        """Compact data before ``batch_id`` and delete obsolete directories this instance created.

        Deletion lags by one compaction to give in-flight readers time to finish.
        """
        base_paths, delta_paths = self._folders(batch_id)
        for folder in self._own_folders - {*base_paths, *delta_paths}:
            fs, path = files.get_fs_and_path(self.spark, folder)
            fs.delete(path, True)
            self._own_folders.remove(folder)
        if 2 * files.n_bytes(self.spark, delta_paths) < files.n_bytes(
            self.spark, base_paths
        ):
            self._write("changes", batch_id, self._merge(self._scan(delta_paths)))
        else:
            self._write("base", batch_id, self.read(before=batch_id))

    def _folders(self, before: float) -> tuple[list[str], list[str]]:
        """Return the paths of the latest base, if any, and of the changes and batches after it."""
        ids_by_kind = self._numbers()
        base_ids = sorted(n for n in ids_by_kind["base"] if n <= before)[-1:]
        change_ids = sorted(
            n for n in ids_by_kind["changes"] if max(base_ids, default=0) < n <= before
        )[-1:]
        batch_ids = [
            n
            for n in ids_by_kind["batch"]
            if max(base_ids + change_ids, default=0) <= n < before
        ]
        delta_paths = [self._path("changes", n) for n in change_ids]
        delta_paths += [self._path("batch", n) for n in batch_ids]
        return [self._path("base", n) for n in base_ids], delta_paths

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _numbers(self) -> dict[str, list[int]]:
        ids_by_kind: dict[str, list[int]] = {"base": [], "changes": [], "batch": []}
        for name in files.list_complete_subfolders(self.spark, self.folder):
            kind, batch_id = name.split("-")
            ids_by_kind[kind].append(int(batch_id))
        return ids_by_kind

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.folder}/{kind}-{batch_id:08d}"

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> int:
        folder = self._path(kind, batch_id)
        is_new = not files.exists(self.spark, folder)
        n_rows = files.write_parquet(
            df.to(self._schema), folder, options=self._options
        )["n_rows"]
        if is_new and self._merge:
            self._own_folders.add(folder)
        return n_rows
