"""Size-balanced sharding using a fixed number of virtual slots.

A record's key always hashes to the same one of thousands of slots. A small, versioned map assigns
each slot to a shard. Rebalancing updates the map, so only the records in reassigned slots move.
Records are processed with built-in Spark functions only.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinwatch.operators.joins import HotKeys
from kinwatch.sources import files
from kinwatch.sources.scratch import Snapshot

N_SLOTS = 8192

# Total excess load allowed across all shards before slots move, as a fraction of the mean load.
_BALANCE_TOLERANCE = 0.005
# A key is hot once its row count reaches this multiple of the average rows per slot.
_HOT_KEY_SLOTS = 8


@dataclass(frozen=True)
class SlotMap:
    """Maps each virtual slot to a shard. ``version`` starts at 1 and increments on each update."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    def shard(self, key: Column) -> Column:
        """Return the shard that ``key`` is assigned to."""
        return _array_literal(self.shards)[virtual_slot(key, len(self.shards))].cast(
            "int"
        )


class SlotMapStore:
    """Stores all versions of one slot map, each as a small Parquet table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version, or the latest by default. Return None if the store is empty."""
        subfolders = files.list_complete_subfolders(self._spark, self._folder)
        if not subfolders:
            return None
        version = version or max(
            int(name.removeprefix("version=")) for name in subfolders
        )
        rows = sorted(self._spark.read.parquet(self._path(version)).collect())
        return SlotMap(
            version, rows[0]["n_shards"], tuple(row["shard"] for row in rows)
        )

    def rebalance(
        self,
        records: DataFrame,
        key: str,
        size_col: str,
        n_shards: int,
        n_slots: int = N_SLOTS,
    ) -> SlotMap:
        """Store a new version that balances ``records`` across ``n_shards`` by ``size_col``.

        A slot moves only if its shard is over capacity or removed. ``n_slots`` applies only to the
        first version. Null sizes are treated as zero.
        """
        if n_shards < 1:
            raise ValueError("There must be at least one shard.")
        current = self.load() or SlotMap(0, 0, (-1,) * n_slots)
        loads = _aggregate_by_slot(
            records, key, len(current.shards), F.zeroifnull(F.sum(size_col))
        )
        updated = SlotMap(
            current.version + 1,
            n_shards,
            _rebalance_slots(current.shards, loads, n_shards),
        )
        entries = self._spark.range(len(loads), numPartitions=1).select(
            F.col("id").cast("int").alias("virtual_slot"),
            _array_literal(updated.shards)[F.col("id")].cast("int").alias("shard"),
            _array_literal(loads)[F.col("id")].alias("n_bytes"),
            F.lit(n_shards).alias("n_shards"),
        )
        files.write_parquet(entries, self._path(updated.version), "errorifexists")
        return updated

    def _path(self, version: int) -> str:
        return f"{self._folder}/version={version}"


def virtual_slot(key: Column, n_slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int")


def with_slot_keys(records: DataFrame, key: str, n_slots: int = N_SLOTS) -> DataFrame:
    """Add ``slot_key``, a salted sharding key to use in place of a possibly skewed ``key``.

    Records without a hot key keep their key's slot. Hot keys, including null, are salted across
    many slots even if their rows are identical, so they do not overload one shard or task. The
    salted rows are materialized, so that every later pass sees the same salts.
    """
    counts = records.groupBy(key).agg(F.count("*").alias("_n_rows"))
    hot_key_threshold = _HOT_KEY_SLOTS * max(records.count() // n_slots, 1)
    hot_keys = HotKeys.from_counts(counts, key, "_n_rows", hot_key_threshold)
    if not hot_keys.salts:
        return records.withColumn(
            "slot_key", F.struct(key, F.lit(None).cast("int").alias("turn"))
        )
    _, salt = hot_keys.join_keys(key)
    # Null fields do not affect the hash, so rows with a zero salt keep their key's slot.
    slot_key = F.struct(key, F.nullifzero(salt).alias("turn"))
    return Snapshot(
        hot_keys.scatter(records, key).withColumn("slot_key", slot_key).drop(salt)
    ).rows


def place(records: DataFrame, key: str, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` within the shard.

    A shard is ordered by slot and then by key. Each slot is numbered independently and offset by
    the preceding row count, so no task sorts a whole shard. No rows are dropped: rows with equal or
    null keys share a slot and get consecutive positions; use :func:`with_slot_keys` to salt hot
    keys. Existing columns with these names are overwritten. Empty input returns no rows.
    """
    n_slots = len(slot_map.shards)
    counts = _aggregate_by_slot(records, key, n_slots, F.count("*"))
    shard_counts = [0] * slot_map.n_shards
    slot_offsets = []
    for shard, n_rows in zip(slot_map.shards, counts, strict=True):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += n_rows

    slot = F.col("virtual_slot")
    index_in_slot = F.row_number().over(Window.partitionBy(slot).orderBy(key)) - 1
    return records.withColumn(
        "virtual_slot", virtual_slot(F.col(key), n_slots)
    ).withColumns(
        {
            "shard": slot_map.shard(F.col(key)),
            "position": _array_literal(slot_offsets)[slot] + index_in_slot,
        }
    )


def find_moved_records(
    records: DataFrame, key: str, old: SlotMap, new: SlotMap
) -> DataFrame:
    """Return the records moved by a rebalance, with their ``old_shard`` and new ``shard``."""
    shards = {"old_shard": old.shard(F.col(key)), "shard": new.shard(F.col(key))}
    return records.withColumns(shards).filter("old_shard <> shard")


def write_shards(records: DataFrame, key: str, slot_map: SlotMap, folder: str) -> None:
    """Assign records to shards and write them to a new ``folder``, partitioned by ``shard``."""
    ordered = place(records, key, slot_map).sortWithinPartitions("shard", "position")
    ordered.write.partitionBy("shard").parquet(folder)


def _aggregate_by_slot(
    records: DataFrame, key: str, n_slots: int, agg_expr: Column
) -> list[int]:
    """Collect one aggregate per slot, so the result size is independent of the record count."""
    totals = dict(
        records.groupBy(virtual_slot(F.col(key), n_slots)).agg(agg_expr).collect()
    )
    return [totals.get(slot, 0) for slot in range(n_slots)]


def _rebalance_slots(
    shards: Sequence[int], loads: Sequence[int], n_shards: int
) -> tuple[int, ...]:
    """Keep slots that fit their shard; move the rest, largest first, to the least-loaded shard."""
    capacity = (1 + _BALANCE_TOLERANCE / n_shards) * sum(loads) / n_shards
    assignments = list(shards)
    shard_loads = [0] * n_shards
    unassigned = []
    for slot in sorted(range(len(loads)), key=lambda slot: -loads[slot]):
        shard, load = shards[slot], loads[slot]
        if 0 <= shard < n_shards and (
            shard_loads[shard] + load <= capacity or 0 in (shard_loads[shard], load)
        ):
            shard_loads[shard] += load
        elif load:
            unassigned.append(slot)
        else:
            assignments[slot] = slot % n_shards

    shard_heap = sorted(zip(shard_loads, range(n_shards), strict=True))
    for slot in unassigned:
        load, assignments[slot] = shard_heap[0]
        heapq.heapreplace(shard_heap, (load + loads[slot], assignments[slot]))
    return tuple(assignments)


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array column from ``values``, for lookups by index without a join."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
