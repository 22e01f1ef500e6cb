"""Exact Jaccard similarity self-join using recursive Voronoi partitioning.

Pivots are sampled from a region, and each set is assigned to the cell of its nearest pivot. By the
triangle inequality, a set can have a neighbor in another cell only if that cell's pivot is at most
twice the join radius further away than its own. Sets in this window are replicated, but only to
cells with a higher index, and flagged in the ``guest`` bitmask. Two replicas from the same split are
never compared, so every link (matching pair) is found exactly once. (Jacox and Samet, "Metric space
similarity joins", TODS 2008; Silva and Reed, "Exploiting MapReduce-based similarity joins",
SIGMOD 2012.)

Spark splits regions until they fit in a task, which then continues the recursion locally. A large
region that pivots cannot split is a dense cluster. The sets within half the radius of its center
(its core) are all linked, again by the triangle inequality. Only the remaining pairs are compared,
in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.llm.arrays import mix64
from kinwatch.operators.joins import HotKeys, lookup_join
from kinwatch.operators.ordering import top_n_per_group
from kinwatch.session import get_shuffle_partitions
from kinwatch.sources.scratch import Snapshot

SHINGLES_PER_TASK = 1_000_000

_MAX_PIVOTS = 16
# Split a region only if at most this fraction of its candidate pairs remains afterwards.
_SPLIT_RATIO_THRESHOLD = 0.75
# Each split uses one bit of the 64-bit ``guest`` mask to record whether a set was replicated.
_MAX_DEPTH = 28
# Minimum weight of a set, in shingles. This also caps the number of sets per task.
_MIN_WEIGHT = 256
_SETS_PER_SALT = 1024
_SETS_PER_PRODUCT = 512
_SHINGLES_PER_PRODUCT = 4096
_EPSILON = 1e-9


def pivot_join(
    shingle_sets: DataFrame,
    threshold: Fraction,
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Link the sets within each ``region`` whose Jaccard similarity is at least ``threshold``.

    Each input row has a ``doc_id``, its ``shingles`` and ``n_copies``, the number of documents it
    represents. Individual pairs are not returned. Instead, each output row maps a ``doc_id`` to a
    ``root`` in its connected component, with a partial ``n_links`` count weighted by the neighbors'
    ``n_copies``. These edges have the same connected components as the full set of links, and
    summing ``n_links`` by ``doc_id`` gives the totals.
    """
    points = shingle_sets.select(
        "region",
        "doc_id",
        "n_copies",
        "shingles",
        F.lit(0).cast("bigint").alias("guest"),
    )
    task_inputs, core_link_dfs = [], []
    for depth in range(_MAX_DEPTH + 1):
        region_sizes = points.groupBy("region").agg(
            F.count("*").alias("n_sets"), F.sum(_weight()).alias("weight")
        )
        large_regions = Snapshot(
            region_sizes.filter(F.col("weight") > shingles_per_task).filter(
                "n_sets > 2"
            )
        )
        if not large_regions.n_rows:
            task_inputs.append(points)
            break
        splitter = _LargeRegionSplitter(points, large_regions, threshold)
        task_inputs.append(splitter.others)
        points, dense_points = splitter.split(may_split=depth < _MAX_DEPTH)
        tiles, core_links = splitter.tile(dense_points, shingles_per_task)
        task_inputs.append(tiles)
        core_link_dfs.append(core_links)

    local_links = (
        reduce(DataFrame.unionByName, task_inputs)
        .repartition(get_shuffle_partitions(shingle_sets.sparkSession), "region")
        .groupBy("region")
        .applyInArrow(
            lambda region: _LocalRegionJoin(region, threshold).join(),
            "doc_id bigint, root bigint, n_links bigint",
        )
    )
    return reduce(DataFrame.unionByName, core_link_dfs, local_links)


class _LargeRegionSplitter:
    """Runs one level of recursive partitioning on all regions too large for a single task."""

    def __init__(self, points: DataFrame, large_regions: Snapshot, threshold: Fraction):
        self._large = large_regions
        self._hot = HotKeys.from_counts(
            large_regions.rows, "region", "n_sets", _SETS_PER_SALT
        )
        self._columns = points.columns
        self.others = self._attach(points, large_regions.rows, "anti")

        members = self._attach(points, large_regions.rows, "semi")
        distances = F.transform("pivots", _distance_to)
        with_distances = self._attach(
            members, _select_pivots_and_centers(members)
        ).withColumn("to", distances)
        radius = float(1 - threshold)
        nearest_cell = F.array_position("to", F.array_min("to")).cast("int")
        cells = F.filter(
            F.sequence(nearest_cell, F.size("to")),
            lambda cell: F.element_at("to", cell)
            <= F.array_min("to") + 2 * radius + _EPSILON,
        )
        in_core = (_distance_to(F.col("center")) <= radius / 2 - _EPSILON) & (
            F.col("guest") == 0
        )
        assignments = with_distances.select(
            *self._columns, cells.alias("cells"), in_core.alias("in_core")
        )
        self._placed = Snapshot(assignments).rows

    def split(self, may_split: bool) -> tuple[DataFrame, DataFrame]:
        """Split regions where this prunes enough pairs; return the split and unsplit points."""
        exploded = self._placed.select(
            *self._columns, F.posexplode("cells").alias("turn", "cell")
        )
        cell_sizes = exploded.groupBy("region", "cell").count()
        pair_counts = cell_sizes.groupBy("region").agg(
            F.sum(F.pow("count", 2)).alias("n_pairs")
        )
        should_split = (
            F.col("n_pairs") <= _SPLIT_RATIO_THRESHOLD * F.pow("n_sets", 2)
        ) & F.lit(may_split)
        regions_to_split = Snapshot(
            pair_counts.join(self._large.rows, "region").filter(should_split)
        ).rows

        split_points = self._attach(exploded, regions_to_split, "semi").withColumns(
            {
                "region": F.xxhash64("region", "cell"),
                "guest": 2 * F.col("guest") + (F.col("turn") > 0).cast("int"),
            }
        )
        dense_points = self._attach(self._placed, regions_to_split, "anti")
        return Snapshot(split_points.select(self._columns)).rows, dense_points

    def tile(
        self, dense_points: DataFrame, shingles_per_task: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return tiles that cover each non-core pair exactly once, and the links within cores."""
        in_core = F.col("in_core")

        def count_blocks(condition: Column) -> Column:
            weight = F.sum(F.when(condition, _weight()).otherwise(0))
            return F.ceil(2 * weight / shingles_per_task)

        region_stats = dense_points.groupBy("region").agg(
            count_blocks(~in_core).alias("n_outer"),
            count_blocks(in_core).alias("n_inner"),
            F.min(F.when(in_core, F.col("doc_id"))).alias("root"),
            F.sum(F.when(in_core, F.col("n_copies"))).alias("n_in_core"),
        )
        with_stats = self._attach(dense_points, Snapshot(region_stats).rows)
        n_links = (F.col("n_in_core") - F.col("n_copies")).alias("n_links")
        core_links = with_stats.filter(in_core).select("doc_id", "root", n_links)

        doc_hash = F.xxhash64("doc_id")
        n_outer = F.col("n_outer")
        block = F.when(in_core, n_outer + F.pmod(doc_hash, "n_inner")).otherwise(
            F.pmod(doc_hash, n_outer)
        )
        n_paired_blocks = F.when(in_core, n_outer).otherwise(n_outer + F.col("n_inner"))
        paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("met")
        block_pairs = with_stats.filter(n_outer > 0).select(
            *self._columns, block.alias("own"), paired_block
        )
        # In a two-block tile, each block gets its own ``guest`` bit so same-block pairs are skipped.
        side = F.expr("CASE WHEN own < met THEN 1 WHEN own > met THEN 2 ELSE 0 END")
        tiles = block_pairs.withColumns(
            {
                "region": F.xxhash64(
                    "region", F.least("own", "met"), F.greatest("own", "met")
                ),
                "guest": 4 * F.col("guest") + side,
            }
        )
        return tiles.select(self._columns), core_links

    def _attach(
        self, points: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(
            points,
            lookup_df,
            "region",
            how,
            max_table_rows=self._large.n_rows,
            hot_keys=lambda: self._hot,
        )


def _select_pivots_and_centers(points: DataFrame) -> DataFrame:
    """Sample ``pivots`` per region and compute ``center``, the shingles in a majority of them."""
    sample_key = F.xxhash64("region", "doc_id")
    sampled = top_n_per_group(points, ["region"], [sample_key, "doc_id"], _MAX_PIVOTS)
    sorted_pivots = F.sort_array(F.collect_list(F.struct("place", "shingles")))[
        "shingles"
    ]
    pooled = (
        sampled.groupBy("region")
        .agg(sorted_pivots.alias("pivots"))
        .withColumn("pool", F.explode(F.array(F.sort_array(F.flatten("pivots")))))
    )
    half = F.expr("int(size(pivots) DIV 2)")
    majority_shingles = F.filter(
        "pool", lambda shingle, i: F.get("pool", i + half) == shingle
    )
    return pooled.select(
        "region", "pivots", F.array_distinct(majority_shingles).alias("center")
    )


def _distance_to(other: Column) -> Column:
    total_size = F.size("shingles") + F.size(other)
    return 2 - total_size / F.size(F.array_union("shingles", other))


def _weight() -> Column:
    return F.greatest(F.size("shingles"), F.lit(_MIN_WEIGHT))


class _LocalRegionJoin:
    """Self-joins one region within a task, continuing the recursive partitioning in memory."""

    def __init__(self, points: pa.Table, threshold: Fraction):
        self._threshold = threshold
        self._radius = float(1 - threshold) + _EPSILON
        points = points.sort_by("doc_id")
        self._ids = points["doc_id"].to_numpy()
        self._n_copies = points["n_copies"].to_numpy()
        self._guest = points["guest"].to_numpy()
        self._sets = [shingles.values.to_numpy() for shingles in points["shingles"]]
        self._sizes = np.array([len(shingles) for shingles in self._sets])

    def join(self) -> pa.Table:
        roots = np.arange(len(self._ids))
        n_links = np.zeros(len(self._ids), np.int64)
        for left, right in self._links(np.arange(len(self._ids)), self._guest, depth=0):
            np.add.at(n_links, left, self._n_copies[right])
            np.add.at(n_links, right, self._n_copies[left])
            roots = _merge_components(roots, left, right)
        result = pa.table(
            {"doc_id": self._ids, "root": self._ids[roots], "n_links": n_links}
        )
        return result.filter(n_links > 0)

    def _links(
        self, members: np.ndarray, replica_bits: np.ndarray, depth: int
    ) -> Iterator[tuple]:
        sample_keys = mix64(mix64(members.astype(np.uint64)) + np.uint64(depth + 1))
        pivots = members[
            np.argsort(sample_keys)[: min(math.isqrt(len(members)), _MAX_PIVOTS)]
        ]
        intersection_sizes, union_sizes = self._overlaps(members, pivots)
        distances = 1 - intersection_sizes / union_sizes
        nearest_cell = distances.argmin(axis=1)
        in_window = distances <= distances.min(axis=1, keepdims=True) + 2 * self._radius
        in_cell = in_window & (np.arange(len(pivots)) >= nearest_cell[:, None])

        n_remaining_pairs = np.sum(in_cell.sum(axis=0) ** 2)
        if (
            depth == _MAX_DEPTH
            or n_remaining_pairs > _SPLIT_RATIO_THRESHOLD * len(members) ** 2
        ):
            yield from self._compare(members, replica_bits, distances[:, 0])
            return
        for cell, is_member in enumerate(in_cell.T):
            cell_replica_bits = 2 * replica_bits[is_member] + (
                nearest_cell[is_member] != cell
            )
            if len(cell_replica_bits) > 1 and not np.bitwise_and.reduce(
                cell_replica_bits
            ):
                yield from self._links(members[is_member], cell_replica_bits, depth + 1)

    def _compare(
        self, members: np.ndarray, replica_bits: np.ndarray, distances: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the links in a leaf cell, grouping sets into rings by ``distances`` to a pivot."""
        rings = np.array_split(
            np.argsort(distances), math.ceil(len(members) / _SETS_PER_PRODUCT)
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        for ring_idx, inner in enumerate(rings):
            for outer in rings[ring_idx:]:
                if distances[outer[0]] - distances[inner[-1]] > self._radius:
                    break
                intersection_sizes, union_sizes = self._overlaps(
                    members[inner], members[outer]
                )
                is_link = intersection_sizes * denominator >= union_sizes * numerator
                is_link &= (replica_bits[inner, None] & replica_bits[outer]) == 0
                left, right = np.nonzero(
                    np.triu(is_link, 1) if outer is inner else is_link
                )
                yield members[inner[left]], members[outer[right]]

    def _overlaps(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise intersection and union sizes by multiplying incidence matrices."""
        vocabulary = np.unique(
            np.concatenate([self._sets[member] for member in columns])
        )
        intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
        for left, right in zip(
            self._incidence(rows, vocabulary), self._incidence(columns, vocabulary)
        ):
            intersection_sizes += (left @ right.T).astype(np.int64)
        return (
            intersection_sizes,
            self._sizes[rows, None] + self._sizes[columns] - intersection_sizes,
        )

    def _incidence(
        self, members: np.ndarray, vocabulary: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the incidence matrix of ``members`` by ``vocabulary`` shingles in column blocks."""
        shingles = np.concatenate([self._sets[member] for member in members])
        col_idx = np.searchsorted(vocabulary, shingles)
        in_vocabulary = vocabulary.take(col_idx, mode="clip") == shingles
        row_idx = np.repeat(np.arange(len(members)), self._sizes[members])[
            in_vocabulary
        ]
        block_ids, col_idx = np.divmod(col_idx[in_vocabulary], _SHINGLES_PER_PRODUCT)
        for block_id in range(math.ceil(len(vocabulary) / _SHINGLES_PER_PRODUCT)):
            matrix = np.zeros(
                (len(members), min(len(vocabulary), _SHINGLES_PER_PRODUCT)), np.float32
            )
            in_block = block_ids == block_id
            matrix[row_idx[in_block], col_idx[in_block]] = 1
            yield matrix


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return the smallest index in each item's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
