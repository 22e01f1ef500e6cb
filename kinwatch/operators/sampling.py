"""Exact stratified sampling of users, and reindexing of the sample with contiguous ids."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.chance import sampling_hash
from kinwatch.operators.ordering import with_row_index

FOREGROUND = "foreground"
BACKGROUND = "background"

# The 64-bit sampling hash is searched from its most significant bits, up to twelve bits per pass.
_SHIFTS = (52, 40, 28, 16, 4, 0)


def stratum(in_mask: Column) -> Column:
    return F.when(in_mask, FOREGROUND).otherwise(BACKGROUND).alias("stratum")


def with_stratum(nodes: DataFrame, masks: DataFrame) -> DataFrame:
    """Add ``stratum``: foreground for nodes in any mask, regardless of label, else background."""
    mask_ids = masks.select("node_id").distinct().withColumn("is_listed", F.lit(True))
    return nodes.join(mask_ids, "node_id", "left").select(
        *nodes.columns, stratum(F.col("is_listed"))
    )


def filter_foreground(nodes: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the nodes that appear in any mask."""
    return nodes.join(masks.select("node_id").distinct(), "node_id", "semi")


def reindex_nodes(nodes: DataFrame) -> DataFrame:
    """Renumber ``nodes`` from 0 to n-1 in id order, keeping the original id as ``old_id``."""
    renamed = nodes.withColumnRenamed("node_id", "old_id")
    return with_row_index(renamed, "old_id", "node_id").select(
        "node_id", *renamed.columns
    )


@dataclass
class _SampleCutoff:
    """The sampling hash cutoff for one stratum.

    Hashes whose leading bits are below ``prefix`` are selected. ``n_open`` more remain to be
    selected from those whose leading bits equal it.
    """

    n_open: int
    prefix: int = 0
    shift: int = 0

    def narrow(self, histogram: dict[int, int], shift: int) -> None:
        self.shift = shift
        for self.prefix, count in sorted(histogram.items()):
            if count > self.n_open:
                return
            self.n_open -= count
        self.prefix += 1


def stratified_sample_condition(nodes: DataFrame, fraction: float, seed: int) -> Column:
    """Build a predicate selecting exactly floor(n * fraction) of the n nodes in each ``stratum``.

    Each ``node_id`` gets a seeded hash, and the lowest hashes are selected. The cutoff is found by
    radix selection on histograms of the leading bits, with each pass refining one bucket of the
    previous pass, so the nodes are scanned a few times but never sorted or shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sampling fraction must lie between 0 and 1, not {fraction}."
        )
    id_hash = sampling_hash("node_id", "sample", seed)
    cutoffs: dict[str, _SampleCutoff] = {}
    candidates = nodes
    for shift in _SHIFTS:
        for name, histogram in _collect_histograms(
            candidates, F.shiftright(id_hash, shift)
        ).items():
            sample_size = math.floor(sum(histogram.values()) * Fraction(str(fraction)))
            cutoffs.setdefault(name, _SampleCutoff(sample_size)).narrow(
                histogram, shift
            )
        at_cutoff = [
            (F.col("stratum") == name) & (F.shiftright(id_hash, shift) == cutoff.prefix)
            for name, cutoff in cutoffs.items()
            if cutoff.n_open
        ]
        if not at_cutoff:
            break
        candidates = nodes.filter(_any_of(at_cutoff))
    below_cutoff = {
        name: F.shiftright(id_hash, c.shift) < c.prefix for name, c in cutoffs.items()
    }
    is_sampled = _any_of(
        [(F.col("stratum") == name) & cond for name, cond in below_cutoff.items()]
    )
    # The first operand is redundant, but it needs no stratum, so Spark pushes it below any join.
    return _any_of(list(below_cutoff.values())) & is_sampled


def _collect_histograms(nodes: DataFrame, bucket: Column) -> dict[str, dict[int, int]]:
    """Collect row counts by stratum and bucket, with at most 4,096 buckets per stratum."""
    histograms: dict[str, dict[int, int]] = {}
    for name, prefix, count in nodes.groupBy("stratum", bucket).count().collect():
        histograms.setdefault(name, {})[prefix] = count
    return histograms


def _any_of(conditions: list[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, F.lit(False))
