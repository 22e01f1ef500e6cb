"""Shingle documents and partition the corpus into regions that contain every similar pair.

Nearly all document pairs are at Jaccard distance 1, where pivot-based pruning is ineffective. The
metric join therefore starts from regions found by count and prefix filtering rather than from the
whole corpus. Each set's hashes are split into parts by their leading bits. A similar set differs in
only a few shingles, and hence in only a few parts, so all other parts must match. A document with
too few parts that occur elsewhere has no matches. Every other document is connected to those that
contain its rarest shared parts, at least one of which is also among the rarest parts of any similar
document. This blocking step has no false negatives and does not verify candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinwatch.graph.components import components_from_edges
from kinwatch.llm.arrays import is_run_start, window_hashes, word_hashes
from kinwatch.llm.shared_keys import find_duplicate_key_records
from kinwatch.operators.joins import HotKeys, lookup_join
from kinwatch.sources.scratch import Snapshot, scratch_scope

# Minimum number of parts per shingle that may differ. The extra parts let us skip frequent ones.
_PARTS_PER_DIFFERENCE = 1.5
_HASH_BITS = 64
_TYPICAL_BYTES_PER_PART = 12


@dataclass(frozen=True)
class SimilarityCriteria:
    """Shingle size (``n_words``) and minimum Jaccard similarity (``threshold``) for a match."""

    n_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of all distinct shingles in ``text``.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        ``n_words`` words produces a single shingle; a text with no words produces none.
        """
        words = word_hashes(text.lower().split())
        hashes = np.sort(window_hashes(words, min(self.n_words, len(words))))
        return hashes[is_run_start(hashes)]

    def parts(self, doc_id: int, text: bytes) -> Iterator[tuple]:
        """For each hash prefix length, yield the part keys and how many a similar set must share.

        A pair uses the prefix length of its smaller set, so each set is also split at the lengths
        its smaller matches would use. If two similar sets might have no part in common, both also
        emit their individual shingles.
        """
        shingles = self.shingles(text)
        if not len(shingles):
            return
        min_overlap = math.ceil(self.threshold * len(shingles))
        needs_shingle_fallback = False
        for n_bits in range(self._n_bits(min_overlap), self._n_bits(len(shingles)) + 1):
            starts = np.flatnonzero(
                is_run_start(shingles >> np.uint64(_HASH_BITS - n_bits))
            )
            min_shared_parts = len(starts) - self._max_difference(len(shingles))
            needs_shingle_fallback |= min_shared_parts < 1
            keys = np.add.reduceat(shingles, starts) + np.uint64(n_bits)
            yield keys, doc_id, n_bits, max(min_shared_parts, 1)
        if needs_shingle_fallback:
            yield shingles, doc_id, _HASH_BITS, min_overlap

    def _max_difference(self, n_shingles: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return n_shingles * (denominator - numerator) // numerator

    def _n_bits(self, n_shingles: int) -> int:
        return int(
            _PARTS_PER_DIFFERENCE * self._max_difference(n_shingles)
        ).bit_length()


def assign_regions(texts_df: DataFrame, criteria: SimilarityCriteria) -> Snapshot:
    """Assign a ``region`` to each ``doc_id`` that may have a match.

    Matching documents always share a region. ``texts_df`` contains unique IDs and their texts as
    bytes.
    """
    n_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    payload_dtypes = {"doc_id": np.int64, "n_bits": np.int8, "n_needed": np.int32}
    with scratch_scope() as scope:
        shared_parts = Snapshot(
            find_duplicate_key_records(
                texts_df,
                criteria.parts,
                payload_dtypes,
                n_bytes // _TYPICAL_BYTES_PER_PART,
            )
        )
        key_stats = Snapshot(
            shared_parts.rows.groupBy("key").agg(
                F.count("*").alias("n_holders"), F.min("doc_id").alias("first_holder")
            )
        )
        parts_with_counts_df = lookup_join(
            shared_parts.rows,
            key_stats.rows,
            "key",
            max_table_rows=key_stats.n_rows,
            hot_keys=lambda: HotKeys.from_counts(key_stats.rows, "key", "n_holders"),
        )
        frequency_window = Window.partitionBy("doc_id", "n_bits").orderBy(
            F.desc("n_holders"), "key"
        )
        rarest_parts_df = (
            parts_with_counts_df.repartition("doc_id")
            .withColumn("place", F.row_number().over(frequency_window))
            .filter("place >= n_needed AND doc_id <> first_holder")
        )
        edges = Snapshot(
            rarest_parts_df.selectExpr(
                "doc_id AS src", "first_holder AS dst"
            ).distinct()
        )
        regions_df = components_from_edges(edges.rows, edges.n_rows)
        return scope.keep(
            Snapshot(regions_df.selectExpr("node_id AS doc_id", "component AS region"))
        )
