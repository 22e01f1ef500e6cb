"""Exact substring deduplication, using one suffix array per shard.

A *window* is ``min_bytes`` consecutive bytes of one document. Windows are sharded by content, so
that identical windows are co-located wherever they occur in the corpus:

1. Each window's anchor (minimizer) is the smallest hash of its half-length substrings. Identical
   windows have the same anchor, so a window whose anchor is unique in the corpus has no duplicate.
2. The remaining windows are grouped by one of the text blocks that contain their anchor.
   Consecutive windows of a group are shuffled as one passage, and each group is hashed to a shard.
3. Identical windows are adjacent in a shard's suffix array; all but the earliest are duplicates.
4. A group too large for a shard is split across several. Each then emits its first occurrence of
   every window, and those are deduplicated across shards by a 128-bit fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinwatch.llm.arrays import (
    byte_window_hashes,
    is_run_start,
    reduce_windows,
    find_runs,
    unpack_strings,
)
from kinwatch.llm.corpus import (
    join_to_documents,
    deduplicate_by_id,
    with_shuffle_cleanup,
    text_bytes,
)
from kinwatch.llm.shared_keys import find_duplicate_key_records
from kinwatch.llm.suffix_array import build_plcp_array, build_suffix_array
from kinwatch.operators.joins import HotKeys, lookup_join
from kinwatch.session import get_shuffle_partitions
from kinwatch.sources.scratch import Snapshot, scratch_scope

SHARD_BYTES = 1024**2

# Anchors are computed in blocks of this many windows, which also bounds the length of a passage.
_BLOCK_BITS = 15
_BLOCK_SIZE = 2**_BLOCK_BITS


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    A byte of the UTF-8 text is removed if it is in a window that also occurs earlier, either in a
    document with a smaller id or at a smaller offset in the same one. Spans are maximal, sorted
    structs of ``start`` and exclusive ``end``. They may split a multibyte character, so ``kept`` is
    binary.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with a null id
    are dropped, and duplicate ids keep the greatest text. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", text_bytes().alias("data")
    )
    with scratch_scope() as scope:
        texts_with_cleanup = with_shuffle_cleanup(texts)
        passages = _find_candidate_passages(texts_with_cleanup, min_bytes)
        results = Snapshot(
            _search_shards(texts_with_cleanup, passages, min_bytes, shard_bytes)
        )
        within_shard = results.rows.filter("data IS NULL").drop("data")
        cross_shard = _find_cross_shard_duplicates(
            results.rows.filter("data IS NOT NULL"), min_bytes
        )
        byte_ranges = within_shard.unionByName(cross_shard).withColumn(
            "end", F.col("end") + min_bytes - 1
        )
        spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        spans_by_doc = _merge_ranges(byte_ranges).groupBy("doc_id").agg(spans)
        removed = scope.keep(
            Snapshot(spans_by_doc, n_spans=F.zeroifnull(F.sum(F.size("spans"))))
        )

    n_values = 4 * (removed.n_rows + removed.measures["n_spans"])
    joined = join_to_documents(texts, removed.rows, n_values, "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array())).select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _bytes_outside_spans().alias("kept"),
    )


def _find_candidate_passages(texts: DataFrame, min_bytes: int) -> Snapshot:
    """Find candidate ranges (``doc_id``, ``start``, ``end``); equal windows share a ``group``."""
    n_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    payload = {"doc_id": np.int64, "start": np.int32, "n_windows": np.int16}
    with scratch_scope() as scope:
        anchors = Snapshot(
            find_duplicate_key_records(
                texts,
                partial(_iter_anchors, min_bytes),
                payload,
                4 * n_bytes // min_bytes,
            )
        ).rows.withColumn("block", F.shiftright("start", _BLOCK_BITS))
        anchor_groups = Snapshot(
            anchors.groupBy("key").agg(
                F.min(F.xxhash64("doc_id", "block")).alias("group"),
                F.count("*").alias("n_rows"),
            )
        )
        joined = lookup_join(
            anchors,
            anchor_groups.rows.drop("n_rows"),
            "key",
            max_table_rows=anchor_groups.n_rows,
            hot_keys=lambda: HotKeys.from_counts(anchor_groups.rows, "key", "n_rows"),
        )
        ranges = joined.withColumn("end", F.col("start") + F.col("n_windows"))
        size = F.col("end") - F.col("start") + min_bytes - 1
        merged = _merge_ranges(ranges, "block", "group").withColumn("n_bytes", size)
        return scope.keep(Snapshot(merged, n_bytes=F.zeroifnull(F.sum("n_bytes"))))


def _iter_anchors(min_bytes: int, doc_id: int, data: bytes) -> Iterator[tuple]:
    """Yield each block's anchor keys, with the ``doc_id`` and their windows' start and count."""
    anchor_bytes = math.ceil(min_bytes / 2)
    for offset in range(0, len(data) - min_bytes + 1, _BLOCK_SIZE):
        hashes = byte_window_hashes(
            data[offset : offset + _BLOCK_SIZE + min_bytes - 1], anchor_bytes
        )
        # Pack the position into the low bits to distinguish equal anchors at different offsets.
        position_bits = np.uint64((_BLOCK_SIZE + min_bytes).bit_length())
        packed = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = reduce_windows(packed, min_bytes - anchor_bytes + 1, np.minimum)
        starts, lengths = find_runs(minimizers)
        keys = hashes[minimizers[starts] % (np.uint64(1) << position_bits)]
        yield keys, doc_id, offset + starts, lengths


def _search_shards(
    texts: DataFrame, passages: Snapshot, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return each shard's duplicate ranges, plus first occurrences with ``data`` in split groups."""
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    n_shards = n_tasks * max(
        math.ceil(passages.measures["n_bytes"] / shard_bytes / n_tasks), 1
    )
    part_bytes = shard_bytes / 2
    n_parts = F.ceil(F.sum("n_bytes") / part_bytes).alias("n_parts")
    oversized = passages.rows.groupBy("group").agg(n_parts).filter("n_parts > 1")
    max_oversized = math.ceil(passages.measures["n_bytes"] / part_bytes)
    joined = lookup_join(
        passages.rows, oversized, "group", "left", max_table_rows=max_oversized
    )

    salt = F.pmod(F.xxhash64("doc_id", "start"), "n_parts")
    shard = (
        F.pmod(F.xxhash64("group", salt), F.lit(n_shards)).cast("int").alias("shard")
    )
    slice_spec = F.struct(
        "start", "n_bytes", shard, F.isnotnull("n_parts").alias("is_split")
    )
    slices_by_doc = joined.groupBy("doc_id").agg(
        F.collect_list(slice_spec).alias("orders")
    )
    # There are more passages than documents, too many to broadcast for any but a tiny corpus.
    passage_texts = (
        texts.join(slices_by_doc.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "data", F.inline("orders"))
        .withColumn("data", F.expr("substring(data, start + 1, n_bytes)"))
    )
    return (
        passage_texts.repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, min_bytes),
            "doc_id bigint, start bigint, end bigint, data binary",
        )
    )


def _search_shard(passages: pa.Table, min_bytes: int) -> pa.Table:
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = unpack_strings(passages["data"].combine_chunks())
    passage_ids = np.repeat(
        np.arange(passages.num_rows, dtype=np.int32), np.diff(offsets)
    )
    is_window = np.arange(len(data)) + min_bytes <= offsets[1:][passage_ids]
    is_duplicate = _mark_duplicate_windows(data, is_window, min_bytes)

    # Split each passage into runs in which either all windows are duplicates or none are.
    starts = np.flatnonzero(
        is_run_start(passage_ids) | is_run_start(is_window) | is_run_start(is_duplicate)
    )
    ends = np.append(starts[1:], len(data))
    is_split = passages["is_split"].to_numpy()[passage_ids[starts]]
    should_emit = is_duplicate[starts] | (is_window[starts] & is_split)
    starts, ends = starts[should_emit], ends[should_emit]
    shift = (passages["start"].to_numpy() - offsets[:-1])[passage_ids[starts]]
    candidate_data = [
        None if is_duplicate[start] else data[start : end + min_bytes - 1].tobytes()
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return pa.table(
        {
            "doc_id": passages["doc_id"].take(passage_ids[starts]).cast(pa.int64()),
            "start": starts + shift,
            "end": ends + shift,
            "data": pa.array(candidate_data, pa.binary()),
        }
    )


def _mark_duplicate_windows(
    data: np.ndarray, is_window: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a mask of the windows that duplicate a window at an earlier position."""
    suffixes = build_suffix_array(data)
    prefix_groups = np.cumsum(build_plcp_array(data, suffixes)[suffixes] < min_bytes)
    window_mask = is_window[suffixes]
    windows = suffixes[window_mask]
    starts, _ = find_runs(prefix_groups[window_mask])
    is_duplicate = is_window.copy()
    is_duplicate[np.minimum.reduceat(windows, starts)] = False
    return is_duplicate


def _find_cross_shard_duplicates(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Find the windows that are the first occurrence in their shard but not in the corpus.

    Each shard emits a given window at most once, so rows per key are bounded by the shard count.
    """

    def iter_fingerprints(
        doc_id: int, start: int, end: int, data: bytes
    ) -> Iterator[tuple]:
        key, checksum = (byte_window_hashes(data, min_bytes, seed) for seed in (1, 2))
        yield key, checksum, doc_id, np.arange(start, end)

    n_windows = candidates.agg(F.sum(F.col("end") - F.col("start"))).first()[0]
    if not n_windows:
        return candidates.drop("data")
    payload = {"check": np.int64, "doc_id": np.int64, "start": np.int32}
    matches = find_duplicate_key_records(
        candidates, iter_fingerprints, payload, n_windows
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "check").orderBy("doc_id", "start")
    )
    duplicates = matches.withColumn("turn", row_number).filter("turn > 1")
    return duplicates.select("doc_id", "start", (F.col("start") + 1).alias("end"))


def _merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping ranges with the same ``doc_id`` and ``group_cols``."""
    window_spec = Window.partitionBy("doc_id", *group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = F.when(
        F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")
    )
    merged_start = F.max("opening").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.select("doc_id", *group_cols, "start", "end")
        .repartition("doc_id")
        .withColumn("opening", new_start)
        .withColumn("start", merged_start)
        .groupBy("doc_id", *group_cols, "start")
        .agg(F.max("end").alias("end"))
    )


def _bytes_outside_spans() -> Column:
    """Concatenate the bytes of ``data`` that are not covered by ``spans``."""
    starts = F.array_prepend(F.col("spans")["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(F.col("spans")["start"], F.length("data").cast("bigint"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr("data", start + 1, end - start)
    )
    # These casts preserve the bytes, even if they are not valid UTF-8.
    return F.array_join(segments.cast("array<string>"), "").cast("binary")
