"""Build a shard's suffix array (SA-IS) and permuted longest common prefix (PLCP) array.

SA-IS follows Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting" (DCC 2009); PLCP follows Kärkkäinen, Manzini and Puglisi, "Permuted longest-
common-prefix array" (CPM 2009). A suffix is *S-type* if it sorts before the next suffix and
*L-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one.
"""

from __future__ import annotations

import numpy as np

from kinwatch.llm.arrays import lengths_to_offsets, find_runs

_EMPTY = -1
# Fall back to sequential induction when fewer than this many slots are ready.
_MIN_VECTORIZED_SLOTS = 24
_MAX_COMPARISONS_PER_BATCH = 4_000_000


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the bytes in ``data``, in lexicographic order."""
    with_sentinel = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    return _sais(with_sentinel)[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length in bytes with its lexicographic predecessor, in text order.

    If a suffix and its predecessor are preceded by the same byte, the value is reducible: it is one
    less than the value at the previous position. Only irreducible positions need byte comparisons.
    """
    n = len(data)
    predecessors = np.full(n, n, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded = np.append(data.astype(np.int16), np.int16(-1))
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == padded[predecessors[:-1]]
    )
    irreducible = np.flatnonzero(~is_reducible)

    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        padded, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n)


def _sais(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Induced sorting from any initial order sorts the LMS substrings. Their ranks form a reduced
    # string of at most half the length, whose suffix array gives the order of the LMS suffixes.
    approx_order = _induced_sort(
        text,
        counts,
        is_s_type,
        lms_positions[np.argsort(text[lms_positions], kind="stable")],
    )
    lms_ranks = _rank_lms_substrings(
        text, lms_positions, approx_order[is_lms[approx_order]]
    )
    return _induced_sort(text, counts, is_s_type, lms_positions[_sais(lms_ranks)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    starts, lengths = find_runs(text)
    symbols = text[starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), lengths)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of the LMS substring starting at each of ``lms_positions``."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    lcp_lengths = _common_prefix_lengths(
        text, sorted_lms[same_length], sorted_lms[same_length + 1], lengths[same_length]
    )
    is_new_rank = np.ones(len(sorted_lms), bool)
    is_new_rank[same_length + 1] = lcp_lengths < lengths[same_length]
    by_position[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_position[lms_positions].astype(
        np.uint16 if is_new_rank.sum() <= 2**16 else np.int32
    )


def _induced_sort(
    text: np.ndarray, counts: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the ``sorted_lms`` suffixes at their bucket tails and induce all other suffixes."""
    bucket_offsets = lengths_to_offsets(counts)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(counts))
    lms_counts = np.bincount(text[sorted_lms], minlength=len(counts))
    sub_bucket_sizes = np.column_stack([counts - s_type_counts, s_type_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(counts)), sub_bucket_sizes)

    # Suffix 0 has no predecessor, so it is a safe placeholder for slots the first scan must skip.
    suffix_array = np.where(is_s_slot, np.int32(0), np.int32(_EMPTY))
    suffix_array[
        np.arange(len(sorted_lms))
        + np.repeat(bucket_offsets[1:] - np.cumsum(lms_counts), lms_counts)
    ] = sorted_lms
    _scan(
        text,
        np.append(False, ~is_s_type[:-1]),
        suffix_array,
        bucket_offsets[:-1].copy(),
    )
    suffix_array[1:][is_s_slot[1:]] = _EMPTY
    _scan(
        text,
        np.append(False, is_s_type[:-1]),
        suffix_array[::-1],
        len(text) - bucket_offsets[1:],
    )
    return suffix_array


def _scan(
    text: np.ndarray,
    should_induce: np.ndarray,
    slots: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    """Scan ``slots`` in order, appending suffix ``i - 1`` to its bucket if ``should_induce[i]``.

    All entries before the first empty slot are final, so they are processed as a vectorized batch.
    """
    position, lookahead = 0, _MIN_VECTORIZED_SLOTS
    while position < len(slots):
        batch = slots[position : position + lookahead]
        min_index = batch.argmin()
        batch = batch[:min_index] if batch[min_index] == _EMPTY else batch
        if len(batch) < _MIN_VECTORIZED_SLOTS:
            position = _induce_sequentially(
                *map(memoryview, (text, should_induce, slots, bucket_heads)), position
            )
            continue
        position = position + len(batch)
        lookahead = max(2 * len(batch), lookahead // 2, 1024)

        induced = batch[should_induce.take(batch)] - 1
        symbols = text.take(induced)
        order = symbols.argsort(kind="stable")
        symbols = symbols.take(order)
        starts, lengths = find_runs(symbols)
        buckets = symbols.take(starts)
        write_offsets = bucket_heads.take(buckets)
        slots[(write_offsets - starts).repeat(lengths) + np.arange(len(order))] = (
            induced.take(order)
        )
        bucket_heads[buckets] = write_offsets + lengths


def _induce_sequentially(
    text: memoryview,
    should_induce: memoryview,
    slots: memoryview,
    bucket_heads: memoryview,
    start: int,
) -> int:
    """Scan a few slots sequentially, for when each suffix depends on the last, as in a run."""
    stop = min(start + 4 * _MIN_VECTORIZED_SLOTS, len(slots))
    for suffix in slots[start:stop]:
        if should_induce[suffix]:
            bucket = text[suffix - 1]
            slots[bucket_heads[bucket]] = suffix - 1
            bucket_heads[bucket] += 1
    return stop


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions in ``text``.

    ``text`` must end with a unique sentinel. If ``limits`` is given, comparison may stop early once
    a pair reaches its limit.
    """
    lcp_lengths = np.zeros(len(left), np.int64)
    active, depth = np.arange(len(left)), 0
    while len(active):
        width = max(min(depth // 4, _MAX_COMPARISONS_PER_BATCH // len(active)), 1)
        offsets = np.arange(depth, depth + width)[:, None]
        is_equal = text.take(left + offsets, mode="clip") == text.take(
            right + offsets, mode="clip"
        )
        prefix_matches = np.logical_and.accumulate(is_equal) if width > 1 else is_equal
        lcp_lengths[active] += prefix_matches.sum(axis=0)
        depth += width
        is_active = (
            prefix_matches[-1]
            if limits is None
            else prefix_matches[-1] & (limits[active] > depth)
        )
        active = active[is_active]
        left = left[is_active]
        right = right[is_active]
    return lcp_lengths
