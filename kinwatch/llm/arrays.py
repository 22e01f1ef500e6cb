"""NumPy helpers for executor-side code: word hashes, sliding-window hashes and run detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Odd constants with well-distributed bits, from the SplitMix64 generator.
_HASH_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable, span: int = 1
) -> np.ndarray:
    """Reduce every sliding window of ``width`` items by combining windows of doubling size.

    Each input value already covers ``span`` items. The two halves in the final step may overlap.
    """
    while span < width:
        shift = min(span, width - span)
        values = combine(values[:-shift], values[shift:])
        span += shift
    return values


def window_hashes(hashes: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Compute an order-sensitive hash of every sliding window of ``width`` items."""
    return reduce_windows(
        hashes,
        width,
        lambda left, right: mix64(left * _HASH_COMBINE_MULTIPLIER + right),
        span,
    )


def byte_window_hashes(data: bytes, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes; ``data`` must be at least that long."""
    word_size = 8 if width >= 8 else 1
    words = np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=1)
    salt = np.uint64(xxhash.xxh3_64_intdigest(b"", seed))
    return window_hashes(mix64(words + salt), width, word_size)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    ends = np.full(len(starts), len(values))
    ends[:-1] = starts[1:]
    return starts, ends - starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an Arrow string array."""
    _, offsets, data = strings.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes in ``data``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
