"""Small NumPy helpers for tasks that hold a bounded part of a graph."""

from __future__ import annotations

import numpy as np

_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5


def is_run_start(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    is_first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    return is_first


def distinct(*parts: np.ndarray) -> np.ndarray:
    """The different values of all parts in ascending order, with a single working copy."""
    values = np.concatenate(parts)
    values.sort()
    return values[is_run_start(values)]


def sum_by_index(positions: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The sum of the whole-number ``counts`` at each of ``length`` positions."""
    sums = np.zeros(length, np.int64)
    np.add.at(sums, positions, counts)
    return sums


def hash_ids(ids: np.ndarray, seed: int = 42) -> np.ndarray:
    """The XXH64 hash of each 64-bit id, which is what SQL's ``xxhash64`` gives for a bigint."""
    mixed = ids.view(np.uint64) * _PRIME_2
    mixed = (mixed << 31 | mixed >> 33) * _PRIME_1 ^ (seed + _PRIME_5 + 8) % 2**64
    mixed = (mixed << 27 | mixed >> 37) * _PRIME_1 + _PRIME_4
    mixed = (mixed ^ mixed >> 33) * _PRIME_2
    mixed = (mixed ^ mixed >> 29) * _PRIME_3
    return (mixed ^ mixed >> 32).view(np.int64)
