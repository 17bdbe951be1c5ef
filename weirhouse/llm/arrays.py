"""Runs, ranges and hashes of NumPy arrays, for work inside one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The two multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes of integers; different integers have different hashes."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths start, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the part that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + length - 1``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of elements that agree in all ``keys``."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges, whose ends are exclusive."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default
) -> np.ndarray:
    """The value of each wanted key among sorted ``keys``, or ``default`` where it is missing."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def batch_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``budget``; a heavier element is a slice alone."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, end)
        start = end


def union_components(
    leaders: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """The first element of each element's group, once the groups of linked elements are united."""
    leaders = leaders.copy()
    while (apart := leaders[left] != leaders[right]).any():
        left = leaders[left[apart]]
        right = leaders[right[apart]]
        np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(leaders, further := leaders[leaders]):
            leaders = further
    return leaders
