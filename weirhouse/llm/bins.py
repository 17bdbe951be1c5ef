"""Bin packing within a single partition, and lower bounds on the number of bins required."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, placing items longest first into the fullest bin they fit."""
    order = np.argsort(-lengths, kind="stable")
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    assignments = []
    num_bins = 0
    for length in lengths[order].tolist():
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        assignments.append(bin_id)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the bin count of any packing, using dual feasible functions.

    These functions rescale items so that any set that fits in one bin still fits, so the total
    rescaled size bounds the bin count. Uses two families from Fekete and Schepers (2001).
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * sizes)

    # Items below a limit count as zero, and items above capacity - limit count as a full bin.
    limits = np.arange(1, (capacity + 1) // 2 + 1)
    medium_volume = cum_volume[capacity - limits] - cum_volume[limits - 1]
    limit_bounds = (
        len(lengths) - cum_counts[capacity - limits] - (-medium_volume // capacity)
    )

    # Round items down to units of 1 / (steps + 1) of a bin, and count each unit as 1 / steps.
    steps = np.arange(1, _ROUNDING_STEPS + 1)
    units, remainders = np.divmod(np.outer(steps + 1, sizes), capacity)
    rounded = (
        np.where(remainders == 0, np.outer(steps, sizes), units * capacity) @ counts
    )
    rounding_bounds = -(-rounded // (steps * capacity))
    return int(max(limit_bounds.max(), rounding_bounds.max()))


def underfilled_bin_mask(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Flag items in the least-filled bins, adding whole bins until half the items are covered."""
    order = np.argsort(np.bincount(bins, lengths), kind="stable")
    counts = np.bincount(bins)[order]
    is_underfilled = np.zeros(len(order), bool)
    is_underfilled[order] = np.cumsum(counts) - counts < len(bins) / 2
    return is_underfilled[bins]
