"""The part of the epsilon grid order join that runs inside one task."""

from __future__ import annotations

import numpy as np

from weirhouse.llm.arrays import union_components

_LEAF_VECTORS = 512
# Margin for bounding-box and float32 cosine checks, so that rounding never prunes a true match.
TOLERANCE = 1e-3


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale each to a magnitude near 1.

    Scaling by a power of two leaves cosine similarities unchanged.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def project_vectors(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto orthonormal ``axes``, which never increases pairwise distances."""
    num_dims = min(unit_vectors.shape[1], len(axes))
    return unit_vectors[:, :num_dims] @ axes[:num_dims]


class IntervalJoin:
    """Cosine similarity join between intervals of a vector sequence sorted in grid order.

    Matching pairs are not stored. ``links`` holds each vector's match count, with each match
    weighted by its number of copies. ``leaders`` holds the smallest index in each vector's
    connected component.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        copies: np.ndarray,
        axes: np.ndarray,
        threshold: float,
    ):
        self.links = np.zeros(len(vectors), np.int64)
        self.leaders = np.arange(len(vectors))
        self._copies, self._threshold = copies, threshold
        self._vectors = rescale_vectors(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._units = (self._vectors / self._norms[:, None]).astype(np.float32)
        self._coordinates = np.ascontiguousarray(project_vectors(self._units, axes).T)

    def join(self, left: slice, right: slice) -> None:
        """Join two identical or disjoint intervals by recursively bisecting them to leaf size."""
        if left != right and self._distant(left, right):
            return
        shorter, longer = sorted(
            (left, right), key=lambda interval: interval.stop - interval.start
        )
        if longer.stop - longer.start <= _LEAF_VECTORS:
            self._compare(left, right)
            return
        middle = (longer.start + longer.stop) // 2
        low = slice(longer.start, middle)
        high = slice(middle, longer.stop)
        self_join_pairs = [(low, low), (low, high), (high, high)]
        for pair in (
            self_join_pairs if left == right else [(shorter, low), (shorter, high)]
        ):
            self.join(*pair)

    def _distant(self, left: slice, right: slice) -> bool:
        left_coords = self._coordinates[:, left]
        right_coords = self._coordinates[:, right]
        gaps = np.maximum(
            left_coords.min(1) - right_coords.max(1),
            right_coords.min(1) - left_coords.max(1),
        ).clip(min=0)
        return gaps @ gaps > 2 - 2 * self._threshold + TOLERANCE

    def _compare(self, left: slice, right: slice) -> None:
        """Find candidate pairs in float32, then verify them in float64 and record the matches."""
        is_candidate = (
            self._units[left] @ self._units[right].T >= self._threshold - TOLERANCE
        )
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return
        rows = left.start + np.flatnonzero(is_candidate.any(axis=1))
        columns = right.start + np.flatnonzero(is_candidate.any(axis=0))
        dot_products = self._vectors[rows] @ self._vectors[columns].T
        is_match = (
            dot_products / np.outer(self._norms[rows], self._norms[columns])
            >= self._threshold
        )
        if left == right:
            is_match &= rows[:, None] < columns
        self.links[rows] += is_match @ self._copies[columns]
        self.links[columns] += self._copies[rows] @ is_match
        left_indices, right_indices = np.nonzero(is_match)
        self.leaders = union_components(
            self.leaders, rows[left_indices], columns[right_indices]
        )
