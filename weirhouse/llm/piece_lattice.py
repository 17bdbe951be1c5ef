"""Segment a batch of words into vocabulary pieces using a lattice built from a suffix array.

The words are concatenated and their suffixes sorted. Two binary searches per piece then give all
of its occurrences, which are the lattice's edges. The edges are sorted by end position within
their word and relaxed in that order, vectorized across all words, until each position has a
backpointer to the last piece on its best path.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from weirhouse.llm.arrays import (
    lengths_to_offsets,
    range_mask,
    concat_ranges,
    run_offsets,
)

UNKNOWN_ID = -1
_PAIR_CACHE_SIZE = 1 << 18


class PieceLattice:
    """Finds the segmentation with the highest total score (Viterbi) for a unigram model.

    Every character of a piece must also be a piece. Any other character maps to ``UNKNOWN_ID``.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        if not set("".join(pieces)) <= set(pieces):
            raise ValueError("Some piece holds a character that is no piece itself")
        self._width = max(map(len, pieces))
        # The last entry of both arrays is for UNKNOWN_ID.
        self._lengths = np.array([*map(len, pieces), 1])
        self._scores = np.array([*scores, 0.0])
        usable_ids = sorted(
            filter(self._usable, range(len(pieces))), key=pieces.__getitem__
        )
        self._searched = np.array(usable_ids)
        self._lowest = np.array(
            [pieces[piece_id] for piece_id in usable_ids], f"U{self._width}"
        )
        self._highest = np.char.ljust(self._lowest, self._width, chr(sys.maxunicode))

    def cut(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected piece IDs and their end offsets in the concatenated words."""
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        starts, ends, piece_ids = self._edges("".join(words), offsets)
        # Every path passes through a position that no edge spans, so the search restarts there.
        restart = ~range_mask(offsets[-1] + 1, starts + 1, ends)
        depths = (
            ends
            - np.maximum.accumulate(np.where(restart, np.arange(len(restart)), 0))[
                starts
            ]
        )
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )

        last_ids = np.zeros(len(restart), np.int64)
        best_scores = np.zeros(len(restart))
        for step in np.split(order, run_offsets(depths[order])[1:-1]):
            self._relax(
                starts[step],
                ends[step],
                piece_ids[step],
                restart,
                last_ids,
                best_scores,
            )

        on_path = np.zeros(len(restart), bool)
        positions = np.flatnonzero(restart)[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_ids[positions]]
            positions = positions[~restart[positions]]
        return last_ids[on_path], np.flatnonzero(on_path)

    def _edges(
        self, text: str, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(start, end, piece_id)`` for each within-word match and unknown character."""
        code_points = np.frombuffer(
            (text + "\0" * self._width).encode("utf-32-le"), np.uint32
        )
        # Suffixes only need to be compared up to the length of the longest piece.
        prefixes = sliding_window_view(code_points, self._width)[:-1].copy()
        suffixes = prefixes.view(self._lowest.dtype)[:, 0]
        suffix_array = np.argsort(suffixes)
        sorted_suffixes = suffixes[suffix_array]
        lo = np.searchsorted(sorted_suffixes, self._lowest)
        counts = np.searchsorted(sorted_suffixes, self._highest, "right") - lo
        starts = suffix_array[concat_ranges(lo, counts)]
        ids = np.repeat(self._searched, counts)

        unknown_starts = np.flatnonzero(np.bincount(starts, minlength=len(text)) == 0)
        starts = np.append(starts, unknown_starts)
        ids = np.append(ids, np.full(len(unknown_starts), UNKNOWN_ID))
        ends = starts + self._lengths[ids]
        within_word = ends <= np.repeat(offsets[1:], np.diff(offsets))[starts]
        return starts[within_word], ends[within_word], ids[within_word]

    def _usable(self, piece_id: int) -> bool:
        return True

    def _relax(self, starts, ends, ids, restart, last_ids, best_scores) -> None:
        """Store the best edge into each end position in ``last_ids``, taking the longest on ties."""
        path_scores = (
            np.where(restart[starts], 0.0, best_scores[starts]) + self._scores[ids]
        )
        order = np.lexsort((starts, -path_scores, ends))
        best = order[run_offsets(ends[order])[:-1]]
        last_ids[ends[best]], best_scores[ends[best]] = ids[best], path_scores[best]


class MergeLattice(PieceLattice):
    """Finds the BPE segmentation: the result of repeatedly merging the top-scoring adjacent pair.

    A sequence of pieces is the BPE segmentation if and only if running BPE on the characters of
    each adjacent pair reproduces that pair. Only one edge into a position can therefore follow
    the last piece at its start, and relaxation selects that edge.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        self._score_of = dict(zip(pieces, scores))
        self._pieces = pieces
        self._histories = [self._history(piece) for piece in pieces]
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._never_merged_across)
        super().__init__(pieces, scores)

    def _usable(self, piece_id: int) -> bool:
        return self._histories[piece_id][-1][0] == self._pieces[piece_id]

    def _relax(self, starts, ends, ids, restart, last_ids, best_scores) -> None:
        valid = restart[starts]
        pairs, idx = np.unique(
            last_ids[starts[~valid]] << 32 | ids[~valid], return_inverse=True
        )
        valid[~valid] = np.fromiter(
            map(self._stay_apart, pairs.tolist()), bool, len(pairs)
        )[idx]
        last_ids[ends[valid]] = ids[valid]

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge score at each BPE step of a piece."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._score_of.get(a + b, -math.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [
                sys.intern(symbols[index] + symbols[index + 1])
            ]

    def _never_merged_across(self, pair: int) -> bool:
        """Replay both merge histories to check that no merge crosses the piece boundary.

        On tied scores, the leftmost merge is applied first.
        """
        left = iter(self._histories[pair >> 32])
        right = iter(self._histories[pair & 0xFFFFFFFF])
        (_, tail, left_score), (head, _, right_score) = next(left), next(right)
        while True:
            boundary_score = self._score_of.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left)
            else:
                head, _, right_score = next(right)
