"""Shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012) on signatures of one byte per hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import (
    lengths_to_offsets,
    hash64,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from weirhouse.llm.words import Words

_HASHES_PER_BATCH = 32
_BYTE_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``
    consecutive words is at least ``threshold``. Banding and pruning each have a false negative
    rate of about ``miss_probability`` at the threshold, and a far lower one for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    miss_probability: float = 1e-5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.shingle_words < 1 or self.hashes not in range(
            0, 1001, _HASHES_PER_BATCH
        ):
            raise ValueError(
                f"Use words, and up to 1000 hashes in batches of {_HASHES_PER_BATCH}"
            )
        if self._bands_needed(1) > self.hashes:
            raise ValueError(
                "There are too few hashes for this threshold and miss_probability"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest (most selective) band width whose required bands fit in the signature."""
        widths = range(1, _HASHES_PER_BATCH + 1)
        return max(
            width
            for width in widths
            if width * self._bands_needed(width) <= self.hashes
        )

    @cached_property
    def bands(self) -> int:
        """The number of bands that keeps the false negative rate within ``miss_probability``."""
        return self._bands_needed(self.band_width)

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to avoid being pruned.

        Under a uniform prior, ``m`` matches out of ``n`` give the match rate a Beta(m + 1,
        n - m + 1) posterior, whose mass above ``p`` equals P(Binomial(n + 1, p) <= m). That mass
        must reach the batch's share of the miss probability.
        """
        match_rate = self.threshold + (1 - self.threshold) / 256
        batch_miss_probability = self.miss_probability * _HASHES_PER_BATCH / self.hashes
        min_matches = []
        for trials in range(_HASHES_PER_BATCH + 1, self.hashes + 2, _HASHES_PER_BATCH):
            posteriors = accumulate(
                math.comb(trials, hits)
                * match_rate**hits
                * (1 - match_rate) ** (trials - hits)
                for hits in range(trials - 1)
            )
            min_matches.append(
                sum(posterior < batch_miss_probability for posterior in posteriors)
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets.

        ASCII letters are lowercased. A text with too few words for a full shingle yields a single
        shorter one, or none if it has no words.
        """
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingles = words.phrase_hashes(
            concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_indices = run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per shingle set, reducing each minimum hash to one byte."""
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        elements = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(elements)
        min_hashes = np.empty((self.hashes, len(starts)), np.uint32)
        for row, factor in zip(
            min_hashes, hash64(np.arange(1, self.hashes + 1)).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(elements, factor, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(is_nonempty), self.hashes), np.uint8)
        signatures[is_nonempty] = (min_hashes * _BYTE_HASH_MULTIPLIER >> 24).T
        return signatures

    def survivors(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the ``(left, right)`` row pairs that may still be near duplicates.

        Most pairs are pruned after the first batch, so their remaining hashes are never read.
        """
        pair_sizes = sizes[left], sizes[right]
        candidates = np.flatnonzero(
            self.reaches_threshold(np.minimum(*pair_sizes), np.maximum(*pair_sizes))
        )
        matches = np.zeros(len(candidates), np.int64)
        batches = np.hsplit(signatures, len(self.fewest_matches))
        for batch, min_matches in zip(batches, self.fewest_matches):
            matches += (batch[left[candidates]] == batch[right[candidates]]).sum(
                axis=1, dtype=np.uint8
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first band in which each row of ``left`` equals the same row of ``right``."""
        is_equal = (left == right)[:, : self.bands * self.band_width]
        return (
            is_equal.reshape(-1, self.bands, self.band_width).all(axis=2).argmax(axis=1)
        )

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _bands_needed(self, width: int) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(self.threshold**width))
        )
