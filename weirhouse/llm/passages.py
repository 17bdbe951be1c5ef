"""Task-level repeated passage detection: split texts into anchor segments and search shards."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash

from weirhouse.llm.arrays import (
    hash64,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from weirhouse.llm.tasks import Columns, to_numpy_columns
from weirhouse.llm.words import Words

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class AnchorSpans(NamedTuple):
    """Segments of consecutive windows that share an anchor, as word ranges ``[first, end)``.

    A ``periodic`` segment contains its anchor at multiple positions, so it may repeat itself.
    """

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int) -> AnchorSpans:
        """Split texts so that every window belongs to exactly one segment.

        An anchor is a third of a window: long enough to make chance matches rare, and short
        enough to be shared by many windows.
        """
        anchor_size = -(-window // 3)
        hashes = words.phrase_hashes(
            np.arange(len(words.starts) - anchor_size + 1), anchor_size
        )
        starts, offsets = words.windows(window)
        positions = _sliding_argmin(hashes, window - anchor_size + 1)[starts]
        anchors = hashes[positions].view(np.int64)
        text_ids = offsets_to_segment_ids(offsets)
        runs = run_offsets(anchors, text_ids)
        first, last = runs[:-1], runs[1:] - 1
        periodic = positions[first] != positions[last]
        return cls(
            text_ids[first],
            starts[first],
            starts[last] + window,
            anchors[first],
            periodic,
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's argmin by the upper 32 hash bits, taking the first on ties."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)


def find_repeated_spans(batch: pa.RecordBatch, window: int) -> Columns:
    """Return the repeated word spans in a batch of segments as ``(key, first, end, digest)``.

    A row with a digest is a candidate window of a salted anchor. It counts as a repeat if another
    shard reports the same digest.
    """
    base_offsets, copies, is_salted = to_numpy_columns(
        batch, "first", "copies", "dealt"
    )
    encoded = batch["words"].dictionary_encode()
    row_to_segment = encoded.indices.to_numpy()
    index = _SpanSearchIndex(Words.of(encoded.dictionary), window)

    passages = index.confirmed_passages(np.bincount(row_to_segment, copies))
    segment_ids, starts, ends = index.occurrences(passages)
    match_offsets = np.searchsorted(segment_ids, np.arange(len(encoded.dictionary) + 1))
    counts = np.diff(match_offsets)[row_to_segment]
    span_indices = concat_ranges(match_offsets[row_to_segment], counts)

    segment_to_row = np.full(len(encoded.dictionary), -1)
    segment_to_row[row_to_segment[is_salted]] = np.flatnonzero(is_salted)
    salted_ids, salted_starts, digests = index.distinct_windows(segment_to_row >= 0)

    row_ids = np.concatenate(
        [np.repeat(np.arange(len(batch)), counts), segment_to_row[salted_ids]]
    )
    return {
        "key": batch["key"].take(row_ids),
        "first": base_offsets[row_ids]
        + np.concatenate([starts[span_indices], salted_starts]),
        "end": base_offsets[row_ids]
        + np.concatenate([ends[span_indices], salted_starts + window]),
        "digest": [None] * len(span_indices) + digests,
    }


class _SpanSearchIndex:
    """Distinct segments concatenated into one string, with a space on both sides of every word."""

    def __init__(self, words: Words, window: int):
        self.words, self.window = words, window
        self.spaced, self.blanks = words.single_spaced()
        self.line = self.spaced.decode("latin-1")
        self.firsts, offsets = words.windows(window)
        self.owners = offsets_to_segment_ids(offsets)

    def confirmed_passages(self, copies: np.ndarray) -> list[str]:
        """Return the hash-matched candidates that occur at least twice by exact comparison."""
        first_windows, last_windows = self._proposed(copies)
        starts = self.blanks[self.firsts[first_windows]].tolist()
        stops = self.blanks[self.firsts[last_windows] + self.window].tolist()
        passage_counts = Counter()
        for start, stop, count in zip(
            starts, stops, copies[self.owners[first_windows]].tolist()
        ):
            passage_counts[self.line[start : stop + 1]] += count
        return [passage for passage, count in passage_counts.items() if count > 1]

    def occurrences(
        self, passages: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(segment, start, end)`` for every match, ordered by segment.

        Positions are word offsets within the segment.
        """
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages:
            automaton.add_word(passage)
        automaton.make_automaton()
        offsets = self.blanks[self.words.bounds].tolist() if passages else []
        matches = [
            (segment_id, start + last - length + 1, start + last)
            for segment_id, (start, stop) in enumerate(zip(offsets, offsets[1:]))
            for last, length in automaton.iter(self.line[start : stop + 1])
        ]
        segment_ids, *positions = np.array(matches, np.int64).reshape(-1, 3).T
        starts, ends = (
            np.searchsorted(self.blanks, positions) - self.words.bounds[segment_ids]
        )
        return segment_ids, starts, ends

    def distinct_windows(
        self, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return one ``(segment, start, digest)`` per distinct window in the selected segments."""
        window_ids = np.flatnonzero(mask[self.owners])
        starts = self.blanks[self.firsts[window_ids]].tolist()
        stops = self.blanks[self.firsts[window_ids] + self.window].tolist()
        by_digest = {
            xxhash.xxh3_128_digest(self.spaced[start:stop]): window_id
            for window_id, start, stop in zip(window_ids.tolist(), starts, stops)
        }
        distinct = np.fromiter(by_digest.values(), np.int64)
        segment_ids = self.owners[distinct]
        return (
            segment_ids,
            self.firsts[distinct] - self.words.bounds[segment_ids],
            list(by_digest),
        )

    def _proposed(self, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last window of each maximal run whose hashes repeat as a whole.

        A window extends the previous one if it follows that window wherever either occurs. This
        is detected by comparing checksums of their occurrence positions.
        """
        hashes = self.words.phrase_hashes(self.firsts, self.window)
        order = np.argsort(hashes)
        groups = run_offsets(hashes[order])

        def sum_by_hash(values: np.ndarray) -> np.ndarray:
            totals = np.empty_like(values)
            totals[order] = np.repeat(
                np.add.reduceat(values[order], groups[:-1]), np.diff(groups)
            )
            return totals

        sums = sum_by_hash(hash64(self.firsts + 1))
        next_sums = sum_by_hash(hash64(self.firsts + 2))
        breaks = (next_sums[:-1] != sums[1:]) | (self.owners[:-1] != self.owners[1:])
        runs = np.flatnonzero(np.concatenate([[True], breaks, [True]]))
        is_repeated = sum_by_hash(copies[self.owners])[runs[:-1]] > 1
        return runs[:-1][is_repeated], runs[1:][is_repeated] - 1
