"""Vectorized word tokenization of text batches, using offsets into a UTF-8 byte buffer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weirhouse.llm.arrays import lengths_to_offsets, hash64, concat_ranges

# Words up to this size use vectorized hashing in 8-byte chunks; longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    binary_values = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def not_space(data: np.ndarray) -> np.ndarray:
    """Flag bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        hashes[pending] ^= uint64_view[starts[pending] + offset] & byte_masks
        hashes[pending] = hash64(hashes[pending])
        pending = np.flatnonzero(lengths > offset + 8)
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] : ends[span]])
    return hashes


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``t`` has words ``bounds[t] .. bounds[t + 1] - 1``.

    ``data`` holds the concatenated texts, each followed by one space, and ``text_bounds`` holds
    their byte offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> Words:
        """Tokenize texts into maximal runs of bytes that satisfy ``is_word_byte``."""
        data, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast("binary"), b"", b" ")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        return cls(data, text_offsets, boundaries[0::2].copy(), boundaries[1::2].copy())

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices and per-text offsets of all sliding windows of ``width`` words."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), lengths_to_offsets(
            window_counts
        )

    def phrase_hashes(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a 64-bit hash of the n-gram of ``widths`` words at each of ``start_indices``."""
        prefix_sums, inverse_powers = self._polynomial
        return hash64(
            (prefix_sums[start_indices + widths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words separated and enclosed by single spaces, and those spaces' offsets."""
        word_mask = not_space(self.data)
        keep_mask = word_mask.copy()
        keep_mask[self.ends] = True
        normalized = np.where(word_mask, self.data, np.uint8(0x20))[keep_mask]
        return b" " + normalized.tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self.starts), base, np.uint64).cumprod()
            for base in (_HASH_BASE, _INVERSE_HASH_BASE)
        )
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers
