"""Cache token ids by word to avoid re-encoding, since most words in a corpus are repeats."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import lookup_sorted, batch_by_weight
from weirhouse.llm.words import from_byte_buffer, to_byte_buffer, span_hashes

TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHED_BYTES = 32 << 20
_ENCODE_BATCH_BYTES = 128 << 10


def get_tokenizer_path(name: str) -> Path:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Give the path of {name}, or set TOKENIZER_DIR to its folder")
    return Path(os.environ["TOKENIZER_DIR"], name)


class TokenCache:
    """Per-worker cache of each word's ids, which ``encode`` returns as ``TOKEN_ID_DTYPE`` bytes.

    Spark reuses workers across jobs, so the cache uses compact arrays instead of a dict to limit
    memory use. Lookups search the sorted hashes, then compare words to rule out collisions.
    """

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._entries = pa.record_batch(
            [pa.array([], pa.binary())] * 2, ["word", "ids"]
        )
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def ids(
        self, data: np.ndarray, split_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``data`` split at ``split_offsets``. Return ids and per-word id offsets."""
        dict_array = from_byte_buffer(data, split_offsets).dictionary_encode()
        word_bytes, offsets = to_byte_buffer(dict_array.dictionary)
        hashes = span_hashes(word_bytes, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        words = dict_array.dictionary.take(order)
        hashes = hashes[order]

        entry_indices = lookup_sorted(self._hashes, self._places, hashes, -1)
        cached = self._entries.take(pa.array(entry_indices, mask=entry_indices < 0))
        is_miss = pc.not_equal(cached["word"], words).fill_null(True)
        new_ids = self._learn(words.filter(is_miss), hashes[np.asarray(is_miss)])
        encoded = pc.replace_with_mask(cached["ids"], is_miss, new_ids).take(
            np.argsort(order)
        )
        ids, offsets = to_byte_buffer(
            encoded.cast(pa.large_binary()).take(dict_array.indices)
        )
        return ids.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Encode and cache ``words``, which must be sorted by hash, and return their ids."""
        if not len(words):
            return words
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        batch_slices = batch_by_weight(
            np.diff(to_byte_buffer(words)[1]), _ENCODE_BATCH_BYTES
        )
        ids = pa.concat_arrays(
            [self._encode(texts[batch_slice].tolist()) for batch_slice in batch_slices]
        )

        if self._entries.nbytes > _CACHED_BYTES:
            # Frequent words tend to appear early, so evict the newest entries when full.
            self._entries = self._entries[: len(self._entries) * 3 // 4]
            keep_mask = self._places < len(self._entries)
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._places = np.insert(
            self._places, insert_indices, len(self._entries) + np.arange(len(words))
        )
        new_entries = pa.record_batch([words, ids], self._entries.schema)
        self._entries = pa.concat_batches([self._entries, new_entries])
        return ids
