"""Tokenize documents and split them into chunks that each fit in one training sequence."""

from __future__ import annotations

import struct
from functools import lru_cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from weirhouse.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from weirhouse.llm.columns import sanitize_text
from weirhouse.llm.tasks import Columns, map_slices
from weirhouse.llm.token_cache import TOKEN_ID_DTYPE, TokenCache
from weirhouse.llm.words import Words, from_byte_buffer, to_byte_buffer

_WHITESPACE_SAMPLE = " It's  one\tline,\r\nthen\n\nanother:\x0b12\x0c34 . "


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    end_id: int,
    max_length: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_length`` ids.

    Returns one ``(id, piece, start, length, ids)`` row per chunk. Only a document's last chunk can
    be shorter than ``max_length``. ``start`` is the chunk's token offset in the document, and
    ``ids`` holds its token ids as little-endian 32-bit integers. ``tokenizer_path`` must point to
    a JSON file in the ``tokenizers`` library format.

    Null or empty text produces one chunk containing only ``end_id``. Duplicate rows produce
    duplicate chunks, null document ids are preserved, and other columns are dropped. No shuffle
    is needed.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _get_encoder(definition.value).ids(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_length))
        doc_indices = offsets_to_segment_ids(doc_chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
        chunk_token_offsets = np.append(
            offsets[doc_indices] + chunk_indices * max_length, len(ids)
        )
        return {
            "id": batch["id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * max_length,
            "length": np.diff(chunk_token_offsets),
            "ids": from_byte_buffer(ids, chunk_token_offsets * TOKEN_ID_DTYPE.itemsize),
        }

    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = (
        f"id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    )
    return map_slices(
        texts, chunk_batch, schema, slice_bytes=2 << 20
    ).withColumnRenamed("id", id_column)


class _Encoder:
    """Tokenizer wrapper that caches ids per word if the tokenizer ignores inter-word whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        words = [f" {word}" for word in _WHITESPACE_SAMPLE.split()]
        full_text_ids, *per_word_ids = self._encode(
            [_WHITESPACE_SAMPLE, *words]
        ).to_pylist()
        self._cache = (
            TokenCache(self._encode)
            if b"".join(per_word_ids) == full_text_ids
            else None
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if self._cache is None:
            data, offsets = to_byte_buffer(self._encode(texts.to_pylist()))
            return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        words = Words.of(texts)
        normalized, space_offsets = words.single_spaced()
        ids, offsets = self._cache.ids(
            np.frombuffer(normalized, np.uint8), space_offsets
        )
        return ids, offsets[words.bounds]

    def _encode(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
