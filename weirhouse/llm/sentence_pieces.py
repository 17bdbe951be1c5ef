"""SentencePiece encoding and decoding of text columns.

The ``sentencepiece`` library is only used to load the model and normalise text. Segmentation is
done by ``piece_lattice``, once per distinct word.
"""

from __future__ import annotations

from functools import cached_property, lru_cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from weirhouse.llm.arrays import lengths_to_offsets
from weirhouse.llm.columns import sanitize_text
from weirhouse.llm.piece_lattice import UNKNOWN_ID, MergeLattice, PieceLattice
from weirhouse.llm.piece_model import get_model_kind
from weirhouse.llm.tasks import arrow_column, struct_array
from weirhouse.llm.token_cache import TOKEN_ID_DTYPE, TokenCache
from weirhouse.llm.words import from_byte_buffer, to_byte_buffer

_SPACE_SYMBOL = "▁"
_IDS_TYPE = "array<int>"
_LATTICE_BY_MODEL_TYPE = {"unigram": PieceLattice, "bpe": MergeLattice}


class SentencePieceTokenizer:
    """Encode and decode Spark columns with a SentencePiece BPE or unigram model.

    Rows are processed independently and in full, so duplicates get the same result and no shuffle
    is needed. Other model types and models with user-defined symbols raise ``ValueError`` before
    any job runs.
    """

    def __init__(self, spark: SparkSession, model_path: str | PathLike):
        model_bytes = Path(model_path).read_bytes()
        self._model = spark.sparkContext.broadcast(
            (model_bytes, get_model_kind(model_bytes))
        )

    def encode(self, text: Column | str) -> Column:
        """Return the same token ids as the native encoder, or ``[]`` for null or empty text."""
        model = self._model
        return arrow_column(
            lambda texts: _get_codec(model.value).encode(texts),
            _IDS_TYPE,
            sanitize_text(text),
        )

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``round_trip``, true if they decode to the input.

        Encoding and decoding run in one UDF to avoid sending the ids to a second worker.
        """
        model = self._model

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = _get_codec(model.value).encode(texts)
            return struct_array(
                ids=ids, same=pc.equal(_get_codec(model.value).decode(ids), texts)
            )

        return arrow_column(
            encode_and_verify,
            f"ids {_IDS_TYPE}, round_trip boolean",
            sanitize_text(text),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array decodes to an empty string.

        Control ids are skipped, null or out-of-vocabulary ids become the model's unknown symbol,
        and invalid UTF-8 becomes U+FFFD. Decoding reverses encoding except for changes made by
        the model's normalisation; U+2581 always decodes to a space.
        """
        model = self._model
        ids_col = coalesce(ids, array()).cast("array<bigint>")
        decoded_bytes = arrow_column(
            lambda id_lists: _get_codec(model.value).decode(id_lists), "binary", ids_col
        )
        return make_valid_utf8(decoded_bytes.cast("string"))


class _Codec:
    """Per-worker codec for one model. Texts and pieces use plain spaces instead of U+2581."""

    def __init__(self, model: bytes, kind: str):
        self._kind = kind
        self._model = model = SentencePieceProcessor(model_proto=model)
        vocab_ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            token_id
            for token_id in vocab_ids
            if not any(check(token_id) for check in special_checks)
        ]
        self._ids = np.array(ids, TOKEN_ID_DTYPE)
        self._pieces = [
            piece.replace(_SPACE_SYMBOL, " ") for piece in model.id_to_piece(ids)
        ]
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self._byte_ids = (
            np.array(byte_ids, TOKEN_ID_DTYPE) if model.is_byte(byte_ids[0]) else None
        )
        self._cache = TokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts, first splitting between characters that are never adjacent in a piece."""
        normalized = [
            self._model.normalize(text) for text in texts.to_numpy(zero_copy_only=False)
        ]
        data, offsets = to_byte_buffer(
            pa.array([text.replace(_SPACE_SYMBOL, " ") for text in normalized])
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        ids, word_offsets = self._cache.ids(data, split_offsets)
        offsets = word_offsets[np.searchsorted(split_offsets, offsets)]
        if self._byte_ids is None:
            ids, offsets = _merge_consecutive_unknowns(
                ids, offsets, self._model.unk_id()
            )
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = from_byte_buffer(
            data, offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())]
        )
        if not self._model.normalize("a").startswith(_SPACE_SYMBOL):
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def _encode_words(self, words: list[str]) -> pa.Array:
        pieces, ends = self._lattice.cut(words)
        text = "".join(words)
        unknown_indices = np.flatnonzero(pieces == UNKNOWN_ID)
        fallback_ids = pa.array(
            [self._spelled(text[end - 1]) for end in ends[unknown_indices]], pa.binary()
        )
        pieces[unknown_indices] = len(self._ids) + np.arange(len(unknown_indices))
        known_ids = from_byte_buffer(
            self._ids, np.arange(len(self._ids) + 1) * TOKEN_ID_DTYPE.itemsize
        )
        data, offsets = to_byte_buffer(
            pa.concat_arrays([known_ids, fallback_ids]).take(pieces)
        )
        word_offsets = np.searchsorted(
            ends, lengths_to_offsets([len(word) for word in words]), "right"
        )
        return from_byte_buffer(data, offsets[word_offsets])

    def _spelled(self, character: str) -> bytes:
        if self._byte_ids is None:
            return np.array(self._model.unk_id(), TOKEN_ID_DTYPE).tobytes()
        return self._byte_ids[
            list(character.replace(" ", _SPACE_SYMBOL).encode())
        ].tobytes()

    @cached_property
    def _lattice(self) -> PieceLattice:
        """Segmentation lattice. Scores are merge ranks for BPE, log probabilities for unigram."""
        return _LATTICE_BY_MODEL_TYPE[self._kind](
            self._pieces, self._model.get_score(self._ids.tolist())
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of byte pairs that span a character boundary and occur in no piece."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._pieces):
            separable[list(piece[:-1]), list(piece[1:])] = False
        return separable.ravel()

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = dict(zip(self._ids.tolist(), map(str.encode, self._pieces)))
        surfaces[self._model.unk_id()] = self._model.decode(
            [self._model.unk_id()]
        ).encode()
        if self._byte_ids is not None:
            surfaces |= {
                token_id: bytes([value])
                for value, token_id in enumerate(self._byte_ids)
            }
        vocab_ids = range(self._model.vocab_size())
        return pa.array(
            [surfaces.get(token_id, b"") for token_id in vocab_ids], pa.large_binary()
        )


def _merge_consecutive_unknowns(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of unknown ids within a text into one. Return the new ids and offsets."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]


@lru_cache(maxsize=1)
def _get_codec(model: tuple[bytes, str]) -> _Codec:
    return _Codec(*model)
