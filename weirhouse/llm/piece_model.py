"""Parse the SentencePiece model settings that its Python library does not expose."""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

# Field numbers and enum values from SentencePiece's protobuf model format.
_PIECE, _TRAINER_SPEC = 1, 2
_PIECE_TYPE, _USER_DEFINED = 3, 4
_MODEL_TYPE, _BLANK_AS_SUFFIX = 3, 24
_MODEL_KINDS = {1: "unigram", 2: "bpe"}
_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def get_model_kind(model_proto: bytes) -> str:
    """Return ``unigram`` or ``bpe``. Raise ``ValueError`` for models the lattice cannot handle."""
    settings = {_MODEL_TYPE: 1}
    for field, value in _fields(model_proto):
        if field == _TRAINER_SPEC:
            settings.update(_fields(value))
        elif field == _PIECE and (_PIECE_TYPE, _USER_DEFINED) in _fields(value):
            raise ValueError("Models with user-defined symbols are not supported")
    if settings.get(_BLANK_AS_SUFFIX):
        raise ValueError("Models whose pieces end with the blank are not supported")
    if settings[_MODEL_TYPE] not in _MODEL_KINDS:
        raise ValueError("Word and character models are not supported")
    return _MODEL_KINDS[settings[_MODEL_TYPE]]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field, _read_varint(stream)
        else:
            yield field, stream.read(
                _read_varint(stream)
                if wire_type == _DELIMITED
                else _FIXED_WIRE_TYPE_SIZES[wire_type]
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
