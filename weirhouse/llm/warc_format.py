"""WARC 1.1 records and the Zstandard container format of ``.warc.zst`` files.

A file may start with a skippable frame holding an optionally compressed dictionary. Each record
is then one frame, so any record can be decoded from its offset and the dictionary alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

_SKIPPABLE_HEADER = struct.Struct("<II")
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
# Zstandard expands data by at most 32,768x, so this also bounds the memory allocated per read.
_READ_BYTES = 4 << 10
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"


class InvalidArchive(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A parsed record: headers keyed by lowercase name, and the payload, its length and hex SHA-1.

    A revisit has no payload, only the declared length and digest of the original payload.
    """

    headers: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None


def build_http_record(
    headers: Mapping[str, object], length: int, sha1: str, payload: bytes
) -> bytes:
    """Serialize a record for an HTML page of ``length`` bytes, omitting headers set to None."""
    response = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    block = (
        "\r\n".join([*response, f"Content-Length: {length}"]).encode()
        + _BLANK_LINE
        + payload
    )
    fields = {
        **headers,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join([_VERSIONS[-1], *lines]).encode(), block, b""])


def parse_record(content: bytes) -> Record:
    """Parse a complete record, validating its version, headers, length and payload digest."""
    warc_header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise InvalidArchive("unknown version line")
    if not all(":" in line for line in lines):
        raise InvalidArchive("header line without a colon")
    fields = (line.split(":", 1) for line in lines)
    headers = {name.lower(): value.strip() for name, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise InvalidArchive(f"missing header {missing[0]}")
    block = rest.removesuffix(_BLANK_LINE)
    if (
        len(block) == len(rest)
        or headers["content-length"].zfill(20) != f"{len(block):020}"
    ):
        raise InvalidArchive("content-length does not match the frame")

    http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    declared_digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == "revisit":
        length_match = re.search(rb"(?im)^content-length:\s*(\d{1,18})\b", http_header)
        return Record(
            headers, None, length_match and int(length_match[1]), declared_digest
        )
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest) and "warc-truncated" not in headers:
        raise InvalidArchive("payload digest does not match")
    return Record(headers, payload, len(payload), digest)


def _parse_sha1_digest(digest_header: str) -> str | None:
    algorithm, _, value = digest_header.partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value, True)
        ).hex()
    except ValueError as error:
        raise InvalidArchive("payload digest is neither base 32 nor hex") from error


def write_frames(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write a dictionary trained on the first records, then all records. Return their count."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        # Too few records to train a dictionary, which is optional in this format.
        dictionary = None
    else:
        compressed = zstandard.compress(dictionary.as_bytes())
        stream.write(
            _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    record_count = 0
    for record in chain(samples, records):
        stream.write(compressor.compress(record))
        record_count += 1
    return record_count


class FrameReader:
    """Iterate over the decompressed frames of a seekable archive.

    ``offset`` is the start of the most recently read frame, or of the frame that failed to read.
    """

    def __init__(self, stream: BinaryIO, max_frame_bytes: int):
        self.offset = 0
        self._stream = stream
        self._max_bytes = max_frame_bytes
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[bytes]:
        file_size = self._stream.seek(0, 2)
        try:
            while self._stream.seek(self.offset) < file_size:
                magic, length = _SKIPPABLE_HEADER.unpack(
                    self._stream.read(_SKIPPABLE_HEADER.size)
                )
                if magic & ~0xF == _SKIPPABLE_MAGIC:
                    frame_end = self._stream.tell() + length
                    if frame_end > file_size:
                        raise InvalidArchive("skippable frame is cut off")
                    if magic == _DICTIONARY_MAGIC:
                        self._load_dictionary(length)
                else:
                    self._stream.seek(self.offset)
                    yield self._frame()
                    frame_end = self._stream.tell()
                self.offset = frame_end
        except (zstandard.ZstdError, struct.error) as error:
            raise InvalidArchive(f"frame cannot be decoded: {error}") from error

    def _load_dictionary(self, length: int) -> None:
        if length > self._max_bytes:
            raise InvalidArchive("dictionary is too large")
        content = self._stream.read(length)
        if content.startswith(zstandard.FRAME_HEADER):
            self._stream.seek(-length, 1)
            self._decompressor = zstandard.ZstdDecompressor()
            content = self._frame()
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _frame(self) -> bytes:
        decoder = self._decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not (compressed := self._stream.read(_READ_BYTES)):
                raise InvalidArchive("frame is cut off")
            content += decoder.decompress(compressed)
            if len(content) > self._max_bytes:
                raise InvalidArchive("frame is too large")
        self._stream.seek(-len(decoder.unused_data), 1)
        return bytes(content)
