"""Test WARC round trips and reading of hand-built, deliberately corrupted archives. All pages are synthetic."""

from __future__ import annotations

import hashlib
import struct
from random import Random

import pytest
import zstandard

from tests.llm.support import EDGE_CASE_TEXTS, random_words, with_clashing_columns
from tests.support import row_multiset, make_df
from weirhouse.llm.warc import read_archives, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:made-up>\r\n"
    b"WARC-Date: 2024-01-01T00:00:00Z\r\n"
    b"WARC-Payload-Digest: sha1:"
    + hashlib.sha1(b"hello").hexdigest().encode()
    + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that writes byte chunks as an archive and reads ``(payload, problem)`` per record."""

    def read_records(*chunks: bytes) -> list[tuple]:
        (tmp_path / "made.warc.zst").write_bytes(b"".join(chunks))
        records_df = read_archives(spark, str(tmp_path), max_record_bytes=1000).orderBy(
            "offset"
        )
        return records_df.select("payload", "problem").collect()

    return read_records


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        " ".join(random_words(Random(0), 1_000_000)),
    ]
    rows = [
        (page_id, f"http://a/é\r\n{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    output_dir = str(tmp_path / "a b%")
    summary_df = write_archives(
        with_clashing_columns(pages_df, "payload", "sha1").repartition(2), output_dir
    )
    assert sum(row.records for row in summary_df.collect()) == len(texts)
    payloads = [(text or "").encode() for text in texts]
    actual_df = read_archives(spark, output_dir).select(
        "url", "payload", "payload_digest", "problem"
    )
    assert row_multiset(actual_df) == row_multiset(
        (
            f"http://a/%C3%A9%0D%0A{page_id}",
            payload,
            hashlib.sha1(payload).hexdigest(),
            None,
        )
        for page_id, payload in enumerate(payloads)
    )


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    large_html = "é" * 500
    small_html = "a" * 999
    tied_html = "b" * 1000
    pages = [
        (1, large_html),
        (9, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (4, tied_html),
        (4, tied_html),
    ]
    write_archives(
        make_df(
            spark, PAGES_SCHEMA, [(page_id, None, html) for page_id, html in pages]
        ),
        str(tmp_path),
    )
    records = read_archives(spark, str(tmp_path)).collect()
    page_id_by_record = {
        row.record_id: row.headers.get("warc-page-id") for row in records
    }
    revisits = [
        (
            page_id_by_record[row.record_id],
            row.payload_bytes,
            page_id_by_record[row.headers["warc-refers-to"]],
        )
        for row in records
        if row.record_type == "revisit" and row.payload is None
    ]
    assert row_multiset(revisits) == row_multiset([("1", 1000, "9"), (None, 1000, "9")])
    assert sum(row.record_type == "response" for row in records) == len(pages) - len(
        revisits
    )
    assert len(records) == len(pages) and {row.url for row in records} == {
        "about:blank"
    }


def test_each_record_is_one_frame_compressed_with_leading_dictionary(spark, tmp_path):
    rng = Random(1)
    pages = [
        (page_id, "http://a/", " ".join(random_words(rng, 200)))
        for page_id in range(300)
    ]
    write_archives(make_df(spark, PAGES_SCHEMA, pages).coalesce(1), str(tmp_path))
    (content,) = (file.read_bytes() for file in tmp_path.glob("*.warc.zst"))
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    assert magic == 0x184D2A5D
    for row in read_archives(spark, str(tmp_path)).collect():
        assert (
            zstandard.get_frame_parameters(content[row.offset :]).dict_id
            == dictionary.dict_id()
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            content[row.offset :]
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_reads_uncompressed_dictionary_and_ignores_other_skippable_frames(read):
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    )
    record_frame = compressor.compress(RECORD)
    unknown_frame = make_skippable_frame(b"x", 0x184D2A50)
    assert (
        read(make_skippable_frame(RECORD), record_frame, unknown_frame, record_frame)
        == [(b"hello", None)] * 2
    )


def test_reports_invalid_records_and_continues_reading(read):
    invalid_records = {
        "unknown version line": RECORD.replace(b"1.0", b"9.9"),
        "header line without a colon": RECORD.replace(b"warc-type:", b"warc-type"),
        "missing header warc-date": RECORD.replace(b"WARC-Date", b"Other"),
        "content-length does not match the frame": RECORD * 2,
        "payload digest does not match": RECORD.replace(b"hello", b"jello"),
    }
    actual = read(*map(zstandard.compress, [*invalid_records.values(), RECORD]))
    assert actual == [
        *[(None, problem) for problem in invalid_records],
        (b"hello", None),
    ]


@pytest.mark.parametrize(
    ("ending", "problem"),
    [
        (zstandard.compress(RECORD)[:-3], "frame is cut off"),
        (zstandard.compress(RECORD * 50), "frame is too large"),
        (make_skippable_frame(b"abc")[:-1], "skippable frame is cut off"),
        (b"no frame at all", "frame cannot be decoded"),
    ],
    ids=["cut", "large", "skippable", "junk"],
)
def test_reports_invalid_frame_and_stops_reading_archive(read, ending, problem):
    first, last = read(zstandard.compress(RECORD), ending)
    assert first == (b"hello", None) and last.problem.startswith(problem)


def test_empty_table_round_trips(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/new").isEmpty()
    assert read_archives(spark, f"{tmp_path}/new").isEmpty()
