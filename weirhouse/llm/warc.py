"""Write pages to ``.warc.zst`` archives and read archives as DataFrames of records.

Tasks stream archives record by record through Arrow file systems, so an archive can be any size
and can be stored on a shared disk, HDFS or an object store.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, make_valid_utf8, sha1, when

from weirhouse.llm.tasks import Columns, map_partitions
from weirhouse.llm.warc_format import (
    FrameReader,
    InvalidArchive,
    Record,
    build_http_record,
    parse_record,
    write_frames,
)
from weirhouse.operators.joins import skew_join
from weirhouse.workspace import Folder, stage_to_parquet

PAGE_HEADER = "WARC-Page-ID"
ORIGINAL_PAGE_HEADER = "WARC-Refers-To-Page-ID"

_SUFFIX = ".warc.zst"
# Standard WARC profile for revisit records identified by payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 256
_UNREADABLE_RECORD = Record({}, None, None, None)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write one record per row to new archives in ``folder`` and return ``(archive, records)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer
    id is stored as a response, and the others as revisits that refer to it. Rows tied for that id,
    such as duplicate rows, are all responses. Null ids sort lowest. A null payload is written as
    empty, and a null or empty URL as ``about:blank``. Other columns are ignored.

    Each task publishes one complete archive under a name that is stable across retries, so losing
    an executor does not duplicate records. Empty input produces a folder without archives.
    """
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col(id_column).cast("bigint").alias("id"),
        make_valid_utf8(url_column).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("length"),
        sha1(payload).alias("sha1"),
    )
    originals = (
        hashed_pages.filter(col("length") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("id").eqNullSafe(col("original"))
    records = skew_join(hashed_pages, originals, "sha1", "left").withColumn(
        "payload", when(~is_revisit, col("payload"))
    )
    target = Folder(pages.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(_write_archive, target.qualified(), uuid4(), date)
    manifest = stage_to_parquet(
        map_partitions(records, write_partition, "archive string, records bigint"),
        "archives",
    )
    target.publish_bytes("_SUCCESS", b"")
    return manifest


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the archives at ``path`` as one row per record, with its ``archive`` and ``offset``.

    ``headers`` maps lowercase names to values. ``payload`` is the block without its HTTP headers;
    it is null for revisits, and for all rows when ``payloads`` is false. ``payload_bytes`` and
    ``payload_digest`` describe the full payload in either case.

    A record with an invalid version, header, length or digest produces a row with the error in
    ``problem``. A corrupt or oversized frame does too, and the rest of that archive is skipped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(path)
    )
    records = map_partitions(
        files.select("path"),
        partial(_read_archives, payloads, max_record_bytes),
        """archive string, offset bigint, headers map<string, string>, payload binary,
           payload_bytes bigint, payload_digest string, problem string""",
    )
    header_columns = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return records.withColumns(
        {name: col("headers")[header] for name, header in header_columns.items()}
    )


def _located(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _write_archive(
    folder: str, run: UUID, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    records = (
        _build_page_record(page, run, date)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for page in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    if (first_record := next(records, None)) is None:
        return
    task, (fs, fs_path) = TaskContext.get(), _located(folder)
    filename = f"part-{task.partitionId():05}-{run.hex}{_SUFFIX}"
    temp_path = f"{fs_path}/_{filename}.attempt-{task.taskAttemptId()}"
    fs.create_dir(fs_path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        record_count = write_frames(stream, chain([first_record], records))
    fs.move(temp_path, f"{fs_path}/{filename}")
    yield {"archive": [f"{folder}/{filename}"], "records": [record_count]}


def _build_page_record(page: dict, run: UUID, date: str) -> bytes:
    """Serialize a page as a response or revisit record.

    A deduplicated payload's response id is derived from its digest, so any task can refer to it.
    """
    original_record_id = (
        None if page["original"] is None else f"<{uuid5(run, page['sha1']).urn}>"
    )
    is_revisit = page["payload"] is None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            original_record_id
            if original_record_id and not is_revisit
            else f"<{uuid4().urn}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        PAGE_HEADER: page["id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = original_record_id
        headers[ORIGINAL_PAGE_HEADER] = page["original"]
    return build_http_record(
        headers, page["length"], page["sha1"], page["payload"] or b""
    )


def _read_archives(
    payloads: bool, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    column_names = ("archive", "offset", *Record._fields, "problem")
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for offset, length, record, error in _iter_records(path, max_record_bytes):
            fields = record if payloads else record._replace(payload=None)
            rows.append((path, offset, *fields, error))
            buffered_bytes += length
            if buffered_bytes >= _BATCH_BYTES:
                yield dict(zip(column_names, zip(*rows)))
                rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(column_names, zip(*rows)))


def _iter_records(
    path: str, max_record_bytes: int
) -> Iterator[tuple[int, int, Record, str | None]]:
    """Yield ``(offset, decompressed length, record, error)`` for each frame of an archive."""
    fs, fs_path = _located(path)
    with io.BufferedReader(fs.open_input_file(fs_path), 1 << 20) as stream:
        reader = FrameReader(stream, max_record_bytes)
        try:
            for content in reader:
                try:
                    yield reader.offset, len(content), parse_record(content), None
                except InvalidArchive as error:
                    yield reader.offset, len(content), _UNREADABLE_RECORD, str(error)
        except InvalidArchive as error:
            yield reader.offset, 0, _UNREADABLE_RECORD, str(error)
