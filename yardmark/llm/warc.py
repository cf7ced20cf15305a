"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so it can be fetched by offset and length. Tasks stream archives
directly to and from the directory, which must be on a file system accessible to Arrow. Each task attempt
uses unique file names, and only archives from attempts that Spark committed are listed in the manifest,
so a lost executor leaves at most an orphaned file.

Pages have ``page_id``, ``url`` and ``html``; other columns are ignored. Every row becomes a record,
including duplicates. Null html and url values are treated as empty. A page without an id is never the
target of a revisit. Payloads are never truncated. Empty input produces a directory with no archives.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardmark.llm.documents import text_or_empty
from yardmark.llm.tasks import CHUNK_BYTES, map_texts, split_batches, sanitize_text
from yardmark.operators.joins import lookup, checkpoint_and_broadcast_if_small

MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, refers_to_id string, "
    "url string, date string, payload_bytes long, payload_digest string, payload binary"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    warc_dir: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``pages`` to archives in a new directory ``warc_dir`` and return the manifest.

    ``captured_at`` is each page's timezone-naive UTC timestamp; null defaults to the Unix epoch. Among pages
    sharing a payload of at least ``min_revisit_bytes``, the lowest id becomes a response record and the rest
    become revisits. A task rolls over to a new archive after writing ``archive_bytes``.
    """
    timestamp = F.coalesce(
        captured_at.cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    captures = pages.select(
        "page_id",
        sanitize_text("url"),
        F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .select(
            "sha1",
            F.when(
                F.col("page_id").isNotNull(), F.struct("page_id", "date", "url")
            ).alias("capture"),
        )
        .groupBy("sha1")
        .agg(F.min("capture").alias("first"), F.count("*").alias("n_captures"))
        .where("n_captures > 1")
        .selectExpr(
            "sha1",
            "first.page_id AS first_id",
            "first.date AS first_date",
            "first.url AS first_url",
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_record(row)
            for chunk in split_batches(batches, "payload")
            for row in chunk.to_pylist()
        )
        for entry in _write_archives(records, warc_dir, archive_bytes):
            yield pa.RecordBatch.from_pylist([entry])

    captures_with_originals = lookup(
        captures, checkpoint_and_broadcast_if_small(originals), "sha1", "left"
    )
    map_texts(captures_with_originals, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{warc_dir}/manifest"
    )
    return read_manifest(pages.sparkSession, warc_dir)


def read_manifest(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read the manifest of archives that ``write_warc`` committed to ``warc_dir``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{warc_dir}/manifest")


def read_warc(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read response and revisit records from the ``.warc.gz`` files in column ``archive``, one task per file.

    Returns the ``RECORD_SCHEMA`` columns, with ``captured_at`` replacing ``date``, plus the ``page_id`` and
    ``refers_to`` that ``write_warc`` encoded in the record ids. Size and digest describe the full payload,
    even for a revisit. A truncated archive or a payload digest mismatch fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for rows in _read_archive(archive, with_payloads):
                yield pa.RecordBatch.from_pylist(rows, schema)

    def extract_page_id(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")

    partitioned_paths = archives.select("archive").repartitionByRange(
        max(archives.count(), 1), "archive"
    )
    records = partitioned_paths.mapInArrow(read_partition, RECORD_SCHEMA)
    captured_at = F.rtrim("date", F.lit("Z")).try_cast("timestamp_ntz")
    return records.withColumns(
        {
            "captured_at": captured_at,
            "page_id": extract_page_id("record_id"),
            "refers_to": extract_page_id("refers_to_id"),
        }
    ).drop("date")


def _encode_record(page: dict[str, Any]) -> bytes:
    """Encode a page as a gzipped WARC record. A revisit keeps the HTTP headers and omits the payload."""
    digest = base64.b32encode(page["sha1"]).decode()
    is_revisit = page["first_id"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}:{digest}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{page['first_id']}:{digest}>",
            "WARC-Refers-To-Target-URI": _escape_url(page["first_url"]),
            "WARC-Refers-To-Date": page["first_date"],
        }
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        level=3,
        wbits=_GZIP_WBITS,
    )


def _encode_headers(start_line: str, headers: dict[str, Any]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _write_archives(
    records: Iterator[bytes], warc_dir: str, archive_bytes: int
) -> Iterator[dict[str, Any]]:
    """Write one task's records, yielding a manifest entry for each archive once it is closed."""
    task_context = TaskContext.get()
    file_counter = count()
    fs, root = _resolve_file_system(warc_dir)
    for first_record in records:
        file_name = f"part-{task_context.partitionId():05d}-{task_context.taskAttemptId()}-{next(file_counter):03d}.warc.gz"
        fs.create_dir(root)
        n_records = n_bytes = 0
        with fs.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=CHUNK_BYTES
        ) as sink:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + sink.write(record)
                if n_bytes >= archive_bytes:
                    break
        yield {
            "archive": f"{warc_dir}/{file_name}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }


def _read_archive(archive: str, with_payloads: bool) -> Iterator[list[dict[str, Any]]]:
    """Yield an archive's captures in batches of about ``CHUNK_BYTES`` of uncompressed records."""
    fs, path = _resolve_file_system(archive)
    rows, buffered_bytes = [], 0
    with fs.open_input_stream(
        path, compression=None, buffer_size=CHUNK_BYTES
    ) as source:
        for offset, length, record in _iter_gzip_members(source):
            capture = _parse_capture(record, with_payloads)
            if capture:
                rows.append(
                    {"archive": archive, "offset": offset, "length": length, **capture}
                )
                buffered_bytes += len(record)
            if buffered_bytes >= CHUNK_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
    yield rows


def _iter_gzip_members(source: BinaryIO) -> Iterable[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, data = 0, b""
    while data := data or source.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = io.BytesIO()
        length = 0
        while not decompressor.eof:
            data = data or source.read(_READ_BYTES)
            if not data:
                raise ValueError(
                    f"The archive ends within the record at offset {offset}."
                )
            content.write(decompressor.decompress(data))
            length += len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
        yield offset, length, content.getvalue()
        offset += length


def _parse_capture(record: bytes, with_payload: bool) -> dict[str, Any] | None:
    warc_headers, body = _parse_headers(record)
    record_type = warc_headers.get("warc-type")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(body[: int(warc_headers["content-length"])])
    algorithm, _, declared_digest = warc_headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    if record_type == "response":
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and digest != declared_digest:
            raise ValueError(
                f"The payload of {warc_headers.get('warc-record-id')} does not match its digest."
            )
    else:
        content_length = http_headers.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = declared_digest
    return {
        "record_type": record_type,
        "record_id": warc_headers.get("warc-record-id"),
        "refers_to_id": warc_headers.get("warc-refers-to"),
        "url": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if with_payload and record_type == "response" else None,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode("utf-8", "replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and path."""
    if location.startswith("file:") or "://" not in location:
        return LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
