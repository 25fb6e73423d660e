"""Write web pages as WARC 1.1 archives, and read archives back.

Each record is a separate gzip member, which allows random access by offset. Payloads are deduplicated: later pages
with the same payload become revisit records that point to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.task_files import new_file, open_file, ensure_directory
from wakeline.llm.words import slice_by_bytes
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import resolve_output_location

# Defaults for required WARC fields that are missing from a page.
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime(1970, 1, 1)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:\s*(\d+)", re.IGNORECASE)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 16 * 1024
_BATCH_BYTES = 4 * 1024 * 1024

_RECORD_FIELDS = {
    "page_id": "long",
    "record_type": "string",
    "url": "string",
    "date": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "path": "string",
    "offset": "long",
    "length": "long",
    "payload": "binary",
}


def write_archives(
    pages: DataFrame,
    output: str | None = None,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, and return a file manifest.

    The manifest (``path``, ``length``, ``records``) is stored in the ``manifest`` subdirectory. Among duplicate
    payloads of at least ``min_revisit_bytes``, the rows with the smallest page id are responses and the rest are
    revisits. Null html is an empty payload, and a row with a null page id is always a response. ``captured_at`` is a
    UTC timestamp without time zone. Null timestamps default to ``UNKNOWN_TIME`` and null URLs to ``UNKNOWN_URL``.
    Whitespace and other invalid URL characters are percent-encoded.
    """
    root = resolve_output_location(pages.sparkSession, output, "web-archive")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        (F.lit(None) if captured_at is None else captured_at)
        .cast("timestamp_ntz")
        .alias("time"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    # Payloads are compared by SHA-256, since pages with colliding SHA-1 digests exist.
    originals = (
        hashed_pages.filter(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .select("content", F.struct("page_id", "url", "time").alias("page"))
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.col("page_id") > F.col("original.page_id")
    records = hashed_pages.join(
        prepare_lookup_side(originals), "content", "left"
    ).select(
        "page_id",
        "url",
        "time",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )
    write_partition = partial(
        _write_files,
        ensure_directory(root / "archives"),
        max_file_bytes,
        compression_level,
    )
    records.mapInArrow(
        write_partition, "path string, length long, records long"
    ).write.parquet((root / "manifest").path)
    return pages.sparkSession.read.parquet((root / "manifest").path)


def read_captures(files: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the response and revisit records from each distinct gzipped archive in the ``path`` column.

    Columns: ``path``, ``offset`` and ``length`` of the gzip member, ``record_type``, ``url``, ``date``, ``page_id``,
    ``refers_to`` (a revisit's original page), ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full
    payload, and a response's ``payload`` if ``with_payloads`` is set. Page ids are null in third-party archives.
    A response's size and digest are computed from the stored payload. A corrupt file fails the job with an error
    that reports the file path and record offset.
    """
    paths = files.select("path").dropna().distinct()
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_FIELDS.items()
    )
    records = paths.repartition(max(1, paths.count())).mapInArrow(
        partial(_read_files, with_payloads), schema
    )
    return records if with_payloads else records.drop("payload")


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _identity(page: dict) -> tuple[str, str, str]:
    """Derive the record id, URL and date from the page alone, so that a revisit can reference its original."""
    url = quote(page["url"] or UNKNOWN_URL, safe=string.punctuation)
    date = f"{(page['time'] or UNKNOWN_TIME).isoformat(timespec='seconds')}Z"
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {date} {page['page_id']}")
    return f"<{record_id.urn}>", url, date


def _serialize_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        **dict(
            zip(("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"), _identity(page))
        ),
        "WARC-Payload-Digest": f"sha1:{_compute_payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= dict(
            zip(
                ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"),
                _identity(original),
            )
        )
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE


def _write_files(
    folder: str, max_bytes: int, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in slice_by_bytes(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        bytes_written = record_count = 0
        with new_file(folder, f"-{file_index}.warc.gz") as (path, stream):
            for page in chain([first_page], pages):
                bytes_written += stream.write(
                    zlib.compress(_serialize_record(page), level, _GZIP_WBITS)
                )
                record_count += 1
                if bytes_written >= max_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "length": [bytes_written], "records": [record_count]}
        )


def _members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    with pa.input_stream(
        open_file(path), compression=None, buffer_size=1 << 20
    ) as file:
        offset, data = 0, file.read(_READ_BYTES)
        while data:
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not data:
                    raise ValueError(
                        f"{path} ends inside the record at offset {offset}"
                    )
                try:
                    chunks.append(decompressor.decompress(data))
                except zlib.error as error:
                    raise ValueError(
                        f"{path} is damaged in the record at offset {offset}"
                    ) from error
                length += len(data) - len(decompressor.unused_data)
                data = decompressor.unused_data or file.read(_READ_BYTES)
            yield offset, length, b"".join(chunks)
            offset += length


def _parse_capture(record: bytes) -> dict | None:
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = warc_header.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or headers.get("content-length") != str(
        len(body) - len(_BLANK_LINE)
    ):
        raise ValueError("a gzip member must hold exactly one WARC record")
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    if headers.get("warc-type") == "response":
        size = len(payload)
        digest = _compute_payload_digest(payload)
    elif headers.get("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        payload = None
        size = length_match and int(length_match[1])
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
    else:
        return None
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri", UNKNOWN_URL).strip("<>"),
        "date": headers.get("warc-date"),
        "page_id": page_id,
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_files(
    with_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: data_type.replace("long", "int64")
            for name, data_type in _RECORD_FIELDS.items()
        }
    )
    buffer, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for offset, length, record in _members(path):
            try:
                capture = _parse_capture(record)
            except ValueError as error:
                raise ValueError(
                    f"{path} is damaged in the record at offset {offset}"
                ) from error
            if capture:
                payload = capture["payload"] if with_payloads else None
                buffer.append(
                    capture
                    | {
                        "path": path,
                        "offset": offset,
                        "length": length,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
