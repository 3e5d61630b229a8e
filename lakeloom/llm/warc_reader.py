"""Read WARC archives (ISO 28500) into one row per record, from any storage that Spark supports."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "first_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
    }
)
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
RECORD_ID_PATTERN = re.compile("<[^>]*>")
PADDING = " \t\r"
BATCH_BYTES = 4 << 20
# Approximate in-memory size of a record in bytes, excluding its payload.
RECORD_OVERHEAD = 1024


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the archives at `path`, which may be uncompressed, or gzipped per record or per file.

    For HTTP messages, `first_line` is the start line, `fields` holds the headers with lowercase names, and `payload`
    is the raw body. For WARC fields blocks, `fields` holds the parsed fields. `payload_digest` is the computed SHA-1
    of the payload and `declared_digest` is the one in the record header, both hex-encoded. A corrupt archive fails
    the job with an error that includes its path.

    Each archive is loaded by a single task in compressed form, so it must be smaller than 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_iter_record_batches, from_arrow_schema(RECORD_SCHEMA))


def _iter_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_records, buffered_bytes = [], 0
    for batch in batches:
        for archive_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in _parse_archive(archive_path, content.as_buffer()):
                buffered_records.append(record)
                buffered_bytes += record["payload_bytes"] + RECORD_OVERHEAD
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_records, RECORD_SCHEMA)
                    buffered_records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_records, RECORD_SCHEMA)


def _parse_archive(archive_path: str, content: pa.Buffer) -> Iterator[dict]:
    source = pa.BufferReader(content)
    if content[:2].to_pybytes() == GZIP_MAGIC:
        source = gzip.GzipFile(fileobj=source)
    try:
        for headers, block in _iter_raw_records(io.BufferedReader(source, 1 << 16)):
            yield {"archive": archive_path, **_parse_record(headers, block)}
    except (EOFError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"{archive_path} is damaged: {error}") from error


def _iter_raw_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block. Blocks are delimited by Content-Length, never by their content."""
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers = _parse_header_fields(b"".join(takewhile(bytes.strip, stream)))
        content_length = int(headers.get("content-length", -1))
        block = stream.read(max(content_length, 0))
        if len(block) != content_length:
            raise ValueError("a record does not have its declared length")
        yield headers, block


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding continuation lines and comma-joining repeated fields."""
    fields, name = {}, None
    for line in raw_headers.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(PADDING)
        elif ":" in line:
            name, value = line.split(":", 1)
            name, value = name.lower(), value.strip(PADDING)
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    content_type = headers.get("content-type", "").lower()
    first_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        separator = BLANK_LINE_PATTERN.search(block)
        line, _, raw_headers = block[: separator.start()].partition(b"\n")
        first_line = line.strip().decode(errors="replace")
        fields = _parse_header_fields(raw_headers)
        payload = block[separator.end() :]
    elif content_type.startswith("application/warc-fields"):
        fields = _parse_header_fields(block)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": RECORD_ID_PATTERN.findall(
            headers.get("warc-concurrent-to", "")
        ),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "first_line": first_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload, usedforsecurity=False).hexdigest(),
        "declared_digest": _sha1_digest_to_hex(headers.get("warc-payload-digest", "")),
        "payload": payload,
    }


def _sha1_digest_to_hex(labelled_digest: str) -> str | None:
    """Return a SHA-1 digest as hex, or None for other algorithms. Crawlers write digests in either base32 or base16."""
    algorithm, _, digest = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest
    )
