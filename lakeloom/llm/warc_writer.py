"""Write pages as WARC 1.1 archives (ISO 28500) using Spark's built-in file writer and commit protocol."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    when,
)

from lakeloom.frames import add_projection_barrier
from lakeloom.llm.documents import null_to_empty, materialize_and_release_shuffle
from lakeloom.operators.joins import lookup

CRLF = "\r\n"
RECORD_END = CRLF + CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAYLOAD_TYPE = "text/html; charset=utf-8"
NO_URL = "about:blank"
PAGE_ID_FIELD = "page-id"

Text = Column | str


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    captures_per_file: int = 5000,
) -> None:
    """Write request, response and metadata records for each (`page_id`, `url`, `html`) row to a new `output_dir`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id stores the payload
    and the others become revisit records. A null `html` is written as empty, a null `url` as `about:blank`, and
    whitespace in URLs is percent-encoded. A null id sorts lowest and is omitted from the metadata. Duplicate rows share
    record ids, so they form a single capture. Each file is a single gzip stream with Spark's default text file name.
    Empty input produces a directory with no records. Other columns are ignored.
    """
    url = coalesce("url", lit(NO_URL))
    for char in " \t\n\v\f\r":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    hashed_pages = pages.select(
        "page_id", url.alias("url"), null_to_empty("html").alias("html")
    )
    hashed_pages = add_projection_barrier(
        hashed_pages.withColumn("digest", sha1("html")), "url", "digest"
    )
    records = hashed_pages.withColumn("record_id", _generate_record_id("response"))

    original = F.max(struct("page_id", "record_id", "url")).alias("holder")
    dedup_candidates = records.filter(octet_length("html") >= min_revisit_bytes)
    payload_counts = dedup_candidates.groupBy("digest").agg(
        original, count("*").alias("n")
    )
    duplicate_payloads = materialize_and_release_shuffle(
        payload_counts.filter("n > 1").drop("n"), "shared-payloads"
    )

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = lookup(records, duplicate_payloads, "digest", "left").select(
        _format_capture(warc_date)
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": captures_per_file,
    }
    captures.write.options(**options).text(output_dir, lineSep=RECORD_END)


def _format_capture(warc_date: str) -> Column:
    html, original = col("html"), col("holder")
    common_headers = {"WARC-Date": warc_date, "WARC-Target-URI": col("url")}
    companion_headers = common_headers | {"WARC-Concurrent-To": col("record_id")}
    response_headers = common_headers | {
        "WARC-Payload-Digest": _concat_strings("sha1:", col("digest")),
        "Content-Type": "application/http;msgtype=response",
    }
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
    }
    revisit_headers |= {
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": warc_date,
    }

    host, target = (
        regexp_extract("url", "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    http_request = _format_headers(
        _concat_strings("GET /", target, " HTTP/1.1"), {"Host": host}
    )
    http_response_head = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": PAYLOAD_TYPE, "Content-Length": octet_length(html)},
    )
    metadata_fields = null_to_empty(
        _concat_strings(f"{PAGE_ID_FIELD}: ", col("page_id"), CRLF)
    )

    request = _format_record(
        "request",
        companion_headers | {"Content-Type": "application/http;msgtype=request"},
        http_request,
    )
    response = _format_record(
        "response", response_headers, concat(http_response_head, html), col("record_id")
    )
    revisit = _format_record(
        "revisit",
        response_headers | revisit_headers,
        http_response_head,
        col("record_id"),
    )
    metadata = _format_record(
        "metadata",
        companion_headers | {"Content-Type": "application/warc-fields"},
        metadata_fields,
    )
    main_record = when(original.record_id != col("record_id"), revisit).otherwise(
        response
    )
    return _concat_strings(request, RECORD_END, main_record, RECORD_END, metadata)


def _format_record(
    record_type: str,
    headers: dict[str, Text],
    block: Column,
    record_id: Column | None = None,
) -> Column:
    base_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": (
            _generate_record_id(record_type) if record_id is None else record_id
        ),
    }
    return concat(
        _format_headers(
            "WARC/1.1", base_headers | headers | {"Content-Length": octet_length(block)}
        ),
        block,
    )


def _generate_record_id(record_type: str) -> Column:
    """Generate a deterministic, name-based UUID so that a retried task writes the same records."""
    md5_hex = md5(concat_ws(" ", lit(record_type), "digest", "url", "page_id"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_headers(first_line: Text, headers: dict[str, Text]) -> Column:
    return _concat_strings(
        first_line,
        *(_concat_strings(f"{CRLF}{name}: ", value) for name, value in headers.items()),
        RECORD_END,
    )


def _concat_strings(*parts: Text) -> Column:
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )
