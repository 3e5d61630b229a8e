"""Tests for WARC write/read round trips and assembling captures from records across archives."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from lakeloom.llm.queries import archived_pages
from lakeloom.llm.warc_captures import assemble_captures, extract_captured_pages
from lakeloom.llm.warc_reader import read_records
from lakeloom.llm.warc_writer import write_archives
from tests.compare import to_multiset, collect_rows
from tests.llm.corpora import generate_text, read_sample_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_warc_record(record_type, record_id, *headers, block=b""):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def round_trip(spark, rows, output_dir):
    write_archives(
        table(spark, rows, PAGES_SCHEMA),
        str(output_dir / "archives"),
        captures_per_file=2,
    )
    return extract_captured_pages(
        assemble_captures(read_records(spark, str(output_dir / "archives")))
    ).collect()


def test_round_trip_preserves_payloads_and_stores_large_duplicates_as_revisits(
    spark, tmp_path
):
    large_html, small_html, url = "é" * 500, "x" * 999, "http://example.org/a?b#c"
    cases = [
        (5, large_html, 9),
        (9, large_html, None),
        (7, large_html, 9),
        (None, large_html, 9),
        (1, small_html, None),
        (2, small_html, None),
    ]
    cases += [
        (3, None, None),
        (4, "", None),
        (6, generate_text("very long", 300_000), None),
    ]
    # This payload mimics a boundary between two WARC records.
    cases += [
        (8, "\r\n\r\n" + build_warc_record("response", "fake").decode() + "\0", None)
    ]
    rows = [(page_id, url, html) for page_id, html, _ in cases]
    pages = round_trip(
        spark,
        [*rows, rows[0], (10, None, "a"), (11, "http://a b\r\nc/", "b")],
        tmp_path,
    )

    expected = [
        (page_id, url, (html or "").encode(), refers_to)
        for page_id, html, refers_to in cases
    ]
    expected += [
        (10, "about:blank", b"a", None),
        (11, "http://a%20b%0D%0Ac/", b"b", None),
    ]
    assert to_multiset(
        (page.page_id, page.url, bytes(page.payload), page.refers_to) for page in pages
    ) == to_multiset(expected)
    for page in pages:
        assert page.record_type == ("revisit" if page.refers_to else "response")
        assert (page.payload_bytes, page.payload_digest) == (
            len(page.payload),
            hashlib.sha1(page.payload).hexdigest(),
        )


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert round_trip(spark, [], tmp_path) == []


def test_assembles_captures_across_archives_from_references_in_either_direction(
    spark, tmp_path
):
    digest = hashlib.sha1(b"body")
    digest_header = (
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}"
    )
    headers = (
        "WARC-Concurrent-To: <asked>",
        "WARC-Concurrent-To:",
        " <noted>",
        "Content-Type: application/http",
    )
    response_record = build_warc_record(
        "response",
        "main",
        digest_header,
        *headers,
        block=b"HTTP/1.1 200 OK\r\n\r\nbody",
    )
    first_archive = [build_warc_record("warcinfo", "info"), response_record]
    second_archive = [
        build_warc_record("request", "asked"),
        build_warc_record("request", "asked"),
        build_warc_record("metadata", "noted"),
    ]
    second_archive += [
        build_warc_record("metadata", "afar", "WARC-Concurrent-To: <asked>"),
        build_warc_record("resource", "alone"),
    ]
    second_archive += [
        build_warc_record(record_type, record_type, "WARC-Concurrent-To: <lost>")
        for record_type in ("request", "metadata")
    ]
    (tmp_path / "first.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_archive))
    )
    (tmp_path / "second.warc").write_bytes(b"".join(second_archive))

    captures = {
        row.capture_id: row
        for row in assemble_captures(read_records(spark, str(tmp_path))).collect()
    }
    assert {
        capture_id: [record.record_id for record in row.requests + row.metadata]
        for capture_id, row in captures.items()
    } == {
        "<main>": ["<asked>", "<afar>", "<noted>"],
        "<alone>": [],
        "<lost>": ["<request>", "<metadata>"],
    }
    response = captures["<main>"].response
    assert response.payload_digest == response.declared_digest == digest.hexdigest()
    assert (
        response.first_line == "HTTP/1.1 200 OK" and captures["<lost>"].response is None
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record("resource", "one", block=b"x" * 50)[:-20]
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_archived_sample_pages_preserve_payload_size_and_digest(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_sample_rows(sample_dir, "pages")
    }
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in payloads.items()
    ]
    assert collect_rows(
        archived_pages(spark, sample_dir), "page_id", "payload_bytes", "payload_digest"
    ) == to_multiset(expected)
