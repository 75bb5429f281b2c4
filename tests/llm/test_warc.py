"""Tests for ARC-to-WARC conversion and reading. Archives are synthetic, some deliberately corrupt."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import AnalysisException

from tardygrade.llm.warc import UNKNOWN_DATE, convert_arc_to_warc, read_arc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that mimics both ARC and WARC record headers.
PAYLOAD_WITH_FAKE_HEADERS = b"\xff\x00\nhttp://x.example/ 192.0.2.9 19990101000000 text/html 1\n\r\n\r\nWARC/1.1\r\n"


def record(url, body, version=1, date="19990203040506", length=None):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    length = len(body) if length is None else length
    return (
        f"{url} 192.0.2.1 {date} text/html; a=b{v2_fields} {length}\n".encode()
        + body
        + b"\n"
    )


def version_block(version):
    return record(
        "filedesc://old.arc", f"{version} 0 test\nURL and so on\n".encode(), version
    )


@pytest.fixture
def source(tmp_path):
    (tmp_path / "arc").mkdir()
    return tmp_path / "arc"


def test_converts_arc_v1_and_v2_to_readable_warc(spark, source, tmp_path):
    large_payload = b"0123456789abcdef" * (2**20 + 1)
    v1_records = [
        version_block(1),
        record(
            "http://a.example/with space",
            HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADERS,
            date="20010101000000",
        ),
        record("ftp://a.example/file", PAYLOAD_WITH_FAKE_HEADERS),
        record(
            "http://a.example/large", HTTP_HEADER + large_payload, date="199902030405"
        ),
        *[record("http://a.example/empty", HTTP_HEADER)] * 2,
    ]
    v2_records = [
        version_block(2),
        record("http://b.example/", HTTP_HEADER + PAYLOAD_WITH_FAKE_HEADERS, 2),
    ]
    (source / "1.arc").write_bytes(b"".join(v1_records))
    (source / "2.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    target = str(tmp_path / "warc")
    assert convert_arc_to_warc(spark, str(source), target).count() == 0

    rows = read_warc(spark, target).collect()
    assert all(row.intact for row in rows) and len({row.record_id for row in rows}) == 8
    pages = sorted(
        (row for row in rows if row.url), key=lambda row: (row.url, row.record_type)
    )
    assert [
        (row.url, row.record_type, row.date, row.http_head, row.payload)
        for row in pages
    ] == [
        (
            "ftp://a.example/file",
            "resource",
            "1999-02-03T04:05:06Z",
            b"",
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
        (
            "http://a.example/empty",
            "response",
            "1999-02-03T04:05:06Z",
            HTTP_HEADER,
            b"",
        ),
        ("http://a.example/empty", "revisit", "1999-02-03T04:05:06Z", HTTP_HEADER, b""),
        (
            "http://a.example/large",
            "response",
            "1999-02-03T04:05:00Z",
            HTTP_HEADER,
            large_payload,
        ),
        (
            "http://a.example/with%20space",
            "revisit",
            "2001-01-01T00:00:00Z",
            HTTP_HEADER,
            b"",
        ),
        (
            "http://b.example/",
            "response",
            "1999-02-03T04:05:06Z",
            HTTP_HEADER,
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
    ]
    revisit, response = pages[-2:]
    digest = (
        "sha1:"
        + base64.b32encode(hashlib.sha1(PAYLOAD_WITH_FAKE_HEADERS).digest()).decode()
    )
    assert revisit.payload_digest == response.payload_digest == digest
    assert revisit.refers_to == response.record_id
    assert revisit.headers["warc-refers-to-target-uri"] == response.url
    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc_to_warc(spark, str(source), target)


def test_writes_gzip_member_per_record_and_skips_dedup_of_small_payloads(
    spark, source, tmp_path
):
    (source / "1.arc").write_bytes(
        record("http://a.example/", HTTP_HEADER + b"same") * 3
    )
    target = tmp_path / "warc"
    convert_arc_to_warc(
        spark, str(source), str(target), min_revisit_bytes=5, records_per_file=2
    )
    members = []
    for file in target.glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == 3
    for member in members:
        assert member.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert member.endswith(
            b"Content-Length: 37\r\n\r\n" + HTTP_HEADER + b"same\r\n\r\n"
        )


def test_reports_corruption_and_converts_recoverable_records(spark, source, tmp_path):
    parts = [
        version_block(2),
        b"stray\nlines\n",
        record("http://1/", HTTP_HEADER, 2, date="19991399000000"),
        record("http://2/", b"longer than declared", 2, length=6),
        record("http://3/", HTTP_HEADER + b"fine", 2),
        record("http://4/", b"cut", 2, length=10**14),
    ]
    (source / "1.arc").write_bytes(b"".join(parts))
    (source / "2.arc.gz").write_bytes(gzip.compress(version_block(1))[:20])
    errors_df = convert_arc_to_warc(spark, str(source), str(tmp_path / "warc"))
    expected_errors = [
        "unreadable lines",
        "bad date",
        "wrong length",
        "truncated",
        "damaged stream",
    ]
    assert [row.problem for row in sorted(errors_df.collect())] == expected_errors
    pages = {row.url: row for row in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert pages["http://1/"].date == UNKNOWN_DATE
    assert [pages[f"http://{n}/"].payload for n in (2, 3)] == [b"longer", b"fine"]
    assert "warc-truncated" in pages["http://4/"].headers


def test_empty_directory_produces_no_records(spark, source, tmp_path):
    convert_arc_to_warc(spark, str(source), str(tmp_path / "warc"))
    assert read_arc(spark, str(source)).count() == 0
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
