"""Convert legacy ARC archives to WARC 1.1, deduplicating identical payloads.

An ARC record consists of a header line, whose fields depend on the version declared in the file's
first record, and a body of the declared length. ARC has no record ids, types or digests, so these
are derived from each record's location, URL and content, which makes the records deterministic.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from tardygrade.llm.archive_files import (
    STREAM_ERRORS,
    compress_record,
    read_archives,
    read_up_to,
    write_archives,
)
from tardygrade.llm.tasks import Rows, map_rows, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Header patterns for each ARC version. Old crawlers left spaces in URLs and content types.
_ARC_START = rb"(?P<url>.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<mime>.{0,255}?) "
_ARC_END = rb"(?P<length>\d{1,15})\r?\n"
_ARC_HEADERS = {
    1: re.compile(_ARC_START + _ARC_END),
    # Version 2 adds the result code, checksum, redirect location, offset and file name.
    2: re.compile(_ARC_START + rb"(?:-?\d+|-) \S+ \S+ (?:\d+|-) \S+ " + _ARC_END),
}
_VERSION_BLOCK = b"filedesc:"
_LINE_BYTES = 1 << 20
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_PRINTABLE = "".join(map(chr, range(33, 127)))

_ARC_SCHEMA = (
    "arc_file string, arc_offset bigint, arc_version int, problem string, record_id string, "
    "record_type string, url string, ip string, date string, content_type string, "
    "payload_digest string, http_head binary, payload binary"
)
_WARC_SCHEMA = (
    "warc_file string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_digest string, headers map<string,string>, http_head binary, "
    "payload binary, intact boolean"
)


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the version 1 or 2 ARC files under ``path`` and derive WARC fields for each record.

    Corrupt input is reported in the problem column instead of raising. A record with a ``bad date``
    gets ``UNKNOWN_DATE``; one that is ``truncated`` or has the ``wrong length`` keeps the available
    bytes up to its declared length. A run of ``unreadable lines`` or a ``damaged stream`` produces
    a row with a null record_id. Reading resumes at the next header line or the next file.
    """
    return read_archives(spark, path, _parse_arc_records, _ARC_SCHEMA)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    records_per_file: int = 20_000,
) -> DataFrame:
    """Convert the ARC files under ``source`` to ``.warc.gz`` files in the new directory ``target``.

    Version blocks become warcinfo records, HTTP and DNS captures become responses, and everything
    else becomes a resource. Responses with identical payloads of at least ``min_revisit_bytes``
    (including empty ones by default) are deduplicated: the first is kept and the rest become
    revisit records that retain their HTTP headers.

    Args:
        precedence: An expression over the columns of ``read_arc`` whose smallest value selects the
            response to keep. Defaults to the date. Nulls sort last; file and offset break ties.

    Returns:
        arc_file, arc_offset and problem for every problem found in the input.
    """
    records = read_arc(spark, source)
    precedence = col("date") if precedence is None else precedence
    sort_key = struct(
        isnull(precedence).alias("is_null"),
        precedence.alias("value"),
        "arc_file",
        "arc_offset",
    )
    can_deduplicate = (col("record_type") == "response") & (
        F.length("payload") >= min_revisit_bytes
    )
    catalog = records.select(
        struct(sort_key.alias("order"), "record_id", "url", "date").alias("record"),
        when(can_deduplicate, col("payload_digest")).alias("digest"),
        "problem",
    )
    catalog = materialize(catalog, "arc-catalog")

    # Aggregate digests rather than payloads, so a heavily duplicated payload causes no task skew.
    originals = (
        catalog.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("record").alias("original"), count("*").alias("records"))
        .filter("records > 1")
    )
    revisits = (
        catalog.join(materialize(originals, "first-responses"), "digest")
        .filter("record.record_id != original.record_id")
        .select(
            "record.record_id", col("original").dropFields("order").alias("original")
        )
    )
    parsed_records = records.filter(col("record_id").isNotNull())
    output_records = parsed_records.join(
        materialize(revisits, "revisits"), "record_id", "left"
    )
    columns = output_records.columns

    def serialize_records(rows: Rows) -> Rows:
        return (
            (compress_record(_serialize_warc_record(dict(zip(columns, row)))),)
            for row in rows
        )

    gzip_members = map_rows(output_records, serialize_records, "member binary")
    write_archives(gzip_members, target, ".warc.gz", records_per_file)
    corrupt_records = catalog.filter(col("problem").isNotNull())
    return corrupt_records.select(
        "record.order.arc_file", "record.order.arc_offset", "problem"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path``.

    The intact column indicates whether a block matches its declared length and SHA-1 digest.
    Unlike ``read_arc``, this fails on files that are not in the expected format.
    """
    return read_archives(spark, path, _parse_warc_records, _WARC_SCHEMA)


def _parse_arc_records(name: str, stream: BinaryIO) -> Iterator[tuple]:
    version, offset, is_resyncing = 1, 0, False
    null_fields = (None,) * 9
    try:
        while line := stream.readline(_LINE_BYTES):
            start, offset = offset, offset + len(line)
            is_version_block = line.startswith(_VERSION_BLOCK)
            # A version 2 header also parses as version 1, with the extra fields in its content type.
            header = _ARC_HEADERS[1 if is_version_block else version].fullmatch(line)
            if header is None:
                if line.strip() and not is_resyncing:
                    is_resyncing = True
                    yield name, start, version, "unreadable lines", *null_fields
                continue

            length, is_resyncing = int(header["length"]), False
            body = read_up_to(stream, length)
            offset += len(body)
            problem = "truncated" if len(body) < length else None
            if is_version_block:
                version = 2 if body.startswith(b"2") else 1
                header = _ARC_HEADERS[version].fullmatch(line) or header
            else:
                trailer = stream.readline(_LINE_BYTES)
                offset += len(trailer)
                problem = "wrong length" if trailer.strip() else problem
            yield name, start, version, *_to_warc_fields(
                f"{name}#{start}", header, body, problem
            )
    except STREAM_ERRORS:
        yield name, offset, version, "damaged stream", *null_fields


def _to_warc_fields(
    location: str, header: re.Match, body: bytes, problem: str | None
) -> tuple:
    """Return an ARC record's problem, if any, followed by its WARC fields."""
    url, ip = (quote(header[name], _PRINTABLE) for name in ("url", "ip"))
    content_type = quote(header["mime"], _PRINTABLE + " ")
    if "/" not in content_type:
        content_type = "application/octet-stream"
    scheme = url.partition(":")[0].lower()

    http_head, payload = b"", body
    if header["url"].startswith(_VERSION_BLOCK):
        record_type = "warcinfo"
    elif body.startswith(b"HTTP/"):
        record_type = "response"
        content_type = "application/http;msgtype=response"
        http_head, payload = _split_http(body)
    else:
        record_type = "response" if scheme in ("http", "https", "dns") else "resource"

    date = _iso_date(header["date"])
    return (
        problem or (None if date else "bad date"),
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, location).urn}>",
        record_type,
        url,
        None if ip in ("-", "0", "0.0.0.0") else ip,
        date or UNKNOWN_DATE,
        content_type,
        sha1_digest(payload),
        http_head,
        payload,
    )


def _iso_date(digits: bytes) -> str | None:
    digits = digits.ljust(14, b"0")
    parts = (int(digits[start : start + 2]) for start in range(4, 14, 2))
    try:
        return datetime(int(digits[:4]), *parts).isoformat() + "Z"
    except ValueError:
        return None


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    blank_line = _HTTP_HEAD_END.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def _serialize_warc_record(record: dict) -> bytes:
    original = record["original"]
    is_warcinfo = record["record_type"] == "warcinfo"
    block = record["http_head"] + (b"" if original else record["payload"])
    headers = {
        "WARC-Type": "revisit" if original else record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": None if is_warcinfo else record["url"],
        "WARC-IP-Address": None if is_warcinfo else record["ip"],
        "WARC-Payload-Digest": None if is_warcinfo else record["payload_digest"],
        "WARC-Block-Digest": sha1_digest(block),
        "WARC-Truncated": "unspecified" if record["problem"] == "truncated" else None,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    headers |= {"Content-Type": record["content_type"], "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _parse_warc_records(name: str, stream: BinaryIO) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record in {name}, found {line[:40]!r}")
        headers = {}
        while field := stream.readline().strip():
            key, _, value = field.decode(errors="replace").partition(":")
            headers[key.lower()] = value.strip()

        length = int(headers["content-length"])
        block = read_up_to(stream, length)
        expected_digest = headers.get("warc-block-digest", "")
        digest_mismatch = expected_digest.startswith(
            "sha1:"
        ) and expected_digest != sha1_digest(block)
        is_http = headers.get("content-type", "").startswith("application/http")
        fields = (
            "record-id",
            "type",
            "target-uri",
            "date",
            "refers-to",
            "payload-digest",
        )
        yield (
            name,
            *(headers.get(f"warc-{field}") for field in fields),
            list(headers.items()),
            *(_split_http(block) if is_http else (b"", block)),
            len(block) == length and not digest_mismatch,
        )
