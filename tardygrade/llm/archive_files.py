"""Read and write directories of web archives with per-record gzip compression."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterable
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tardygrade.llm.tasks import Rows, map_rows

# Exceptions raised when reading a corrupt or truncated gzip stream.
STREAM_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_MAX_MEMBER_BYTES = 2**24 - 1
_READ_CHUNK_BYTES = 1 << 24


def compress_record(record: bytes, level: int = 1) -> bytes:
    """Compress a record into gzip members of under 16 MiB, so that each ends in a zero byte."""
    offsets = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[i : i + _MAX_MEMBER_BYTES], level, mtime=0)
        for i in offsets
    )


def write_archives(
    members: DataFrame, output_dir: str, suffix: str, records_per_file: int = 0
) -> None:
    """Write the ``member`` column, produced by ``compress_record``, to a new ``output_dir``.

    Uses Spark's text writer, so any file system works and task retries leave no duplicates. The
    writer appends a separator to every row, so each member's trailing zero byte is used for that.
    """
    trimmed_member = col("member").substr(lit(1), F.length("member") - 1).cast("string")
    writer = members.select(trimmed_member).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")

    spark = members.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for status in fs.listStatus(hadoop_path(output_dir)):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            target_path = hadoop_path(output_dir, name.removesuffix(".txt") + suffix)
            if not fs.rename(status.getPath(), target_path):
                raise OSError(f"Cannot rename {name} in {output_dir}")


def read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[str, BinaryIO], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each file under ``path``, plain or gzipped, through ``parse``.

    A task holds one compressed file, which Spark limits to 2 GB, and one record at a time.
    """

    def parse_files(files: Rows) -> Rows:
        for name, content in files:
            stream = io.BytesIO(content)
            is_gzip = content.startswith(b"\x1f\x8b")
            yield from parse(name, gzip.GzipFile(fileobj=stream) if is_gzip else stream)

    files = spark.read.format("binaryFile").load(path)
    return map_rows(files.select("path", "content"), parse_files, schema)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid preallocating for an untrusted length."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
