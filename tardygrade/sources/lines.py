"""Delimited text files as a table of lines: ``file_name``, 1-based ``line_no`` and ``line_text``.

Line 1 of each file is its header, so files of the same dataset may have different columns or a
different column order. A file without line 1 is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    monotonically_increasing_id,
)

from tardygrade.functions.delimited import Dialect
from tardygrade.runtime import stage

FILE = "file_name"
LINE_NO = "line_no"
TEXT = "line_text"
HEADER_NAMES = "names"
FIELDS = "fields"

_BLOCK = "_block"
_POSITION = "_place"


def with_file_metadata(text_scan: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each row of a batch or streaming text scan."""
    return text_scan.select(
        col("_metadata.file_path").alias(FILE),
        col("_metadata.file_block_start").alias(_BLOCK),
        col("value").alias(TEXT),
    )


def with_line_numbers(lines: DataFrame, *, fixed_partitions: bool = False) -> DataFrame:
    """Add line numbers to the output of ``with_file_metadata`` without sorting any file.

    A task reads a block in order, so a line's number is its position in the block plus the line
    count of the file's earlier blocks. The lines are staged because a second scan could split the
    files differently. A micro-batch has stable splits and can skip staging with
    ``fixed_partitions``.
    """

    def stage_if_needed(df: DataFrame) -> DataFrame:
        return df if fixed_partitions else stage(df, "lines")

    indexed_df = stage_if_needed(
        lines.withColumn(_POSITION, monotonically_increasing_id())
    )
    block_stats = indexed_df.groupBy(FILE, _BLOCK).agg(
        count("*").alias("n"), F.max(_POSITION).alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy(FILE).orderBy(_BLOCK))
    offsets = stage_if_needed(
        block_stats.select(FILE, _BLOCK, (running_count - col("last")).alias(LINE_NO))
    )
    return (
        indexed_df.join(offsets, [FILE, _BLOCK])
        .withColumn(LINE_NO, col(LINE_NO) + col(_POSITION))
        .drop(_BLOCK, _POSITION)
    )


def parse_file_headers(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return the header line of each file with its parsed column ``names``."""
    return lines.filter(col(LINE_NO) == 1).withColumn(
        HEADER_NAMES, dialect.names(col(TEXT))
    )


def stage_headers(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Stage the parsed headers so that their size is known and joins need not shuffle the lines."""
    return stage(parse_file_headers(lines, dialect), "headers")


def is_record() -> Column:
    """Return a predicate matching every non-empty line after line 1, including repeated headers."""
    return (col(LINE_NO) != 1) & (col(TEXT) != "")


def split_records(lines: DataFrame, headers: DataFrame, dialect: Dialect) -> DataFrame:
    """Add each record's header ``names`` and parsed ``fields`` (null if quoting is malformed)."""
    records = lines.filter(is_record()).join(headers.select(FILE, HEADER_NAMES), FILE)
    return with_pushdown_barrier(records, FIELDS, dialect.values(col(TEXT)))


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator to block predicate pushdown.

    With a plain ``withColumn``, Catalyst would inline the expression into every filter on it.
    """
    return df.select("*", explode(array(expr)).alias(name))
