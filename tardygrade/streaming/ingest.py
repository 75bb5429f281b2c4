"""Streaming ingestion of raw charge files into a typed table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode
from pyspark.sql.streaming import DataStreamWriter

from tardygrade import schema as S
from tardygrade.functions.delimited import Dialect
from tardygrade.operators.ordered import with_row_number
from tardygrade.runtime import cached
from tardygrade.sources import lines as L
from tardygrade.sources import records as R
from tardygrade.streaming.sinks import AppendTable, UpsertTable, checkpointed_writer


def ingest_charge_lines(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Ingest a stream of numbered lines that may arrive out of order, even before their header."""
    return checkpointed_writer(R.filter_charge_lines(lines), folder).foreachBatch(
        partial(_load_lines, folder)
    )


def ingest_charge_files(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    dialect: Dialect = R.INPUT_DIALECT,
) -> DataStreamWriter:
    """Ingest CSV files of past and new charges as they arrive in the ``inbox`` folder."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(L.with_line_numbers(batch_df, fixed_partitions=True)) as lines:
            _append_records(
                folder, lines, L.parse_file_headers(lines, dialect), batch_id, dialect
            )

    stream_df = R.scan_datasets(reader, inbox, R.CHARGE_DATASETS)
    return checkpointed_writer(stream_df, folder).foreachBatch(ingest_batch)


def read_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed charges ingested so far, with their dataset, source file and line number."""
    return AppendTable(f"{folder}/charges").read(spark)


def read_numbered_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``ingest_charge_files`` output with base file names and per-file record numbers."""
    numbered_df = with_row_number(
        read_charges(spark, folder), L.FILE, [L.LINE_NO], "record_no"
    )
    # Paths are stored as URIs, where "+" is literal; escape it so it is not decoded as a space.
    encoded_name = replace(substring_index(L.FILE, "/", -1), lit("+"), lit("%2B"))
    file_name = url_decode(encoded_name).alias(L.FILE)
    return numbered_df.select(file_name, "record_no", R.DATASET, *S.CHARGE_TYPES)


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records rejected so far, with their rejection reasons."""
    return AppendTable(f"{folder}/rejected").read(spark)


def _load_lines(folder: str, lines: DataFrame, batch_id: int) -> None:
    """Load each record in the first micro-batch in which both it and its header are available.

    Each batch carries over only lines still missing a header, and looks up only headers it needs.
    """
    pending_table = AppendTable(f"{folder}/waiting")
    header_table = UpsertTable(f"{folder}/headers", [L.FILE])
    known_headers = new_headers = L.parse_file_headers(lines, R.INPUT_DIALECT).select(
        L.FILE, L.HEADER_NAMES
    )
    if batch_id > 0:
        known_headers = new_headers.unionByName(header_table.look_up(lines, batch_id))
        lines = lines.unionByName(pending_table.batch(lines.sparkSession, batch_id - 1))
    header_table.upsert(new_headers, batch_id)
    with cached(known_headers):
        pending_table.append(lines.join(known_headers, L.FILE, "left_anti"), batch_id)
        _append_records(folder, lines, known_headers, batch_id, R.INPUT_DIALECT)


def _append_records(
    folder: str, lines: DataFrame, headers: DataFrame, batch_id: int, dialect: Dialect
) -> None:
    with cached(
        R.validate_records(lines, headers, S.CHARGE_NUMERIC_COLUMNS, dialect)
    ) as validated_df:
        AppendTable(f"{folder}/rejected").append(
            R.get_rejected_records(validated_df), batch_id
        )
        AppendTable(f"{folder}/charges").append(
            R.parse_charges(validated_df, dialect), batch_id
        )
