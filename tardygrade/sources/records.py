"""Read, validate and parse the raw semicolon-delimited files of the four input datasets."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    when,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.functions.delimited import Dialect, get_field_by_name, parse
from tardygrade.operators.ordered import with_row_number
from tardygrade.rules import Rules
from tardygrade.sources import lines as L
from tardygrade.sources.tables import path_exists

INPUT_DIALECT = Rules().dialect

DATASET = "dataset"
REASON = "reason"
COLUMN_NAME = "column_name"

# Maps each raw dataset to its typed target table.
DATASET_TABLES = {
    "cadastral": S.CUSTOMER_MASTER,
    "info": S.MONTHLY_PROFILES,
    "dev": S.PAST_CHARGES,
    "teste": S.NEW_CHARGES,
}
CHARGE_DATASETS = ("dev", "teste")

# The name under which the billing system exports each dataset.
EXPORT_NAMES = {
    "cadastral": "base_cadastral",
    "info": "base_info",
    "dev": "base_pagamentos_desenvolvimento",
    "teste": "base_pagamentos_teste",
}

_DATE_PREFIX = "DATA_"
_DECLARED_COLUMN_TYPES = {
    name: dtype for types in S.DECLARED_TYPES.values() for name, dtype in types.items()
}
_RESERVED_COLUMNS = {
    S.ROW_ID,
    S.REVISION_ID,
    S.REVISED_AT,
    *S.RESERVED_COLUMNS,
    *_DECLARED_COLUMN_TYPES,
}


def file_pattern(folder: str, dataset: str) -> str:
    """Build a glob matching ``<name>.csv``, ``<name>_*.csv`` and ``<name>/*``.

    ``<name>`` is either the dataset name or its export name.
    """
    return f"{folder}/{{{dataset},{EXPORT_NAMES[dataset]}}}{{.csv,_*.csv,/*}}"


def scan_datasets(
    reader: DataFrameReader | DataStreamReader, folder: str, datasets: Iterable[str]
) -> DataFrame:
    """Read the given datasets as text lines with file metadata and a ``dataset`` column."""
    scans = [
        L.with_file_metadata(reader.text(file_pattern(folder, name))).withColumn(
            DATASET, lit(name)
        )
        for name in datasets
    ]
    return reduce(DataFrame.union, scans)


def read_input_lines(
    spark: SparkSession, folder: str, datasets: Sequence[str] = tuple(DATASET_TABLES)
) -> DataFrame:
    """Read a folder of CSV files as numbered lines.

    Raises:
        InputError: If a dataset has no file.
    """
    for dataset in datasets:
        pattern = file_pattern(folder, dataset)
        if not path_exists(spark, pattern):
            raise InputError(f"Missing input {dataset}: no file matches {pattern}")
    return L.with_line_numbers(scan_datasets(spark.read, folder, datasets))


def filter_charge_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of the past and new charge datasets."""
    return lines.filter(col(DATASET).isin(*CHARGE_DATASETS))


def validate_records(
    lines: DataFrame,
    headers: DataFrame,
    numeric_columns: Sequence[str] = S.INPUT_NUMERIC_COLUMNS,
    dialect: Dialect = INPUT_DIALECT,
) -> DataFrame:
    """Split records into fields and add a rejection ``reason``, which is null for valid records.

    For ``wrong_type``, ``column_name`` is the leftmost invalid column. The customer id must be a
    64-bit integer, every ``DATA_`` column a valid date, and each of ``numeric_columns`` a number.
    """

    def get_name_if_invalid(name: Column, field: Column) -> Column:
        is_unparseable = (
            when(name == S.CUSTOMER.upper(), isnull(parse(field, "bigint")))
            .when(name.startswith(_DATE_PREFIX), isnull(dialect.date(field)))
            .when(
                name.isin([c.upper() for c in numeric_columns]),
                isnull(parse(field, "double")),
            )
        )
        return when(field.isNotNull() & is_unparseable, name)

    has_extra_fields = size(L.FIELDS) > size(L.HEADER_NAMES)
    invalid_column = get(
        array_compact(zip_with(L.HEADER_NAMES, L.FIELDS, get_name_if_invalid)), 0
    )
    records = L.split_records(lines, headers, dialect)
    return L.with_pushdown_barrier(
        records, COLUMN_NAME, when(~has_extra_fields, invalid_column)
    ).withColumn(
        REASON,
        when(isnull(L.FIELDS), "broken_quoting")
        .when(has_extra_fields, "surplus_fields")
        .when(isnotnull(COLUMN_NAME), "wrong_type"),
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.filter(isnull(REASON))


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with their source location, rejection reason and raw text."""
    return validated_df.filter(isnotnull(REASON)).select(
        L.FILE, L.LINE_NO, DATASET, REASON, COLUMN_NAME, L.TEXT
    )


def with_row_ids(records: DataFrame) -> DataFrame:
    """Add a 1-based row id within each dataset, ordered by file name and line number."""
    return with_row_number(records, DATASET, [L.FILE, L.LINE_NO], S.ROW_ID)


def parse_charges(
    validated_df: DataFrame, dialect: Dialect = INPUT_DIALECT
) -> DataFrame:
    """Parse valid records into the declared charge columns, keeping their source location."""
    columns = [
        dialect.typed(
            get_field_by_name(L.HEADER_NAMES, L.FIELDS, name.upper()), dtype
        ).alias(name)
        for name, dtype in S.CHARGE_TYPES.items()
    ]
    return get_valid_records(validated_df).select(L.FILE, L.LINE_NO, DATASET, *columns)


def narrowest_type(field: Column) -> Column:
    """Aggregate a field to its narrowest type: bigint, double or string (double if all null)."""
    n_values = F.count(field)
    return (
        when((n_values > 0) & (F.count(parse(field, "bigint")) == n_values), "bigint")
        .when(F.count(parse(field, "double")) == n_values, "double")
        .otherwise("string")
    )


def infer_types(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer each dataset's column types and compute statistics from all well-formed records."""
    cells = records.filter(size(L.FIELDS) <= size(L.HEADER_NAMES)).select(
        DATASET,
        inline(arrays_zip(L.HEADER_NAMES, L.FIELDS)).alias(COLUMN_NAME, "value"),
    )
    header_columns = headers.select(
        DATASET, explode(array_distinct(L.HEADER_NAMES)).alias(COLUMN_NAME), col(L.FILE)
    )
    value = col("value")
    return (
        cells.unionByName(header_columns, allowMissingColumns=True)
        .groupBy(DATASET, COLUMN_NAME)
        .agg(
            narrowest_type(value).alias("inferred_type"),
            F.count(L.FILE).alias("n_files"),
            F.count(value).alias("n_values"),
            F.count(parse(value, "double")).alias("n_numbers"),
            F.max(length(value)).alias("max_length"),
        )
    )


def declared_type(header: str) -> str | None:
    """Return the type implied by a header name, or ``None`` if it must be inferred from values."""
    if header.startswith(_DATE_PREFIX):
        return "date"
    return _DECLARED_COLUMN_TYPES.get(header.lower()) if header.isupper() else None


def column_names(headers: Iterable[str]) -> Mapping[str, str]:
    """Map each header name to a unique lower-case column name.

    Header names are case-sensitive and may contain any character, while Spark column names are
    case-insensitive. An undeclared name that would collide gets a suffix, as in ``canal_2``.
    """
    column_by_header = {name.upper(): name for name in _DECLARED_COLUMN_TYPES}
    used_names = set(_RESERVED_COLUMNS)
    for header in sorted(set(headers) - set(column_by_header)):
        base_name = re.sub(r"\W+", "_", header.lower()).strip("_") or "unnamed"
        column_by_header[header] = make_unique_name(base_name, used_names)
        used_names.add(column_by_header[header])
    return column_by_header


def make_unique_name(base_name: str, used_names: Container[str]) -> str:
    """Return the first unused name among ``base_name``, ``base_name_2``, ``base_name_3``, etc."""
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name not in used_names)
