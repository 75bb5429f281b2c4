"""Ingest raw files into typed tables and report loaded and rejected records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.functions.delimited import Dialect, get_field_by_name
from tardygrade.operators.charges import null_non_finite, with_label
from tardygrade.rules import Rules
from tardygrade.runtime import run_concurrently, stage
from tardygrade.sources import lines as L
from tardygrade.sources import records as R
from tardygrade.sources.tables import read_table, write_tables

# The schema is built from the distinct header names and must fit in driver memory. The limit
# guards against headerless files, where every value in the first line becomes a column name.
MAX_COLUMNS_SETTING = "spark.tardygrade.maxColumns"
DEFAULT_MAX_COLUMNS = 10_000

_NULL_CELLS = "n_null_cells"


@dataclass(frozen=True)
class StagedInput:
    """Records from a set of raw files, parsed once, validated and staged.

    ``records`` has one string column per header name. ``slots`` maps each name to its column.
    """

    headers: DataFrame
    records: DataFrame
    header_names: dict[str, list[str]]
    slots: dict[str, str]
    dialect: Dialect

    @classmethod
    def parse(
        cls,
        lines_df: DataFrame,
        datasets: Sequence[str] = tuple(R.DATASET_TABLES),
        strict: bool = False,
        dialect: Dialect = R.INPUT_DIALECT,
    ) -> StagedInput:
        """Parse and validate ``lines_df``, which must contain a file for each of ``datasets``.

        Raises:
            InputError: If a dataset has no file, if the headers contain more columns than
                ``MAX_COLUMNS_SETTING`` allows or, when ``strict``, if any record is invalid.
        """
        headers_df = L.stage_headers(lines_df, dialect)
        header_names = _collect_header_names(headers_df, datasets)
        all_names = sorted(set().union(*header_names.values()))
        slots = {header: f"field_{index}" for index, header in enumerate(all_names)}

        validated_df = R.validate_records(
            lines_df, headers_df, dialect=dialect
        ).withColumns(
            {
                L.TEXT: when(isnotnull(R.REASON), col(L.TEXT)),
                _NULL_CELLS: size(L.HEADER_NAMES) - size(array_compact(L.FIELDS)),
                **{
                    slot: get_field_by_name(L.HEADER_NAMES, L.FIELDS, header)
                    for header, slot in slots.items()
                },
            }
        )
        records_df = stage(validated_df.drop(L.HEADER_NAMES, L.FIELDS), "records")
        if strict:
            _raise_on_bad_record(records_df)
        return cls(headers_df, records_df, header_names, slots, dialect)

    def tables(self) -> dict[str, DataFrame]:
        """Return the valid records as one typed table per dataset, with ``row_id`` in file order.

        Each table has its declared columns plus any extra columns found in its files' headers.
        """
        numbered_df, column_types = run_concurrently(
            self.records.sparkSession,
            [
                partial(R.with_row_ids, R.get_valid_records(self.records)),
                self._column_types,
            ],
        )
        column_names = R.column_names(column_types)

        def cast_column(header: str, dtype: str) -> Column:
            field = col(self.slots[header]) if header in self.slots else lit(None)
            return self.dialect.typed(field, dtype).alias(column_names[header])

        tables = {}
        for dataset, dataset_headers in self.header_names.items():
            table = R.DATASET_TABLES[dataset]
            target_schema = {
                name.upper(): dtype for name, dtype in S.DECLARED_TYPES[table].items()
            }
            target_schema |= {
                header: column_types[header] for header in dataset_headers
            }
            columns = [
                cast_column(header, dtype) for header, dtype in target_schema.items()
            ]
            tables[table] = numbered_df.filter(col(R.DATASET) == dataset).select(
                S.ROW_ID, *columns
            )
        return tables

    def staged_tables(self) -> dict[str, DataFrame]:
        """Stage ``tables`` in scratch storage for downstream reads, nulling non-finite values."""
        spark = self.records.sparkSession
        tables = self.tables()
        stage_tasks = [
            partial(stage, null_non_finite(df), name) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(spark, stage_tasks)))

    def file_report(self) -> DataFrame:
        """Return per-file counts of columns, loaded records, rejected records and null cells."""
        is_valid = isnull(R.REASON)
        counts_df = self.records.groupBy(L.FILE).agg(
            count_if(is_valid).alias("n_loaded"),
            count(R.REASON).alias("n_rejected"),
            F.sum(when(is_valid, col(_NULL_CELLS))).alias(_NULL_CELLS),
        )
        files_df = self.headers.select(
            L.FILE, R.DATASET, size(L.HEADER_NAMES).alias("n_columns")
        )
        return files_df.join(counts_df, L.FILE, "left").fillna(0)

    def _column_types(self) -> dict[str, str]:
        """Resolve one type per header name, so shared columns match across past and new charges."""
        types = {header: R.declared_type(header) for header in self.slots}
        if undeclared := [header for header, dtype in types.items() if dtype is None]:
            type_exprs = [
                R.narrowest_type(col(self.slots[header])) for header in undeclared
            ]
            types |= zip(
                undeclared, R.get_valid_records(self.records).agg(*type_exprs).first()
            )
        return types


def ingest_input_lines(
    lines_df: DataFrame, output_dir: str, strict: bool = False, rules: Rules = Rules()
) -> DataFrame:
    """Write or overwrite the four typed tables, ``rejected_records`` and ``file_report``.

    Returns the file report.
    """
    staged_input = StagedInput.parse(lines_df, strict=strict, dialect=rules.dialect)
    reports = {
        "rejected_records": R.get_rejected_records(staged_input.records),
        "file_report": staged_input.file_report(),
    }
    write_tables(lines_df.sparkSession, output_dir, staged_input.tables() | reports)
    return read_table(lines_df.sparkSession, output_dir, "file_report")


def label_charge_files(
    spark: SparkSession, folder: str, rules: Rules = Rules(), strict: bool = True
) -> DataFrame:
    """Load past charges from the raw files in ``folder`` and add days late and the label."""
    lines_df = R.read_input_lines(spark, folder, ["dev"])
    tables = StagedInput.parse(lines_df, ["dev"], strict, rules.dialect).tables()
    return with_label(null_non_finite(tables[S.PAST_CHARGES]), rules.days_to_default)


def _collect_header_names(
    headers_df: DataFrame, datasets: Sequence[str]
) -> dict[str, list[str]]:
    max_columns = int(
        headers_df.sparkSession.conf.get(MAX_COLUMNS_SETTING, str(DEFAULT_MAX_COLUMNS))
    )
    rows = (
        headers_df.select(R.DATASET, explode(L.HEADER_NAMES))
        .distinct()
        .take(max_columns + 1)
    )
    if len(rows) > max_columns:
        raise InputError(
            f"The files name over {max_columns} columns. If they have headers, raise {MAX_COLUMNS_SETTING}"
        )
    header_names = {
        dataset: sorted(n for d, n in rows if d == dataset) for dataset in datasets
    }
    for dataset, names in header_names.items():
        if not names:
            raise InputError(f"Missing input {dataset}: it has no file with a header")
    return header_names


def _raise_on_bad_record(records_df: DataFrame) -> None:
    row = R.get_rejected_records(records_df).orderBy(L.FILE, L.LINE_NO).first()
    if row:
        detail = f"{row.reason} in {row.column_name}" if row.column_name else row.reason
        raise InputError(
            f"Unreadable input {row.dataset}: {row.file_name}:{row.line_no}: {detail}"
        )
