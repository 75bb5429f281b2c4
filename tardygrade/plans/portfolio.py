"""Load the inputs of a scoring job from a folder of typed tables or raw CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.operators.charges import (
    enrich,
    get_customer_history,
    union_charges,
    with_label,
)
from tardygrade.plans.ingest import StagedInput
from tardygrade.rules import Rules
from tardygrade.runtime import run_concurrently
from tardygrade.sources.records import (
    DATASET_TABLES,
    read_input_lines,
    make_unique_name,
)
from tardygrade.sources.tables import path_exists, read_table, table_path


@dataclass(frozen=True)
class Portfolio:
    """Typed input tables, keyed by name. Training-only jobs do not need new charges.

    An extra column whose name collides with a derived column gets a numeric suffix, as in
    ``pagamentos_totais_2``. Input label and days-late columns are dropped to avoid target leakage.
    """

    tables: Mapping[str, DataFrame]
    rules: Rules = Rules()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        *,
        with_new: bool = True,
        strict: bool = True,
        rules: Rules = Rules(),
    ) -> Portfolio:
        """Read Parquet tables from ``folder``, or semicolon-delimited CSV files if it has none.

        Raises:
            InputError: If an input or a required column is missing or, when ``strict``, if a CSV
                record is invalid. Otherwise invalid records are dropped.
        """
        table_names = [
            name for name in S.DECLARED_TYPES if with_new or name != S.NEW_CHARGES
        ]
        if any(path_exists(spark, table_path(folder, name)) for name in table_names):
            read_tasks = [
                partial(read_table, spark, folder, name) for name in table_names
            ]
            tables = dict(zip(table_names, run_concurrently(spark, read_tasks)))
            for name, df in tables.items():
                _require_columns(name, [S.ROW_ID, *_required_columns(name)], df.columns)
            return cls(tables, rules)

        datasets = [
            dataset for dataset, name in DATASET_TABLES.items() if name in table_names
        ]
        lines_df = read_input_lines(spark, folder, datasets)
        staged_input = StagedInput.parse(lines_df, datasets, strict, rules.dialect)
        for dataset, headers in staged_input.header_names.items():
            required = [
                name.upper() for name in _required_columns(DATASET_TABLES[dataset])
            ]
            _require_columns(
                dataset, required, headers, "; are the fields separated by semicolons?"
            )
        return cls(staged_input.staged_tables(), rules)

    def with_table(self, name: str, df: DataFrame) -> Portfolio:
        """Return a copy of the portfolio with one table added or replaced."""
        return replace(self, tables={**self.tables, name: df})

    def for_scoring(self) -> Portfolio:
        """Return a copy with past charges filtered to customers who have a new charge."""
        past_df = get_customer_history(
            self.tables[S.NEW_CHARGES], self.tables[S.PAST_CHARGES]
        )
        return self.with_table(S.PAST_CHARGES, past_df)

    def labelled_past(self) -> DataFrame:
        """Return past charges with their days late and label."""
        return with_label(self._table(S.PAST_CHARGES), self.rules.days_to_default)

    def joined_past(self) -> DataFrame:
        """Return labelled past charges joined with customer data."""
        return self._enrich(self.labelled_past())

    def joined_new(self) -> DataFrame:
        """Return new charges joined with customer data."""
        return self._enrich(self._new())

    def joined_stack(self, placeholder: int | None = None) -> DataFrame:
        """Return the union of past and new charges, joined with customer data."""
        return self._enrich(
            union_charges(self.labelled_past(), self._new(), placeholder)
        )

    def _new(self) -> DataFrame:
        return self._table(S.NEW_CHARGES).drop(S.PAYMENT_DATE)

    def _enrich(self, charges_df: DataFrame) -> DataFrame:
        return enrich(
            charges_df, self._table(S.CUSTOMER_MASTER), self._table(S.MONTHLY_PROFILES)
        )

    def _table(self, name: str) -> DataFrame:
        df = self.tables[name].drop(S.DAYS_LATE, S.LABEL)
        used_names = {column.lower() for column in df.columns}
        return df.withColumnsRenamed(
            {
                c: make_unique_name(c, used_names)
                for c in used_names & S.RESERVED_COLUMNS
            }
        )


def _required_columns(table: str) -> list[str]:
    """Return the declared columns except the bureau grade, which no feature depends on."""
    return [name for name in S.DECLARED_TYPES[table] if name != S.BUREAU_GRADE]


def _require_columns(
    source: str, required: Sequence[str], actual: Sequence[str], hint: str = ""
) -> None:
    if missing := [name for name in required if name not in actual]:
        raise InputError(
            f"Unreadable input {source}: no column {', '.join(missing)}{hint}"
        )
