"""Assertion helpers and brute-force reference metrics for the tests."""

import math
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_reference_sql(query):
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


def run_sql(data_dir, sql):
    """Run DuckDB SQL on the tables in ``data_dir``; return (name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.sql(sql)
        spark_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def write_raw_files(
    data_dir, output_dir, datasets=("cadastral", "info", "dev", "teste")
):
    """Reconstruct the raw CSV files from the ``input_lines`` table in ``data_dir``."""
    output_dir.mkdir(exist_ok=True)
    sql = """SELECT dataset, file_name, list(line_text ORDER BY line_no)
        FROM input_lines GROUP BY ALL"""
    for dataset, file_name, lines in run_sql(data_dir, sql)[1]:
        if dataset in datasets:
            (output_dir / file_name).write_text(
                "\n".join(lines) + "\n", encoding="utf-8"
            )
    return str(output_dir)


def assert_matches_sql(result_df, data_dir, sql):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"


def pairwise_auc(labels, scores):
    """Compute AUC by brute force over all pairs of defaulted and on-time charges."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return ((positives > negatives).sum() + (positives == negatives).sum() / 2) / (
        positives.size * negatives.size
    )


def executed_plan(df):
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    return [
        f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
