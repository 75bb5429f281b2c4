"""Validate score files before delivery. Failed checks are reported rather than raised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    size,
)

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.functions.delimited import Dialect, get_field_by_name, parse
from tardygrade.runtime import stage
from tardygrade.sources import lines as L
from tardygrade.sources.score_files import SCORE_HEADER, SUBMISSION, read_score_lines
from tardygrade.sources.tables import path_exists

UNQUOTED_DIALECT = Dialect(",", quoting=False)
QUOTED_DIALECT = Dialect(",", quoting=True, lenient=True)


def validate_submissions(
    lines_df: DataFrame, expected_rows: int, dialect: Dialect = UNQUOTED_DIALECT
) -> DataFrame:
    """Run four data quality checks on each submission, across all of its files.

    ``columns_ok``: every file begins with the required header. ``rows_ok``: the record count equals
    ``expected_rows``. ``range_ok``: at least one probability is present, and all non-null values
    are numbers from 0 to 1. ``nulls_ok``: no column in the header has a missing value.
    """
    records_df = L.with_pushdown_barrier(
        _parse_records(lines_df, dialect),
        "number",
        parse(_get_field(S.PROBABILITY), "double"),
    )
    probability = col("number")
    n_non_null = size(array_compact(F.slice(L.FIELDS, 1, size(L.HEADER_NAMES))))
    stats_df = records_df.groupBy(SUBMISSION).agg(
        count("*").alias("n_rows"),
        F.sum(size(L.HEADER_NAMES) - n_non_null).alias("missing_cells"),
        F.min(probability).alias("min_probability"),
        F.max(probability).alias("max_probability"),
        count(_get_field(S.PROBABILITY)).alias("n_present"),
        count_if(probability.between(0, 1)).alias("n_in_range"),
    )
    header_ok = dialect.names(col(L.TEXT)) == lit(list(SCORE_HEADER))
    header_checks_df = (
        lines_df.groupBy(SUBMISSION, L.FILE)
        .agg(bool_or((col(L.LINE_NO) == 1) & header_ok).alias("header_ok"))
        .groupBy(SUBMISSION)
        .agg(bool_and("header_ok").alias("columns_ok"))
    )
    n_present = col("n_present")
    return (
        header_checks_df.join(stats_df, SUBMISSION, "left")
        .fillna(0, ["n_rows", "missing_cells", "n_present", "n_in_range"])
        .select(
            SUBMISSION,
            "n_rows",
            lit(expected_rows).cast("bigint").alias("expected_rows"),
            "missing_cells",
            "min_probability",
            "max_probability",
            "columns_ok",
            (col("n_rows") == expected_rows).alias("rows_ok"),
            ((n_present > 0) & (col("n_in_range") == n_present)).alias("range_ok"),
            (col("missing_cells") == 0).alias("nulls_ok"),
        )
    )


def validate_score_file(
    spark: SparkSession, score_path: str, charges_path: str
) -> DataFrame:
    """Validate a score file against the CSV file or files of the scored charges.

    Accepts the quoting used by ``write_score_file``. A record with malformed quoting is split on
    every comma, so its fields are still validated.

    Raises:
        InputError: If either path is missing.
    """
    if not path_exists(spark, charges_path):
        raise InputError(f"Missing charges to score: nothing at {charges_path}")
    score_lines_df = read_score_lines(spark, score_path)
    charge_lines_df = L.with_line_numbers(
        L.with_file_metadata(spark.read.text(charges_path))
    )
    return validate_submissions(
        score_lines_df, charge_lines_df.filter(L.is_record()).count(), QUOTED_DIALECT
    )


def reconcile_keys(
    lines_df: DataFrame, charges_df: DataFrame, dialect: Dialect = UNQUOTED_DIALECT
) -> DataFrame:
    """Return the (customer, cohort) keys for which a submission has too many or too few records.

    Every key is expected in every submission. Each (submission, key) pair either matches a record
    or produces a result row, so the work is bounded by the input and output sizes. The pairs are
    generated by joining on a hash bucket of the key, so neither side needs to be small.
    """
    keys = [S.CUSTOMER, S.COHORT]
    n_buckets = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = charges_df.groupBy(*keys).agg(count("*").alias("n_expected"))
    submissions_df = stage(
        lines_df.select(SUBMISSION).distinct(), "submissions"
    ).withColumn("bucket", explode(sequence(lit(0), lit(n_buckets - 1))))
    expected_df = key_counts_df.withColumn(
        "bucket", pmod(F.hash(*keys), lit(n_buckets))
    ).join(submissions_df, "bucket")
    scored_df = _parse_records(lines_df, dialect).select(
        SUBMISSION,
        parse(_get_field(S.CUSTOMER), "bigint").alias(S.CUSTOMER),
        _get_field(S.COHORT).alias(S.COHORT),
        lit(1).alias("n_scored"),
    )
    return (
        expected_df.unionByName(scored_df, allowMissingColumns=True)
        .groupBy(SUBMISSION, *keys)
        .agg(
            coalesce(F.sum("n_expected"), lit(0)).alias("n_expected"),
            count("n_scored").alias("n_scored"),
        )
        .filter(col("n_expected") != col("n_scored"))
    )


def _parse_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    return L.split_records(lines_df, L.stage_headers(lines_df, dialect), dialect)


def _get_field(name: str) -> Column:
    return get_field_by_name(L.HEADER_NAMES, L.FIELDS, name.upper())
