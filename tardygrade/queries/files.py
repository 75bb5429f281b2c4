"""Queries over raw input files and score files, stored as tables with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardygrade import schema as S
from tardygrade.plans.ingest import ingest_input_lines
from tardygrade.plans.score_checks import validate_submissions, reconcile_keys
from tardygrade.runtime import new_scratch_path, stage
from tardygrade.sources import lines as L
from tardygrade.sources import records as R
from tardygrade.sources import score_files
from tardygrade.sources.tables import read_table


def load_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw files into typed tables and return per-file record counts."""
    return ingest_input_lines(
        read_table(spark, folder, S.INPUT_LINES), new_scratch_path(spark, "loaded")
    )


def read_charge_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid records of the raw charge files into typed rows, numbered in file order."""
    lines_df = R.filter_charge_lines(read_table(spark, folder, S.INPUT_LINES))
    validated_df = R.validate_records(
        lines_df, L.stage_headers(lines_df, R.INPUT_DIALECT), S.CHARGE_NUMERIC_COLUMNS
    )
    numbered_df = R.with_row_ids(stage(R.parse_charges(validated_df), "charges"))
    return numbered_df.select(L.FILE, L.LINE_NO, R.DATASET, S.ROW_ID, *S.CHARGE_TYPES)


def list_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected raw records with their rejection reason, for the supplier to correct."""
    lines_df = read_table(spark, folder, S.INPUT_LINES)
    return R.get_rejected_records(
        R.validate_records(lines_df, L.stage_headers(lines_df, R.INPUT_DIALECT))
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each raw column's type, which determines whether it is imputed or one-hot encoded."""
    lines_df = read_table(spark, folder, S.INPUT_LINES)
    headers_df = L.stage_headers(lines_df, R.INPUT_DIALECT)
    return R.infer_types(
        L.split_records(lines_df, headers_df, R.INPUT_DIALECT), headers_df
    )


def write_score_file(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bureau grades of the new charges as a score file and read it back."""
    charges_df = read_table(spark, folder, S.NEW_CHARGES)
    scores_df = charges_df.withColumnRenamed(S.BUREAU_GRADE, S.PROBABILITY)
    path = score_files.write_score_file(scores_df, new_scratch_path(spark, "export"))
    return score_files.read_score_file(spark, path)


def validate_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check each submission's header, row count, probability range and missing values."""
    expected_rows = read_table(spark, folder, S.NEW_CHARGES).count()
    return validate_submissions(read_table(spark, folder, S.SCORE_LINES), expected_rows)


def reconcile_score_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (customer, cohort) keys for which a submission has too many or too few records."""
    lines_df = read_table(spark, folder, S.SCORE_LINES)
    return reconcile_keys(lines_df, read_table(spark, folder, S.NEW_CHARGES))
