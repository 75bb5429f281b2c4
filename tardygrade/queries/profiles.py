"""Queries that profile the inputs: shapes, missing values, medians, cohorts and join quality."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tardygrade import schema as S
from tardygrade.operators import profiling
from tardygrade.operators.medians import exact_medians
from tardygrade.operators.sketches import column_quantiles, distinct_values
from tardygrade.queries.inputs import joined_past, labelled_past, load_all_charges
from tardygrade.runtime import run_concurrently, create_small_dataframe
from tardygrade.sources.tables import read_table

_NUMERIC_COLUMNS = {
    S.PAST_CHARGES: S.CHARGE_NUMERIC_COLUMNS,
    S.NEW_CHARGES: S.CHARGE_NUMERIC_COLUMNS,
    S.MONTHLY_PROFILES: S.PROFILE_NUMERIC_COLUMNS,
}
_KEY_AND_CATEGORICAL_COLUMNS = {
    S.CUSTOMER_MASTER: (S.CUSTOMER, S.EMAIL_DOMAIN, S.SEGMENT, S.AREA),
    S.MONTHLY_PROFILES: (S.CUSTOMER, S.COHORT),
    S.PAST_CHARGES: (S.CUSTOMER, S.COHORT),
    S.NEW_CHARGES: (S.CUSTOMER, S.COHORT),
}


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of each label to show class imbalance."""
    return profiling.class_distribution(labelled_past(spark, folder))


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's sequence number, size, default rate and unpaid charge count."""
    return profiling.cohort_summary(labelled_past(spark, folder))


def join_fan_out_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count charges per cohort that are unmatched or fan out in the customer and profile joins."""
    return profiling.audit_join_fan_out(
        load_all_charges(spark, folder),
        read_table(spark, folder, S.CUSTOMER_MASTER),
        read_table(spark, folder, S.MONTHLY_PROFILES),
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the shape of the four input tables and each column's type and missing value count."""
    profiles = [
        _with_table_name(name, profiling.null_profile(read_table(spark, folder, name)))
        for name in S.DECLARED_TYPES
    ]
    return reduce(DataFrame.union, profiles)


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median of every numeric input column."""

    def compute_table_medians(table: str) -> list[dict]:
        medians = exact_medians(
            read_table(spark, folder, table), _NUMERIC_COLUMNS[table]
        )
        return [
            {
                "table_name": table,
                "column_name": name,
                "n_values": n,
                "median_value": value,
            }
            for name, (n, value) in medians.items()
        ]

    table_medians = run_concurrently(
        spark, [partial(compute_table_medians, table) for table in _NUMERIC_COLUMNS]
    )
    return create_small_dataframe(
        spark,
        [row for rows in table_medians for row in rows],
        "table_name string, column_name string, n_values bigint, median_value double",
    )


def approx_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the imputation medians of the joined past charges in one pass."""
    quantiles = column_quantiles(
        joined_past(spark, folder), S.INPUT_NUMERIC_COLUMNS, [0.5]
    )
    return quantiles.select(
        "column_name", "n_values", col("quantiles")[0].alias("approx_median")
    )


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of key and categorical columns, to size joins and encodings."""
    tables = {
        name: read_table(spark, folder, name).select(*columns)
        for name, columns in _KEY_AND_CATEGORICAL_COLUMNS.items()
    }
    return distinct_values(tables)


def _with_table_name(name: str, report: DataFrame) -> DataFrame:
    return report.select(lit(name).alias("table_name"), "*")
