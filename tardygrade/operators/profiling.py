"""Data profiling reports for reviewing the inputs before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from tardygrade import schema as S
from tardygrade.operators.charges import join_customers, join_profiles
from tardygrade.operators.ordered import with_row_number
from tardygrade.runtime import checkpoint


def class_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return the row count and proportion of each label, most frequent first."""
    counts_df = labelled_df.groupBy(S.LABEL).agg(count("*").alias("n_charges"))
    classes_df = counts_df.agg(
        sort_array(collect_list(struct("n_charges", S.LABEL)), asc=False).alias(
            "classes"
        ),
        F.sum("n_charges").alias("n_rows"),
    )
    return classes_df.select(inline("classes"), "n_rows").select(
        S.LABEL, "n_charges", (col("n_charges") / col("n_rows")).alias("label_share")
    )


def cohort_summary(labelled_df: DataFrame) -> DataFrame:
    """Report size, defaults and unpaid charges per cohort, numbered in lexicographic order."""
    cohorts_df = labelled_df.groupBy(S.COHORT).agg(
        count("*").alias("n_charges"),
        count_distinct(S.CUSTOMER).alias("n_customers"),
        F.sum(S.LABEL).alias("n_defaults"),
        count_if(isnull(S.PAYMENT_DATE)).alias("n_unpaid"),
        avg(S.LABEL).alias("default_share"),
    )
    numbered_df = with_row_number(checkpoint(cohorts_df), None, [S.COHORT], "cohort_no")
    return numbered_df.select(
        S.COHORT, col("cohort_no").cast("int"), *cohorts_df.columns[1:]
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Report the table's shape and each column's type and null count in a single pass."""
    column_stats = [
        struct(lit(field.name), lit(_type_label(field.dataType)), count(df[i]))
        for i, field in enumerate(df.schema)
    ]
    stats_df = df.agg(count("*").alias("n_rows"), array(*column_stats).alias("columns"))
    return stats_df.select(
        "n_rows", inline("columns").alias("column_name", "column_kind", "n_values")
    ).select(
        "column_name",
        "column_kind",
        "n_rows",
        lit(len(column_stats)).alias("n_columns"),
        (col("n_rows") - col("n_values")).alias("n_missing"),
    )


def audit_join_fan_out(
    charges_df: DataFrame, customers_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Count the charges that the joins leave unmatched or duplicate, per origin and cohort.

    Each table is pre-aggregated to one row per key, so the audit itself is not affected by join
    fan-out or skewed customer keys.
    """
    charge_counts_df = charges_df.groupBy(S.ORIGIN, S.CUSTOMER, S.COHORT).agg(
        count("*").alias("n")
    )
    customer_counts_df = customers_df.groupBy(S.CUSTOMER).agg(
        count("*").alias("masters")
    )
    profile_counts_df = profiles_df.groupBy(S.CUSTOMER, S.COHORT).agg(
        count("*").alias("profiles")
    )
    joined_df = join_profiles(
        join_customers(charge_counts_df, customer_counts_df), profile_counts_df
    )

    n_charges = col("n")
    n_masters = col("masters")
    n_profiles = col("profiles")
    checks = {
        "n_no_master": n_masters.isNull(),
        "n_many_masters": n_masters > 1,
        "n_no_profile": n_profiles.isNull(),
        "n_many_profiles": n_profiles > 1,
    }
    fan_out = coalesce(n_masters, lit(1)) * coalesce(n_profiles, lit(1))
    return joined_df.groupBy(S.ORIGIN, S.COHORT).agg(
        F.sum(n_charges).alias("n_charges"),
        *[
            F.sum(when(condition, n_charges).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ],
        F.sum(n_charges * fan_out).alias("n_joined_rows"),
    )


def _type_label(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "text" if isinstance(data_type, StringType) else data_type.typeName()
