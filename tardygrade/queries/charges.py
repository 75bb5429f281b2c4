"""Queries that label, join, sort and update charges, and derive their row-level features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tardygrade import schema as S
from tardygrade.functions.billing import (
    DAYS_TO_DEFAULT,
    POLICIES,
    PUBLIC_PROVIDERS,
    STANDARD_THRESHOLD,
    apply_threshold,
    classify_email_domain,
)
from tardygrade.operators import features
from tardygrade.operators.charges import (
    PLACEHOLDER_LABEL,
    join_customers,
    join_profiles,
    with_label,
)
from tardygrade.operators.contacts import build_contact_lists
from tardygrade.operators.ordered import with_row_number
from tardygrade.plans.monthly import update_history
from tardygrade.queries.inputs import joined_past, load_all_charges
from tardygrade.runtime import new_scratch_path
from tardygrade.sources.tables import read_table


def label_charges(
    spark: SparkSession, folder: str, days_to_default: int = DAYS_TO_DEFAULT
) -> DataFrame:
    """Compute days late and the default label for each past charge."""
    labelled_df = with_label(read_table(spark, folder, S.PAST_CHARGES), days_to_default)
    return labelled_df.select(S.ROW_ID, S.CUSTOMER, S.COHORT, S.DAYS_LATE, S.LABEL)


def enrich_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Join each past charge to its customer's master record and that month's profile."""
    master_columns = (S.REGISTRATION_DATE, S.EMAIL_DOMAIN, S.SEGMENT, S.AREA)
    return joined_past(spark, folder).select(
        *S.JOINED_KEY, *S.CHARGE_TYPES, *master_columns, *S.PROFILE_NUMERIC_COLUMNS
    )


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute billing term, customer tenure, due month and due weekday for each past charge."""
    charges_df = read_table(spark, folder, S.PAST_CHARGES)
    joined_df = join_customers(charges_df, read_table(spark, folder, S.CUSTOMER_MASTER))
    feature_columns = features.date_features()
    return joined_df.withColumns(feature_columns).select(
        S.ROW_ID, S.MASTER_ROW, *feature_columns
    )


def email_domain_class(
    spark: SparkSession, folder: str, providers: Sequence[str] = PUBLIC_PROVIDERS
) -> DataFrame:
    """Classify each master record's email domain as public provider, corporate or missing."""
    return read_table(spark, folder, S.CUSTOMER_MASTER).select(
        S.ROW_ID,
        S.CUSTOMER,
        classify_email_domain(S.EMAIL_DOMAIN, providers).alias(S.EMAIL_CLASS),
    )


def income_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute income per employee and the amount-to-income ratio for each past charge."""
    charges_df = read_table(spark, folder, S.PAST_CHARGES)
    joined_df = join_profiles(charges_df, read_table(spark, folder, S.MONTHLY_PROFILES))
    feature_columns = features.income_ratios()
    return joined_df.withColumns(feature_columns).select(
        S.ROW_ID, S.PROFILE_ROW, *feature_columns
    )


def sort_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each past charge a global row number, ordered by customer, cohort and row id."""
    charges_df = read_table(spark, folder, S.PAST_CHARGES).select(
        S.ROW_ID, S.CUSTOMER, S.COHORT
    )
    return with_row_number(
        charges_df, None, [S.CUSTOMER, S.COHORT, S.ROW_ID], "panel_position"
    )


def union_history_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Union past and new charges. Use ``split_by_origin`` to separate them again."""
    combined_df = load_all_charges(spark, folder, PLACEHOLDER_LABEL)
    return combined_df.select(S.ORIGIN, S.ROW_ID, *S.CHARGE_TYPES, S.LABEL)


def flag_new_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Flag new charges whose bureau grade meets each collection policy's threshold."""
    flags = [
        apply_threshold(S.BUREAU_GRADE, threshold).alias(f"flag_{name}")
        for name, threshold in POLICIES.items()
    ]
    return read_table(spark, folder, S.NEW_CHARGES).select(
        S.ROW_ID, S.CUSTOMER, S.COHORT, *flags
    )


def customers_to_contact(
    spark: SparkSession, folder: str, threshold: float = STANDARD_THRESHOLD
) -> DataFrame:
    """Rank each cohort's customers with a flagged new charge by bureau grade, riskiest first."""
    return build_contact_lists(
        read_table(spark, folder, S.NEW_CHARGES), S.BUREAU_GRADE, threshold
    )


def merge_charge_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge revisions into the stored payment history and recompute the labels."""
    merged_df = update_history(
        read_table(spark, folder, S.PAST_CHARGES),
        read_table(spark, folder, S.CHARGE_REVISIONS),
        new_scratch_path(spark, "history"),
    )
    return merged_df.select(S.ROW_ID, S.REVISION_ID, *S.CHARGE_TYPES, S.LABEL)
