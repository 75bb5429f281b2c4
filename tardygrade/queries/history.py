"""Queries for features computed from a customer's charge history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardygrade import schema as S
from tardygrade.operators.charges import (
    PLACEHOLDER_LABEL,
    get_customer_history,
    split_by_origin,
    union_charges,
)
from tardygrade.operators.features import (
    MAIN_LABEL_HISTORY,
    PREVIOUS_CHARGE,
    TRAILING_MEANS,
    amount_trend,
    extended_features,
    main_features,
    with_main_history,
    prior_default_rate,
)
from tardygrade.operators.history import (
    calendar_means,
    count_known_defaults,
    with_history,
)
from tardygrade.operators.revisions import changed_history
from tardygrade.plans.portfolio import Portfolio
from tardygrade.queries.inputs import joined_past, labelled_past, load_all_charges
from tardygrade.sources.tables import read_table


def trailing_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the amount trend and mean amount and rate over the customer's three prior charges."""
    history = with_history(
        read_table(spark, folder, S.PAST_CHARGES), means=TRAILING_MEANS
    )
    return history.select(
        S.ROW_ID, *TRAILING_MEANS, amount_trend().alias(S.AMOUNT_TREND)
    )


def previous_charge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount, rate, days late and label of the customer's previous charge."""
    history = with_history(labelled_past(spark, folder), previous=PREVIOUS_CHARGE)
    return history.select(S.ROW_ID, *PREVIOUS_CHARGE)


def prior_default_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the customer's prior charge and default counts and raw and smoothed default rates."""
    return with_history(labelled_past(spark, folder), count_defaults=True).select(
        S.ROW_ID,
        S.PRIOR_CHARGES,
        S.PRIOR_DEFAULTS,
        prior_default_rate().alias("prior_default_rate"),
        prior_default_rate(smoothing=1).alias("smoothed_default_rate"),
    )


def carry_history_to_new_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Extend history features from past charges to new charges, without a placeholder label."""
    new_charges = read_table(spark, folder, S.NEW_CHARGES)
    combined = union_charges(
        get_customer_history(new_charges, labelled_past(spark, folder)), new_charges
    )
    _, new_charges = split_by_origin(with_main_history(combined))
    return new_charges.select(S.ROW_ID, *TRAILING_MEANS, *MAIN_LABEL_HISTORY)


def known_default_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute default history from payments made before each issue date, to avoid leakage."""
    return count_known_defaults(load_all_charges(spark, folder))


def trailing_calendar_means(spark: SparkSession, folder: str) -> DataFrame:
    """Average each customer's amount and rate over the three calendar months before each cohort."""
    return calendar_means(read_table(spark, folder, S.PAST_CHARGES))


def refresh_default_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return updated values for charges whose label or default history changes after revisions."""
    history = read_table(spark, folder, S.PAST_CHARGES)
    return changed_history(history, read_table(spark, folder, S.CHARGE_REVISIONS))


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and the main set's derived features for every joined past charge."""
    return main_features(joined_past(spark, folder)).select(
        *S.JOINED_KEY,
        S.LABEL,
        S.BILLING_TERM,
        S.TENURE,
        S.DUE_MONTH,
        S.EMAIL_CLASS,
        S.INCOME_PER_EMPLOYEE,
        *TRAILING_MEANS,
        S.AMOUNT_TREND,
        *MAIN_LABEL_HISTORY,
    )


def risk_features_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the extended set's derived features over the union of joined past and new charges."""
    combined = Portfolio.open(spark, folder).joined_stack(PLACEHOLDER_LABEL)
    return extended_features(combined).select(
        S.ORIGIN,
        *S.JOINED_KEY,
        S.LABEL,
        S.BILLING_TERM,
        S.TENURE,
        S.DUE_MONTH,
        S.DUE_WEEKDAY,
        S.EMAIL_CLASS,
        S.INCOME_PER_EMPLOYEE,
        S.AMOUNT_TO_INCOME,
        *PREVIOUS_CHARGE,
        S.MEAN_AMOUNT,
        S.PRIOR_DEFAULTS,
        S.PRIOR_CHARGES,
        S.DEFAULT_RATE,
    )
