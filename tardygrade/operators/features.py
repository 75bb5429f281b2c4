"""Build the main and extended feature sets from charges joined to customer data.

The main set compares a charge with the customer's recent charges. The extended set adds lag
features and a smoothed default rate, and is built over the union of past and new charges.

History features scan their input three times, so both sets stage it to avoid recomputing joins.
``providers`` are the e-mail domains that count as public.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, try_divide, weekday
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tardygrade import schema as S
from tardygrade.functions.billing import (
    PUBLIC_PROVIDERS,
    days_between,
    classify_email_domain,
)
from tardygrade.functions.numeric import offset_ratio
from tardygrade.operators.history import with_history
from tardygrade.runtime import stage

# Numeric features of the main set: those that every charge has, and those that need labels.
MAIN_NUMERIC_FEATURES = (
    *S.INPUT_NUMERIC_COLUMNS,
    S.BILLING_TERM,
    S.TENURE,
    S.DUE_MONTH,
    S.INCOME_PER_EMPLOYEE,
    S.MEAN_AMOUNT,
    S.MEAN_RATE,
    S.AMOUNT_TREND,
)
MAIN_LABEL_HISTORY = (S.PREVIOUS_LABEL, S.DEFAULT_RATE)

TRAILING_MEANS = {S.MEAN_AMOUNT: S.AMOUNT, S.MEAN_RATE: S.RATE}
PREVIOUS_CHARGE = {
    S.PREVIOUS_AMOUNT: S.AMOUNT,
    S.PREVIOUS_RATE: S.RATE,
    S.PREVIOUS_DAYS_LATE: S.DAYS_LATE,
    S.PREVIOUS_LABEL: S.LABEL,
}

# Numeric features of the extended set.
EXTENDED_NUMERIC_FEATURES = (
    *S.INPUT_NUMERIC_COLUMNS,
    S.BILLING_TERM,
    S.TENURE,
    S.DUE_MONTH,
    S.DUE_WEEKDAY,
    S.INCOME_PER_EMPLOYEE,
    S.AMOUNT_TO_INCOME,
    *PREVIOUS_CHARGE,
    S.MEAN_AMOUNT,
    S.DEFAULT_RATE,
)

# Columns that would leak the target, or that are only used to derive features.
_EXCLUDED_COLUMNS = (
    S.REGISTRATION_DATE,
    S.ISSUE_DATE,
    S.DUE_DATE,
    S.PAYMENT_DATE,
    S.DAYS_LATE,
    S.EMAIL_DOMAIN,
    S.PRIOR_CHARGES,
    S.PRIOR_DEFAULTS,
    S.REVISION_ID,
    S.REVISED_AT,
)


def date_features() -> dict[str, Column]:
    """Return billing term and customer tenure in days, due month, and due weekday (Monday is 0)."""
    return {
        S.BILLING_TERM: days_between(S.ISSUE_DATE, S.DUE_DATE),
        S.TENURE: days_between(S.REGISTRATION_DATE, S.DUE_DATE),
        S.DUE_MONTH: month(S.DUE_DATE),
        S.DUE_WEEKDAY: weekday(S.DUE_DATE),
    }


def income_ratios() -> dict[str, Column]:
    """Return income per employee and the amount-to-income ratio, adding 1 to each denominator."""
    return {
        S.INCOME_PER_EMPLOYEE: offset_ratio(S.INCOME, S.EMPLOYEE_COUNT, 1),
        S.AMOUNT_TO_INCOME: offset_ratio(S.AMOUNT, S.INCOME, 1),
    }


def amount_trend() -> Column:
    """Return the ratio of the amount to the customer's trailing mean amount."""
    return offset_ratio(S.AMOUNT, S.MEAN_AMOUNT, 1e-6)


def prior_default_rate(smoothing: int = 0) -> Column:
    """Return the prior default rate, with ``smoothing`` added to the count of prior charges."""
    return try_divide(col(S.PRIOR_DEFAULTS), col(S.PRIOR_CHARGES) + smoothing)


def with_main_history(charges: DataFrame) -> DataFrame:
    """Add the trailing means and, if there is a label column, the customer's default history."""
    if S.LABEL not in charges.columns:
        return with_history(charges, means=TRAILING_MEANS)
    history = with_history(
        charges,
        previous={S.PREVIOUS_LABEL: S.LABEL},
        means=TRAILING_MEANS,
        count_defaults=True,
    )
    with_default_rate = history.withColumn(S.DEFAULT_RATE, prior_default_rate())
    return with_default_rate.drop(S.PRIOR_CHARGES, S.PRIOR_DEFAULTS)


def main_features(
    joined: DataFrame, providers: Sequence[str] = PUBLIC_PROVIDERS
) -> DataFrame:
    """Add the main feature set. Without a label column there are no default-history features."""
    return _finalize_main_features(
        with_main_history(stage(joined, "joined")), providers
    )


def main_features_from_standings(
    joined: DataFrame, standings: DataFrame, providers: Sequence[str] = PUBLIC_PROVIDERS
) -> DataFrame:
    """Add the main feature set as if each row directly followed its customer's past charges.

    Rows are processed independently, so ``joined`` may be a stream.
    """
    history = standings.select(
        S.CUSTOMER,
        col("mean_amount_last3").alias(S.MEAN_AMOUNT),
        col("mean_rate_last3").alias(S.MEAN_RATE),
        col("last_label").alias(S.PREVIOUS_LABEL),
        col("default_rate").alias(S.DEFAULT_RATE),
    )
    return _finalize_main_features(joined.join(history, S.CUSTOMER, "left"), providers)


def extended_features(
    stacked: DataFrame, providers: Sequence[str] = PUBLIC_PROVIDERS
) -> DataFrame:
    """Add the extended feature set to the union of enriched past and new charges."""
    history = with_history(
        stage(stacked, "joined"),
        previous=PREVIOUS_CHARGE,
        means={S.MEAN_AMOUNT: S.AMOUNT},
        count_defaults=True,
    )
    default_rate = prior_default_rate(smoothing=1)
    return history.withColumns(
        {**_row_features(providers), S.DEFAULT_RATE: default_rate}
    )


def select_model_columns(df: DataFrame) -> DataFrame:
    """Drop leakage and helper columns, and convert undeclared dates to days before the due date."""
    date_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType))
        and field.name not in _EXCLUDED_COLUMNS
    ]
    with_offsets = df.withColumns(
        {name: days_between(name, S.DUE_DATE) for name in date_cols}
    )
    return with_offsets.drop(*_EXCLUDED_COLUMNS)


def _row_features(providers: Sequence[str]) -> dict[str, Column]:
    email_class = classify_email_domain(S.EMAIL_DOMAIN, providers)
    return {**date_features(), S.EMAIL_CLASS: email_class, **income_ratios()}


def _finalize_main_features(history: DataFrame, providers: Sequence[str]) -> DataFrame:
    features = history.withColumns(
        {**_row_features(providers), S.AMOUNT_TREND: amount_trend()}
    )
    return features.drop(S.DUE_WEEKDAY, S.AMOUNT_TO_INCOME, S.EMAIL_DOMAIN)
