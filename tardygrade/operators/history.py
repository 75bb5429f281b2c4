"""Lag, rolling and cumulative features computed from each customer's earlier charges.

Charges are sorted in panel order: by cohort, past before new, then by file position.
Charges without a customer have no history.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    isnotnull,
    lag,
    lit,
    posexplode,
    substring,
    try_divide,
    when,
)

from tardygrade import schema as S
from tardygrade.functions.numeric import finite_or_null
from tardygrade.operators.charges import id_columns
from tardygrade.operators.ordered import with_running_aggregates

TRAILING_CHARGES = 3
TRAILING_MONTHS = 3

_CALENDAR_COHORT = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def panel_order(df: DataFrame) -> list[Column]:
    """Return the sort keys for a customer's rows, to be applied ascending with nulls last."""
    past_first = [col(S.ORIGIN) == S.NEW] if S.ORIGIN in df.columns else []
    return [col(S.COHORT), *past_first, *map(col, id_columns(df))]


def with_history(
    df: DataFrame,
    *,
    previous: Mapping[str, str] | None = None,
    means: Mapping[str, str] | None = None,
    count_defaults: bool = False,
    frame: int = TRAILING_CHARGES,
) -> DataFrame:
    """Add features computed from each customer's earlier rows in a single shuffle.

    Args:
        previous: Maps each output column to the source column to lag by one row.
        means: Maps each output column to the source column to average over the previous ``frame``
            rows. Nulls count toward the frame size but are excluded from the mean.
        count_defaults: Whether to add the count and sum of earlier labels. The sum is null
            until there is an earlier label.
    """
    window_fns = {
        name: partial(_previous_value, source)
        for name, source in (previous or {}).items()
    }
    window_fns |= {
        name: partial(_trailing_mean, source, frame)
        for name, source in (means or {}).items()
    }
    totals = {}
    if count_defaults:
        label = col(S.LABEL)
        totals = {
            S.PRIOR_CHARGES: label.isNotNull().cast("int"),
            S.PRIOR_DEFAULTS: label,
        }
    lookback = frame if means else int(bool(previous))
    history = with_running_aggregates(
        df,
        S.CUSTOMER,
        panel_order(df),
        totals=totals,
        recent=window_fns,
        lookback=lookback,
    )

    features = {name: col(name) for name in (*window_fns, *totals)}
    features |= {name: finite_or_null(name) for name in means or {}}
    if count_defaults:
        features[S.PRIOR_DEFAULTS] = when(
            col(S.PRIOR_CHARGES) > 0, col(S.PRIOR_DEFAULTS)
        )
    has_customer = isnotnull(S.CUSTOMER)
    return history.withColumns(
        {name: when(has_customer, v) for name, v in features.items()}
    )


def count_known_defaults(charges: DataFrame) -> DataFrame:
    """Count, for each past or new charge, the payments and defaults known before it was issued.

    Issue and payment dates are exploded into one event timeline per customer, so the counts are
    running totals and no self-join is needed.
    """
    label = coalesce(S.LABEL, lit(0))
    # A charge that was paid before its own issue date must not count itself.
    is_prepaid = coalesce((col(S.PAYMENT_DATE) < col(S.ISSUE_DATE)).cast("int"), lit(0))
    events = charges.select(
        S.ORIGIN,
        S.ROW_ID,
        S.CUSTOMER,
        label.alias(S.LABEL),
        is_prepaid.alias("itself"),
        posexplode(array(S.ISSUE_DATE, S.PAYMENT_DATE)).alias("is_payment", "day"),
    )
    is_payment = col("is_payment")
    has_customer_and_date = isnotnull(S.CUSTOMER) & isnotnull("day")
    running_totals = with_running_aggregates(
        events.filter(has_customer_and_date | (is_payment == 0)),
        S.CUSTOMER,
        ["day", is_payment, S.ROW_ID, S.ORIGIN],
        totals={"payments": is_payment, "defaults": is_payment * col(S.LABEL)},
    )

    def exclude_self(count_col: str, self_count: Column) -> Column:
        return when(has_customer_and_date, col(count_col) - self_count).otherwise(0)

    n_known = exclude_self("payments", col("itself"))
    n_defaults = exclude_self("defaults", col("itself") * col(S.LABEL))
    return running_totals.filter(is_payment == 0).select(
        S.ORIGIN,
        S.ROW_ID,
        n_known.alias("n_known"),
        n_defaults.alias("n_known_defaults"),
        try_divide(n_defaults, n_known).alias("known_default_rate"),
    )


def calendar_means(charges: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Average amount and rate per customer and cohort over the previous calendar months.

    Charges are pre-aggregated by month, so the window processes one row per month even for the
    largest customer. Cohorts not in ``yyyy-MM`` format are excluded.
    """
    monthly = (
        charges.filter(isnotnull(S.CUSTOMER) & col(S.COHORT).rlike(_CALENDAR_COHORT))
        .groupBy(S.CUSTOMER, S.COHORT)
        .agg(
            F.count("*").alias("n_charges"),
            *[F.sum(name).alias(f"sum_{name}") for name in (S.AMOUNT, S.RATE)],
            *[F.count(name).alias(f"n_{name}") for name in (S.AMOUNT, S.RATE)],
        )
    )
    year = substring(S.COHORT, 1, 4).cast("int")
    month = substring(S.COHORT, 6, 2).cast("int")
    frame = Window.partitionBy(S.CUSTOMER).orderBy("month_no").rangeBetween(-months, -1)

    def rolling_mean(name: str) -> Column:
        total = F.sum(f"sum_{name}").over(frame)
        count = F.sum(f"n_{name}").over(frame)
        return finite_or_null(try_divide(total, count))

    return monthly.withColumn("month_no", year * 12 + month).select(
        S.CUSTOMER,
        S.COHORT,
        coalesce(F.sum("n_charges").over(frame), lit(0)).alias(f"n_charges_{months}m"),
        rolling_mean(S.AMOUNT).alias(f"mean_amount_{months}m"),
        rolling_mean(S.RATE).alias(f"mean_rate_{months}m"),
    )


def _previous_value(source: str, window: WindowSpec) -> Column:
    return lag(source).over(window)


def _trailing_mean(source: str, frame: int, window: WindowSpec) -> Column:
    return avg(source).over(window.rowsBetween(-frame, -1))
