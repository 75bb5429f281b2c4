"""Row-level business rules for charges and customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, datediff, floor, lit, typeof, when

from tardygrade.functions.numeric import column, finite_or_null

DAYS_TO_DEFAULT = 5

# E-mail providers that anyone can sign up with.
PUBLIC_PROVIDERS = (
    "gmail.com",
    "hotmail.com",
    "yahoo.com",
    "outlook.com",
    "live.com",
    "correio.example",
    "webmail.example",
)

# Score threshold at which each collection policy acts on a charge.
POLICIES = {"aggressive": 0.3, "standard": 0.5, "conservative": 0.8}
STANDARD_THRESHOLD = POLICIES["standard"]

_SECONDS_PER_DAY = 86_400


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return whole days from ``start`` to ``end``, rounding down for timestamps."""
    start, end = column(start), column(end)
    # Subtract as timestamp_ntz so the session time zone cannot shift either wall-clock time.
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    elapsed_seconds = interval.cast("interval second").cast("decimal(20, 6)")
    # The types are known at planning time, so only one branch is left in the plan.
    both_dates = concat(typeof(start), typeof(end)) == "datedate"
    whole_days = floor(elapsed_seconds / _SECONDS_PER_DAY).cast("int")
    return when(both_dates, datediff(end, start)).otherwise(whole_days)


def default_label(
    days_late: Column | str,
    min_days: int = DAYS_TO_DEFAULT,
    when_unknown: int | None = 0,
) -> Column:
    """Return 1 if at least ``min_days`` late, else 0; ``when_unknown`` if unpaid or undated."""
    return coalesce((column(days_late) >= min_days).cast("int"), lit(when_unknown))


def classify_email_domain(
    domain: Column | str, providers: Sequence[str] = PUBLIC_PROVIDERS
) -> Column:
    """Classify a domain by exact match: public (comum), corporate (corporativo) or null (outro)."""
    domain = column(domain)
    return (
        when(domain.isNull(), "outro")
        .when(domain.isin(*providers), "comum")
        .otherwise("corporativo")
    )


def apply_threshold(
    score: Column | str, threshold: float = STANDARD_THRESHOLD
) -> Column:
    """Return 1 if ``score >= threshold``, else 0; null if the score is null or non-finite."""
    return (finite_or_null(score) >= threshold).cast("int")
