"""Numeric column helpers that use null as the only representation of a missing value."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when


def column(value: Column | str) -> Column:
    """Return a column by its exact name, even if the name contains dots or spaces."""
    return expr(_quote_identifier(value)) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    number = column(value)
    return when(F.abs(number) < math.inf, number)


def to_finite_double(name: str) -> Column:
    """Cast a column of any type to double; null if the cast fails or the result is not finite."""
    cast_sql = f"try_cast({_quote_identifier(name)} AS double)"
    return expr(f"CASE WHEN abs({cast_sql}) < double('Infinity') THEN {cast_sql} END")


def offset_ratio(
    numerator: Column | str, denominator: Column | str, offset: float
) -> Column:
    """Return ``numerator / (denominator + offset)``, or null if the result is not finite."""
    return finite_or_null(try_divide(column(numerator), column(denominator) + offset))


def safe_divide(
    numerator: Column | str, denominator: Column | str, when_empty: float = 0.0
) -> Column:
    """Return ``numerator / denominator``, or ``when_empty`` on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(when_empty))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
