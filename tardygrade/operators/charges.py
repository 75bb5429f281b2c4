"""Label charges, union past and new charges, and join them to customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, lit
from pyspark.sql.types import DoubleType, FloatType

from tardygrade import schema as S
from tardygrade.functions.billing import DAYS_TO_DEFAULT, days_between, default_label
from tardygrade.functions.numeric import finite_or_null
from tardygrade.operators.fan_out import FanOut
from tardygrade.runtime import stage

# The label that the extended feature set assigns to charges whose outcome is not known yet.
PLACEHOLDER_LABEL = -1

_SALT, _PART = "_salt", "_part"
_DECLARED = {S.ORIGIN, S.DAYS_LATE, S.LABEL}.union(*S.DECLARED_TYPES.values())


def id_columns(df: DataFrame) -> list[str]:
    """Return the unique key columns: the charge's row ID and those of any joined lookups."""
    return [name for name in S.JOINED_KEY if name in df.columns]


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: finite_or_null(name) for name in float_cols})


def with_label(
    charges: DataFrame, min_days: int = DAYS_TO_DEFAULT, unknown_label: int | None = 0
) -> DataFrame:
    """Add the days late and the default label of each past charge."""
    with_days_late = charges.withColumn(
        S.DAYS_LATE, days_between(S.DUE_DATE, S.PAYMENT_DATE)
    )
    return with_days_late.withColumn(
        S.LABEL, default_label(S.DAYS_LATE, min_days, unknown_label)
    )


def union_charges(
    past: DataFrame, new: DataFrame, placeholder: int | None = None
) -> DataFrame:
    """Union labelled past charges with new charges by column name, tagging each row's origin.

    New charges get ``placeholder`` as their label. History features count every non-null label,
    so new charges are excluded from a customer's default rate only if ``placeholder`` is None.
    """
    unlabelled = new.withColumns(
        {S.ORIGIN: lit(S.NEW), S.LABEL: lit(placeholder).cast("int")}
    )
    return past.withColumn(S.ORIGIN, lit(S.PAST)).unionByName(
        unlabelled, allowMissingColumns=True
    )


def split_by_origin(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Undo ``union_charges``: return the past rows, and the new rows without outcome columns."""
    past, new = (
        df.filter(col(S.ORIGIN) == origin).drop(S.ORIGIN) for origin in (S.PAST, S.NEW)
    )
    return past, new.drop(S.PAYMENT_DATE, S.DAYS_LATE, S.LABEL)


def get_customer_history(new: DataFrame, past: DataFrame) -> DataFrame:
    """Return the past charges of the customers that appear in ``new``."""
    customers = stage(new.select(S.CUSTOMER).distinct(), "customers")
    return past.join(customers, past[S.CUSTOMER] == customers[S.CUSTOMER], "left_semi")


def join_customers(charges: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join master records on customer, identifying each match by ``master_row``."""
    fan_out = FanOut.measure(charges, customers, [S.CUSTOMER])
    return _join_lookup(charges, customers, fan_out, S.MASTER_ROW, S.CUSTOMER_MASTER)


def billed_customers(charges: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join master records to the distinct customers in ``charges``."""
    return join_customers(charges.select(S.CUSTOMER).distinct(), customers)


def join_profiles(charges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join profiles on customer and cohort, identifying each match by ``profile_row``."""
    fan_out = FanOut.measure(charges, profiles, [S.CUSTOMER, S.COHORT])
    return _join_lookup(charges, profiles, fan_out, S.PROFILE_ROW, S.MONTHLY_PROFILES)


def enrich(charges: DataFrame, customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join master records and monthly profiles. Null keys match; duplicate keys multiply rows."""
    by_customer = FanOut.measure(charges, customers, [S.CUSTOMER])
    by_month = FanOut.measure(
        charges, profiles, [S.CUSTOMER, S.COHORT], after=by_customer
    )
    with_master = _join_lookup(
        charges, customers, by_customer, S.MASTER_ROW, S.CUSTOMER_MASTER
    )
    return _join_lookup(
        with_master, profiles, by_month, S.PROFILE_ROW, S.MONTHLY_PROFILES
    )


def _join_lookup(
    charges: DataFrame,
    lookup: DataFrame,
    fan_out: FanOut,
    row_id_col: str,
    table_name: str,
) -> DataFrame:
    """Left-join a lookup table to charges using null-safe key equality.

    Both lookups grow with the portfolio, so there is no broadcast hint: Spark broadcasts one only
    if its size is under the threshold, and otherwise splits a skewed customer's charges across
    tasks with the AQE skew join. Heavily duplicated lookup keys are salted on both sides.
    If each lookup partition fits in a hash table, a shuffle hash join avoids sorting the charges.

    Column names present on both sides get the suffix ``_x`` on the left and ``_y`` on the right,
    except that a declared column keeps its name in the table that declares it.
    """
    keys = list(fan_out.keys)
    if fan_out.salts:
        charges = charges.withColumn(
            _SALT, fan_out.one_of(fan_out.salts, id_columns(charges))
        )
        lookup = lookup.withColumn(_SALT, fan_out.all_of(fan_out.salts))
        keys.append(_SALT)
    if fan_out.parts:
        charges = charges.withColumn(_PART, fan_out.all_of(fan_out.parts))
        lookup = lookup.withColumn(_PART, fan_out.one_of(fan_out.parts, [S.ROW_ID]))
        keys.append(_PART)
    lookup = lookup.withColumnsRenamed(
        {S.ROW_ID: row_id_col, **{key: f"_{key}" for key in keys}}
    )
    shared_cols = set(charges.columns) & set(lookup.columns)
    right_declared = set(S.DECLARED_TYPES[table_name])
    left_declared = _DECLARED - right_declared
    left = charges.withColumnsRenamed(
        {name: f"{name}_x" for name in shared_cols - left_declared}
    )
    right = lookup.withColumnsRenamed(
        {name: f"{name}_y" for name in shared_cols - right_declared}
    )
    conditions = [equal_null(col(key), col(f"_{key}")) for key in keys]
    joined = left.join(
        right.hint("shuffle_hash") if fan_out.hashed else right, conditions, "left"
    )
    if fan_out.parts:
        # A key with multiple parts is known to match, so drop the unmatched rows of empty parts.
        joined = joined.filter(
            isnotnull(f"_{_PART}") | (fan_out.of_key(fan_out.parts) == 1)
        )
    return joined.drop(_SALT, _PART, *[f"_{key}" for key in keys])
