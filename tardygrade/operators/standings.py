"""Customer standings: one compact state row per customer for computing next-charge features.

A standing holds the charge count, the default count and the last three charges. Standings of
disjoint sets of charges can be merged in any order to get the standing of their union, so a
streaming job can update them incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc_nulls_first,
    flatten,
    isnotnull,
    isnull,
    lit,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
)

from tardygrade import schema as S
from tardygrade.functions.numeric import finite_or_null
from tardygrade.operators.history import TRAILING_CHARGES, panel_order


def customer_standings(
    labelled_df: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate labelled charges into one standing per customer, merged with ``previous_df``.

    Both branches reduce their data before the shuffle: the counts use partial aggregation, and for
    the latest charges Spark first applies the ``row_number`` limit within each input partition.
    """
    charges_df = labelled_df.filter(isnotnull(S.CUSTOMER))
    counts_df = charges_df.groupBy(S.CUSTOMER).agg(
        count("*").alias("n_charges"), F.sum(S.LABEL).alias("n_defaults")
    )

    order_by = panel_order(charges_df)
    recency_window = Window.partitionBy(S.CUSTOMER).orderBy(
        *map(desc_nulls_first, order_by)
    )
    sort_fields = [field for expr in order_by for field in (isnull(expr), expr)]
    sort_key = struct(*[field.alias(f"k{i}") for i, field in enumerate(sort_fields)])
    charge = struct(sort_key.alias("position"), S.ROW_ID, S.LABEL, S.AMOUNT, S.RATE)
    latest_df = (
        charges_df.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= TRAILING_CHARGES)
        .select(S.CUSTOMER, array(charge).alias("latest"))
    )

    partials_df = counts_df.unionByName(latest_df, allowMissingColumns=True)
    if previous_df is not None:
        partials_df = partials_df.unionByName(previous_df.select(*partials_df.columns))
    # Each customer has at most five rows: the counts, three charges and the previous standing.
    sorted_charges = sort_array(flatten(collect_list("latest")), asc=False)
    standings_df = partials_df.groupBy(S.CUSTOMER).agg(
        F.sum("n_charges").alias("n_charges"),
        F.sum("n_defaults").alias("n_defaults"),
        F.slice(sorted_charges, 1, TRAILING_CHARGES).alias("latest"),
    )
    last_charge = col("latest")[0]
    return standings_df.withColumns(
        {
            "default_rate": try_divide("n_defaults", "n_charges"),
            "last_row_id": last_charge[S.ROW_ID],
            "last_label": last_charge[S.LABEL],
            "mean_amount_last3": _trailing_mean(S.AMOUNT),
            "mean_rate_last3": _trailing_mean(S.RATE),
        }
    )


def _trailing_mean(field_name: str) -> Column:
    # Sum oldest first, like the window aggregate, so the floating-point results are identical.
    values = array_compact(reverse(col("latest")[field_name]))
    total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return finite_or_null(try_divide(total, size(values)))
