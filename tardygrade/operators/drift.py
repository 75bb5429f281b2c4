"""Measure feature drift between training data and scoring data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tardygrade import schema as S
from tardygrade.functions.numeric import to_finite_double, total
from tardygrade.operators.encoding import (
    indicator_name,
    list_features,
    numeric_columns,
    categorical_columns,
)
from tardygrade.operators.medians import median_values
from tardygrade.operators.ordered import with_running_aggregates
from tardygrade.runtime import run_concurrently, stage

_NAME = "feature_name"
_SIDES = (S.PAST, S.NEW)
_DECIMALS = 6


def feature_drift(past: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the numeric and one-hot features of two staged tables, each imputed separately.

    Returns one row per feature with each side's value count, median-imputed count and mean, plus
    the exact Kolmogorov-Smirnov distance on values rounded to six decimals. A feature missing
    from one side is treated as 0 on all of that side's rows.
    """
    numbers = list(dict.fromkeys(numeric_columns(past) + numeric_columns(new)))
    sides = list(zip(_SIDES, (past, new)))
    unpivots = [partial(_unpivot_numeric, rows, side, numbers) for side, rows in sides]
    *values, n_past, n_new = run_concurrently(
        past.sparkSession, [*unpivots, past.count, new.count]
    )
    indicators = DataFrame.union(
        *(_unpivot_indicators(rows, side) for side, rows in sides)
    )
    return _numeric_drift(DataFrame.union(*values)).unionByName(
        _indicator_drift(indicators, {S.PAST: n_past, S.NEW: n_new})
    )


def _when_origin(side: str, value: Column) -> Column:
    return when(col(S.ORIGIN) == side, value)


def _unpivot_numeric(rows: DataFrame, side: str, numbers: Sequence[str]) -> DataFrame:
    medians = median_values(rows, numeric_columns(rows))

    def to_struct(name: str) -> Column:
        observed = to_finite_double(name) if name in medians else lit(0.0)
        value = coalesce(observed, lit(medians.get(name)))
        is_imputed = observed.isNull() & value.isNotNull()
        return struct(
            lit(name).alias(_NAME), value.alias("value"), is_imputed.alias("filled")
        )

    return rows.select(
        lit(side).alias(S.ORIGIN), inline(array(*map(to_struct, numbers)))
    )


def _numeric_drift(values: DataFrame) -> DataFrame:
    """Compute numeric drift, aggregating equal values map-side and building CDFs in slices."""
    value = col("value")
    aggs = {}
    for side in _SIDES:
        aggs[f"n_{side}"] = count(_when_origin(side, value))
        aggs[f"n_filled_{side}"] = count_if(_when_origin(side, col("filled")))
        aggs[f"sum_{side}"] = F.sum(_when_origin(side, value))
    per_value = values.groupBy(_NAME, F.round(value, _DECIMALS).alias("rounded"))
    histogram = stage(
        per_value.agg(*(expr.alias(name) for name, expr in aggs.items())), "values"
    )
    totals = histogram.groupBy(_NAME).agg(*(F.sum(name).alias(name) for name in aggs))
    totals = stage(totals, "value-totals")

    counts = {f"below_{side}": col(f"n_{side}") for side in _SIDES}
    cumulative = with_running_aggregates(
        histogram, _NAME, ["rounded"], totals=counts
    ).select(_NAME, *counts)
    past_cdf, new_cdf = (try_divide(f"below_{side}", f"n_{side}") for side in _SIDES)
    return (
        cumulative.join(totals, _NAME)
        .groupBy(
            _NAME,
            *(f"n_{side}" for side in _SIDES),
            *(f"n_filled_{side}" for side in _SIDES),
            *(
                try_divide(f"sum_{side}", f"n_{side}").alias(f"mean_{side}")
                for side in _SIDES
            ),
        )
        .agg(F.max(F.abs(past_cdf - new_cdf)).alias("ks_distance"))
    )


def _unpivot_indicators(rows: DataFrame, side: str) -> DataFrame:
    """Unpivot each row's active indicators and add missing-value indicators with a null origin."""
    names = array(*map(indicator_name, categorical_columns(rows))).cast("array<string>")
    missing = list_features(rows.filter(lit(False)), numbers=()).select(
        lit(None), _NAME
    )
    return rows.select(lit(side).alias(S.ORIGIN), explode(names).alias(_NAME)).union(
        missing
    )


def _indicator_drift(indicators: DataFrame, row_counts: dict[str, int]) -> DataFrame:
    means = {
        side: try_divide(total(_when_origin(side, lit(1))), lit(n))
        for side, n in row_counts.items()
    }
    return indicators.groupBy(_NAME).agg(
        *(lit(n).cast("bigint").alias(f"n_{side}") for side, n in row_counts.items()),
        *(lit(0).cast("bigint").alias(f"n_filled_{side}") for side in _SIDES),
        *(mean.alias(f"mean_{side}") for side, mean in means.items()),
        F.abs(means[S.PAST] - means[S.NEW]).alias("ks_distance"),
    )
