"""Exact medians of multiple columns, and median imputation.

Spark's built-in ``median`` collects every distinct value of a column in one task. This module
first estimates a bracket (lower and upper bound) for each median from a sample. A full scan then
collapses the values outside the bracket into two counts, so only a small fraction of the values is
shuffled and ranked. The bracket affects performance only: if the counts show that it does not
contain the median, the whole column is ranked instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    when,
)

from tardygrade.functions.literals import literal
from tardygrade.functions.numeric import to_finite_double
from tardygrade.operators.ordered import with_running_aggregates
from tardygrade.operators.sketches import column_quantiles
from tardygrade.runtime import checkpoint, run_concurrently, create_small_dataframe

_SAMPLE_SHARE = 0.1
_MARGINS = tuple(0.001 * 2**step for step in range(9))
_UNBOUNDED = (-math.inf, math.inf)


class Median(NamedTuple):
    """A column's count of finite values and their median (``None`` if there are none)."""

    n_values: int
    value: float | None


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Return the exact median of each column, averaging the middle two values for even counts."""
    if not columns:
        return {}
    return medians_from_brackets(rows, _estimate_brackets(rows, columns))


def medians_from_brackets(
    rows: DataFrame, brackets: Mapping[str, Sequence[float]]
) -> dict[str, Median]:
    """Compute the exact median of each column, given estimated lower and upper bounds."""
    return _medians_from_counts(
        rows, list(brackets), checkpoint(_collapsed_counts(rows, brackets))
    )


def median_values(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median without its value count."""
    return {name: median.value for name, median in exact_medians(rows, columns).items()}


def running_medians(
    parts: Sequence[DataFrame], columns: Sequence[str]
) -> list[dict[str, float | None]]:
    """Return ``median_values`` for each cumulative union of ``parts``.

    A single bracket covers all of a column's medians, so each part is counted once and the counts
    can be summed.
    """
    if not columns:
        return [{} for _ in parts]
    spark = parts[0].sparkSession
    cumulative_dfs = list(accumulate(parts, DataFrame.unionByName))
    estimates = run_concurrently(
        spark, [partial(_estimate_brackets, rows, columns) for rows in cumulative_dfs]
    )
    bounds = {
        name: [bound for estimate in estimates for bound in estimate[name]]
        for name in columns
    }
    brackets = {
        name: (min(endpoints), max(endpoints)) for name, endpoints in bounds.items()
    }

    def count_values(part: DataFrame) -> DataFrame:
        return checkpoint(_collapsed_counts(part, brackets))

    def compute_medians(
        rows: DataFrame, counts_df: DataFrame
    ) -> dict[str, float | None]:
        totals_df = checkpoint(
            counts_df.groupBy("index", "value").agg(F.sum("count").alias("count"))
        )
        return {
            name: median.value
            for name, median in _medians_from_counts(
                rows, list(brackets), totals_df
            ).items()
        }

    part_counts = run_concurrently(
        spark, [partial(count_values, part) for part in parts]
    )
    cumulative_inputs = zip(cumulative_dfs, accumulate(part_counts, DataFrame.union))
    return run_concurrently(
        spark,
        [
            partial(compute_medians, rows, counts_df)
            for rows, counts_df in cumulative_inputs
        ],
    )


def fill_missing(rows: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and fill their null and non-finite values.

    Columns not in ``rows`` are skipped. A fill value of ``None`` leaves missing values null.
    """
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            name: coalesce(to_finite_double(name), lit(value))
            for name, value in fill_values.items()
            if name in existing_columns
        }
    )


def impute_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the column median. Columns with no finite values stay null."""
    return fill_missing(rows, median_values(rows, columns))


def _medians_from_counts(
    rows: DataFrame, names: Sequence[str], counts_df: DataFrame
) -> dict[str, Median]:
    """Compute medians from ``_collapsed_counts``, retrying unbounded for any outside its bracket."""
    index, value = col("index"), col("value")
    sizes = dict(counts_df.groupBy(index).sum("count").collect())
    size = literal([sizes.get(i) for i in range(len(names))], "array<bigint>")[index]
    ranked_df = with_running_aggregates(
        counts_df, "index", [value], totals={"below": col("count")}
    )
    n_above = size - col("below") - col("count")
    # At most half of the values lie on either side of a middle value.
    middle_df = ranked_df.filter(greatest("below", n_above) * 2 <= size)
    middle_values = middle_df.groupBy(index).agg(F.min(value), F.max(value)).collect()

    medians = dict.fromkeys(names, Median(0, None))
    for i, low, high in middle_values:
        medians[names[i]] = Median(sizes[i], low if low == high else low / 2 + high / 2)
    if retry_columns := [
        names[i] for i in sizes if not math.isfinite(medians[names[i]].value)
    ]:
        medians |= medians_from_brackets(rows, dict.fromkeys(retry_columns, _UNBOUNDED))
    return medians


def _collapsed_counts(
    rows: DataFrame, brackets: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Count rows per column ``index`` and ``value``, mapping out-of-bracket values to +/-infinity.

    Nearly all values are outside the bracket or on its bounds and only increment a counter. Only
    the few rows with a value strictly inside a bracket are exploded and grouped.
    """
    values_df = rows.select(
        *(to_finite_double(name).alias(f"v{i}") for i, name in enumerate(brackets))
    )
    predicates, interior_values = {}, []
    for i, (low, high) in enumerate(brackets.values()):
        low_sql = f"double('{low}')"
        high_sql = f"double('{high}')"
        # Adding 0.0 normalizes -0.0 to 0.0, matching groupBy.
        predicates |= {
            (i, low + 0.0): f"v{i} = {low_sql}",
            (i, high + 0.0): f"v{i} = {high_sql}",
        }
        predicates |= {
            (i, -math.inf): f"v{i} < {low_sql}",
            (i, math.inf): f"v{i} > {high_sql}",
        }
        interior_values.append(
            expr(f"if(v{i} > {low_sql} AND v{i} < {high_sql}, v{i}, NULL)")
        )
    match_counts = values_df.selectExpr(
        *(f"count_if({predicate})" for predicate in predicates.values())
    ).first()
    tail_counts = [
        {"index": i, "value": v, "count": count}
        for (i, v), count in zip(predicates, match_counts)
        if count
    ]
    # Using this predicate as a filter would double Catalyst's planning time with each extra column.
    candidates = when(coalesce(*interior_values).isNotNull(), array(*interior_values))
    return (
        values_df.select(posexplode(candidates).alias("index", "value"))
        .dropna()
        .groupBy("index", "value")
        .count()
        .union(
            create_small_dataframe(
                rows.sparkSession, tail_counts, "index int, value double, count bigint"
            )
        )
    )


def _estimate_brackets(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Sequence[float]]:
    probabilities = [0.5 + sign * margin for margin in _MARGINS for sign in (-1, 1)]
    sample_quantiles = column_quantiles(
        rows.sample(_SAMPLE_SHARE, seed=1), columns, probabilities
    ).collect()
    return {
        name: _bracket(sample_size, quantiles)
        for name, sample_size, quantiles in sample_quantiles
    }


def _bracket(sample_size: int, quantiles: Sequence[float]) -> Sequence[float]:
    """Return the narrowest sample quantile pair at least four standard errors from the median."""
    for step, margin in enumerate(_MARGINS):
        if margin * math.sqrt(sample_size) >= 2:
            return quantiles[2 * step : 2 * step + 2]
    return _UNBOUNDED
