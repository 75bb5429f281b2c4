"""Approximate statistics with known error bounds, computed from sketches without shuffling rows.

Quantiles use KLL sketches, which are randomized: results can vary between runs within the bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    col,
    concat,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tardygrade import schema as S
from tardygrade.functions.numeric import to_finite_double, column
from tardygrade.operators.metrics import SCORE
from tardygrade.operators.ordered import with_bucket
from tardygrade.runtime import create_small_dataframe

# This sketch size gives a normalized rank error below 0.0002 with 99% confidence.
_SKETCH_SIZE = 16_384
# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 1024
_AUC_POINTS = 2000
_DISTINCT_STANDARD_ERROR = 0.01


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each column's exact finite value count (``n_values``) and approximate ``quantiles``."""
    summaries_df = _sketch(
        df, [to_finite_double(name) for name in columns], probabilities
    )
    exploded_df = summaries_df.select(
        posexplode("summaries").alias("number", "summary")
    )
    return exploded_df.select(
        lit(list(columns))[col("number")].alias("column_name"), "summary.*"
    )


def distinct_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per table and column."""
    unpivoted_dfs = [
        df.select(*[column(name).cast("string") for name in df.columns])
        .unpivot([], None, "column_name", "value")
        .withColumn("table_name", lit(table_name))
        for table_name, df in tables.items()
    ]
    # Add a null placeholder row per column so that empty tables still appear in the output.
    placeholders_df = create_small_dataframe(
        unpivoted_dfs[0].sparkSession,
        [
            {"table_name": t, "column_name": c}
            for t, df in tables.items()
            for c in df.columns
        ],
        "table_name string, column_name string, value string",
    )
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs, placeholders_df)
        .groupBy("table_name", "column_name")
        .agg(
            count("value").alias("n_values"),
            approx_count_distinct("value", _DISTINCT_STANDARD_ERROR).alias(
                "approx_distinct"
            ),
        )
    )


def approx_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Estimate the AUC to within 0.001 in a single pass.

    Each class is approximated by evenly spaced score quantiles, whose AUC is computed exactly.
    The error is a rank error, so it does not depend on the score distribution or on ties.
    """
    probabilities = [(i + 0.5) / _AUC_POINTS for i in range(_AUC_POINTS)]
    scores_by_label = [when(col(S.LABEL) == label, col(SCORE)) for label in (0, 1)]
    on_time, late = (col("summaries")[label] for label in (0, 1))
    quantiles_df = _sketch(scored_df, scores_by_label, probabilities).select(
        late["n_values"].alias("n_defaults"),
        on_time["n_values"].alias("n_on_time"),
        late["quantiles"].alias("late"),
        on_time["quantiles"].alias("on_time"),
    )
    net_concordant_pairs = _count_pairs_at_least(
        "late", "on_time"
    ) - _count_pairs_at_least("on_time", "late")
    auc = 0.5 + net_concordant_pairs / (2 * _AUC_POINTS**2)
    return quantiles_df.select("n_defaults", "n_on_time", auc.alias("approx_auc"))


def approx_precision_recall_curve(scored_df: DataFrame) -> DataFrame:
    """Estimate a threshold for each 1% recall step and compute its exact precision and recall.

    The first pass sketches the defaults' scores; the second counts the rows between thresholds.
    """
    percents = range(1, 101)
    late_score = when(col(S.LABEL) == 1, col(SCORE))
    [summary] = (
        _sketch(scored_df, [late_score], [1 - p / 100 for p in percents])
        .first()
        .summaries
    )
    thresholds = summary.quantiles or []

    bucketed_df = with_bucket(scored_df, "reached", col(SCORE), thresholds[::-1])
    by_bucket = bucketed_df.groupBy(
        (len(percents) + 1 - col("reached")).alias("from_percent")
    )
    bucket_counts = {
        row[0]: row[1:] for row in by_bucket.agg(count("*"), F.sum(S.LABEL)).collect()
    }
    flagged_counts, tp_counts = (
        list(accumulate(bucket_counts.get(percent, (0, 0))[i] for percent in percents))
        for i in (0, 1)
    )
    n_defaults = sum(n_late for _, n_late in bucket_counts.values())
    curve = [
        {
            "recall_percent": percent,
            "threshold": threshold,
            "precision_value": tp / n_flagged,
            "recall_value": tp / n_defaults,
        }
        for percent, threshold, n_flagged, tp in zip(
            percents, thresholds, flagged_counts, tp_counts
        )
    ]
    return create_small_dataframe(
        scored_df.sparkSession,
        curve,
        "recall_percent int, threshold double, precision_value double, recall_value double",
    )


def _sketch(
    df: DataFrame, exprs: Sequence[Column], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row of ``summaries``: each expression's count and quantiles (null if empty)."""
    sketch_cols = [f"sketch_{i}" for i in range(len(exprs))]
    sketches = [
        kll_sketch_agg_double(expr.cast("double"), _SKETCH_SIZE) for expr in exprs
    ]
    merged_df = (
        df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_merge_group")
        .agg(*(sketch.alias(name) for sketch, name in zip(sketches, sketch_cols)))
        .agg(
            *(
                kll_merge_agg_double(name, _SKETCH_SIZE).alias(name)
                for name in sketch_cols
            )
        )
    )
    ranks = F.expr(f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})")

    def build_summary(name: str) -> Column:
        n_values = kll_sketch_get_n_double(name)
        quantiles = when(n_values > 0, kll_sketch_get_quantile_double(name, ranks))
        return struct(n_values.alias("n_values"), quantiles.alias("quantiles"))

    return merged_df.select(array(*map(build_summary, sketch_cols)).alias("summaries"))


def _count_pairs_at_least(left_col: str, right_col: str) -> Column:
    """Count the element pairs with left >= right, using a rank sum over the merged arrays."""
    merged = sort_array(
        concat(
            transform(
                right_col, lambda v: struct(v.alias("value"), lit(0).alias("is_first"))
            ),
            transform(
                left_col, lambda v: struct(v.alias("value"), lit(1).alias("is_first"))
            ),
        )
    )
    ranks = transform(merged, lambda item, index: item["is_first"] * index)
    within_left_pairs = _AUC_POINTS * (_AUC_POINTS - 1) // 2
    return aggregate(ranks, lit(-within_left_pairs), lambda acc, rank: acc + rank)
