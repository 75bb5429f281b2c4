"""Exact evaluation metrics for a risk score.

These functions take *scored* rows, as returned by ``select_scored_rows``: a 0/1 label and a finite
``score``. They also accept pre-aggregated ``score_counts``. A row is flagged (predicted positive)
when its score is at or above the threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tardygrade import schema as S
from tardygrade.functions.billing import POLICIES, STANDARD_THRESHOLD
from tardygrade.functions.numeric import column, finite_or_null, safe_divide, total
from tardygrade.operators.ordered import SLICE, SliceBoundaries
from tardygrade.runtime import checkpoint, create_small_dataframe, stage

SCORE = "score"

# Maps each per-score class count column to its cumulative sum column.
_CUMULATIVE_COUNT_COLUMNS = {"defaults": "tp", "on_time": "fp"}
# A single-feature AUC this close to 0 or 1 suggests target leakage.
_SUSPECT_BELOW, _SUSPECT_ABOVE = 0.01, 0.99


def select_scored_rows(
    labelled_df: DataFrame, score: Column | str, *group_cols: str
) -> DataFrame:
    """Select the group columns, label and score for rows with a finite score."""
    scored_df = labelled_df.select(
        *group_cols, S.LABEL, column(score).cast("double").alias(SCORE)
    )
    return scored_df.filter(finite_or_null(SCORE).isNotNull())


def score_counts(scored_df: DataFrame, group_col: str | None = None) -> DataFrame:
    """Count ``defaults`` and ``on_time`` rows per group and distinct score."""
    return _aggregate_by_score(_with_class_indicators(scored_df), group_col)


def cumulative_counts(scored_df: DataFrame, group_col: str | None = None) -> DataFrame:
    """Return ``score_counts`` with ``tp`` and ``fp``, the class counts at or above each score.

    Tied scores are aggregated before the shuffle, and running sums are computed over slices of the
    score range, so no single task sorts a whole group. The input is scanned three times; if it is
    expensive to compute, pass its cached ``score_counts`` instead.
    """
    counts_df = _with_class_indicators(scored_df)
    slices = SliceBoundaries.plan(counts_df, group_col, [-col(SCORE)])
    offsets = slices.totals_before(
        counts_df, {name: col(name) for name in _CUMULATIVE_COUNT_COLUMNS}
    )
    window = slices.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_sums = {
        alias: F.sum(name).over(window) + offsets[name]
        for name, alias in _CUMULATIVE_COUNT_COLUMNS.items()
    }
    return (
        slices.assign(_aggregate_by_score(counts_df, group_col))
        .withColumns(running_sums)
        .drop(SLICE)
    )


def roc_auc(scored_df: DataFrame, group_col: str | None = None) -> DataFrame:
    """Compute ``n_defaults``, ``n_on_time``, ``n_thresholds`` and the exact ``auc`` per group.

    The AUC is the fraction of (default, on-time) pairs in which the default scores higher, with
    ties counting as half. It is null if either class is missing from the group.
    """
    return auc_from_counts(cumulative_counts(scored_df, group_col), group_col)


def auc_from_counts(counts_df: DataFrame, group_col: str | None = None) -> DataFrame:
    """Compute ``roc_auc`` from precomputed ``cumulative_counts``."""
    # Use doubles because pair counts overflow 64-bit integers on large tables.
    concordant_pairs = F.sum(col("on_time") * (col("tp") - col("defaults") / 2))
    total_pairs = F.sum("defaults").cast("double") * F.sum("on_time")
    return counts_df.groupBy([group_col] if group_col else []).agg(
        total("defaults").alias("n_defaults"),
        total("on_time").alias("n_on_time"),
        count("*").alias("n_thresholds"),
        try_divide(concordant_pairs, total_pairs).alias("auc"),
    )


def auc_with_mean(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's AUC along with ``mean_auc``, the unweighted mean of non-null AUCs."""
    auc_df = checkpoint(roc_auc(scored_df, group_col).drop("n_thresholds"))
    mean_auc = auc_df.agg(avg("auc")).first()[0]
    return auc_df.withColumn("mean_auc", lit(mean_auc).cast("double"))


def screen_for_leakage(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's univariate AUC and flag near-perfect class separation."""
    candidates_df = labelled_df.select(
        S.LABEL, *[column(name).cast("double") for name in columns]
    )
    unpivoted_df = candidates_df.unpivot(S.LABEL, None, "column_name", "value")
    auc = col("auc")
    is_suspect = (auc <= _SUSPECT_BELOW) | (auc >= _SUSPECT_ABOVE)
    auc_df = roc_auc(
        select_scored_rows(unpivoted_df, "value", "column_name"), "column_name"
    )
    name_rows = [{"column_name": name} for name in columns]
    return (
        create_small_dataframe(
            labelled_df.sparkSession, name_rows, "column_name string"
        )
        .join(auc_df, "column_name", "left")
        .select(
            "column_name",
            coalesce(col("n_defaults") + col("n_on_time"), lit(0)).alias("n_values"),
            auc,
            coalesce(is_suspect, lit(False)).alias("is_suspect"),
        )
    )


def precision_recall_curve(scored_df: DataFrame) -> DataFrame:
    """Compute precision and recall at each distinct score, plus the (precision 1, recall 0) point."""
    return curve_from_counts(*_cumulative_counts_single_pass(scored_df))


def curve_from_counts(counts_df: DataFrame, n_defaults: int) -> DataFrame:
    """Compute ``precision_recall_curve`` from precomputed ``cumulative_counts``."""
    n_flagged = col("tp") + col("fp")
    recall = safe_divide("tp", col("tp") + col("fn"), when_empty=1.0)
    return _operating_points(counts_df, n_defaults).select(
        "threshold",
        n_flagged.alias("n_flagged"),
        safe_divide("tp", n_flagged, when_empty=1.0).alias("precision_value"),
        when(isnull("threshold"), 0.0).otherwise(recall).alias("recall_value"),
    )


def find_min_cost_thresholds(
    scored_df: DataFrame, miss_costs: Sequence[int]
) -> DataFrame:
    """Find the minimum-cost threshold for each false negative cost; a false positive costs 1.

    Ties are broken by the highest threshold, which flags the fewest rows.
    """

    def min_cost_expr(miss_cost: int) -> Column:
        return F.min(
            struct(
                (miss_cost * col("fn") + col("fp")).alias("total_cost"),
                (col("tp") + col("fp")).alias("n_flagged"),
                lit(miss_cost).alias("miss_cost"),
                "threshold",
                col("fn").alias("n_missed"),
                col("fp").alias("n_false_alarms"),
            )
        )

    points_df = _operating_points(*_cumulative_counts_single_pass(scored_df))
    best_df = points_df.agg(array(*map(min_cost_expr, miss_costs)).alias("best"))
    return best_df.select(inline("best")).select(
        "miss_cost", "threshold", "n_missed", "n_false_alarms", "total_cost"
    )


def outcome_counts(
    scored_df: DataFrame, threshold: float = STANDARD_THRESHOLD
) -> DataFrame:
    """Return a single row with ``tp``, ``fp``, ``fn`` and ``tn`` at the given threshold."""
    return _with_class_indicators(scored_df).agg(*_outcome_count_exprs(threshold))


def confusion_matrix(outcomes_df: DataFrame) -> DataFrame:
    """Unpivot ``outcome_counts`` into four rows of actual label, predicted label and count."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    rows = [
        _named_struct(actual=lit(actual), predicted=lit(predicted), n_charges=col(name))
        for name, (actual, predicted) in cells.items()
    ]
    return outcomes_df.select(inline(array(*rows)))


def class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    """Build precision, recall and F1 expressions for one class; 0/0 evaluates to 0."""
    n_predicted = col(tp_col) + col(fp_col)
    n_actual = col(tp_col) + col(fn_col)
    return {
        "precision_value": safe_divide(tp_col, n_predicted),
        "recall_value": safe_divide(tp_col, n_actual),
        "f1_value": safe_divide(2 * col(tp_col), n_predicted + n_actual),
    }


def accuracy() -> Column:
    """Return the fraction of correct predictions in ``outcome_counts``, or 0 for empty input."""
    n_correct = col("tp") + col("tn")
    return safe_divide(n_correct, n_correct + col("fp") + col("fn"))


def classification_report(outcomes_df: DataFrame) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages of ``outcome_counts``."""
    on_time = class_metrics("tn", "fn", "fp")
    late = class_metrics("tp", "fp", "fn")
    n_on_time = col("tn") + col("fp")
    n_late = col("tp") + col("fn")
    n_rows = n_on_time + n_late
    macro_avg = {name: (on_time[name] + late[name]) / 2 for name in late}
    weighted_avg = {
        name: safe_divide(on_time[name] * n_on_time + late[name] * n_late, n_rows)
        for name in late
    }
    report = {
        "class_0": (on_time, n_on_time),
        "class_1": (late, n_late),
        "accuracy": (dict.fromkeys(late, accuracy()), n_rows),
        "macro_avg": (macro_avg, n_rows),
        "weighted_avg": (weighted_avg, n_rows),
    }
    rows = [
        _named_struct(report_row=lit(name), **metrics, support=support)
        for name, (metrics, support) in report.items()
    ]
    return outcomes_df.select(inline(array(*rows)))


def threshold_sweep(
    scored_df: DataFrame, policies: Mapping[str, float] = POLICIES
) -> DataFrame:
    """Compute flagged counts, precision and recall for each collection policy in a single pass."""
    policy_structs = [
        struct(
            lit(name).alias("policy_name"),
            lit(threshold).alias("threshold"),
            *_outcome_count_exprs(threshold),
        )
        for name, threshold in policies.items()
    ]
    metrics = class_metrics("tp", "fp", "fn")
    return (
        _with_class_indicators(scored_df)
        .agg(array(*policy_structs).alias("policies"))
        .select(inline("policies"))
        .select(
            "policy_name",
            "threshold",
            (col("tp") + col("fp")).alias("n_flagged"),
            col("tp").alias("n_caught"),
            col("fn").alias("n_missed"),
            *[
                metrics[name].alias(name)
                for name in ("precision_value", "recall_value")
            ],
        )
    )


def _with_class_indicators(scored_df: DataFrame) -> DataFrame:
    if S.LABEL not in scored_df.columns:
        return scored_df
    return scored_df.withColumns(
        {"defaults": col(S.LABEL), "on_time": 1 - col(S.LABEL)}
    )


def _aggregate_by_score(counts_df: DataFrame, group_col: str | None) -> DataFrame:
    keys = [group_col, SCORE] if group_col else [SCORE]
    return counts_df.groupBy(keys).agg(
        *[F.sum(name).alias(name) for name in _CUMULATIVE_COUNT_COLUMNS]
    )


def _cumulative_counts_single_pass(scored_df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``cumulative_counts`` and the total number of defaults."""
    counts_df = stage(score_counts(scored_df), "score-counts")
    return cumulative_counts(counts_df), counts_df.agg(total("defaults")).first()[0]


def _operating_points(counts_df: DataFrame, n_defaults: int) -> DataFrame:
    """Return ``tp``, ``fp`` and ``fn`` per distinct score, plus a null threshold flagging no rows."""
    none_flagged_df = create_small_dataframe(
        counts_df.sparkSession,
        [{"tp": 0, "fp": 0}],
        "threshold double, tp bigint, fp bigint",
    )
    points_df = counts_df.select(col(SCORE).alias("threshold"), "tp", "fp")
    return points_df.unionByName(none_flagged_df).withColumn(
        "fn", n_defaults - col("tp")
    )


def _outcome_count_exprs(threshold: float) -> list[Column]:
    is_flagged = col(SCORE) >= threshold
    return [
        total(when(is_flagged, col("defaults"))).alias("tp"),
        total(when(is_flagged, col("on_time"))).alias("fp"),
        total(when(~is_flagged, col("defaults"))).alias("fn"),
        total(when(~is_flagged, col("on_time"))).alias("tn"),
    ]


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
