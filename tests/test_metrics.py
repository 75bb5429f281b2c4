"""Test exact metrics on hand-computed and edge cases, and approximations against error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, explode

from tardygrade import schema as S
from tardygrade.operators import metrics, sketches
from tardygrade.queries import metrics as metric_queries
from tardygrade.queries import profiles
from tardygrade.queries.inputs import joined_past, labelled_past
from tardygrade.sources.tables import read_table
from tests.helpers import pairwise_auc, run_sql

EXAMPLE_ROWS = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.8), (1, 0.9)]


def scored(spark, pairs):
    return spark.createDataFrame(pairs, "inadimplente int, score double")


def test_metrics_handle_empty_input(spark):
    empty_df = scored(spark, [])
    assert metrics.roc_auc(empty_df).collect() == [(0, 0, 0, None)]
    assert metrics.precision_recall_curve(empty_df).collect() == [(None, 0, 1.0, 0.0)]
    assert metrics.find_min_cost_thresholds(empty_df, [2]).collect() == [
        (2, None, 0, 0, 0)
    ]
    report = metrics.classification_report(metrics.outcome_counts(empty_df)).collect()
    assert [row[1:] for row in report] == [(0, 0, 0, 0)] * 5
    assert [row[2:] for row in metrics.threshold_sweep(empty_df).collect()] == [
        (0,) * 5
    ] * 3
    assert metrics.screen_for_leakage(empty_df, ["score"]).collect() == [
        ("score", 0, None, False)
    ]
    assert sketches.approx_roc_auc(empty_df).collect() == [(0, 0, None)]
    assert sketches.distinct_values({"t": empty_df.select("score")}).collect() == [
        ("t", "score", 0, 0)
    ]


def test_metrics_handle_no_positive_labels(spark):
    df = scored(spark, [(0, 0.0), (0, -0.0)])
    assert metrics.roc_auc(df).collect() == [(0, 2, 1, None)]
    assert set(metrics.precision_recall_curve(df).collect()) == {
        (0, 2, 0, 1),
        (None, 0, 1, 0),
    }
    assert sketches.approx_roc_auc(df).collect() == [(0, 2, None)]
    assert sketches.approx_precision_recall_curve(df).collect() == []


def test_min_cost_ties_resolve_to_highest_threshold(spark):
    scores_df = scored(spark, [(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6)])
    assert metrics.find_min_cost_thresholds(scores_df, [2, 3]).collect() == [
        (2, 0.9, 1, 0, 2),
        (3, 0.6, 0, 2, 2),
    ]


def assert_estimates_within_tolerance(labels, scores, auc, curve):
    assert (auc.n_defaults, auc.n_on_time) == (labels.sum(), (1 - labels).sum())
    assert auc.approx_auc == pytest.approx(pairwise_auc(labels, scores), abs=0.001)
    assert [point.recall_percent for point in curve] == list(range(1, 101))
    assert all(a.threshold >= b.threshold for a, b in zip(curve, curve[1:]))
    pos_scores = scores[labels == 1]
    for percent, threshold, precision, recall in curve:
        assert (pos_scores >= threshold).sum() >= (
            percent / 100 - 0.001
        ) * pos_scores.size - 1
        assert (pos_scores > threshold).sum() <= (
            percent / 100 + 0.001
        ) * pos_scores.size + 1
        assert precision == pytest.approx(labels[scores >= threshold].mean())
        assert recall == pytest.approx((pos_scores >= threshold).mean())


@pytest.mark.parametrize(
    "reshape",
    [lambda s: np.exp(30 * s - 200), np.round, lambda s: np.maximum(s, 0.5)],
    ids=["crowded near zero", "few values", "one heavy tie"],
)
def test_approx_metrics_within_tolerance_across_score_distributions(spark, reshape):
    rng = np.random.default_rng(1)
    labels = (rng.random(30_000) < 0.25).astype(int)
    scores = reshape(rng.normal(labels))
    df = scored(spark, list(zip(labels.tolist(), scores.tolist())))
    curve = sorted(sketches.approx_precision_recall_curve(df).collect())
    assert_estimates_within_tolerance(
        labels, scores, sketches.approx_roc_auc(df).first(), curve
    )


@pytest.fixture(params=["awkward_folder", "medium_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_metrics_within_tolerance_for_bureau_grade(spark, folder):
    scored_rows = metrics.select_scored_rows(
        labelled_past(spark, folder), S.BUREAU_GRADE
    ).collect()
    labels, scores = map(np.array, zip(*scored_rows))
    curve = sorted(
        metric_queries.approx_precision_recall_curve(spark, folder).collect()
    )
    auc = metric_queries.approx_roc_auc(spark, folder).first()
    assert_estimates_within_tolerance(labels, scores, auc, curve)


def test_approx_medians_within_rank_tolerance(spark, folder):
    joined_rows = joined_past(spark, folder).select(*S.INPUT_NUMERIC_COLUMNS).collect()
    estimates = profiles.approx_column_medians(spark, folder).collect()
    assert [row.column_name for row in estimates] == list(S.INPUT_NUMERIC_COLUMNS)
    for name, n_values, median in estimates:
        values = np.array([row[name] for row in joined_rows if row[name] is not None])
        assert n_values == values.size
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * n_values + 1
        )


def test_approx_distinct_counts_within_tolerance(spark, folder):
    estimates = profiles.approx_distinct_values(spark, folder).collect()
    assert len(estimates) == 10
    for table, name, n_values, estimate in estimates:
        counts_sql = f"SELECT count({name}), count(DISTINCT {name}) FROM {table}"
        _, [(expected_count, expected_distinct)] = run_sql(folder, counts_sql)
        assert n_values == expected_count
        assert estimate == pytest.approx(expected_distinct, rel=0.05, abs=2)


def test_approx_distinct_count_ignores_duplicates(spark):
    ids_df = spark.range(200_000)
    repeated_df = ids_df.select(explode(array_repeat("id", 3)).alias("id")).repartition(
        5
    )
    unique, repeated = sketches.distinct_values(
        {"once": ids_df, "thrice": repeated_df}
    ).collect()
    assert (
        unique.approx_distinct
        == repeated.approx_distinct
        == pytest.approx(200_000, rel=0.05)
    )
