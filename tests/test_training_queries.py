"""Check the output completeness and holdout accuracy of training queries on edge-case data."""

from collections import Counter

import pytest

from tardygrade import schema as S
from tardygrade.queries import training
from tardygrade.queries.inputs_sql import WITH_CHARGES, WITH_REVISIONS
from tardygrade.queries.streams import stream_score_new_charges
from tests.helpers import assert_matches_sql, pairwise_auc, run_sql

ROUNDS = 2
MIN_AUC = 0.75
FIRST_HOLDOUT_MONTH = "2024-01"
KEY_COLUMNS_SQL = ", ".join(S.JOINED_KEY)


@pytest.fixture(scope="module")
def sizes(awkward_folder):
    _, [counts] = run_sql(
        awkward_folder,
        f"""{WITH_CHARGES}
        SELECT count(*), count(*) FILTER (safra_ref < '{FIRST_HOLDOUT_MONTH}'),
            count(*) FILTER (safra_ref >= '{FIRST_HOLDOUT_MONTH}'),
            sum(inadimplente) FILTER (safra_ref >= '{FIRST_HOLDOUT_MONTH}')
        FROM joined WHERE origin = 'past'""",
    )
    return dict(zip(("all", "train", "valid", "valid_defaults"), counts))


def assert_scores_every_row(scores_df, folder, columns, condition):
    sql = f"{WITH_CHARGES} SELECT {columns} FROM joined WHERE {condition}"
    assert_matches_sql(scores_df.select(columns.split(", ")), folder, sql)
    rows = scores_df.collect()
    probabilities = {row[S.PROBABILITY] for row in rows}
    assert len(probabilities) > 1 and all(0 <= value <= 1 for value in probabilities)
    return rows


def compute_auc(rows):
    return pairwise_auc(
        [row[S.LABEL] for row in rows], [row[S.PROBABILITY] for row in rows]
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (training.score_cross_validated, "id_cliente, safra_ref"),
        (training.score_temporal_holdout, "id_cliente, safra_ref"),
        (training.score_with_stored_model, f"{KEY_COLUMNS_SQL}, id_cliente, safra_ref"),
        (stream_score_new_charges, KEY_COLUMNS_SQL),
    ],
)
def test_every_joined_new_charge_is_scored(spark, awkward_folder, query, columns):
    scores_df = query(spark, awkward_folder, ROUNDS)
    assert_scores_every_row(scores_df, awkward_folder, columns, "origin = 'new'")


def test_out_of_fold_scores_match_auc_and_calibration_reports(spark, awkward_folder):
    scores_df = training.out_of_fold_scores(spark, awkward_folder, ROUNDS)
    rows = assert_scores_every_row(
        scores_df, awkward_folder, f"{KEY_COLUMNS_SQL}, {S.LABEL}", "origin = 'past'"
    )
    assert compute_auc(rows) > MIN_AUC
    fold_label_counts = Counter((row.fold, row[S.LABEL]) for row in rows)
    for report in training.fold_auc(spark, awkward_folder, ROUNDS).collect():
        assert report.n_defaults == fold_label_counts[report.fold, 1]
        assert report.n_on_time == fold_label_counts[report.fold, 0]
        assert report.auc == pytest.approx(
            compute_auc([r for r in rows if r.fold == report.fold])
        )
    bands = training.score_calibration(spark, awkward_folder, ROUNDS).collect()
    assert [band.band_no for band in bands] == list(range(1, 11))
    for band in bands:
        band_labels = [
            r[S.LABEL] for r in rows if band.lower_bound <= r[-1] < band.upper_bound
        ]
        assert (band.n_rows, band.n_defaults, band.n_total) == (
            len(band_labels),
            sum(band_labels),
            len(rows),
        )


def test_calibrated_scores_match_default_rate_and_policy_counts(spark, awkward_folder):
    scores_df = training.score_calibrated(spark, awkward_folder, ROUNDS)
    rows = assert_scores_every_row(
        scores_df, awkward_folder, f"origin, {KEY_COLUMNS_SQL}", "true"
    )
    calibrated = [
        row[S.PROBABILITY] for row in sorted(rows, key=lambda row: row.raw_probability)
    ]
    assert calibrated == sorted(calibrated)
    past_rows = [row for row in rows if row.origin == "past"]
    assert abs(
        sum(row[S.PROBABILITY] - row[S.LABEL] for row in past_rows)
    ) < 0.01 * len(past_rows)
    assert compute_auc(past_rows) > MIN_AUC
    for policy in training.out_of_fold_policies(
        spark, awkward_folder, ROUNDS
    ).collect():
        flagged = [
            row[S.LABEL] for row in past_rows if row[S.PROBABILITY] >= policy.threshold
        ]
        assert (policy.n_flagged, policy.n_caught) == (len(flagged), sum(flagged))
        assert policy.round_limit == ROUNDS


def test_incumbent_and_candidate_are_compared_on_revised_cohorts(spark, awkward_folder):
    incumbent, candidate = training.retrain_and_promote(
        spark, awkward_folder, ROUNDS
    ).collect()

    def count_rows_and_defaults(table_name, cohort_filter):
        sql = f"""{WITH_REVISIONS} SELECT count(*), sum(inadimplente) FROM {table_name} c
            LEFT JOIN customer_master m ON c.id_cliente IS NOT DISTINCT FROM m.id_cliente
            LEFT JOIN profiles p ON c.id_cliente IS NOT DISTINCT FROM p.id_cliente
                AND c.safra_ref = p.safra_ref WHERE c.safra_ref {cohort_filter}"""
        return run_sql(awkward_folder, sql)[1][0]

    assert incumbent[1:3] == count_rows_and_defaults("past", "< '2023-13'")
    assert candidate[1:3] == count_rows_and_defaults(
        "revised", f"< '{FIRST_HOLDOUT_MONTH}'"
    )
    assert (
        incumbent[3:5]
        == candidate[3:5]
        == count_rows_and_defaults("revised", f">= '{FIRST_HOLDOUT_MONTH}'")
    )
    assert min(incumbent.valid_auc, candidate.valid_auc) > MIN_AUC
    is_better = candidate.valid_auc > incumbent.valid_auc
    assert (incumbent.is_current, candidate.is_current) == (not is_better, is_better)


def test_saved_final_model_fits_training_data(spark, awkward_folder):
    scores_df = training.refit_final_model(spark, awkward_folder, ROUNDS)
    rows = assert_scores_every_row(
        scores_df, awkward_folder, f"{KEY_COLUMNS_SQL}, {S.LABEL}", "origin = 'past'"
    )
    assert compute_auc(rows) > MIN_AUC


def test_backtest_exceeds_min_auc_on_holdout_cohorts(spark, awkward_folder, sizes):
    scores_df = training.rolling_backtest(spark, awkward_folder, ROUNDS)
    holdout_filter = f"origin = 'past' AND safra_ref >= '{FIRST_HOLDOUT_MONTH}'"
    rows = assert_scores_every_row(
        scores_df,
        awkward_folder,
        f"{KEY_COLUMNS_SQL}, safra_ref, {S.LABEL}",
        holdout_filter,
    )
    assert min(row.n_train for row in rows) == sizes["train"]
    assert compute_auc(rows) > MIN_AUC


def test_training_loss_decreases(spark, awkward_folder, sizes):
    first, second = training.train_boosted_trees(
        spark, awkward_folder, ROUNDS
    ).collect()
    assert (first.round_no, second.round_no, first.n_rows) == (1, 2, sizes["all"])
    assert 0 < second.train_log_loss < first.train_log_loss < 0.693


def test_early_stopping_marks_best_round(spark, awkward_folder, sizes):
    curve = training.train_early_stopping(spark, awkward_folder, ROUNDS).collect()
    [best] = [point for point in curve if point.is_best]
    assert best == max(curve, key=lambda point: point.valid_auc)
    assert best.n_valid == sizes["valid"] and best.valid_auc > MIN_AUC


def test_trials_and_feature_sets_use_same_split(spark, awkward_folder, sizes):
    trials = training.tune_parameters(spark, awkward_folder, ROUNDS, trials=3).collect()
    feature_sets = training.compare_feature_sets(
        spark, awkward_folder, ROUNDS
    ).collect()
    for row in trials + feature_sets:
        assert (row.n_train, row.n_valid) == (sizes["train"], sizes["valid"])
    assert [row.n_valid_defaults for row in feature_sets] == [
        sizes["valid_defaults"]
    ] * 2
    assert feature_sets[0].valid_auc == pytest.approx(trials[0].valid_auc)
    assert min(row.valid_auc for row in feature_sets) > MIN_AUC


def test_feature_importance_includes_predictive_feature(spark, awkward_folder):
    importances = training.feature_importance(spark, awkward_folder, ROUNDS).collect()
    assert S.AMOUNT in [row.feature_name for row in importances]
    assert sum(row.n_splits for row in importances) == importances[0].total_splits
