"""Training jobs avoid redundant passes over their data."""

import pytest

from tardygrade import schema as S
from tardygrade.models.boosting import BoostedTrees, BoostingSettings
from tardygrade.operators.standings import customer_standings
from tardygrade.queries.catalog import all_queries
from tardygrade.queries.inputs import load_training_portfolio
from tardygrade.sources.tables import read_table, reads_from
from tardygrade.streaming import scoring


@pytest.fixture
def sizes_known(monkeypatch):
    """Record whether each fit call was passed the correct row count."""
    count_matches, original_fit = [], BoostedTrees.fit

    def spy_fit(matrix, settings, n_rows=None):
        count_matches.append(n_rows == matrix.count())
        return original_fit(matrix, settings, n_rows)

    monkeypatch.setattr(BoostedTrees, "fit", spy_fit)
    return count_matches


def test_holdout_job_passes_row_counts_to_both_fits(spark, awkward_folder, sizes_known):
    assert all_queries()["score_temporal_holdout"](
        spark, awkward_folder, rounds=1
    ).collect()
    assert sizes_known == [True, True]


def test_retraining_passes_row_counts_to_both_fits(spark, awkward_folder, sizes_known):
    assert all_queries()["retrain_and_promote"](
        spark, awkward_folder, rounds=1
    ).collect()
    assert sizes_known == [True, True]


def test_standings_do_not_recompute_joins(spark, awkward_folder, tmp_path, monkeypatch):
    def spy_customer_standings(labelled_df):
        assert not reads_from(labelled_df, awkward_folder)
        return customer_standings(labelled_df)

    monkeypatch.setattr(scoring, "customer_standings", spy_customer_standings)
    portfolio = load_training_portfolio(spark, awkward_folder)
    scoring.prepare_scoring(
        portfolio, str(tmp_path), BoostingSettings(rounds=1, max_depth=1)
    )
    actual_df = read_table(spark, str(tmp_path), "standings")
    assert sorted(actual_df.collect()) == sorted(
        customer_standings(portfolio.joined_past()).collect()
    )


def test_early_stopping_counts_splits_without_reading_full_rows(
    spark, awkward_folder, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    file_backed_flags = []
    original_count = dataframe_cls.count

    def spy_count(df):
        if S.FEATURES in df.columns:
            file_backed_flags.append(bool(df.inputFiles()))
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", spy_count)
    assert all_queries()["train_early_stopping"](
        spark, awkward_folder, rounds=1
    ).collect()
    assert file_backed_flags == [True] * 3
