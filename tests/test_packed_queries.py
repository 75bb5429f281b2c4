"""Check that on large inputs every model fit in a query packs all of its training rows."""

import pytest
from pyspark.ml.classification import GBTClassifier

from tardygrade.models import histograms
from tardygrade.models.bins import pack
from tardygrade.models.boosting import UNPACKED_ROWS_SETTING
from tardygrade.queries.catalog import all_queries
from tests.helpers import settings

EXPECTED_FIT_COUNTS = {
    "fold_auc": 5,
    "out_of_fold_policies": 5,
    "out_of_fold_scores": 5,
    "score_calibrated": 6,
    "score_cross_validated": 6,
    "rolling_backtest": 3,
    "score_calibration": 5,
    "tune_parameters": 4,
    "compare_feature_sets": 2,
    "score_temporal_holdout": 2,
    "retrain_and_promote": 2,
    "stream_score_new_charges": 1,
    "score_with_stored_model": 1,
    "train_early_stopping": 1,
    "refit_final_model": 1,
    "feature_importance": 1,
}


@pytest.mark.parametrize("name", EXPECTED_FIT_COUNTS)
def test_every_fit_packs_all_training_rows(spark, awkward_folder, monkeypatch, name):
    dropped_counts = []

    def pack_spy(matrix, *args):
        blocks = pack(matrix, *args)
        dropped_counts.append(
            matrix.count() - sum(len(block.signs) for block in blocks.collect())
        )
        return blocks

    monkeypatch.setattr(histograms, "pack", pack_spy)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("Rows were not packed")
    )
    with settings(spark, {UNPACKED_ROWS_SETTING: 0}):
        assert all_queries()[name](spark, awkward_folder, rounds=2).collect()
    assert dropped_counts == [0] * EXPECTED_FIT_COUNTS[name]
