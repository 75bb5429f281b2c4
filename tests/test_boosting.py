"""Tests for boosted trees, early stopping and cross-validation against brute force on small data."""

import json
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.models.boosting import (
    PARTITIONS_SETTING,
    BoostedTrees,
    BoostingSettings,
    best_round,
    fit_early_stopping,
    repartition_for_boosting,
    top_features,
    take_until_early_stop,
)
from tardygrade.operators.encoding import Encoding
from tardygrade.operators.splits import split_by_cohort, with_folds
from tardygrade.runtime import stage
from tests.helpers import pairwise_auc, settings

SHALLOW_SETTINGS = BoostingSettings(
    rounds=4, learning_rate=0.3, max_depth=2, max_bins=16
)


@pytest.fixture(scope="module")
def featured(spark):
    rng = np.random.default_rng(2)
    rows = []
    for row_id in range(600):
        signal = rng.normal()
        noise = rng.normal()
        kind = [None, "", "risky"][rng.integers(3)]
        label = int(signal + 2 * (kind == "risky") + rng.normal() > 1.5)
        cohort = [None, *"abcde"][rng.integers(6)]
        rows.append(
            (row_id, cohort, label, signal, None if noise > 1 else noise, kind, None)
        )
    feature_schema = "signal double, noise double, kind string, blank double"
    schema = f"row_id bigint, safra_ref string, inadimplente int, {feature_schema}"
    return stage(spark.createDataFrame(rows, schema), "featured")


@pytest.fixture(scope="module")
def encoding(featured):
    return Encoding.learn(featured)


@pytest.fixture(scope="module")
def matrix(featured, encoding):
    return repartition_for_boosting(encoding.apply(featured), folds=3)


@pytest.fixture(scope="module")
def long_fit(matrix):
    return BoostedTrees.fit(matrix, replace(SHALLOW_SETTINGS, rounds=35))


def collect_probabilities(scores_df):
    return np.array(
        [row[1] for row in sorted(scores_df.select(S.ROW_ID, S.PROBABILITY).collect())]
    )


def collect_labels(df):
    return np.array([row[1] for row in sorted(df.select(S.ROW_ID, S.LABEL).collect())])


def test_truncated_ensemble_matches_fit_with_fewer_rounds(matrix, long_fit):
    expected = collect_probabilities(
        BoostedTrees.fit(matrix, SHALLOW_SETTINGS).score(matrix)
    )
    assert collect_probabilities(
        replace(long_fit, rounds=4).score(matrix)
    ) == pytest.approx(expected)


def test_seeded_fit_is_independent_of_default_parallelism(spark):
    signal, noise = (xxhash64("id", lit(n)) / 2.0**63 for n in (1, 2))
    columns = {
        S.ROW_ID: col("id"),
        S.LABEL: (signal + noise > 0.5).cast("int"),
        S.FEATURES: array_to_vector(array(signal, noise)),
    }
    conf = spark.sparkContext._jsc.sc().conf()
    scores = []
    for parallelism in (2, 8):
        conf.set("spark.default.parallelism", str(parallelism))
        try:
            assert spark.sparkContext.defaultParallelism == parallelism
            df = repartition_for_boosting(spark.range(80_000).withColumns(columns))
            assert df.select(spark_partition_id()).distinct().count() == 4
            scores.append(
                collect_probabilities(BoostedTrees.fit(df, SHALLOW_SETTINGS).score(df))
            )
        finally:
            conf.remove("spark.default.parallelism")
    assert np.abs(scores[0] - scores[1]).max() < 1e-12


def test_fold_assignment_is_independent_of_partitioning(spark, featured, encoding):
    with settings(spark, {PARTITIONS_SETTING: 5}):
        folds_df = repartition_for_boosting(encoding.apply(featured), folds=3)
    assert folds_df.select(spark_partition_id()).distinct().count() == 5
    expected_df = with_folds(featured, folds=3).select(S.ROW_ID, S.FOLD)
    assert sorted(folds_df.select(S.ROW_ID, S.FOLD).collect()) == sorted(
        expected_df.collect()
    )


def test_staged_metrics_match_truncated_models(matrix, long_fit):
    aucs = list(long_fit.staged_auc(matrix, block=32))
    losses = long_fit.staged_log_loss(matrix)
    assert len(aucs) == len(losses) == 35
    assert list(long_fit.staged_auc(matrix, block=3, first=31)) == pytest.approx(
        aucs[30:]
    )
    labels = collect_labels(matrix)
    for rounds in (1, 2, 32, 33, 35):
        scores = collect_probabilities(replace(long_fit, rounds=rounds).score(matrix))
        assert aucs[rounds - 1] == pytest.approx(pairwise_auc(labels, scores))
        assert losses[rounds - 1] == pytest.approx(
            -np.log(np.abs(1 - labels - scores)).mean()
        )


@pytest.mark.parametrize(
    "aucs, patience, best",
    [
        ([0.5, 0.6, 0.7], 1, 3),
        ([0.5, 0.7, 0.7, 0.7], 5, 2),
        ([0.7, 0.6, 0.6, 0.9], 2, 1),
        ([0.7, 0.6, 0.6, 0.9], 3, 4),
        ([None, None], 5, 1),
    ],
)
def test_best_round_is_first_maximum_before_early_stop(aucs, patience, best):
    evaluated_aucs = take_until_early_stop(aucs, patience)
    assert best_round(evaluated_aucs) == best
    assert evaluated_aucs == aucs[: best + patience]


def test_early_stopping_ends_training_well_before_max_rounds(matrix, monkeypatch):
    staged_auc = BoostedTrees.staged_auc
    recorded_aucs = []

    def staged_auc_spy(*args, **kwargs):
        for auc in staged_auc(*args, **kwargs):
            recorded_aucs.append(auc)
            yield auc

    monkeypatch.setattr(BoostedTrees, "staged_auc", staged_auc_spy)
    train_df, validation_df = split_by_cohort(matrix)
    fit = fit_early_stopping(
        train_df, validation_df, replace(SHALLOW_SETTINGS, rounds=2000), patience=2
    )
    assert fit.trees.ensemble.getNumTrees < 40
    assert len(fit.aucs) == fit.trees.rounds + 2
    assert fit.best_auc == max(fit.aucs)
    assert recorded_aucs == fit.aucs
    scores = collect_probabilities(fit.trees.score(validation_df))
    assert fit.best_auc == pytest.approx(
        pairwise_auc(collect_labels(validation_df), scores)
    )


def test_feature_importance_matches_saved_split_counts(
    spark, long_fit, encoding, tmp_path
):
    long_fit.ensemble.save(str(tmp_path / "trees"))
    splits_df = spark.read.parquet(str(tmp_path / "trees/data")).filter(
        "nodeData.leftChild >= 0"
    )
    names = dict(
        encoding.space.features.select("feature_index", "feature_name").collect()
    )
    counts = Counter(
        names[n] for (n,) in splits_df.select("nodeData.split.featureIndex").collect()
    )
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    expected = [(rank, *item, counts.total()) for rank, item in enumerate(ranked, 1)]
    assert top_features(long_fit, encoding.space).collect() == expected
    assert top_features(long_fit, encoding.space, limit=2).collect() == expected[:2]


def test_equal_features_give_equal_probabilities(matrix, long_fit):
    replicated_df = matrix.withColumn(
        "copy", explode(sequence(lit(1), lit(300)))
    ).repartition(4)
    scores_df = long_fit.score(replicated_df).select(S.ROW_ID, S.PROBABILITY)
    assert scores_df.distinct().count() == matrix.count()


def test_single_class_gives_probabilities_but_no_auc(matrix):
    on_time_df = matrix.filter("inadimplente = 0")
    fit = fit_early_stopping(on_time_df, on_time_df, SHALLOW_SETTINGS, patience=2)
    assert fit.best_auc is None
    assert (collect_probabilities(fit.trees.score(on_time_df)) < 0.5).all()


def test_empty_training_set_raises_input_error(matrix):
    with pytest.raises(InputError, match="no past charges"):
        repartition_for_boosting(matrix.filter("row_id < 0"))
