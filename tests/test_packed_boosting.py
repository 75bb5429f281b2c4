"""Compare boosting on packed blocks with MLlib trained on the same synthetic data."""

import threading
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    xxhash64,
)

from tardygrade import schema as S
from tardygrade.models import boosting, histograms
from tardygrade.models.bins import Bins, Block, bin_indices, fit_bins, pack
from tardygrade.models.boosting import (
    PARTITIONS_SETTING,
    UNPACKED_ROWS_SETTING,
    BoostedTrees,
    BoostingSettings,
    repartition_for_boosting,
)
from tardygrade.models.trees import Split, Tree
from tardygrade.runtime import get_shared_folder
from tests.helpers import settings

N_ROWS = 30_000
SMALL_SETTINGS = BoostingSettings(rounds=3, learning_rate=0.3, max_depth=3, max_bins=32)


@pytest.fixture(scope="module")
def matrix(spark):
    a, b, c, noise = (xxhash64("id", lit(n)) / 2.0**63 for n in range(4))
    category = pmod(xxhash64("id"), lit(20))
    features = {
        "signed": a,
        "often_zero": greatest(b, lit(0.0)),
        "steps": F.round(3 * c),
        "constant": lit(7.0),
        "blank": lit(0.0),
        **{f"kind_{n}": (category == n).cast("double") for n in range(20)},
    }
    label = (a + b * c + (category == 3).cast("int") + 2 * noise > 0.3).cast("int")
    df = spark.range(N_ROWS).withColumns(
        {S.ROW_ID: col("id"), S.LABEL: label, **features}
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol=S.FEATURES
    ).transform(df)
    with settings(spark, {PARTITIONS_SETTING: 3}):
        return repartition_for_boosting(assembled_df, folds=2)


@pytest.fixture
def packed(spark, monkeypatch):
    """Return a runner that forces the packed large-input path and fails if MLlib's fit is used."""

    def run(func, *args):
        with settings(
            spark, {UNPACKED_ROWS_SETTING: 0}
        ), monkeypatch.context() as patch:
            patch.setattr(
                GBTClassifier, "fit", lambda *_: pytest.fail("Rows were not packed")
            )
            return func(*args)

    return run


@pytest.fixture
def counted(matrix, monkeypatch):
    """Record the result of every count() call on a feature matrix."""
    row_counts = []
    original_count = type(matrix).count

    def count_spy(df):
        n_rows = original_count(df)
        if S.FEATURES in df.columns:
            row_counts.append(n_rows)
        return n_rows

    monkeypatch.setattr(type(matrix), "count", count_spy)
    return row_counts


def predict_probabilities(model, df):
    return model.score(df).select(S.PROBABILITY).toArrow()[0].to_numpy()


def assert_same_trees(actual, expected, df):
    assert actual.split_counts() == expected.split_counts()
    assert (
        np.abs(
            predict_probabilities(actual, df) - predict_probabilities(expected, df)
        ).max()
        < 1e-12
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"feature_share": 0.6, "max_depth": 4},
        {"row_share": 0.8, "max_bins": 255},
        {"max_depth": 0},
    ],
)
def test_packed_fit_matches_mllib_row_and_feature_sampling(matrix, packed, changes):
    params = replace(SMALL_SETTINGS, **changes)
    train_df = matrix.filter("fold = 1")
    actual = packed(BoostedTrees.fit, train_df, params)
    assert_same_trees(actual, BoostedTrees.fit(train_df, params), matrix)


def test_pack_keeps_all_rows_and_bundles_one_hot_features(matrix):
    dense_df = matrix.withColumn(
        S.FEATURES, array_to_vector(vector_to_array(S.FEATURES))
    )
    bins = fit_bins(matrix, N_ROWS, 255, seed=1)
    sparse_codes, dense_codes = (
        np.hstack([block.codes for block in pack(df, bins).collect()])
        for df in (matrix, dense_df)
    )
    assert sparse_codes.shape == (5, N_ROWS) and sparse_codes.nbytes == 5 * N_ROWS
    assert (sparse_codes == dense_codes).all()


def test_packed_fit_supports_save_and_load_and_cleans_up_rdds(
    spark, matrix, packed, tmp_path, monkeypatch
):
    def get_stored_rdds():
        checkpoints = Path(urlsplit(get_shared_folder(spark)).path).glob("rdd-*")
        return {*checkpoints, *spark.sparkContext._jsc.getPersistentRDDs()}

    monkeypatch.setattr(histograms, "_ROUNDS_PER_CHECKPOINT", 2)
    rdds_before = get_stored_rdds()
    params = replace(SMALL_SETTINGS, rounds=5, max_depth=1)
    packed(BoostedTrees.fit, matrix, params).ensemble.save(str(tmp_path / "trees"))
    assert get_stored_rdds() <= rdds_before
    loaded = BoostedTrees(
        GBTClassificationModel.load(str(tmp_path / "trees")), params.rounds
    )
    expected = BoostedTrees.fit(matrix, params)
    assert_same_trees(loaded, expected, matrix)
    assert loaded.staged_log_loss(matrix) == pytest.approx(
        expected.staged_log_loss(matrix)
    )


def test_leaf_masks_treat_codes_of_other_bundled_features_as_zero():
    thresholds = [np.array([-1.0, 1.0]), np.array([0.5])]
    bins = Bins(thresholds, starts=np.array([1, 4, 6]), zeros=np.array([2, 4]))
    codes = np.array([[0, 1, 2, 3, 5, 5]], np.uint8)
    block = Block(codes, np.array([0, 0]), np.array([0]), None, None, None)
    tree = Tree(1.0, {}, {1: Split(0, 1, -1.0, 1.0), 3: Split(1, 4, 0.5, 1.0)})
    leaf_masks = histograms._leaves(bins, tree, block, np.arange(6) < 5)
    actual = {leaf: np.flatnonzero(mask).tolist() for leaf, mask in leaf_masks}
    assert actual == {2: [1], 6: [0, 2, 3], 7: [4]}


@pytest.mark.parametrize(
    "centre, spread", [(0, 1), (1e9, 1e-3), (0, 1e300), (0, 1e-300), (-5, 2)]
)
def test_bin_indices_match_binary_search(centre, spread):
    values = np.random.default_rng(1).normal(centre, spread, 5000)
    edges = np.unique([*values[:253], -0.0])
    boundary_values = [
        edges,
        np.nextafter(edges, np.inf),
        np.nextafter(edges, -np.inf),
        [0.0, -1e308, 1e308],
    ]
    values = np.concatenate([values, *boundary_values])
    assert (bin_indices(edges, values) == edges.searchsorted(values)).all()


def test_coalesced_partitions_share_a_block_and_preserve_sample_masks(matrix):
    bins = fit_bins(matrix, N_ROWS, 32, seed=1)
    sample_mask = rand(7) < 0.5
    (block,) = pack(matrix, bins, [sample_mask], 1).collect()
    expected = [is_sampled for (is_sampled,) in matrix.select(sample_mask).collect()]
    assert np.unpackbits(block.draws[0], count=N_ROWS).tolist() == expected


def test_score_reads_probabilities_without_vector_conversion(matrix, capsys):
    model = BoostedTrees.fit(matrix, replace(SMALL_SETTINGS, rounds=1))
    model.score(matrix).explain()
    assert capsys.readouterr().out.count("UDF(") == 2
    expected_df = model.ensemble.transform(matrix).select(
        vector_to_array("_probabilities")[1]
    )
    assert (
        predict_probabilities(model, matrix).tolist()
        == expected_df.toArrow()[0].to_pylist()
    )


def test_leaf_counts_group_by_integer_leaf_indices(matrix, capsys):
    counts_df = BoostedTrees.fit(
        matrix, replace(SMALL_SETTINGS, rounds=1)
    )._leaf_tallies(matrix)
    counts_df.explain()
    assert "normalizenanandzero" not in capsys.readouterr().out
    assert sum(row.defaults + row.on_time for row in counts_df.collect()) == N_ROWS


def test_repartition_shuffles_ids_once_and_matches_layout_with_folds(
    matrix, monkeypatch, capsys
):
    def collect_row_positions(df):
        return df.select(S.ROW_ID, monotonically_increasing_id()).collect()

    monkeypatch.setattr(boosting, "checkpoint", lambda df: df)
    with settings(matrix.sparkSession, {PARTITIONS_SETTING: 3}):
        no_folds_df = repartition_for_boosting(matrix.drop(S.FOLD))
    no_folds_df.explain()
    assert "_ids" not in capsys.readouterr().out
    assert collect_row_positions(no_folds_df) == collect_row_positions(matrix)


def test_first_round_skips_sum_of_squares_and_empty_nodes(monkeypatch):
    bins = Bins([np.array([0.5])], starts=np.array([1, 3]), zeros=np.array([1]))
    codes = np.full((1, 3), 2, np.uint8)
    signs = np.array([1, -1, 1], np.int8)
    block = Block(
        codes, np.array([0]), np.array([0]), signs, np.zeros((0, 1)), np.zeros(3)
    )
    tree = Tree(1.0, {}, {1: Split(0, 1, 0.5, 1.0)})
    calls = []
    bincount = np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *arrays: calls.append(1) or bincount(*arrays)
    )
    ((left, right),) = histograms._build_histograms(bins, tree, 0, [2, 3], [block])
    assert (left.any(), right.tolist(), len(calls)) == (
        False,
        [[3, 0, 3], [1, 0, 1], [3, 0, 3]],
        2,
    )
