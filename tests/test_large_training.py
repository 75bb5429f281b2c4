"""Check on synthetic data that large-table training optimizations preserve results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, pmod, when, xxhash64

from tardygrade import schema as S
from tardygrade.models import histograms
from tardygrade.models.bins import fit_bins, pack
from tardygrade.models.boosting import (
    PARTITIONS_SETTING,
    UNPACKED_ROWS_SETTING,
    BoostedTrees,
    BoostingSettings,
    repartition_for_boosting,
)
from tardygrade.models.trees import Split, Tree
from tardygrade.operators import fan_out, medians
from tardygrade.operators.charges import join_customers
from tardygrade.operators.encoding import list_features
from tardygrade.plans.matrices import build_training_matrix
from tardygrade.runtime import stage
from tests.helpers import executed_plan, settings

N_ROWS = 12_000
SMALL_SETTINGS = BoostingSettings(rounds=3, learning_rate=0.3, max_depth=3, max_bins=32)
LARGE_INPUT_CONF = {UNPACKED_ROWS_SETTING: 0}


@pytest.fixture(scope="module")
def featured(spark):
    a, b, noise = (xxhash64("id", lit(n)) / 2.0**63 for n in range(3))
    category = pmod(xxhash64("id"), lit(5))
    columns = {
        S.ROW_ID: col("id"),
        S.LABEL: (a + b * b + (category == 3).cast("int") + 2 * noise > 0.5).cast(
            "int"
        ),
        "signed": when(b > -0.9, a),
        "often_zero": greatest(b, lit(0.0)),
        "kind": when(category > 0, category.cast("string")),
    }
    return stage(spark.range(N_ROWS).withColumns(columns).drop("id"), "featured")


@pytest.fixture(scope="module")
def layouts(spark, featured):
    """Return the same training matrix in its small-input and large-input layouts."""
    matrix, _ = build_training_matrix(None, featured)
    with settings(spark, {PARTITIONS_SETTING: 2}):
        small_df = repartition_for_boosting(matrix, folds=2)
        with settings(spark, LARGE_INPUT_CONF):
            return small_df, repartition_for_boosting(matrix, folds=2)


def save_and_read_nodes(spark, model, folder):
    model.ensemble.save(str(folder))
    nodes = (
        spark.read.parquet(str(folder / "data"))
        .orderBy("treeID", "nodeData.id")
        .collect()
    )
    return np.array(
        [[n.split.featureIndex, n.gain, *n.impurityStats] for _, n in nodes]
    )


def test_large_layout_rebuilds_identical_vectors_without_storing_them(layouts):
    small_df, large_df = layouts
    scan = executed_plan(large_df).partition("Scan ")[2]
    assert scan and S.FEATURES not in scan
    assert large_df.select(small_df.columns).collect() == small_df.collect()


@pytest.mark.parametrize("row_share", [1.0, 0.8])
def test_large_matrix_fit_matches_mllib_nodes_and_aucs(
    spark, layouts, tmp_path, row_share
):
    (small_df, large_df), params = layouts, replace(SMALL_SETTINGS, row_share=row_share)
    expected = BoostedTrees.fit(small_df, params)
    with settings(spark, LARGE_INPUT_CONF):
        actual = BoostedTrees.fit(large_df, params)
    nodes = save_and_read_nodes(spark, expected, tmp_path / "expected")
    assert save_and_read_nodes(spark, actual, tmp_path / "found") == pytest.approx(
        nodes, rel=1e-9
    )
    aucs = list(expected.staged_auc(small_df))
    assert list(actual.staged_auc(large_df)) == pytest.approx(aucs, abs=1e-12)


def test_histograms_batch_all_nodes_of_a_level_per_feature_bundle(layouts, monkeypatch):
    bins = fit_bins(layouts[1], N_ROWS, 32, seed=1)
    (block,) = pack(layouts[1], bins, tasks=1).collect()
    tree = Tree(1.0, {}, {1: Split(0, 1, 0.5, 1.0)})
    calls = []
    bincount = np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *arrays: calls.append(1) or bincount(*arrays)
    )
    (actual,) = histograms._build_histograms(bins, tree, 0, [2, 3], [block])
    assert actual[:, 0, 0].all() and actual[:, 0, 0].sum() == N_ROWS
    assert len(calls) == 2 * len(block.codes)


def test_list_features_deduplicates_categories_before_explode(featured):
    features_df = list_features(featured, numbers=[])
    assert (
        "HashAggregate(keys=[kind"
        in executed_plan(features_df).rpartition("Generate ")[2]
    )
    names = sorted(row.feature_name for row in features_df.collect())
    assert names == ["kind_1", "kind_2", "kind_3", "kind_4", "kind_nan"]


def test_medians_explode_only_rows_inside_bracket(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        medians, "checkpoint", lambda df: plans.append(executed_plan(df)) or df
    )
    input_df = spark.range(101).selectExpr(
        "id AS spread", "id % 3 AS tied", "id div 51 AS ends"
    )
    actual = medians.medians_from_brackets(
        input_df, {"spread": (45, 55), "tied": (1, 1), "ends": (-0.0, 1)}
    )
    assert actual == {"spread": (101, 50), "tied": (101, 1), "ends": (101, 0)}
    (plan,) = plans
    assert "posexplode(CASE WHEN" in plan


@pytest.mark.parametrize(
    "records, customer, join",
    [
        (400, "id", "ShuffledHashJoin"),
        (4000, "id", "SortMergeJoin"),
        (400, "least(id, 200)", "SortMergeJoin"),
    ],
)
def test_join_uses_sort_merge_only_when_lookup_partition_is_too_large_to_hash(
    spark, monkeypatch, records, customer, join
):
    monkeypatch.setattr(fan_out, "_MAX_HASHED_ROWS", 100)
    charges_df = spark.range(1000).selectExpr(
        "id AS row_id", "id % 100 - 1 AS id_cliente"
    )
    master_df = spark.range(records).selectExpr(
        "id AS row_id", f"{customer} AS id_cliente"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = join_customers(charges_df, master_df)
        assert join in executed_plan(joined_df)
        actual = sorted(joined_df.select(S.ROW_ID, S.MASTER_ROW).collect())
    assert actual == [(n, n % 100 - 1 if n % 100 else None) for n in range(1000)]
