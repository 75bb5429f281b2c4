"""Check on synthetic data that sharing work across large backtest windows preserves results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tardygrade import schema as S
from tardygrade.models.boosting import (
    PARTITIONS_SETTING,
    UNPACKED_ROWS_SETTING,
    BoostedTrees,
    BoostingSettings,
    fit_in_place,
    repartition_for_boosting,
)
from tardygrade.operators import medians
from tardygrade.operators.encoding import Encoding
from tardygrade.runtime import stage
from tests.helpers import settings

# Large enough that bins are fitted on a sample, which depends on row order.
N_ROWS = 24_000
SMALL_SETTINGS = BoostingSettings(rounds=2, learning_rate=0.3, max_depth=3, max_bins=32)
LARGE_INPUT_CONF = {UNPACKED_ROWS_SETTING: 0, PARTITIONS_SETTING: 3}


@pytest.fixture(scope="module")
def featured(spark):
    """Return four cohorts, each with higher amounts and one more category than the previous."""
    a, b, noise = (xxhash64("id", lit(n)) / 2.0**63 for n in range(3))
    month = col("id") % 4
    category = pmod(xxhash64("id"), month + 2)
    columns = {
        S.ROW_ID: col("id"),
        S.MASTER_ROW: when(b > 0, col("id") % 100),
        S.COHORT: month.cast("string"),
        S.LABEL: (a + b + (category == 2).cast("int") + noise > 0.5).cast("int"),
        "amount": when(b > -0.8, a + month),
        "rate": F.round(b, 1),
        "kind": when(category > 0, category.cast("string")),
    }
    return stage(
        spark.range(0, N_ROWS, 1, 2).withColumns(columns).drop("id"), "featured"
    )


def collect_probabilities(scores_df):
    return dict(scores_df.select(S.ROW_ID, S.PROBABILITY).collect())


@pytest.mark.parametrize("row_share", [1.0, 0.8])
def test_fit_in_place_matches_repartitioned_fit_with_duplicate_ids(
    spark, featured, row_share
):
    params = replace(SMALL_SETTINGS, row_share=row_share)
    matrix = Encoding.learn(featured).apply(featured.union(featured), keep_slots=True)
    with settings(spark, LARGE_INPUT_CONF):
        expected = collect_probabilities(
            BoostedTrees.fit(repartition_for_boosting(matrix), params).score(matrix)
        )
        actual = collect_probabilities(
            fit_in_place(matrix, params, 2 * N_ROWS).score(matrix)
        )
    assert actual == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("bracket", [(0.0, 50.0), (2.0, 3.0)])
def test_running_medians_are_exact_inside_and_outside_bracket(
    spark, monkeypatch, bracket
):
    monkeypatch.setattr(medians, "_bracket", lambda *_: bracket)
    monthly_rows = [
        [(1, None), (2, None), (3, None)],
        [],
        [(3, 7)],
        [(9, 8), (9, None), (9, None)],
    ]
    monthly_dfs = [
        spark.createDataFrame(rows, "early int, late int") for rows in monthly_rows
    ]
    actual = medians.running_medians(monthly_dfs, ["early", "late"])
    assert [result["early"] for result in actual] == [2, 2, 2.5, 3]
    assert [result["late"] for result in actual] == [None, None, 7, 7.5]
