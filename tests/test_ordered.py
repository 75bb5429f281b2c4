"""Check that sliced windows match standard windows and split large groups across tasks."""

import random
from bisect import bisect_right
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, when

from tardygrade.operators.ordered import (
    MIN_SLICE_SETTING,
    SLICE,
    SliceBoundaries,
    with_row_number,
    with_running_aggregates,
    with_bucket,
)
from tests.helpers import assert_same_rows, settings


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["heavy"] * 4 + [None] * 3 + ["", "a", "z"]
    months = [None, "", "01", "Ａ", "\U0001f600"]
    return [
        (
            rng.choice([*groups, f"light{n}"]),
            rng.choice(months),
            n,
            rng.choice([None, -1, 0, 2]),
        )
        for n in rng.sample(range(-(10**12), 10**12), 900)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "g string, month string, id bigint, x int")


@pytest.mark.parametrize(
    "min_slice_rows, lookback", [(1, 1), (1, 3), (40, 7), (10_000, 3)]
)
def test_running_aggregates_match_python_reference(
    spark, rows, table, min_slice_rows, lookback
):
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: nulls_last_key(*r[:3])), lambda r: r[0]
    ):
        preceding = []
        for _, _, row_id, x in group:
            recent_ids = [prev_id for prev_id, _ in preceding[-lookback:]]
            expected.append(
                (row_id, sum(value or 0 for _, value in preceding), recent_ids)
            )
            preceding.append((row_id, x))

    with settings(spark, {MIN_SLICE_SETTING: min_slice_rows}):
        result_df = with_running_aggregates(
            table,
            "g",
            ["month", "id"],
            totals={"sum": col("x")},
            recent={
                "ids": lambda w: collect_list("id").over(w.rowsBetween(-lookback, -1))
            },
            lookback=lookback,
        )
    assert result_df.columns == [*table.columns, "ids", "sum"]
    assert_same_rows(result_df.select("id", "sum", "ids").collect(), expected)


def test_global_row_number_is_correct_across_many_slices(spark, rows, table):
    with settings(spark, {MIN_SLICE_SETTING: 1, "spark.sql.shuffle.partitions": 200}):
        df = with_row_number(table, None, ["month", "id"], "n")
    sorted_rows = sorted(rows, key=lambda row: nulls_last_key(*row[1:3]))
    assert dict(df.select("n", "id").collect()) == {
        n: r[2] for n, r in enumerate(sorted_rows, 1)
    }


def test_row_number_handles_empty_input(table):
    assert with_row_number(table.filter("id IS NULL"), "g", ["id"], "n").count() == 0


def test_only_skewed_group_is_split_and_slice_size_is_bounded(spark):
    n_rows = 600_000
    is_hot = col("id") < n_rows / 3
    df = spark.range(n_rows).withColumn(
        "g", when(is_hot, -1).otherwise(shiftright("id", 5))
    )
    boundaries = SliceBoundaries.plan(df, "g", ["id"])
    max_size = (
        boundaries.assign(df).groupBy("g", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert set(boundaries.owners) == {-1}
    assert max_size < n_rows / 16


@pytest.mark.parametrize(
    "bounds", [[], [3], [2, 2, 5], [0, 1, 2, 4, 4, 6, 8, 9], [1, 3, 5, 7, 7]]
)
def test_buckets_match_bisect_right(spark, bounds):
    bucketed_df = with_bucket(spark.range(-1, 11), "bucket", col("id"), bounds)
    assert dict(bucketed_df.collect()) == {
        n: bisect_right(bounds, n) for n in range(-1, 11)
    }
