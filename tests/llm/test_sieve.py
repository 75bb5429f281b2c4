"""Tests for the pre-join Bloom filter, which allows false positives but no false negatives."""

import pytest

from tardygrade.llm.sieve import (
    BLOOM_FILTER_WORDS_SETTING,
    split_by_bloom_filter,
    bloom_anti_join,
)
from tests.helpers import assert_same_rows, settings

KEYS = range(-5_000, 5_000, 10)


@pytest.mark.parametrize(
    "words, most_strays", [(10_000, 150), (80, 2_000), (1, 9_000), (0, 9_000)]
)
def test_no_false_negatives_at_any_filter_size(spark, words, most_strays):
    df = spark.range(-5_000, 5_000).selectExpr("int(id) id")
    keys_df = spark.range(KEYS.start, KEYS.stop, KEYS.step)
    with settings(spark, {BLOOM_FILTER_WORDS_SETTING: words}):
        results = (
            *split_by_bloom_filter(df, keys_df, "id"),
            bloom_anti_join(df, keys_df, "id"),
        )
    positives, negatives, unmatched = (
        [row.id for row in result.collect()] for result in results
    )
    assert sorted(positives + negatives) == list(range(-5_000, 5_000))
    assert set(KEYS) <= set(positives) and len(positives) - len(KEYS) <= most_strays
    assert sorted(unmatched) == [key for key in range(-5_000, 5_000) if key % 10]


def test_handles_nulls_duplicates_column_name_collisions_and_empty_inputs(spark):
    rows = [(term, 1, 2, 3, 4, 5) for term in ("a", "a", "b", "b", "", None)]
    df = spark.createDataFrame(rows, ["term", "row", "hash", "slot", "word", "key"])
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "term string")
    unmatched_df = bloom_anti_join(df, keys_df, "term")
    assert unmatched_df.dtypes == df.dtypes
    assert_same_rows(unmatched_df.collect(), rows[2:])
    assert_same_rows(split_by_bloom_filter(df, keys_df, "term")[0].collect(), rows[:2])
    assert_same_rows(bloom_anti_join(df, keys_df.limit(0), "term").collect(), rows)
    assert bloom_anti_join(df.limit(0), keys_df, "term").count() == 0
