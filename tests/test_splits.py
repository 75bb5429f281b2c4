"""Tests for stratified folds and the temporal holdout split."""

from collections import Counter

import pytest

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.operators.splits import split_by_cohort, with_folds
from tardygrade.queries.inputs import labelled_past
from tardygrade.queries.matrices import stratified_folds


@pytest.fixture(scope="module")
def dealt(spark, small_folder):
    return sorted(stratified_folds(spark, small_folder).collect())


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
def test_folds_are_stratified_by_label(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assignments = sorted(stratified_folds(spark, folder).collect())
    labels_df = labelled_past(spark, folder).select(S.ROW_ID, S.LABEL)
    assert [row[:2] for row in assignments] == sorted(labels_df.collect())
    for label in (0, 1):
        fold_sizes = Counter(
            row.fold for row in assignments if row.inadimplente == label
        )
        assert set(fold_sizes) == {1, 2, 3, 4, 5}
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_fold_assignment_is_neither_contiguous_nor_round_robin(dealt):
    folds = [row.fold for row in dealt if row.inadimplente == 0]
    step_counts = Counter(
        (current - previous) % 5 for previous, current in zip(folds, folds[1:])
    )
    assert all(0.16 < step_counts[step] / len(folds) < 0.24 for step in range(5))


def test_folds_depend_on_seed_but_not_partitioning(
    spark, small_folder, dealt, tiny_slices
):
    repartitioned_df = labelled_past(spark, small_folder).repartition(5, S.COHORT)
    labels_df = repartitioned_df.select(S.ROW_ID, S.LABEL)
    assert sorted(with_folds(labels_df).collect()) == dealt
    assert len(set(with_folds(labels_df, seed=7).collect()) & set(dealt)) < 0.3 * len(
        dealt
    )


def test_holdout_split_requires_a_training_cohort(spark):
    cohorts_df = spark.createDataFrame([(c,) for c in [*"abbcd", None]], [S.COHORT])
    train_df, valid_df = split_by_cohort(cohorts_df)
    assert (train_df.count(), valid_df.count()) == (1, 4)
    with pytest.raises(InputError, match="found 3"):
        split_by_cohort(cohorts_df.filter("safra_ref IS DISTINCT FROM 'a'"))
