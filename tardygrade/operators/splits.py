"""Validation splits for labelled data: shuffled stratified k-fold and out-of-time holdout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, when, xxhash64

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.operators.charges import id_columns
from tardygrade.operators.ordered import with_row_number

FOLDS = 5
SEED = 42
HOLDOUT_COHORTS = 3
TRAIN = "train"
VALID = "valid"


def with_folds(
    labelled_df: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign a stratified ``fold`` from 1 to ``folds``; per label, fold sizes differ by at most 1.

    Rows are ordered by a seeded hash of their ids, so the result is independent of physical layout.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    id_cols = id_columns(labelled_df)
    numbered_df = with_row_number(
        labelled_df, S.LABEL, [xxhash64(lit(seed), *id_cols), *id_cols], S.FOLD, start=0
    )
    return numbered_df.withColumn(S.FOLD, (pmod(S.FOLD, lit(folds)) + 1).cast("int"))


def get_holdout_cohorts(df: DataFrame, n_cohorts: int = HOLDOUT_COHORTS) -> list[str]:
    """Return the last ``n_cohorts`` cohorts in lexicographic order, oldest first.

    Raises:
        InputError: If no earlier cohort would be left to train on.
    """
    cohorts_df = df.select(S.COHORT).dropna().distinct()
    latest = [
        cohort
        for (cohort,) in cohorts_df.orderBy(desc(S.COHORT))
        .limit(n_cohorts + 1)
        .collect()
    ]
    if len(latest) <= n_cohorts:
        raise InputError(
            f"Holding out {n_cohorts} cohorts needs {n_cohorts + 1}; found {len(latest)}"
        )
    return latest[:n_cohorts][::-1]


def split_name(cutoff: str) -> Column:
    """Return ``train`` before the cutoff cohort, ``valid`` at or after it, or null if no cohort."""
    return when(col(S.COHORT) < cutoff, TRAIN).when(col(S.COHORT) >= cutoff, VALID)


def split_by_cohort(
    df: DataFrame, cutoff: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (before ``cutoff``) and validation rows (at or after it).

    By default, the last three cohorts are held out for validation.
    """
    split = split_name(get_holdout_cohorts(df)[0] if cutoff is None else cutoff)
    return df.filter(split == TRAIN), df.filter(split == VALID)
