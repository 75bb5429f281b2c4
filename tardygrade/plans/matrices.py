"""Build the numeric training and scoring matrices from a portfolio.

Each matrix keeps its ids, label and named feature columns alongside the ``features`` vector.
Feature tables are staged because they are reused to compute medians, categories and the matrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tardygrade import schema as S
from tardygrade.operators.charges import PLACEHOLDER_LABEL, split_by_origin
from tardygrade.operators.encoding import (
    Encoding,
    FeatureSpace,
    list_features,
    numeric_columns,
)
from tardygrade.operators.features import (
    extended_features,
    main_features,
    select_model_columns,
)
from tardygrade.operators.medians import impute_medians
from tardygrade.plans.portfolio import Portfolio
from tardygrade.rules import Rules
from tardygrade.runtime import run_concurrently, stage


@dataclass(frozen=True)
class FeatureMatrices:
    """Training and scoring matrices that share a feature space."""

    training: DataFrame
    scoring: DataFrame
    space: FeatureSpace


def main_feature_table(joined: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Stage the main features of joined charges, dropping columns that a model must not use."""
    return stage(
        select_model_columns(main_features(joined, rules.providers)), "main-features"
    )


def build_separate_feature_tables(portfolio: Portfolio) -> list[DataFrame]:
    """Build the main feature tables for past and new charges independently."""
    past_df = portfolio.joined_past()
    new_df = portfolio.joined_new()
    feature_tasks = [
        partial(main_feature_table, df, portfolio.rules) for df in (past_df, new_df)
    ]
    return run_concurrently(past_df.sparkSession, feature_tasks)


def build_training_matrix(
    portfolio: Portfolio, features_df: DataFrame | None = None
) -> tuple[DataFrame, Encoding]:
    """Return the main feature matrix for past charges and the encoding fitted on them.

    Args:
        features_df: The precomputed ``main_feature_table`` of the past charges, if available.
    """
    if features_df is None:
        features_df = main_feature_table(portfolio.joined_past(), portfolio.rules)
    encoding = Encoding.learn(features_df)
    return encoding.apply(features_df, keep_slots=True), encoding


def build_features_with_history(portfolio: Portfolio) -> DataFrame:
    """Build the main features for new charges, using past charges as their history."""
    features_df = main_features(
        portfolio.for_scoring().joined_stack(), portfolio.rules.providers
    )
    _, new_df = split_by_origin(select_model_columns(features_df))
    return new_df


def build_main_matrices(
    portfolio: Portfolio, carry_history: bool = False
) -> FeatureMatrices:
    """Build the training and scoring matrices for the main feature set.

    By default, features are computed and imputed separately for past and new charges, so new
    charges have 0 for their default history. With ``carry_history``, new charges use their
    customer's history and the training medians, making them consistent with the training data.
    """
    if carry_history:
        training_df, encoding = build_training_matrix(portfolio)
        scoring_df = encoding.apply(
            build_features_with_history(portfolio), keep_slots=True
        )
        return FeatureMatrices(training_df, scoring_df, encoding.space)
    return _impute_and_align(*build_separate_feature_tables(portfolio))


def build_extended_matrices(
    portfolio: Portfolio, placeholder: int | None = PLACEHOLDER_LABEL
) -> FeatureMatrices:
    """Build the training and scoring matrices for the extended feature set.

    A new charge's ``placeholder`` label is included in the history features of that customer's
    later charges; pass ``None`` to exclude it.
    """
    combined_df = portfolio.joined_stack(placeholder)
    features_df = select_model_columns(
        extended_features(combined_df, portfolio.rules.providers)
    )
    return _impute_and_align(*split_by_origin(stage(features_df, "extended-features")))


def _impute_and_align(past_df: DataFrame, new_df: DataFrame) -> FeatureMatrices:
    """Impute each input with its own medians and project both onto the union of their features."""
    features_by_origin = {S.PAST: list_features(past_df), S.NEW: list_features(new_df)}
    impute_tasks = [
        partial(impute_medians, df, numeric_columns(df)) for df in (past_df, new_df)
    ]
    space, past_df, new_df = run_concurrently(
        past_df.sparkSession,
        [partial(FeatureSpace.of, features_by_origin), *impute_tasks],
    )
    return FeatureMatrices(
        *(space.project(df, keep_slots=True) for df in (past_df, new_df)), space
    )
