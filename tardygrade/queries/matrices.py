"""Queries for preprocessing features before training: imputation, encoding, alignment, splitting.

Matrices are returned as named columns, with the active one-hot indicator's name for each
categorical column. The underlying functions also return the full ``features`` vector.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tardygrade import schema as S
from tardygrade.functions.billing import classify_email_domain
from tardygrade.models.store import load_encoding, save_encoding
from tardygrade.operators import drift
from tardygrade.operators.charges import (
    billed_customers,
    join_customers,
    join_profiles,
    union_charges,
)
from tardygrade.operators.encoding import Encoding, FeatureSpace, list_features
from tardygrade.operators.features import (
    EXTENDED_NUMERIC_FEATURES,
    MAIN_LABEL_HISTORY,
    MAIN_NUMERIC_FEATURES,
)
from tardygrade.operators.medians import impute_medians
from tardygrade.operators.splits import get_holdout_cohorts, split_name, with_folds
from tardygrade.plans.ingest import StagedInput
from tardygrade.plans.matrices import (
    build_extended_matrices,
    build_main_matrices,
    build_separate_feature_tables,
    build_training_matrix,
)
from tardygrade.plans.portfolio import Portfolio
from tardygrade.queries.inputs import (
    labelled_past,
    load_training_portfolio,
    load_all_charges,
)
from tardygrade.runtime import run_concurrently, new_scratch_path, stage
from tardygrade.sources.tables import read_table

_CATEGORICAL_COLUMNS = (S.SEGMENT, S.AREA)
_CATEGORICAL_INDICATORS = tuple(f"{name}_indicator" for name in _CATEGORICAL_COLUMNS)
_INDICATORS = (*_CATEGORICAL_INDICATORS, f"{S.EMAIL_CLASS}_indicator")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values with medians computed separately for past and new charges."""
    profiles = read_table(spark, folder, S.MONTHLY_PROFILES)
    joined = join_profiles(load_all_charges(spark, folder), profiles)
    numeric_df = stage(
        joined.select(S.ORIGIN, S.ROW_ID, S.PROFILE_ROW, *S.INPUT_NUMERIC_COLUMNS),
        "numbers",
    )
    origin_dfs = [
        numeric_df.filter(col(S.ORIGIN) == origin) for origin in (S.PAST, S.NEW)
    ]
    past_charges, new_charges = run_concurrently(
        spark,
        [partial(impute_medians, df, S.INPUT_NUMERIC_COLUMNS) for df in origin_dfs],
    )
    return past_charges.union(new_charges)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hot indicator name and index for each past charge's area and segment."""
    charges = read_table(spark, folder, S.PAST_CHARGES)
    customers = read_table(spark, folder, S.CUSTOMER_MASTER)
    features = list_features(
        billed_customers(charges, customers).select(*_CATEGORICAL_COLUMNS)
    )
    feature_space = FeatureSpace.of({S.PAST: features})
    return feature_space.project(join_customers(charges, customers)).select(
        S.ROW_ID,
        S.MASTER_ROW,
        lit(feature_space.size).alias("n_indicators"),
        *[
            f"{name}_{suffix}"
            for name in sorted(_CATEGORICAL_COLUMNS)
            for suffix in ("indicator", "index")
        ],
    )


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted union of main features, flagging their presence in past and new charges."""
    customers = read_table(spark, folder, S.CUSTOMER_MASTER)

    def list_table_features(table: str, numeric_columns: tuple[str, ...]) -> DataFrame:
        billed = billed_customers(read_table(spark, folder, table), customers)
        email_class = classify_email_domain(S.EMAIL_DOMAIN).alias(S.EMAIL_CLASS)
        return list_features(
            billed.select(*_CATEGORICAL_COLUMNS, email_class), numeric_columns
        )

    features_by_origin = {
        S.PAST: list_table_features(
            S.PAST_CHARGES, MAIN_NUMERIC_FEATURES + MAIN_LABEL_HISTORY
        ),
        S.NEW: list_table_features(S.NEW_CHARGES, MAIN_NUMERIC_FEATURES),
    }
    features = FeatureSpace.of(features_by_origin).features
    return features.select("feature_name", "feature_index", "in_past", "in_new")


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training matrix for the main feature set."""
    matrix, _ = build_training_matrix(load_training_portfolio(spark, folder))
    return matrix.select(
        *S.JOINED_KEY,
        S.LABEL,
        *MAIN_NUMERIC_FEATURES,
        *MAIN_LABEL_HISTORY,
        *_INDICATORS,
    )


def scoring_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main job's scoring matrix, deriving and imputing features from new charges only.

    Numeric values are read from the model's input vector, where a feature with no values is 0.
    """
    matrices = build_main_matrices(Portfolio.open(spark, folder))
    numeric_columns = [
        matrices.space.number(name)
        for name in MAIN_NUMERIC_FEATURES + MAIN_LABEL_HISTORY
    ]
    return matrices.scoring.select(*S.JOINED_KEY, *numeric_columns, *_INDICATORS)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift between the training and scoring matrices."""
    return drift.feature_drift(
        *build_separate_feature_tables(Portfolio.open(spark, folder))
    )


def model_matrix_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the extended feature set's aligned training and scoring matrices."""
    matrices = build_extended_matrices(Portfolio.open(spark, folder))
    combined = union_charges(matrices.training, matrices.scoring)
    return combined.select(
        S.ORIGIN, *S.JOINED_KEY, S.LABEL, *EXTENDED_NUMERIC_FEATURES, *_INDICATORS
    )


def open_schema_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build aligned matrices directly from raw files, using all of their columns as features.

    The features are not known in advance, so the result has one row per non-zero cell.
    """
    staged_input = StagedInput.parse(read_table(spark, folder, S.INPUT_LINES))
    matrices = build_main_matrices(Portfolio(staged_input.staged_tables()))
    combined = union_charges(matrices.training, matrices.scoring)
    cells = matrices.space.cells(combined, [S.ORIGIN, *S.JOINED_KEY, S.LABEL])
    return cells.withColumn("n_features", lit(matrices.space.size))


def apply_training_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and encode new charges using the saved medians and categories of past charges."""
    portfolio = Portfolio.open(spark, folder)
    input_columns = (*S.INPUT_NUMERIC_COLUMNS, *_CATEGORICAL_COLUMNS)
    encoding_path = new_scratch_path(spark, "encoding")
    save_encoding(
        Encoding.learn(stage(portfolio.joined_past().select(*input_columns), "past")),
        encoding_path,
    )
    new_charges = portfolio.joined_new().select(*S.JOINED_KEY, *input_columns)
    encoded = (
        load_encoding(spark, encoding_path)
        .apply(new_charges)
        .fillna(0.0, S.INPUT_NUMERIC_COLUMNS)
    )
    return encoded.select(
        *S.JOINED_KEY, *S.INPUT_NUMERIC_COLUMNS, *_CATEGORICAL_INDICATORS
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign past charges to five shuffled folds, stratified by label."""
    return with_folds(labelled_past(spark, folder).select(S.ROW_ID, S.LABEL))


def temporal_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Split past charges into validation (latest three cohorts) and training (earlier cohorts)."""
    charges = read_table(spark, folder, S.PAST_CHARGES)
    cutoff = get_holdout_cohorts(charges)[0]
    return charges.select(S.ROW_ID, S.COHORT).withColumns(
        {"cutoff_cohort": lit(cutoff), "split_name": split_name(cutoff)}
    )
