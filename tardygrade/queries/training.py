"""Queries that train gradient-boosted tree models.

``rounds`` is the number of boosting rounds, or the maximum when early stopping is used.
``patience`` is the number of rounds without a validation AUC improvement before training stops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tardygrade import schema as S
from tardygrade.models import validation
from tardygrade.models.boosting import (
    BoostedTrees,
    BoostingSettings,
    fit_early_stopping,
    repartition_for_boosting,
    top_features,
)
from tardygrade.models.calibration import (
    RAW_PROBABILITY,
    Calibration,
    calibration_bands,
)
from tardygrade.models.store import ScoringModel
from tardygrade.models.validation import PATIENCE
from tardygrade.operators.charges import union_charges
from tardygrade.operators.metrics import select_scored_rows, threshold_sweep
from tardygrade.operators.splits import FOLDS, get_holdout_cohorts, split_by_cohort
from tardygrade.plans import monthly, retraining, scoring
from tardygrade.plans.matrices import (
    build_extended_matrices,
    main_feature_table,
    build_training_matrix,
)
from tardygrade.plans.portfolio import Portfolio
from tardygrade.queries.inputs import QUICK_ROUNDS, joined_past, load_training_portfolio
from tardygrade.runtime import (
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
    stage,
)
from tardygrade.sources.tables import read_table


def score_cross_validated(
    spark: SparkSession,
    folder: str,
    rounds: int = QUICK_ROUNDS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Run the main job: cross-validate, evaluate, refit, and score every new charge."""
    portfolio = Portfolio.open(spark, folder)
    output_path = new_scratch_path(spark, "scoring")
    return scoring.score_cross_validated(
        portfolio,
        output_path,
        _boosting_settings(rounds),
        refit_rounds=rounds,
        patience=patience,
    )


def score_temporal_holdout(
    spark: SparkSession,
    folder: str,
    rounds: int = QUICK_ROUNDS,
    patience: int = scoring.HOLDOUT_EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Validate the extended features on the latest cohorts, refit, and score every new charge."""
    portfolio = Portfolio.open(spark, folder)
    output_path = new_scratch_path(spark, "scoring")
    settings = replace(scoring.HOLDOUT_SETTINGS, rounds=rounds)
    return scoring.score_temporal_holdout(
        portfolio, output_path, settings, patience=patience
    )


def score_delivered_files(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Score the raw input files, write the score file, and return its validation results."""
    lines = read_table(spark, folder, S.INPUT_LINES)
    return scoring.score_delivery(
        lines, new_scratch_path(spark, "scoring"), _boosting_settings(rounds)
    )


def train_boosted_trees(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Train a model and return the training log loss after each boosting round."""
    matrix = repartition_for_boosting(_load_training_matrix(spark, folder))
    losses = BoostedTrees.fit(matrix, _boosting_settings(rounds)).staged_log_loss(
        matrix
    )
    n_rows = matrix.count()
    loss_curve = [
        {"round_no": round_no, "n_rows": n_rows, "train_log_loss": loss}
        for round_no, loss in enumerate(losses, 1)
    ]
    return create_small_dataframe(
        spark, loss_curve, "round_no int, n_rows bigint, train_log_loss double"
    )


def train_early_stopping(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS, patience: int = 5
) -> DataFrame:
    """Train with early stopping and return the per-round AUC on the latest three cohorts."""
    matrix = _load_training_matrix(spark, folder)
    repartitioned_df = repartition_for_boosting(matrix)
    cutoff = get_holdout_cohorts(matrix)[0]
    # Count on ``matrix``, which allows column pruning; the repartitioned rows are read in full.
    n_train, n_valid = (
        split_df.count() for split_df in split_by_cohort(matrix, cutoff)
    )
    train_df, valid_df = split_by_cohort(repartitioned_df, cutoff)
    result = fit_early_stopping(
        train_df, valid_df, _boosting_settings(rounds), patience, n_train
    )
    run_info = {"round_limit": rounds, "patience": patience, "n_valid": n_valid}
    auc_curve = [
        {
            "round_no": round_no,
            **run_info,
            "valid_auc": auc,
            "is_best": round_no == result.trees.rounds,
        }
        for round_no, auc in enumerate(result.aucs, 1)
    ]
    return create_small_dataframe(
        spark,
        auc_curve,
        "round_no int, round_limit int, patience int, n_valid bigint, valid_auc double, "
        "is_best boolean",
    )


def out_of_fold_scores(
    spark: SparkSession,
    folder: str,
    rounds: int = QUICK_ROUNDS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Return the out-of-fold prediction for every past charge."""
    scores = _cross_validate(spark, folder, rounds, patience).scores()
    return scores.select(*S.JOINED_KEY, S.LABEL, S.FOLD, S.PROBABILITY)


def fold_auc(
    spark: SparkSession,
    folder: str,
    rounds: int = QUICK_ROUNDS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Return the AUC of each of the five stratified folds, and the mean AUC."""
    return _cross_validate(spark, folder, rounds, patience).fold_report()


def out_of_fold_policies(
    spark: SparkSession,
    folder: str,
    rounds: int = QUICK_ROUNDS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Estimate each collection policy's precision and recall from calibrated out-of-fold scores."""
    scores = stage(out_of_fold_scores(spark, folder, rounds, patience), "out-of-fold")
    calibrated_df = Calibration.learn(select_scored_rows(scores, S.PROBABILITY)).apply(
        scores
    )
    policies = threshold_sweep(select_scored_rows(calibrated_df, S.PROBABILITY))
    return policies.withColumn("round_limit", lit(rounds))


def score_calibration(
    spark: SparkSession,
    folder: str,
    rounds: int = QUICK_ROUNDS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Compare out-of-fold probabilities with observed default rates in ten calibration bands."""
    scores = out_of_fold_scores(spark, folder, rounds, patience)
    bands = calibration_bands(select_scored_rows(scores, S.PROBABILITY))
    return bands.select(
        *bands.columns[:3], lit(rounds).alias("round_limit"), *bands.columns[3:]
    )


def score_calibrated(
    spark: SparkSession,
    folder: str,
    rounds: int = QUICK_ROUNDS,
    patience: int = PATIENCE,
) -> DataFrame:
    """Return raw and calibrated probabilities for all charges.

    Past charges are scored out of fold, and new charges with the saved model.
    """
    portfolio = Portfolio.open(spark, folder)
    model_path = new_scratch_path(spark, "model")
    past_scores = monthly.train_calibrated(
        portfolio, model_path, _boosting_settings(rounds), patience
    )
    all_scores = union_charges(
        past_scores, monthly.score_new_charges(portfolio, model_path)
    )
    round_limit = lit(rounds).alias("round_limit")
    return all_scores.select(
        S.ORIGIN, *S.JOINED_KEY, S.LABEL, round_limit, RAW_PROBABILITY, S.PROBABILITY
    )


def retrain_and_promote(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Save last month's model, then evaluate a challenger trained on the revised history."""
    original = load_training_portfolio(spark, folder)
    model_path = new_scratch_path(spark, "model")
    revised = retraining.apply_revisions(
        original, read_table(spark, folder, S.CHARGE_REVISIONS)
    )
    incumbent_cutoff, _ = retraining.training_cutoffs(revised)

    def train_and_save_incumbent() -> dict[str, int]:
        train_df, _ = split_by_cohort(
            main_feature_table(original.joined_past()), incumbent_cutoff
        )
        incumbent, sizes = retraining.fit_model(
            train_df, _boosting_settings(rounds), original.rules
        )
        incumbent.save(model_path)
        return sizes

    sizes, features_df = run_concurrently(
        spark,
        [train_and_save_incumbent, lambda: main_feature_table(revised.joined_past())],
    )
    return retraining.retrain_and_promote(
        revised, model_path, _boosting_settings(rounds), sizes, features_df
    )


def refit_final_model(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Fit on all past charges, save the model, and score those charges with the reloaded model."""
    model_path = new_scratch_path(spark, "model")
    matrix = monthly.train_and_store(
        load_training_portfolio(spark, folder), model_path, _boosting_settings(rounds)
    )
    scores = ScoringModel.load(spark, model_path).trees.score(matrix)
    return scores.select(*S.JOINED_KEY, S.LABEL, S.PROBABILITY)


def score_with_stored_model(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Train and save a model, then use it to score new charges into a cohort-partitioned table."""
    portfolio = Portfolio.open(spark, folder)
    model_path = new_scratch_path(spark, "model")
    monthly.train_and_store(portfolio, model_path, _boosting_settings(rounds))
    return monthly.score_with_stored_model(
        portfolio, model_path, new_scratch_path(spark, "scoring")
    )


def feature_importance(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Return the top 30 features by split count."""
    matrix, encoding = build_training_matrix(load_training_portfolio(spark, folder))
    return top_features(
        BoostedTrees.fit(repartition_for_boosting(matrix), _boosting_settings(rounds)),
        encoding.space,
    )


def tune_parameters(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS, trials: int = 4
) -> DataFrame:
    """Run a random hyperparameter search for the best AUC on the latest three cohorts."""
    matrix = _load_training_matrix(spark, folder)
    train_df, valid_df = split_by_cohort(
        repartition_for_boosting(matrix), get_holdout_cohorts(matrix)[0]
    )
    return validation.tune(train_df, valid_df, _boosting_settings(rounds), trials)


def rolling_backtest(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Backtest monthly retraining on each of the latest three cohorts, training on earlier ones."""
    return validation.backtest(
        main_feature_table(joined_past(spark, folder)), _boosting_settings(rounds)
    )


def compare_feature_sets(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Compare the main and extended feature sets using the same settings and holdout cohorts."""
    portfolio = Portfolio.open(spark, folder)
    builders = {
        "main": lambda: build_training_matrix(portfolio)[0],
        "extended": lambda: build_extended_matrices(portfolio).training,
    }

    def evaluate_feature_set(name: str, build_matrix: Callable[[], DataFrame]) -> dict:
        train_df, valid_df = split_by_cohort(repartition_for_boosting(build_matrix()))
        n_valid, n_valid_defaults = valid_df.agg(count("*"), F.sum(S.LABEL)).first()
        n_train = train_df.count()
        return {
            "feature_set": name,
            "n_train": n_train,
            "n_valid": n_valid,
            "n_valid_defaults": n_valid_defaults,
            "valid_auc": validation.holdout_auc(
                train_df, valid_df, _boosting_settings(rounds), n_train
            ),
        }

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, [partial(evaluate_feature_set, *entry) for entry in builders.items()]
        ),
        "feature_set string, n_train bigint, n_valid bigint, n_valid_defaults bigint, "
        "valid_auc double",
    )


def _boosting_settings(rounds: int) -> BoostingSettings:
    return replace(scoring.MAIN_SETTINGS, rounds=rounds)


def _load_training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    matrix, _ = build_training_matrix(load_training_portfolio(spark, folder))
    return matrix


def _cross_validate(
    spark: SparkSession, folder: str, rounds: int, patience: int
) -> validation.CrossValidation:
    folds_df = repartition_for_boosting(_load_training_matrix(spark, folder), FOLDS)
    return validation.CrossValidation.run(
        folds_df, _boosting_settings(rounds), patience
    )
