"""End-to-end jobs that train on past charges and write a score file for new charges.

Each job writes to fixed paths in its output folder and overwrites them on rerun.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tardygrade import schema as S
from tardygrade.models.boosting import (
    BoostedTrees,
    BoostingSettings,
    fit_early_stopping,
    repartition_for_boosting,
    top_features,
)
from tardygrade.models.validation import PATIENCE, CrossValidation
from tardygrade.operators.charges import PLACEHOLDER_LABEL
from tardygrade.operators.metrics import select_scored_rows
from tardygrade.operators.profiling import class_distribution
from tardygrade.operators.splits import (
    FOLDS,
    TRAIN,
    VALID,
    get_holdout_cohorts,
    split_by_cohort,
    split_name,
)
from tardygrade.plans.evaluation import write_evaluation
from tardygrade.plans.ingest import StagedInput
from tardygrade.plans.matrices import build_extended_matrices, build_main_matrices
from tardygrade.plans.portfolio import Portfolio
from tardygrade.plans.score_checks import QUOTED_DIALECT, validate_submissions
from tardygrade.rules import Rules
from tardygrade.runtime import run_concurrently, create_small_dataframe, stage
from tardygrade.sources.score_files import (
    SCORE_COLUMNS,
    SUBMISSION,
    read_score_lines,
    write_score_file,
)
from tardygrade.sources.tables import write_tables

MAIN_SETTINGS = BoostingSettings(rounds=2000, learning_rate=0.05)
REFIT_ROUNDS = 3000
HOLDOUT_SETTINGS = BoostingSettings(rounds=2000, learning_rate=0.02, feature_share=0.8)
HOLDOUT_EARLY_STOPPING_ROUNDS = 100

log = logging.getLogger(__name__)


def score_cross_validated(
    portfolio: Portfolio,
    output_dir: str,
    settings: BoostingSettings = MAIN_SETTINGS,
    *,
    refit_rounds: int = REFIT_ROUNDS,
    patience: int = PATIENCE,
    folds: int = FOLDS,
    carry_history: bool = False,
    score_parts: int | None = None,
) -> DataFrame:
    """Cross-validate on the main features, refit on all past charges, and score the new ones.

    Writes ``scores.csv``, ``fold_auc``, the last fold's ``feature_importance`` and the evaluation
    tables of the pooled out-of-fold scores. Returns the scores.

    The folds and the refit run concurrently, and each caches a binned copy of its rows. On a large
    table this takes about one byte per non-zero value and spills to disk when memory runs out.
    Set ``spark.tardygrade.concurrentActions=1`` to run them sequentially.
    """
    matrices = build_main_matrices(portfolio, carry_history)
    spark = matrices.training.sparkSession
    partitioned_df = repartition_for_boosting(matrices.training, folds, settings.seed)

    def cross_validate() -> None:
        validation = CrossValidation.run(partitioned_df, settings, patience, folds)
        for fold, fit in validation.fits.items():
            log.info(
                "Fold %d: AUC %s with %d trees", fold, fit.best_auc, fit.trees.rounds
            )
        out_of_fold_df = stage(
            select_scored_rows(validation.scores(), S.PROBABILITY), "out-of-fold"
        )
        log.info(
            "Out-of-fold AUC: %s",
            write_evaluation(out_of_fold_df, output_dir).first().auc,
        )
        importance_df = top_features(validation.fits[folds].trees, matrices.space)
        reports = {
            "fold_auc": validation.fold_report(),
            "feature_importance": importance_df,
        }
        write_tables(spark, output_dir, reports)

    def refit_and_score() -> DataFrame:
        n_rows = matrices.training.count()
        model = BoostedTrees.fit(
            partitioned_df, replace(settings, rounds=refit_rounds), n_rows
        )
        return _score_and_stage(model, matrices.scoring)

    _, scores_df = run_concurrently(spark, [cross_validate, refit_and_score])
    write_score_file(scores_df, output_dir, score_parts)
    return scores_df.select(*SCORE_COLUMNS)


def score_temporal_holdout(
    portfolio: Portfolio,
    output_dir: str,
    settings: BoostingSettings = HOLDOUT_SETTINGS,
    *,
    patience: int = HOLDOUT_EARLY_STOPPING_ROUNDS,
    placeholder: int | None = PLACEHOLDER_LABEL,
    score_parts: int | None = None,
) -> DataFrame:
    """Validate the extended features on the last three cohorts, refit, and score the new charges.

    Writes ``scores.csv``, ``holdout_summary``, ``class_distribution`` and the refitted model's
    ``feature_importance``. Returns the scores.

    Raises:
        InputError: If the past charges have fewer than four cohorts.
    """
    cutoff = get_holdout_cohorts(portfolio.labelled_past())[0]
    matrices = build_extended_matrices(portfolio, placeholder)
    spark = matrices.training.sparkSession
    partitioned_df = repartition_for_boosting(matrices.training)
    train_df, holdout_df = split_by_cohort(partitioned_df, cutoff)
    split_counts = dict(partitioned_df.groupBy(split_name(cutoff)).count().collect())
    n_train = split_counts.get(TRAIN, 0)
    n_valid = split_counts.get(VALID, 0)
    holdout_fit, model = run_concurrently(
        spark,
        [
            partial(
                fit_early_stopping, train_df, holdout_df, settings, patience, n_train
            ),
            partial(
                BoostedTrees.fit, partitioned_df, settings, sum(split_counts.values())
            ),
        ],
    )
    scores_df = _score_and_stage(model, matrices.scoring)
    summary = {
        "n_features": matrices.space.size,
        "n_train": n_train,
        "n_valid": n_valid,
        "n_scored": scores_df.count(),
        "best_round": holdout_fit.trees.rounds,
        "holdout_auc": holdout_fit.best_auc,
    }
    log.info("Holdout: %s", summary)
    summary_schema = (
        "n_features int, n_train bigint, n_valid bigint, n_scored bigint, best_round int, "
        "holdout_auc double"
    )
    reports = {
        "holdout_summary": create_small_dataframe(spark, [summary], summary_schema),
        "class_distribution": class_distribution(portfolio.labelled_past()),
        "feature_importance": top_features(model, matrices.space),
    }
    write_tables(spark, output_dir, reports)
    write_score_file(scores_df, output_dir, score_parts)
    return scores_df.select(*SCORE_COLUMNS)


def score_delivery(
    lines_df: DataFrame,
    output_dir: str,
    settings: BoostingSettings = MAIN_SETTINGS,
    *,
    score_parts: int | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Train on the valid records of raw files, then write and validate ``scores.csv``.

    Features for new charges include their customer's history. Returns one row of check results.
    """
    spark = lines_df.sparkSession
    portfolio = Portfolio(
        StagedInput.parse(lines_df, dialect=rules.dialect).staged_tables(), rules
    )
    matrices = build_main_matrices(portfolio, carry_history=True)
    model = BoostedTrees.fit(repartition_for_boosting(matrices.training), settings)
    path = write_score_file(
        _score_and_stage(model, matrices.scoring), output_dir, score_parts
    )
    expected_rows = portfolio.tables[S.NEW_CHARGES].count()
    return validate_submissions(
        read_score_lines(spark, path), expected_rows, QUOTED_DIALECT
    ).drop(SUBMISSION)


def _score_and_stage(model: BoostedTrees, scoring_df: DataFrame) -> DataFrame:
    """Compute the scores once and stage them, since sorting the score file reads them twice."""
    return stage(
        model.score(scoring_df).select(*S.JOINED_KEY, *SCORE_COLUMNS), "scores"
    )
