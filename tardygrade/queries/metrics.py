"""Queries that evaluate a risk score, using the credit bureau score of each past charge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tardygrade import schema as S
from tardygrade.operators import metrics, sketches
from tardygrade.operators.features import date_features
from tardygrade.plans.evaluation import write_evaluation
from tardygrade.queries.inputs import labelled_past
from tardygrade.runtime import new_scratch_path


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of the bureau score as a predictor of default."""
    return metrics.roc_auc(_load_bureau_scores(spark, folder)).drop("n_thresholds")


def auc_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bureau score's AUC per monthly cohort and the mean across cohorts."""
    return metrics.auc_with_mean(_load_bureau_scores(spark, folder, S.COHORT), S.COHORT)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix at the standard threshold."""
    return metrics.confusion_matrix(
        metrics.outcome_counts(_load_bureau_scores(spark, folder))
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-class precision, recall, F1, support and averages at the standard threshold."""
    return metrics.classification_report(
        metrics.outcome_counts(_load_bureau_scores(spark, folder))
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall at every distinct bureau score."""
    return metrics.precision_recall_curve(_load_bureau_scores(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three collection policies by flagged charge count, precision and recall."""
    return metrics.threshold_sweep(_load_bureau_scores(spark, folder))


def cheapest_threshold(
    spark: SparkSession, folder: str, false_negative_costs: Sequence[int] = (2, 5, 20)
) -> DataFrame:
    """Find the minimum-cost threshold for each false-negative to false-positive cost ratio."""
    return metrics.find_min_cost_thresholds(
        _load_bureau_scores(spark, folder), false_negative_costs
    )


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all evaluation tables for the bureau score and return a one-row summary."""
    return write_evaluation(
        _load_bureau_scores(spark, folder), new_scratch_path(spark, "evaluation")
    )


def leakage_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AUC of individual columns to detect target leakage."""
    date_columns = date_features()
    derived_columns = {
        name: date_columns[name] for name in (S.BILLING_TERM, S.DUE_MONTH)
    }
    charges = labelled_past(spark, folder).withColumns(derived_columns)
    return metrics.screen_for_leakage(
        charges, [*S.CHARGE_NUMERIC_COLUMNS, *derived_columns, S.DAYS_LATE]
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the bureau score's AUC in one pass without shuffling rows."""
    return sketches.approx_roc_auc(_load_bureau_scores(spark, folder))


def approx_precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a compact precision-recall curve for plotting, with a threshold per 1% of recall."""
    return sketches.approx_precision_recall_curve(_load_bureau_scores(spark, folder))


def _load_bureau_scores(
    spark: SparkSession, folder: str, *group_columns: str
) -> DataFrame:
    return metrics.select_scored_rows(
        labelled_past(spark, folder), S.BUREAU_GRADE, *group_columns
    )
