"""Score a stream of new charges with a pre-trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tardygrade import schema as S
from tardygrade.functions.billing import STANDARD_THRESHOLD, apply_threshold
from tardygrade.models.boosting import BoostingSettings
from tardygrade.models.store import ScoringModel
from tardygrade.operators.features import (
    main_features_from_standings,
    select_model_columns,
)
from tardygrade.operators.standings import customer_standings
from tardygrade.plans.matrices import main_feature_table
from tardygrade.plans.monthly import FINAL_SETTINGS, train_and_store
from tardygrade.plans.portfolio import Portfolio
from tardygrade.sources.tables import read_table, table_path, write_tables
from tardygrade.streaming.sinks import checkpointed_writer


def prepare_scoring(
    portfolio: Portfolio, folder: str, settings: BoostingSettings = FINAL_SETTINGS
) -> None:
    """Train a model and save it with the customer state, unless ``folder`` already has a model.

    Reusing the saved model and state keeps scores consistent across stream restarts.
    """
    spark = portfolio.tables[S.PAST_CHARGES].sparkSession
    if not ScoringModel.is_stored(spark, f"{folder}/model"):
        features_df = main_feature_table(portfolio.joined_past(), portfolio.rules)
        write_tables(spark, folder, {"standings": customer_standings(features_df)})
        train_and_store(portfolio, f"{folder}/model", settings, features_df)


def score_charge_stream(
    new_charges: DataFrame,
    portfolio: Portfolio,
    folder: str,
    threshold: float = STANDARD_THRESHOLD,
) -> DataStreamWriter:
    """Score each joined charge in a stream and append its probability and flag to the score table.

    Features are computed as if each charge directly followed its customer's past charges, so scores
    do not depend on micro-batch boundaries. Spark's file sink commits every batch exactly once.
    """
    spark = new_charges.sparkSession
    model = ScoringModel.load(spark, f"{folder}/model")
    customer_state = read_table(spark, folder, "standings")
    joined_df = portfolio.with_table(S.NEW_CHARGES, new_charges).joined_new()
    features_df = main_features_from_standings(
        joined_df, customer_state, model.rules.providers
    )
    scores = model.score(select_model_columns(features_df))
    output_df = scores.select(
        *S.JOINED_KEY,
        S.PROBABILITY,
        apply_threshold(S.PROBABILITY, threshold).alias("flagged"),
    )
    writer = checkpointed_writer(output_df, folder).format("parquet")
    return writer.option("path", table_path(folder, "scores"))


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores from all committed batches."""
    return read_table(spark, folder, "scores")
