"""Queries that run a streaming job over all of a table's files and return its final output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tardygrade import schema as S
from tardygrade.plans.monthly import FINAL_SETTINGS
from tardygrade.queries.inputs import QUICK_ROUNDS, load_training_portfolio
from tardygrade.runtime import new_scratch_path
from tardygrade.sources.records import DATASET
from tardygrade.sources.tables import read_table, read_table_stream
from tardygrade.streaming import ingest, outcomes, scoring
from tardygrade.streaming.sinks import run


def stream_ingest_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of raw charge lines, then aggregate the output by dataset and cohort."""
    job_dir = new_scratch_path(spark, "ingest")
    run(
        ingest.ingest_charge_lines(
            read_table_stream(spark, folder, S.INPUT_LINES), job_dir
        )
    )
    return (
        ingest.read_charges(spark, job_dir)
        .groupBy(DATASET, S.COHORT)
        .agg(
            count("*").alias("n_charges"),
            count_distinct(S.CUSTOMER).alias("n_customers"),
            F.sum(S.AMOUNT).alias("total_amount"),
        )
    )


def stream_cohort_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Update each cohort's default rate and true positive count as outcomes arrive."""
    job_dir = new_scratch_path(spark, "cohort-rates")
    run(
        outcomes.track_cohort_rates(
            read_table_stream(spark, folder, S.PAST_CHARGES), job_dir
        )
    )
    return outcomes.cohort_rates_table(job_dir).read(spark)


def stream_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the history features for each customer's next charge."""
    job_dir = new_scratch_path(spark, "standings")
    run(
        outcomes.track_customer_state(
            read_table_stream(spark, folder, S.PAST_CHARGES), job_dir
        )
    )
    return outcomes.standings_table(job_dir).read(spark).drop("latest")


def stream_label_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Track the original and current label of each revised charge as revisions arrive."""
    job_dir = new_scratch_path(spark, "labels")
    revisions = read_table_stream(spark, folder, S.CHARGE_REVISIONS)
    run(
        outcomes.track_label_corrections(
            revisions, read_table(spark, folder, S.PAST_CHARGES), job_dir
        )
    )
    return outcomes.labels_table(job_dir).read(spark).drop("latest")


def stream_score_new_charges(
    spark: SparkSession, folder: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Train a model, then score and flag the new charges as they arrive."""
    job_dir = new_scratch_path(spark, "live-scoring")
    portfolio = load_training_portfolio(spark, folder)
    scoring.prepare_scoring(portfolio, job_dir, replace(FINAL_SETTINGS, rounds=rounds))
    run(
        scoring.score_charge_stream(
            read_table_stream(spark, folder, S.NEW_CHARGES), portfolio, job_dir
        )
    )
    return scoring.read_scores(spark, job_dir)
