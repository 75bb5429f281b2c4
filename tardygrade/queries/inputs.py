"""Input loaders shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardygrade import schema as S
from tardygrade.operators.charges import union_charges, with_label
from tardygrade.plans.portfolio import Portfolio
from tardygrade.sources.tables import read_table

# Queries are meant for interactive use, so they default to a small number of boosting rounds.
# The jobs in ``tardygrade.plans`` default to the full number of rounds.
QUICK_ROUNDS = 10


def labelled_past(spark: SparkSession, folder: str) -> DataFrame:
    """Load past charges and add the days-late and label columns."""
    return with_label(read_table(spark, folder, S.PAST_CHARGES))


def load_all_charges(
    spark: SparkSession, folder: str, placeholder_label: int | None = None
) -> DataFrame:
    """Return the union of labelled past charges and new charges."""
    new_charges = read_table(spark, folder, S.NEW_CHARGES)
    return union_charges(labelled_past(spark, folder), new_charges, placeholder_label)


def load_training_portfolio(spark: SparkSession, folder: str) -> Portfolio:
    """Load the tables required for training."""
    return Portfolio.open(spark, folder, with_new=False)


def joined_past(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled past charges joined to their customer master records and profiles."""
    return load_training_portfolio(spark, folder).joined_past()
