"""Build ranked customer contact lists from scored charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from tardygrade import schema as S
from tardygrade.functions.billing import STANDARD_THRESHOLD
from tardygrade.functions.numeric import finite_or_null
from tardygrade.operators.ordered import with_row_number
from tardygrade.runtime import stage


def build_contact_lists(
    charges: DataFrame,
    score_col: str = S.PROBABILITY,
    threshold: float = STANDARD_THRESHOLD,
) -> DataFrame:
    """Rank, within each cohort, the customers with a charge scored at or above ``threshold``.

    Customers are ranked by descending maximum score, with ties broken by customer ID. Charges
    without a customer or a finite score are excluded. The total amount and earliest due date
    cover flagged charges only.
    """
    score = finite_or_null(score_col)
    is_flagged = score >= threshold
    aggregations = {
        "n_scored": count("*"),
        "n_flagged": count_if(is_flagged),
        "max_score": F.max(score),
        "flagged_amount": F.sum(when(is_flagged, finite_or_null(S.AMOUNT))),
        "first_due": F.min(when(is_flagged, col(S.DUE_DATE))),
    }
    contacts = (
        charges.filter(isnotnull(S.CUSTOMER) & score.isNotNull())
        .groupBy(S.COHORT, S.CUSTOMER)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter("n_flagged > 0")
    )
    sort_keys = [-col("max_score"), S.CUSTOMER]
    ranked = with_row_number(
        stage(contacts, "contacts"), S.COHORT, sort_keys, "contact_rank"
    )
    return ranked.select(S.COHORT, S.CUSTOMER, "contact_rank", *aggregations)


def with_probabilities(charges: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each charge to its probability, using the maximum if join fan-out produced several.

    Row IDs restart with each delivery, so the join key also includes the cohort.
    """
    key = struct(S.ROW_ID, S.COHORT).alias("_charge")
    max_scores = scores.groupBy(key).agg(F.max(S.PROBABILITY).alias(S.PROBABILITY))
    return (
        charges.drop(S.PROBABILITY)
        .select("*", key)
        .join(max_scores, "_charge")
        .drop("_charge")
    )
