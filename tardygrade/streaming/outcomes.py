"""Streaming jobs that update cohort metrics, customer state and labels as payments are reported.

None of these jobs uses a watermark, so late-arriving payment records are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from tardygrade import schema as S
from tardygrade.functions.billing import (
    DAYS_TO_DEFAULT,
    STANDARD_THRESHOLD,
    apply_threshold,
)
from tardygrade.operators.charges import with_label
from tardygrade.operators.revisions import winning_version
from tardygrade.operators.standings import customer_standings
from tardygrade.runtime import cached
from tardygrade.streaming.sinks import UpsertTable, checkpointed_writer


def cohort_rates_table(folder: str) -> UpsertTable:
    """Return the output table of ``track_cohort_rates``."""
    return UpsertTable(f"{folder}/cohort_rates", [S.COHORT])


def standings_table(folder: str) -> UpsertTable:
    """Return the output table of ``track_customer_state``."""
    return UpsertTable(f"{folder}/standings", [S.CUSTOMER])


def labels_table(folder: str) -> UpsertTable:
    """Return the output table of ``track_label_corrections``; ``latest`` is the revision time."""
    return UpsertTable(f"{folder}/labels", [S.ROW_ID])


def track_cohort_rates(
    charges: DataFrame,
    folder: str,
    score: str = S.BUREAU_GRADE,
    threshold: float = STANDARD_THRESHOLD,
    days_to_default: int = DAYS_TO_DEFAULT,
) -> DataStreamWriter:
    """Maintain each cohort's default rate and the number of defaults flagged at ``threshold``."""
    is_flagged = apply_threshold(score, threshold) == 1
    rates = (
        with_label(charges, days_to_default)
        .groupBy(S.COHORT)
        .agg(
            count("*").alias("n_charges"),
            F.sum(S.LABEL).alias("n_defaults"),
            count_if(is_flagged).alias("n_flagged"),
            count_if(is_flagged & (col(S.LABEL) == 1)).alias("n_caught"),
            avg(S.LABEL).alias("default_share"),
        )
    )
    writer = checkpointed_writer(rates, folder).outputMode("update")
    return writer.foreachBatch(cohort_rates_table(folder).upsert)


def track_customer_state(
    charges: DataFrame, folder: str, days_to_default: int = DAYS_TO_DEFAULT
) -> DataStreamWriter:
    """Maintain each customer's state: the history features needed to score their next charge.

    The output table doubles as the state store. A per-key stateful function would send all rows of
    a skewed customer key to one task, whereas here each batch is pre-aggregated before the shuffle.
    """
    state_table = standings_table(folder)

    def upsert_state(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(
            customer_standings(batch_df, state_table.look_up(batch_df, batch_id)),
            batch_id,
        )

    labelled_df = with_label(charges, days_to_default)
    projected_df = labelled_df.select(
        S.ROW_ID, S.CUSTOMER, S.COHORT, S.LABEL, S.AMOUNT, S.RATE
    )
    return checkpointed_writer(projected_df, folder).foreachBatch(upsert_state)


def track_label_corrections(
    revisions: DataFrame,
    history: DataFrame,
    folder: str,
    days_to_default: int = DAYS_TO_DEFAULT,
) -> DataStreamWriter:
    """Maintain each revised charge's current label alongside its original label in ``history``.

    Each batch merges its revisions into the stored rows for those charges, and reads ``history``
    only for charges not seen before. All revision ids are kept in a second table, since that is
    the only way to deduplicate redeliveries that can arrive arbitrarily late.
    """
    label_table = labels_table(folder)
    revision_table = UpsertTable(f"{folder}/revisions", [S.REVISION_ID])
    old_label = col(S.LABEL).alias("old_label")
    old_labels = with_label(history, days_to_default).select(S.ROW_ID, old_label)

    def with_old_labels(versions: DataFrame, first_seen_df: DataFrame) -> DataFrame:
        first_seen_df = first_seen_df.select(S.ROW_ID).distinct()
        min_id, max_id = first_seen_df.agg(F.min(S.ROW_ID), F.max(S.ROW_ID)).first()
        labels_in_range = old_labels.filter(col(S.ROW_ID).between(min_id, max_id))
        return versions.join(
            labels_in_range.join(first_seen_df, S.ROW_ID, "left_semi"), S.ROW_ID, "left"
        )

    def upsert_revisions(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = revision_table.look_up(batch_df, batch_id)
        stored_labels = label_table.look_up(batch_df, batch_id)
        deduplicated_df = batch_df.distinct()
        if seen_ids is not None:
            deduplicated_df = deduplicated_df.join(seen_ids, S.REVISION_ID, "left_anti")
        with cached(deduplicated_df.withColumn("n_revisions", lit(1))) as updates:
            if stored_labels is None:
                versions = with_old_labels(updates, updates)
            else:
                versions = with_old_labels(
                    updates, updates.join(stored_labels, S.ROW_ID, "left_anti")
                )
                stored_versions = stored_labels.withColumnRenamed(
                    "latest", S.REVISED_AT
                )
                versions = versions.unionByName(stored_versions)
            revision_table.upsert(updates.select(S.REVISION_ID, S.ROW_ID), batch_id)
            label_table.upsert(_merge_label_revisions(versions), batch_id)

    relabelled_df = with_label(revisions, days_to_default).select(
        S.ROW_ID,
        S.REVISION_ID,
        S.REVISED_AT,
        S.CUSTOMER,
        col(S.LABEL).alias("new_label"),
    )
    return checkpointed_writer(relabelled_df, folder).foreachBatch(upsert_revisions)


def _merge_label_revisions(versions: DataFrame) -> DataFrame:
    latest_version = winning_version(
        S.REVISION_ID, S.CUSTOMER, "new_label", S.REVISED_AT
    )
    return versions.groupBy(S.ROW_ID).agg(
        latest_version[S.REVISION_ID].alias(S.REVISION_ID),
        latest_version[S.CUSTOMER].alias(S.CUSTOMER),
        F.max("old_label").alias("old_label"),
        latest_version["new_label"].alias("new_label"),
        F.sum("n_revisions").alias("n_revisions"),
        latest_version[S.REVISED_AT].alias("latest"),
    )
