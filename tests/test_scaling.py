"""Test physical plan and staging storage properties that matter when running on a cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sign, spark_partition_id, when

from tardygrade import schema as S
from tardygrade.operators.charges import billed_customers, enrich, join_customers
from tardygrade.operators.encoding import FeatureSpace, list_features
from tardygrade.operators.fan_out import JOINED_ROWS_SETTING
from tardygrade.operators.sketches import column_quantiles
from tardygrade.operators.standings import customer_standings
from tardygrade.queries import charges, files, history, matrices, metrics
from tardygrade.queries.inputs import labelled_past
from tardygrade.runtime import CHECKPOINT_SETTING, get_shared_folder, stage
from tests.helpers import assert_same_rows, executed_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize(
    "query",
    [
        charges.sort_panel,
        files.list_bad_records,
        files.reconcile_score_keys,
        history.known_default_history,
        history.risk_features_extended,
        matrices.one_hot_encode,
        metrics.precision_recall_curve,
    ],
)
def test_row_level_plans_avoid_bottlenecks_and_broadcasts(spark, small_folder, query):
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(query(spark, small_folder))
    assert not re.search("SinglePartition|Cartesian|Broadcast|EvalPython", plan)


def test_history_features_use_one_shuffle_and_prune_columns(spark, small_folder):
    plan = executed_plan(history.carry_history_to_new_charges(spark, small_folder))
    assert (
        plan.count(" Exchange ") == plan.count("Window ") == plan.count("LeftSemi") == 1
    )
    assert S.BUREAU_GRADE not in plan


def test_both_enrichment_joins_split_skewed_partitions(spark):
    customer = when(col("id") < 100_000, 0).otherwise(col("id")).alias(S.CUSTOMER)
    id_columns = col("id").alias(S.ROW_ID), customer
    cohort = sign("id").cast("string").alias(S.COHORT)
    charges_df = spark.range(0, 300_000, 1, 24).select(*id_columns, cohort)
    profiles_df = charges_df.filter("row_id >= 99999")
    skew_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        joined_df = enrich(charges_df, profiles_df.drop(S.COHORT), profiles_df)
        plan = executed_plan(joined_df.agg(*map(F.sum, S.JOINED_KEY)))
    assert plan.count("skew=true") == 2


def test_many_to_many_join_key_is_distributed_across_tasks(spark):
    def make_df(n_rows, n_null_keys):
        customer = when(col("id") >= n_null_keys, col("id")).alias(S.CUSTOMER)
        return spark.range(n_rows).select(col("id").alias(S.ROW_ID), customer)

    cohort = {S.COHORT: lit("2024-01")}
    inputs = (
        make_df(300, 200).withColumns(cohort),
        make_df(250, 6),
        make_df(280, 8).withColumns(cohort),
    )
    expected = enrich(*inputs).collect()
    join_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        JOINED_ROWS_SETTING: 50,
    }
    with settings(spark, NO_BROADCAST_CONF | join_conf):
        actual = enrich(*inputs).withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    task_sizes = Counter(row.task for row in actual if row[S.CUSTOMER] is None)
    assert (
        task_sizes.total() == 200 * 6 * 8
        and max(task_sizes.values()) < 0.3 * task_sizes.total()
    )


@pytest.mark.parametrize("join", [join_customers, billed_customers])
@pytest.mark.parametrize("rows_per_task", [1, 40])
def test_hot_key_in_customer_master_is_distributed_across_tasks(
    spark, join, rows_per_task
):
    def make_df(customers):
        return spark.createDataFrame(
            enumerate(customers), f"{S.ROW_ID} long, {S.CUSTOMER} long"
        )

    # Customer 1 has too few records to fill all of its salt buckets; customer 2 has no charges.
    master_df = make_df([*[None] * 600, *[1] * 5, *[2] * 200, *range(3, 1000)])
    charges_df = make_df([None, None, 1, 1, 3, 4, -1])
    expected = join(charges_df, master_df).collect()
    join_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(
        spark, NO_BROADCAST_CONF | join_conf | {JOINED_ROWS_SETTING: rows_per_task}
    ):
        actual = (
            join(charges_df, master_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    task_master_rows = {
        (row.task, row[S.MASTER_ROW]) for row in actual if row[S.CUSTOMER] is None
    }
    assert max(Counter(task for task, _ in task_master_rows).values()) < 0.4 * 600


def test_sketches_merge_in_groups_and_preserve_scan_parallelism(spark):
    df = spark.range(0, 400_000, 1, 40).selectExpr(
        "double(id) amount", "double(null) rate"
    )
    quantiles_df = column_quantiles(df, ["amount", "rate"], [0.25, 0.5])
    plan = executed_plan(quantiles_df)
    assert "hashpartitioning(_merge_group" in plan and "Coalesce " not in plan
    amount, rate = quantiles_df.collect()
    assert amount.n_values == 400_000 and rate == ("rate", 0, None)
    assert amount.quantiles == pytest.approx([100_000, 200_000], abs=400)


def test_only_high_cardinality_column_is_encoded_with_join(spark):
    df = spark.range(300).selectExpr(
        "string(id) praca", "string(id % 3) segmento", "'x' tipo"
    )
    matrix = FeatureSpace.of({S.PAST: list_features(df)}).project(df)
    assert executed_plan(matrix).count("Join") == 1
    assert {row.segmento_index for row in matrix.collect()} == {301, 302, 303}


def test_standings_drop_old_charges_before_shuffle(spark, small_folder):
    plan = executed_plan(customer_standings(labelled_past(spark, small_folder)))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_staging_tables_are_written_to_shared_folder(spark):
    [file] = stage(spark.range(0, 1, 1, 1), "probe").inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
