"""Tests for joins and history features against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from tardygrade import schema as S
from tardygrade.operators import features
from tardygrade.operators.charges import join_customers, split_by_origin, union_charges
from tardygrade.operators.encoding import numeric_columns, categorical_columns
from tardygrade.operators.history import with_history
from tardygrade.operators.standings import customer_standings
from tardygrade.plans.portfolio import Portfolio
from tests.helpers import assert_same_rows

CHARGE_SCHEMA = (
    "row_id bigint, id_cliente bigint, safra_ref string, valor_a_pagar double"
)


@pytest.fixture(scope="module")
def past(spark):
    rows = [
        (1, 1, "2021-01", 100.0, 0),
        (2, 1, "2021-01", 200.0, 1),
        (3, 1, "2021-02", None, 0),
        (4, 1, "2021-07", 400.0, 0),
        (5, 1, "2021-08", 500.0, 1),
        (6, 2, "2021-01", 50.0, 1),
        (7, None, "2021-01", 10.0, 1),
        (8, None, "2021-02", 10.0, 1),
    ]
    return spark.createDataFrame(rows, f"{CHARGE_SCHEMA}, inadimplente int")


@pytest.fixture(scope="module")
def new(spark):
    return spark.createDataFrame(
        [(1, 1, "2021-08", 1.0), (2, 1, "2021-09", 2.0)], CHARGE_SCHEMA
    )


@pytest.fixture(scope="module")
def portfolio(spark, awkward_folder):
    return Portfolio.open(spark, awkward_folder)


def test_history_counts_charges_not_months(past):
    history_df = with_history(
        past, previous={"last": S.AMOUNT}, means={"mean": S.AMOUNT}, count_defaults=True
    )
    rates = features.prior_default_rate(), features.prior_default_rate(smoothing=1)
    actual_df = history_df.select(
        S.ROW_ID, "last", "mean", S.PRIOR_DEFAULTS, S.PRIOR_CHARGES, *rates
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (1, None, None, None, 0, None, None),
            (2, 100.0, 100.0, 0, 1, 0.0, 0.0),
            (3, 200.0, 150.0, 1, 2, 1 / 2, 1 / 3),
            (4, None, 150.0, 1, 3, 1 / 3, 1 / 4),
            (5, 400.0, 300.0, 1, 4, 1 / 4, 1 / 5),
            (6, None, None, None, 0, None, None),
            (7, None, None, None, None, None, None),
            (8, None, None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "placeholder, second",
    [(None, (2, None, 2 / 6)), (-1, (2, -1, 1 / 7))],
    ids=["none", "-1"],
)
def test_placeholder_label_is_included_in_history_of_later_charges(
    past, new, placeholder, second
):
    combined_df = union_charges(past, new, placeholder)
    history_df = with_history(combined_df, previous={"p": S.LABEL}, count_defaults=True)
    _, scoring_df = split_by_origin(history_df)
    actual_df = scoring_df.select(
        S.ROW_ID, "p", features.prior_default_rate(smoothing=1)
    )
    assert_same_rows(actual_df.collect(), [(1, 1, 2 / 6), second])


def test_union_and_split_by_origin_round_trip(past, new):
    for actual_df, original_df in zip(
        split_by_origin(union_charges(past, new, -1)), (past, new)
    ):
        assert actual_df.columns == original_df.columns
        assert_same_rows(actual_df.collect(), original_df.collect())


def test_join_adds_suffixes_to_overlapping_columns(spark):
    schema = "row_id bigint, id_cliente bigint, taxa double, dominio_email string, canal string"
    charges_df = spark.createDataFrame([(1, None, 1.0, "charge", "charge")], schema)
    customers_df = spark.createDataFrame([(9, None, 2.0, "master", "master")], schema)
    assert join_customers(charges_df, customers_df).first().asDict() == {
        "row_id": 1,
        "master_row": 9,
        "id_cliente": None,
        "taxa": 1.0,
        "taxa_y": 2.0,
        "dominio_email_x": "charge",
        "dominio_email": "master",
        "canal_x": "charge",
        "canal_y": "master",
    }


def test_model_columns_match_declared_features(portfolio):
    feature_sets = {
        features.MAIN_NUMERIC_FEATURES: features.main_features(portfolio.joined_new()),
        features.MAIN_NUMERIC_FEATURES
        + features.MAIN_LABEL_HISTORY: features.main_features(portfolio.joined_past()),
        features.EXTENDED_NUMERIC_FEATURES: features.extended_features(
            portfolio.joined_stack(-1)
        ),
    }
    for expected_numeric, features_df in feature_sets.items():
        model_input_df = features.select_model_columns(features_df)
        assert sorted(numeric_columns(model_input_df)) == sorted(expected_numeric)
        assert sorted(categorical_columns(model_input_df)) == [
            S.AREA,
            S.SEGMENT,
            S.EMAIL_CLASS,
        ]


def test_undeclared_date_column_is_converted_to_days_before_due_date(spark):
    df = spark.createDataFrame(
        [(date(2024, 3, 1), date(2024, 2, 1))], [S.DUE_DATE, "data_visita"]
    )
    assert features.select_model_columns(df).first().asDict() == {"data_visita": 29}


@pytest.mark.parametrize("build", [features.main_features, features.extended_features])
def test_no_target_leakage_into_current_or_earlier_rows(portfolio, build):
    joined_df = portfolio.joined_past()
    first_row = (
        joined_df.filter("id_cliente = 7 AND safra_ref = '2023-05'")
        .orderBy(*S.JOINED_KEY)
        .first()
    )
    on_or_after_cutoff = col(S.COHORT) >= "2023-05"
    perturbed_df = joined_df.withColumns(
        {
            name: when(~on_or_after_cutoff, col(name)).otherwise(1)
            for name in (S.LABEL, S.DAYS_LATE)
        }
    )
    is_first = array(*S.JOINED_KEY) == lit([first_row[name] for name in S.JOINED_KEY])
    before, after = (
        features.select_model_columns(build(df))
        .filter(~on_or_after_cutoff | is_first)
        .drop(S.LABEL)
        .collect()
        for df in (joined_df, perturbed_df)
    )
    assert_same_rows(after, before)


def test_features_from_standings_match_window_features(spark, portfolio):
    row_number = F.row_number().over(
        Window.partitionBy(S.CUSTOMER).orderBy(*S.JOINED_KEY)
    )
    next_charges_df = (
        portfolio.joined_new()
        .withColumns({"n": row_number, S.COHORT: lit(None).cast("string")})
        .filter("n = 1")
    )
    past_df = portfolio.joined_past()
    _, expected_df = split_by_origin(
        features.main_features(union_charges(past_df, next_charges_df))
    )
    actual_df = features.main_features_from_standings(
        next_charges_df, customer_standings(past_df)
    )
    columns = (
        *S.JOINED_KEY,
        *features.MAIN_NUMERIC_FEATURES,
        *features.MAIN_LABEL_HISTORY,
    )
    actual, expected = (
        set(df.select(*columns).collect()) for df in (actual_df, expected_df)
    )
    assert actual == expected
