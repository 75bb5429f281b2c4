"""Check queries against hand-calculated results for a synthetic portfolio of five past charges."""

import math
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest

from tardygrade import schema as S
from tardygrade.plans.matrices import build_training_matrix
from tardygrade.plans.portfolio import Portfolio
from tardygrade.queries.catalog import all_queries
from tardygrade.queries.matrices import open_schema_matrix
from tardygrade.rules import Rules
from tests import awkward_tables
from tests.helpers import assert_same_rows

JAN = "2024-01"
FEB = "2024-02"
MAY = "2024-05"
JUN = "2024-06"


def day(month, day_of_month):
    return date(2024, month, day_of_month)


def table(columns, *rows):
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])


def lines(kind, files):
    rows = (
        (file_stem, f"{file_stem}.csv", line_no, line_text)
        for file_stem, file_lines in files.items()
        for line_no, line_text in enumerate(file_lines, 1)
    )
    return table([kind, "file_name", "line_no", "line_text"], *rows)


CHARGE_COLUMNS = [S.ROW_ID, *S.CHARGE_TYPES]
# Charges 1 and 4 are defaults, at 5 and 10 days late. Charge 3 is unpaid.
PAST_CHARGE_ROWS = [
    (1, 1, JAN, day(1, 1), day(1, 15), day(1, 20), 100.0, 1.0, 0.9),
    (2, 1, FEB, day(1, 20), day(2, 18), day(2, 22), 300.0, math.nan, 0.4),
    (3, 1, MAY, day(5, 1), day(5, 15), None, 50.0, 3.0, 0.2),
    (4, 2, JAN, day(1, 2), day(1, 16), day(1, 26), 70.0, 2.0, 0.5),
    (5, None, JAN, day(1, 3), day(1, 17), day(1, 17), None, 2.0, 0.5),
]
NEW_CHARGE_ROWS = [
    (1, 1, JUN, day(6, 1), day(6, 15), None, 10.0, 1.0, 0.5),
    (2, 1, JUN, day(6, 1), day(6, 10), None, 30.0, None, 0.1),
    (3, 3, JUN, day(6, 1), day(6, 20), None, 60.0, 3.0, 0.7),
]
# The revision marks charge 1 as paid on time and is delivered twice.
REVISION_ROW = (
    7,
    datetime(2025, 5, 1, tzinfo=timezone.utc),
    *PAST_CHARGE_ROWS[0][:5],
    day(1, 15),
    *PAST_CHARGE_ROWS[0][6:],
)
TABLES = {
    S.PAST_CHARGES: table(CHARGE_COLUMNS, *PAST_CHARGE_ROWS),
    S.NEW_CHARGES: table(CHARGE_COLUMNS, *NEW_CHARGE_ROWS).drop_columns(S.PAYMENT_DATE),
    S.CUSTOMER_MASTER: table(
        [S.ROW_ID, *S.DECLARED_TYPES[S.CUSTOMER_MASTER]],
        (1, 1, day(1, 1), "gmail.com"),
        (2, 2, day(1, 1), "firma.example"),
        (3, 2, day(1, 6), None),
    ),
    S.MONTHLY_PROFILES: table(
        [S.ROW_ID, *S.DECLARED_TYPES[S.MONTHLY_PROFILES]], (1, 1, JAN, 900.0, 2.0)
    ),
    S.CHARGE_REVISIONS: table(
        [S.REVISION_ID, S.REVISED_AT, *CHARGE_COLUMNS], REVISION_ROW, REVISION_ROW
    ),
    S.SCORE_LINES: lines(
        "submission",
        {
            "a": [
                "ID_CLIENTE,SAFRA_REF,PROBABILIDADE_INADIMPLENCIA",
                f"1,{JUN},0.1",
                f"4,{JUN},0.2",
            ]
        },
    ),
    S.INPUT_LINES: lines(
        "dataset",
        {
            "cadastral": ["ID_CLIENTE;INADIMPLENTE", "1;1"],
            "info": ["ID_CLIENTE;VAZIA"],
            "dev": ["ID_CLIENTE;PAGAMENTOS_TOTAIS", "1;12", "1;NA", "1;2.5"],
            "teste": ["CANAL", "7", "loja"],
        },
    ),
}

EXPECTED = {
    "class_distribution": [(0, 3, 0.6), (1, 2, 0.4)],
    "sort_panel": [
        (*row[:3], position) for position, row in enumerate(PAST_CHARGE_ROWS, 1)
    ],
    "cohort_summary": [
        (JAN, 1, 3, 2, 2, 0, 2 / 3),
        (FEB, 2, 1, 1, 0, 0, 0.0),
        (MAY, 3, 1, 1, 0, 1, 0.0),
    ],
    "join_fan_out_audit": [
        ("past", JAN, 3, 1, 1, 2, 0, 4),
        ("past", FEB, 1, 0, 0, 1, 0, 1),
        ("past", MAY, 1, 0, 0, 1, 0, 1),
        ("new", JUN, 3, 1, 0, 3, 0, 3),
    ],
    # 15 January 2024 was a Monday, and 18 February a Sunday.
    "date_features": [
        (1, 1, 14, 14, 1, 0),
        (2, 1, 29, 48, 2, 6),
        (3, 1, 14, 135, 5, 2),
        (4, 2, 14, 15, 1, 1),
        (4, 3, 14, 10, 1, 1),
        (5, None, 14, None, 1, 2),
    ],
    # Charge 2 is issued the day charge 1 is paid; only strictly earlier payments count.
    "known_default_history": [
        *(("past", row_id, 0, 0, None) for row_id in (1, 2, 4, 5)),
        ("past", 3, 2, 1, 0.5),
        ("new", 1, 2, 1, 0.5),
        ("new", 2, 2, 1, 0.5),
        ("new", 3, 0, 0, None),
    ],
    "trailing_calendar_means": [
        (1, JAN, 0, None, None),
        (1, FEB, 1, 100.0, 1.0),
        (1, MAY, 1, 300.0, None),
        (2, JAN, 0, None, None),
    ],
    "refresh_default_history": [(1, 1, 0, 0, 0), (2, 1, 0, 1, 0), (3, 1, 0, 2, 0)],
    "merge_charge_revisions": [
        (1, 7, *REVISION_ROW[3:], 0),
        *((row[0], None, *row[1:], int(row[0] == 4)) for row in PAST_CHARGE_ROWS[2:]),
        (2, None, *PAST_CHARGE_ROWS[1][1:7], None, 0.4, 0),
    ],
    "reconcile_score_keys": [
        ("a", 1, JUN, 2, 1),
        ("a", 3, JUN, 1, 0),
        ("a", 4, JUN, 0, 1),
    ],
    "auc_by_cohort": [
        (JAN, 2, 1, 0.75, 0.75),
        (FEB, 0, 1, None, 0.75),
        (MAY, 0, 1, None, 0.75),
    ],
    "infer_column_types": [
        ("cadastral", "ID_CLIENTE", "bigint", 1, 1, 1, 1),
        ("cadastral", "INADIMPLENTE", "bigint", 1, 1, 1, 1),
        ("info", "ID_CLIENTE", "double", 1, 0, 0, None),
        ("info", "VAZIA", "double", 1, 0, 0, None),
        ("dev", "ID_CLIENTE", "bigint", 1, 3, 3, 1),
        ("dev", "PAGAMENTOS_TOTAIS", "double", 1, 2, 2, 3),
        ("teste", "CANAL", "string", 1, 2, 1, 4),
    ],
    "customers_to_contact": [
        (JUN, 3, 1, 1, 1, 0.7, 60.0, day(6, 20)),
        (JUN, 1, 2, 2, 1, 0.5, 10.0, day(6, 15)),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(all_queries()[name](spark, folder).collect(), EXPECTED[name])


def test_nulls_and_nan_count_as_missing(spark, folder):
    profile = {
        row[:2]: row[2:]
        for row in all_queries()["null_profile"](spark, folder).collect()
    }
    assert len(profile) == 4 + 5 + 9 + 8
    assert profile[S.PAST_CHARGES, S.RATE] == ("number", 5, 9, 1)
    assert profile[S.PAST_CHARGES, S.PAYMENT_DATE] == ("date", 5, 9, 1)
    assert profile[S.NEW_CHARGES, S.COHORT] == ("text", 3, 8, 0)


def test_drift_for_numeric_missing_history_and_indicator_features(spark, folder):
    drift = {
        row[0]: row[1:]
        for row in all_queries()["feature_drift"](spark, folder).collect()
    }
    # Charge 4 joins to two master records. Past rates are 1, 2, 2, 2, 2, 3; new rates are 1, 2, 3.
    assert drift[S.RATE] == pytest.approx((6, 3, 1, 1, 2, 2, 1 / 6))
    # Charges 2, 3 and 4 (second row) have previous labels 1, 0 and 1, so nulls are imputed as 1.
    assert drift[S.PREVIOUS_LABEL] == pytest.approx((6, 3, 3, 0, 5 / 6, 0, 5 / 6))
    assert drift[S.INCOME] == (6, 0, 5, 0, 900, None, None)
    assert drift["tipo_dominio_email_corporativo"] == pytest.approx(
        (6, 3, 0, 0, 1 / 6, 0, 1 / 6)
    )


def test_raw_column_with_derived_name_is_kept_as_feature_but_label_is_excluded(
    spark, folder
):
    cells = open_schema_matrix(spark, folder).filter("origin = 'past'").collect()
    values = [
        cell.feature_value
        for cell in cells
        if cell.feature_name == "pagamentos_totais_2"
    ]
    assert sorted(values) == [2.5, 7.25, 12]
    assert not [cell for cell in cells if cell.feature_name.startswith(S.LABEL)]


def test_training_matrix_uses_custom_rules_and_extra_columns(spark, folder):
    portfolio = Portfolio.open(spark, folder, rules=Rules(4, ["firma.example"]))
    past_df = portfolio.tables[S.PAST_CHARGES].selectExpr(
        "*", f"-row_id AS {S.DUE_MONTH.upper()}"
    )
    matrix_df, _ = build_training_matrix(portfolio.with_table(S.PAST_CHARGES, past_df))
    columns = (S.LABEL, S.EMAIL_CLASS, S.DUE_MONTH, f"{S.DUE_MONTH}_2")
    actual_df = matrix_df.filter("row_id = 2 OR master_row = 2").select(*columns)
    assert sorted(actual_df.collect()) == [
        (1, "comum", 1, -4),
        (1, "corporativo", 2, -2),
    ]
