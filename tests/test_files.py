"""Tests for ingesting raw CSV directories and for writing and validating score files.

All file contents are synthetic, and some are deliberately malformed.
"""

import csv
import math
from datetime import date, datetime

import pytest

from tardygrade import schema as S
from tardygrade.errors import InputError
from tardygrade.plans.ingest import (
    MAX_COLUMNS_SETTING,
    StagedInput,
    label_charge_files,
    ingest_input_lines,
)
from tardygrade.plans.portfolio import Portfolio
from tardygrade.rules import Rules
from tardygrade.sources.records import column_names, read_input_lines
from tardygrade.sources.tables import read_table
from tests import awkward_tables
from tests.helpers import settings

CHARGE_HEADER = (
    "ID_CLIENTE;SAFRA_REF;DATA_EMISSAO_DOCUMENTO;DATA_VENCIMENTO;VALOR_A_PAGAR;TAXA"
)
FILES = {
    "base_cadastral.csv": "﻿ID_CLIENTE;DATA_CADASTRO;DOMINIO_EMAIL;FILIAIS\r\n1;NA;a.example;3",
    "base_info.csv": "ID_CLIENTE;SAFRA_REF;RENDA_MES_ANTERIOR;NO_FUNCIONARIOS\n",
    "dev_2.csv": f'{CHARGE_HEADER};DATA_PAGAMENTO;CANAL\n3;2024-01;;2024-01-31;"5";1;;7\n4;x;;;1,5\n',
    "dev_10.csv": "SAFRA_REF;ID_CLIENTE\n2024-02;1\n\n2024-01;2\n",
    "base_pagamentos_teste.csv": f'{CHARGE_HEADER};CANAL\n1;2024-03;;;;;"a;b"\n\n2\n',
    "devices.csv": "not;an;input\n",
}


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for name, text in FILES.items():
        (input_dir / name).write_bytes(text.encode())
    return input_dir


def test_ingest_matches_columns_by_name_and_overwrites_on_rerun(spark, inbox, tmp_path):
    output = str(tmp_path / "tables")
    for _ in range(2):
        report_df = ingest_input_lines(read_input_lines(spark, str(inbox)), output)
    assert {row.file_name.split("/")[-1]: row[2:] for row in report_df.collect()} == {
        "base_cadastral.csv": (4, 1, 0, 1),
        "base_info.csv": (4, 0, 0, 0),
        "dev_2.csv": (8, 1, 1, 2),
        "dev_10.csv": (2, 2, 0, 0),
        "base_pagamentos_teste.csv": (7, 2, 0, 10),
    }
    assert read_table(spark, output, "file_report").count() == 5
    past_df = read_table(spark, output, S.PAST_CHARGES)
    assert sorted(
        past_df.select(S.ROW_ID, S.CUSTOMER, S.DUE_DATE, S.AMOUNT, "canal").collect()
    ) == [
        (1, 1, None, None, None),
        (2, 2, None, None, None),
        (3, 3, date(2024, 1, 31), 5.0, "7"),
    ]
    assert read_table(spark, output, S.CUSTOMER_MASTER).collect() == [
        (1, 1, None, "a.example", 3)
    ]
    assert read_table(spark, output, S.MONTHLY_PROFILES).count() == 0
    [rejected] = read_table(spark, output, "rejected_records").collect()
    assert rejected[1:] == (3, "dev", "wrong_type", "VALOR_A_PAGAR", "4;x;;;1,5")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "dev.csv").write_text("".join(f"{n}\n" for n in range(1, 20_001)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 7000}):
        lines_df = read_input_lines(spark, str(tmp_path), ["dev"])
    assert sorted(lines_df.select("line_no", "line_text").collect()) == [
        (n, str(n)) for n in range(1, 20_001)
    ]


def test_strict_mode_reports_first_invalid_record(spark, inbox):
    with pytest.raises(InputError, match="dev_2.csv:3: wrong_type in VALOR_A_PAGAR"):
        Portfolio.open(spark, str(inbox))


def test_wrong_delimiter_is_reported(spark, inbox):
    (inbox / "base_info.csv").write_text(FILES["base_info.csv"].replace(";", ","))
    with pytest.raises(InputError, match="Unreadable input info.*semicolons"):
        Portfolio.open(spark, str(inbox), strict=False)


def test_missing_input_is_reported(spark, tmp_path, awkward_folder):
    with pytest.raises(InputError, match="Missing input cadastral"):
        Portfolio.open(spark, str(tmp_path))
    spark.range(1).write.parquet(str(tmp_path / "customer_master.parquet"))
    with pytest.raises(InputError, match="Missing input monthly_profiles"):
        Portfolio.open(spark, str(tmp_path))
    with pytest.raises(InputError, match="Missing input teste"):
        StagedInput.parse(
            read_table(spark, awkward_folder, S.INPUT_LINES).filter(
                "dataset <> 'teste'"
            )
        )


def test_unreadable_table_is_reported(spark, tmp_path):
    tables = awkward_tables.build()
    tables[S.PAST_CHARGES] = tables[S.PAST_CHARGES].drop_columns(S.ROW_ID)
    with pytest.raises(
        InputError, match="Unreadable input past_charges: no column row_id"
    ):
        Portfolio.open(spark, awkward_tables.write(tmp_path, tables))
    (tmp_path / "new_charges.parquet").write_text("this is not Parquet")
    with pytest.raises(InputError, match="Unreadable input new_charges"):
        Portfolio.open(spark, str(tmp_path))


def test_headers_are_normalised_to_unique_column_names():
    headers = ["TAXA", "taxa", "CANAL", "Canal", "ROW_ID", "N.F.", ""]
    names = column_names(headers)
    expected = ["taxa", "taxa_2", "canal", "canal_2", "row_id_2", "n_f", "unnamed"]
    assert [names[header] for header in headers] == expected


@pytest.fixture
def scores(spark):
    rows = [
        (1, None, "2025-01", 0.5),
        (5, 2**63 - 1, ' a,"b" ', 0.1 + 0.2),
        (4, 1, None, 5e-324),
        (3, 1, "2025-01", math.nan),
        (2, 1, "2025-01", 1.0),
        (6, 1, "", 0.0),
    ]
    return spark.createDataFrame(rows, [S.ROW_ID, S.CUSTOMER, S.COHORT, S.PROBABILITY])


def test_max_columns_is_configurable(spark, inbox):
    lines_df = read_input_lines(spark, str(inbox), ["dev"])
    with settings(spark, {MAX_COLUMNS_SETTING: 7}), pytest.raises(
        InputError, match="maxColumns"
    ):
        StagedInput.parse(lines_df, ["dev"])
    with settings(spark, {MAX_COLUMNS_SETTING: 8}):
        assert len(StagedInput.parse(lines_df, ["dev"]).slots) == 8


def test_parses_custom_timestamp_format_and_null_tokens(spark, tmp_path):
    # Berlin has a DST gap from 02:00 to 03:00 on 31 March 2024.
    (tmp_path / "dev.csv").write_text(
        "DATA_VENCIMENTO;DATA_PAGAMENTO;TAXA\n"
        "31/03/2024 02:30;05/04/2024 02:30;1\n"
        "01/01/2024 01:00;06/01/2024 00:00;#N/A\n"
        "01/01/2024 01:00;01/01/2024 00:00;NA\n"
        "01/01/2024 01:00;#N/A;2\n"
        "31/02/2024 01:00;;3\n"
    )
    rules = Rules(date_format="dd/MM/yyyy HH:mm", missing_tokens=["#N/A"])
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        labelled_df = label_charge_files(spark, str(tmp_path), rules, strict=False)
        rows = (
            labelled_df.orderBy(S.ROW_ID)
            .select(S.RATE, S.DAYS_LATE, S.LABEL, S.DUE_DATE)
            .collect()
        )
    assert [row[:3] for row in rows] == [
        (1, 5, 1),
        (None, 4, 0),
        (None, -1, 0),
        (2, None, 0),
    ]
    assert rows[0][3] == datetime(2024, 3, 31, 2, 30)
    with pytest.raises(InputError, match="dev.csv:2: wrong_type in DATA_VENCIMENTO"):
        label_charge_files(spark, str(tmp_path))
