"""A small portfolio covering the edge cases that the input formats allow.

All data is synthetic, and the raw lines are intentionally corrupted.
"""

import math
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

SKEWED_CUSTOMER_ID = 7

_CUSTOMERS = [None, 0, -5, 2**63 - 1, *range(1, 16)]
_MALFORMED_COHORTS = [
    None,
    "",
    "03/2023",
    "2023-13",
    "2023-01\n",
    '1,"2"',
    " 2023-02",
    "0\r\n1",
    "1\r",
]
_VALID_COHORTS = [
    "2022-11",
    "2022-12",
    "2023-01",
    "2023-02",
    "2023-05",
    "2024-01",
    "2024-02",
    "2024-03",
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    "nan",
    "a",
    "A",
    "a ",
    "a.b`c",
    "é",
    "é",
    "Ａ",
    "\U0001f600",
]
_DOMAINS = [None, "", "gmail.com", "GMAIL.COM", "correio.example", "firma.example"]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]

_RAW_VALUES = {
    "ID": (
        ["1", "2", "3", "+4", '"5"'],
        ["1.0", " 1", "9223372036854775808", "٣", "0x1"],
    ),
    "DATA": (
        ["2024-02-29", "2024-03-10", '"2024-03-20"'],
        ["2023-02-29", "2024-1-05", "2024-03-10 ", "0000-01-01", "10/03/2024"],
    ),
    "SAFRA": (
        ["2024-01", "2024-02", '"2024-03"'],
        [" 2024-01", '"a;""b"""', 'a"b', "1,2"],
    ),
    "NUMBER": (
        ["1", "2.5", "-.5", "7.", "1E3", '"3"'],
        ["1,5", "1d", "Infinity", "1e", ".", "2 "],
    ),
    "TEXT": (["loja", "Loja", '"x;y"', "\U0001f600é"], ['""""', "12", "NONE", " NA"]),
}
_RAW_NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", '""', '"NA"']
_RAW_MALFORMED_FIELDS = ['"open', '"a"b', '"', '"a""']
_CHARGE_HEADER = (
    "ID_CLIENTE SAFRA_REF DATA_EMISSAO_DOCUMENTO DATA_VENCIMENTO VALOR_A_PAGAR TAXA"
)
_RAW_HEADERS = {
    "cadastral": (
        "ID_CLIENTE DATA_CADASTRO DOMINIO_EMAIL SEGMENTO",
        "FILIAIS DATA_VISITA",
    ),
    "info": ("ID_CLIENTE SAFRA_REF RENDA_MES_ANTERIOR NO_FUNCIONARIOS", "CANAL"),
    "dev": (
        f"{_CHARGE_HEADER} DATA_PAGAMENTO NOTA_BUREAU",
        "CANAL Canal NO_FUNCIONARIOS",
    ),
    "teste": (f"{_CHARGE_HEADER} NOTA_BUREAU", "CANAL ROW_ID N.F."),
}
_RAW_TEXT_COLUMNS = {"DOMINIO_EMAIL", "SEGMENTO", "CANAL", "Canal", "N.F."}
_SCORE_HEADER = "ID_CLIENTE,SAFRA_REF,PROBABILIDADE_INADIMPLENCIA"


def build(seed=0):
    """Return the seven tables, keyed by name."""
    rng = random.Random(seed)
    past_charges = _with_row_ids(rng, [_charge(rng) for _ in range(500)])
    new_charges = _with_row_ids(rng, [_charge(rng) for _ in range(120)])
    master_records = [
        _random_master_record(rng, customer_id)
        for customer_id in [*_CUSTOMERS[:-3], None, SKEWED_CUSTOMER_ID, 3, 99]
    ]
    rows_by_table = {
        "customer_master": _with_row_ids(rng, master_records),
        "monthly_profiles": _with_row_ids(
            rng, [_random_profile(rng) for _ in range(160)]
        ),
        "past_charges": past_charges,
        "new_charges": [
            {**new_charges[0], "row_id": 10**15, "id_cliente": 99},
            *new_charges,
        ],
        "charge_revisions": _random_revisions(rng, past_charges),
        "input_lines": _random_input_lines(rng),
        "score_lines": _random_score_lines(rng),
    }
    tables = {
        name: pa.Table.from_pylist(rng.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }
    return tables | {
        "new_charges": tables["new_charges"].drop_columns("data_pagamento")
    }


def write(output_dir, tables):
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _number(rng, low, high, digits=2):
    return (
        rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < 0.2
        else round(rng.uniform(low, high), digits)
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _random_cohort(rng):
    return rng.choice(_MALFORMED_COHORTS if rng.random() < 0.15 else _VALID_COHORTS)


def _with_row_ids(rng, rows):
    ids = rng.sample(range(-300, 900), len(rows))
    return [{"row_id": row_id * 1009, **row} for row_id, row in zip(ids, rows)]


def _charge(rng):
    issue_date = date(2023, 1, 1) + timedelta(rng.randrange(90))
    due_date = issue_date + timedelta(rng.randrange(-4, 20))
    amount = _number(rng, -50, 900)
    # Large amounts tend to be paid late, which gives the model a signal to learn.
    delay_days = rng.randrange(3, 12) if (amount or 0) > 600 else rng.randrange(-6, 6)
    return {
        "id_cliente": (
            SKEWED_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(_CUSTOMERS)
        ),
        "safra_ref": _random_cohort(rng),
        "data_emissao_documento": _maybe_null(rng, issue_date),
        "data_vencimento": _maybe_null(rng, due_date),
        "data_pagamento": _maybe_null(rng, due_date + timedelta(delay_days)),
        "valor_a_pagar": amount,
        "taxa": _number(rng, 1, 4, 0),
        "nota_bureau": _number(rng, 0, 1, rng.choice([1, 12])),
    }


def _random_master_record(rng, customer_id):
    return {
        "id_cliente": customer_id,
        "data_cadastro": _maybe_null(
            rng, date(2022, 1, 1) + timedelta(rng.randrange(500))
        ),
        "dominio_email": rng.choice(_DOMAINS),
        "segmento": "only new" if customer_id == 99 else rng.choice(_EDGE_CASE_STRINGS),
        "praca": rng.choice(_EDGE_CASE_STRINGS),
    }


def _random_profile(rng):
    return {
        "id_cliente": rng.choice(_CUSTOMERS),
        "safra_ref": _random_cohort(rng),
        "renda_mes_anterior": _number(rng, 0, 9000),
        "no_funcionarios": _number(rng, 0, 9, 0),
    }


def _random_revisions(rng, charges):
    targets = [
        *rng.sample(charges, 25),
        {**charges[0], "row_id": 1},
        {**charges[1], "row_id": 2},
    ]
    revisions = []
    for revision_id in range(-10, 70):
        changes = dict(rng.sample(sorted(_charge(rng).items()), rng.randrange(4)))
        revised_at = rng.choice(
            [None, *(datetime(2025, 5, day, tzinfo=timezone.utc) for day in (1, 2))]
        )
        revisions.append(
            {
                "revision_id": revision_id,
                "revisado_em": revised_at,
                **rng.choice(targets),
                **changes,
            }
        )
    return revisions + rng.choices(revisions, k=25)


def _random_raw_field(rng, column):
    field_type = "TEXT" if column in _RAW_TEXT_COLUMNS else column.partition("_")[0]
    typical, edge_cases = _RAW_VALUES.get(field_type, _RAW_VALUES["NUMBER"])
    if column == "FILIAIS":
        typical = edge_cases = ["1", "2", "30"]
    return rng.choice(
        rng.choices(
            [typical, edge_cases, _RAW_NULL_TOKENS, _RAW_MALFORMED_FIELDS],
            [88, 4, 7, 1],
        )[0]
    )


def _to_line_records(source_col, source_name, file_name, lines, first=1):
    return [
        {
            source_col: source_name,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, first)
    ]


def _random_input_lines(rng):
    line_records = []
    for dataset, (base_cols, extra_cols) in _RAW_HEADERS.items():
        base_cols = base_cols.split()
        extra_cols = extra_cols.split()
        layouts = {
            "b": base_cols,
            "B": base_cols[::-1],
            "é": base_cols + extra_cols,
            "10": base_cols[:-1],
        }
        for suffix, columns in layouts.items():
            header = ";".join(
                f'"{name}"' if suffix == "B" else name for name in columns
            )
            n_records = 50 if dataset in ("dev", "teste") else 3
            records = [
                ";".join(_random_raw_field(rng, name) for name in columns)
                for _ in range(n_records)
            ]
            lines = [
                header,
                *records,
                "",
                header,
                records[0] + ";",
                records[1].partition(";")[0],
            ]
            line_records += _to_line_records(
                "dataset", dataset, f"{dataset}_{suffix}.csv", lines
            )
        line_records += _to_line_records(
            "dataset", dataset, f"{dataset}_bare.csv", ["ID_CLIENTE;VAZIA;VAZIA"]
        )
        line_records += _to_line_records(
            "dataset", dataset, f"{dataset}_headless.csv", ["1;2024-01"], first=2
        )
    return line_records


def _random_score_lines(rng):
    def make_records(*probabilities):
        customer_ids = [
            "1",
            "+2",
            "7",
            "",
            "x",
            "9223372036854775807",
            "9223372036854775808",
        ]
        cohorts = ["2023-01", "2023-02", "NA", '"2023-01"']
        return [
            f"{rng.choice(customer_ids)},{rng.choice(cohorts)},{p}"
            for p in probabilities
        ]

    files = {
        ("whole", "1"): [_SCORE_HEADER, *["7,2023-01,0", "7,2023-02,1e0"] * 60, ""],
        ("whole", "2"): [_SCORE_HEADER, "1,2024-01,.5"],
        ("bare", "1"): [_SCORE_HEADER],
        ("words", "1"): [
            _SCORE_HEADER,
            *make_records("0.2", "erro", " 0.3", "NaN"),
            _SCORE_HEADER,
        ],
        ("ragged", "1"): [_SCORE_HEADER, "7", *make_records("0.1,x,", "1.01", "-0.1")],
        ("empty", "1"): [_SCORE_HEADER, *make_records("", "NA")],
        ("swapped", "1"): [
            "SAFRA_REF,PROBABILIDADE_INADIMPLENCIA,ID_CLIENTE",
            "2023-01,0.4,7",
        ],
        ("swapped", "2"): [_SCORE_HEADER, *make_records("0.9")],
        ("lower", "1"): [_SCORE_HEADER.lower(), *make_records("0.9")],
    }
    line_records = _to_line_records(
        "submission", "headless", "headless.csv", make_records("0.5"), first=2
    )
    for (submission, part), lines in files.items():
        line_records += _to_line_records(
            "submission", submission, f"{submission}_{part}.csv", lines
        )
    return line_records
