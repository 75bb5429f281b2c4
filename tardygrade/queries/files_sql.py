"""DuckDB reference SQL for ``tardygrade.queries.files``."""

from tardygrade.queries.inputs_sql import finite

_NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"
_FIELD_PATTERN = """("(?:[^"]|"")*"|[^";][^;]*|);"""
_UNQUOTE_EXPR = """CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END"""
_CHARGE_NUMERIC_COLUMNS = "'VALOR_A_PAGAR', 'TAXA', 'NOTA_BUREAU'"


def _is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"


def _is_integer(expr: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


def _field_by_name(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


def _with_records(numeric_columns: str) -> str:
    return f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ';', '(?:{_FIELD_PATTERN})+') THEN
        [{_UNQUOTE_EXPR} FOR f IN regexp_extract_all(line_text || ';', '{_FIELD_PATTERN}', 1)] END AS fields
    FROM input_lines),
headers AS (
    SELECT dataset, file_name, coalesce(fields, string_split(line_text, ';')) AS names
    FROM split WHERE line_no = 1),
records AS (
    SELECT s.*, names, [CASE WHEN f NOT IN {_NULL_TOKENS} THEN f END FOR f IN fields] AS cells
    FROM split s JOIN headers USING (file_name) WHERE line_no <> 1 AND line_text <> ''),
entries AS (
    SELECT dataset, file_name, line_no, unnest(names) AS column_name, unnest(cells) AS cell,
        generate_subscripts(names, 1) AS position
    FROM records WHERE len(cells) <= len(names)),
mistyped AS (
    SELECT file_name, line_no, arg_min(column_name, position) AS column_name
    FROM entries WHERE cell IS NOT NULL AND NOT CASE
        WHEN column_name = 'ID_CLIENTE' THEN {_is_integer("cell")}
        WHEN starts_with(column_name, 'DATA_') THEN cell NOT LIKE '0000%'
            AND regexp_full_match(cell, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND TRY_CAST(cell AS DATE) IS NOT NULL
        WHEN column_name IN ({numeric_columns}) THEN {_is_number("cell")}
        ELSE true END
    GROUP BY file_name, line_no),
checked AS (
    SELECT *, CASE WHEN cells IS NULL THEN 'broken_quoting'
        WHEN len(cells) > len(names) THEN 'surplus_fields'
        WHEN column_name IS NOT NULL THEN 'wrong_type' END AS reason
    FROM records LEFT JOIN mistyped USING (file_name, line_no))
"""


_WITH_RECORDS = _with_records(
    f"{_CHARGE_NUMERIC_COLUMNS}, 'RENDA_MES_ANTERIOR', 'NO_FUNCIONARIOS'"
)

LOAD_INPUT_FILES = f"""{_WITH_RECORDS}
SELECT file_name, h.dataset, len(h.names)::INT AS n_columns,
    count(line_no) - count(reason) AS n_loaded, count(reason) AS n_rejected,
    coalesce(sum(len(h.names) - list_count(cells)) FILTER (reason IS NULL), 0)::BIGINT
        AS n_null_cells
FROM headers h LEFT JOIN checked USING (file_name) GROUP BY file_name, h.dataset, h.names
"""

READ_CHARGE_FILES = f"""{_with_records(_CHARGE_NUMERIC_COLUMNS)}
SELECT file_name, line_no, dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) AS row_id,
    TRY_CAST({_field_by_name("ID_CLIENTE")} AS BIGINT) AS id_cliente, {_field_by_name("SAFRA_REF")} AS safra_ref,
    TRY_CAST({_field_by_name("DATA_EMISSAO_DOCUMENTO")} AS DATE) AS data_emissao_documento,
    TRY_CAST({_field_by_name("DATA_VENCIMENTO")} AS DATE) AS data_vencimento,
    TRY_CAST({_field_by_name("DATA_PAGAMENTO")} AS DATE) AS data_pagamento,
    TRY_CAST({_field_by_name("VALOR_A_PAGAR")} AS DOUBLE) AS valor_a_pagar,
    TRY_CAST({_field_by_name("TAXA")} AS DOUBLE) AS taxa,
    TRY_CAST({_field_by_name("NOTA_BUREAU")} AS DOUBLE) AS nota_bureau
FROM checked WHERE reason IS NULL AND dataset IN ('dev', 'teste')
"""

LIST_BAD_RECORDS = f"""{_WITH_RECORDS}
SELECT file_name, line_no, dataset, reason, column_name, line_text
FROM checked WHERE reason IS NOT NULL
"""

INFER_COLUMN_TYPES = f"""{_WITH_RECORDS},
named AS (
    SELECT dataset, column_name, count(DISTINCT file_name) AS n_files
    FROM (SELECT *, unnest(names) AS column_name FROM headers) GROUP BY dataset, column_name)
SELECT dataset, column_name,
    CASE WHEN count(cell) = 0 THEN 'double'
        WHEN count(cell) = count(*) FILTER ({_is_integer("cell")}) THEN 'bigint'
        WHEN count(cell) = count(*) FILTER ({_is_number("cell")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    n_files, count(cell) AS n_values, count(*) FILTER ({_is_number("cell")}) AS n_numbers,
    max(length(cell))::INT AS max_length
FROM named LEFT JOIN entries USING (dataset, column_name) GROUP BY dataset, column_name, n_files
"""

WRITE_SCORE_FILE = f"""
SELECT id_cliente, nullif(safra_ref, '') AS safra_ref,
    {finite("nota_bureau")} AS probabilidade_inadimplencia
FROM new_charges
"""

_WITH_SCORE_RECORDS = f"""
WITH submissions AS (SELECT DISTINCT submission FROM score_lines),
headers AS (SELECT *, string_split(line_text, ',') AS names FROM score_lines WHERE line_no = 1),
records AS (
    SELECT l.submission, names,
        [CASE WHEN f NOT IN {_NULL_TOKENS} THEN f END FOR f IN string_split(l.line_text, ',')] AS cells,
        {_field_by_name("ID_CLIENTE")} AS customer, {_field_by_name("SAFRA_REF")} AS safra_ref,
        {_field_by_name("PROBABILIDADE_INADIMPLENCIA")} AS given,
        CASE WHEN {_is_number("given")} THEN TRY_CAST(given AS DOUBLE) END AS probability,
        CASE WHEN {_is_integer("customer")} THEN TRY_CAST(customer AS BIGINT) END AS id_cliente
    FROM score_lines l JOIN headers USING (file_name) WHERE l.line_no <> 1 AND l.line_text <> '')
"""

VALIDATE_SCORE_FILES = f"""{_WITH_SCORE_RECORDS}
SELECT submission, count(cells) AS n_rows, (SELECT count(*) FROM new_charges) AS expected_rows,
    coalesce(sum(len(names) - list_count(cells[1:len(names)])), 0)::BIGINT AS missing_cells,
    min(probability) AS min_probability, max(probability) AS max_probability,
    submission NOT IN (
        SELECT submission FROM score_lines GROUP BY submission, file_name HAVING NOT bool_or(
            line_no = 1 AND line_text = 'ID_CLIENTE,SAFRA_REF,PROBABILIDADE_INADIMPLENCIA')
    ) AS columns_ok,
    count(cells) = (SELECT count(*) FROM new_charges) AS rows_ok,
    count(given) > 0 AND count(given) = count(*) FILTER (probability BETWEEN 0 AND 1) AS range_ok,
    missing_cells = 0 AS nulls_ok
FROM submissions LEFT JOIN records USING (submission) GROUP BY submission
"""

RECONCILE_SCORE_KEYS = f"""{_WITH_SCORE_RECORDS}
SELECT submission, id_cliente, safra_ref, count(*) FILTER (is_owed) AS n_expected,
    count(*) FILTER (NOT is_owed) AS n_scored
FROM (
    SELECT submission, id_cliente, safra_ref, false AS is_owed FROM records
    UNION ALL
    SELECT unnest((SELECT list(submission) FROM submissions)), id_cliente, safra_ref, true
    FROM new_charges)
GROUP BY submission, id_cliente, safra_ref HAVING n_expected <> n_scored
"""
