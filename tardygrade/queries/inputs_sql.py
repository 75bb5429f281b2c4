"""DuckDB SQL helpers and input CTEs shared by several queries."""


def finite(expression: str) -> str:
    """Return SQL for the expression's value, or null if it is NaN or infinite."""
    return f"CASE WHEN isfinite({expression}) THEN {expression} END"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null unless the result is finite."""
    return finite(f"({numerator}) / nullif({denominator}, 0)")


def _nullify_non_finite(table: str, *numeric_columns: str) -> str:
    replacements = ", ".join(f"{finite(name)} AS {name}" for name in numeric_columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


_CHARGE_NUMERIC_COLUMNS = ("valor_a_pagar", "taxa", "nota_bureau")

_LABEL_EXPRS = """(data_pagamento - data_vencimento)::INT AS dias_atraso,
    coalesce(data_pagamento - data_vencimento >= 5, false)::INT AS inadimplente"""

CHARGE_COLUMNS = """id_cliente, safra_ref, data_emissao_documento, data_vencimento, data_pagamento,
    valor_a_pagar, taxa, nota_bureau"""

EMAIL_CLASS = """CASE WHEN dominio_email IS NULL THEN 'outro'
    WHEN dominio_email IN ('gmail.com', 'hotmail.com', 'yahoo.com', 'outlook.com', 'live.com',
        'correio.example', 'webmail.example') THEN 'comum'
    ELSE 'corporativo' END"""

WITH_CHARGES = f"""
WITH past AS (SELECT *, {_LABEL_EXPRS} FROM {_nullify_non_finite("past_charges", *_CHARGE_NUMERIC_COLUMNS)}),
new AS {_nullify_non_finite("new_charges", *_CHARGE_NUMERIC_COLUMNS)},
profiles AS {_nullify_non_finite("monthly_profiles", "renda_mes_anterior", "no_funcionarios")},
stacked AS (
    SELECT 'past' AS origin, * FROM past
    UNION ALL BY NAME SELECT 'new' AS origin, *, -1 AS inadimplente FROM new),
with_master AS (
    SELECT s.*, m.row_id AS master_row, m.* EXCLUDE (row_id, id_cliente),
        {EMAIL_CLASS} AS tipo_dominio_email,
        (data_vencimento - data_emissao_documento)::INT AS prazo_cobranca,
        (data_vencimento - data_cadastro)::INT AS dias_desde_cadastro,
        month(data_vencimento)::INT AS mes_vencimento,
        (isodow(data_vencimento) - 1)::INT AS dia_semana_vencimento
    FROM stacked s LEFT JOIN customer_master m ON s.id_cliente IS NOT DISTINCT FROM m.id_cliente),
with_profile AS (
    SELECT s.*, p.row_id AS profile_row, renda_mes_anterior, no_funcionarios,
        {ratio("renda_mes_anterior", "no_funcionarios + 1")} AS renda_por_funcionario,
        {ratio("valor_a_pagar", "renda_mes_anterior + 1")} AS valor_pagar_sobre_renda
    FROM stacked s LEFT JOIN profiles p ON s.id_cliente IS NOT DISTINCT FROM p.id_cliente
        AND s.safra_ref IS NOT DISTINCT FROM p.safra_ref),
joined AS (
    SELECT m.*, profile_row, renda_mes_anterior, no_funcionarios, renda_por_funcionario,
        valor_pagar_sobre_renda
    FROM with_master m JOIN with_profile USING (origin, row_id))
"""

WITH_REVISIONS = f"""{WITH_CHARGES},
winners AS (
    SELECT *, {_LABEL_EXPRS} FROM {_nullify_non_finite("charge_revisions", *_CHARGE_NUMERIC_COLUMNS)}
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY revisado_em DESC NULLS LAST, revision_id DESC) = 1),
revised AS (
    SELECT * FROM past ANTI JOIN winners USING (row_id) UNION ALL BY NAME SELECT * FROM winners)
"""
