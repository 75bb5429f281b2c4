"""DuckDB SQL for the results of ``tardygrade.queries.history``."""

from tardygrade.queries.inputs_sql import WITH_CHARGES, WITH_REVISIONS, ratio


def _window_clause(tie_break: str) -> str:
    """Build per-customer history windows. Each row with a null customer gets its own partition."""
    window_spec = f"""PARTITION BY id_cliente, CASE WHEN id_cliente IS NULL THEN row({tie_break}) END
        ORDER BY safra_ref NULLS LAST, {tie_break}"""
    return f"""WINDOW panel AS ({window_spec}),
        last3 AS ({window_spec} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        earlier AS ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


_TRAILING_MEAN_EXPRS = """avg(valor_a_pagar) OVER last3 AS valor_pagar_media_3m,
    avg(taxa) OVER last3 AS taxa_media_3m"""
_AMOUNT_TREND_EXPR = ratio("valor_a_pagar", "valor_pagar_media_3m + 0.000001")
_PRIOR_COUNT_EXPRS = """CASE WHEN id_cliente IS NOT NULL THEN count(*) OVER earlier END AS pagamentos_totais,
    (sum(inadimplente) OVER earlier)::BIGINT AS inadimplencia_acumulada"""

TRAILING_MEANS = f"""{WITH_CHARGES}
SELECT row_id, {_TRAILING_MEAN_EXPRS}, {_AMOUNT_TREND_EXPR} AS valor_pagar_vs_media_3m FROM past {_window_clause("row_id")}
"""

PREVIOUS_CHARGE = f"""{WITH_CHARGES}
SELECT row_id, lag(valor_a_pagar) OVER panel AS valor_pagar_mes_ant,
    lag(taxa) OVER panel AS taxa_mes_ant, lag(dias_atraso) OVER panel AS dias_atraso_mes_ant,
    lag(inadimplente) OVER panel AS inadimplente_mes_ant
FROM past {_window_clause("row_id")}
"""

PRIOR_DEFAULT_HISTORY = f"""{WITH_CHARGES}
SELECT row_id, {_PRIOR_COUNT_EXPRS}, inadimplencia_acumulada / pagamentos_totais AS prior_default_rate,
    inadimplencia_acumulada / (pagamentos_totais + 1) AS smoothed_default_rate
FROM past {_window_clause("row_id")}
"""

CARRY_HISTORY_TO_NEW_CHARGES = f"""{WITH_CHARGES}
SELECT row_id, {_TRAILING_MEAN_EXPRS}, lag(nullif(inadimplente, -1)) OVER panel AS inadimplente_mes_ant,
    avg(nullif(inadimplente, -1)) OVER earlier AS taxa_inadimplencia_cliente
FROM stacked {_window_clause("origin = 'new', row_id")} QUALIFY origin = 'new'
"""

KNOWN_DEFAULT_HISTORY = f"""{WITH_CHARGES}
SELECT s.origin, s.row_id, count(k.row_id) AS n_known,
    count(*) FILTER (k.inadimplente = 1) AS n_known_defaults,
    avg(k.inadimplente) AS known_default_rate
FROM stacked s LEFT JOIN past k ON k.id_cliente = s.id_cliente
    AND k.data_pagamento < s.data_emissao_documento
    AND k.row_id IS DISTINCT FROM (CASE WHEN s.origin = 'past' THEN s.row_id END)
GROUP BY s.origin, s.row_id
"""

TRAILING_CALENDAR_MEANS = f"""{WITH_CHARGES},
dated AS (
    SELECT *, TRY_CAST(safra_ref[1:4] AS INT) * 12 + TRY_CAST(safra_ref[6:7] AS INT) AS month_no
    FROM past
    WHERE id_cliente IS NOT NULL AND regexp_full_match(safra_ref, '[0-9]{{4}}-(0[1-9]|1[0-2])'))
SELECT c.id_cliente, c.safra_ref, count(d.row_id) AS n_charges_3m,
    avg(d.valor_a_pagar) AS mean_amount_3m, avg(d.taxa) AS mean_rate_3m
FROM (SELECT DISTINCT id_cliente, safra_ref, month_no FROM dated) c
LEFT JOIN dated d ON d.id_cliente = c.id_cliente
    AND d.month_no BETWEEN c.month_no - 3 AND c.month_no - 1
GROUP BY c.id_cliente, c.safra_ref
"""

_SELECT_DEFAULT_HISTORY = """SELECT row_id, id_cliente, inadimplente, count(*) OVER earlier AS n_prior,
    coalesce(sum(inadimplente) OVER earlier, 0)::BIGINT AS n_prior_defaults"""

REFRESH_DEFAULT_HISTORY = f"""{WITH_REVISIONS}
SELECT * FROM ({_SELECT_DEFAULT_HISTORY} FROM revised {_window_clause("row_id")})
ANTI JOIN ({_SELECT_DEFAULT_HISTORY} FROM past {_window_clause("row_id")})
USING (row_id, inadimplente, n_prior, n_prior_defaults)
"""

WITH_FEATURES = f"""{WITH_CHARGES},
main_set AS (
    SELECT *, {_TRAILING_MEAN_EXPRS}, {_AMOUNT_TREND_EXPR} AS valor_pagar_vs_media_3m,
        lag(inadimplente) OVER panel AS inadimplente_mes_ant,
        avg(inadimplente) OVER earlier AS taxa_inadimplencia_cliente
    FROM joined WHERE origin = 'past' {_window_clause("row_id, master_row, profile_row")}),
new_alone AS (
    SELECT *, {_TRAILING_MEAN_EXPRS}, {_AMOUNT_TREND_EXPR} AS valor_pagar_vs_media_3m
    FROM joined WHERE origin = 'new' {_window_clause("row_id, master_row, profile_row")}),
extended_set AS (
    SELECT *, lag(valor_a_pagar) OVER panel AS valor_pagar_mes_ant,
        lag(taxa) OVER panel AS taxa_mes_ant, lag(dias_atraso) OVER panel AS dias_atraso_mes_ant,
        lag(inadimplente) OVER panel AS inadimplente_mes_ant, {_TRAILING_MEAN_EXPRS}, {_PRIOR_COUNT_EXPRS},
        inadimplencia_acumulada / (pagamentos_totais + 1) AS taxa_inadimplencia_cliente
    FROM joined {_window_clause("origin = 'new', row_id, master_row, profile_row")})
"""

RISK_FEATURES = f"""{WITH_FEATURES}
SELECT row_id, master_row, profile_row, inadimplente, prazo_cobranca, dias_desde_cadastro,
    mes_vencimento, tipo_dominio_email, renda_por_funcionario, valor_pagar_media_3m, taxa_media_3m,
    valor_pagar_vs_media_3m, inadimplente_mes_ant, taxa_inadimplencia_cliente
FROM main_set
"""

RISK_FEATURES_EXTENDED = f"""{WITH_FEATURES}
SELECT origin, row_id, master_row, profile_row, inadimplente, prazo_cobranca, dias_desde_cadastro,
    mes_vencimento, dia_semana_vencimento, tipo_dominio_email, renda_por_funcionario,
    valor_pagar_sobre_renda, valor_pagar_mes_ant, taxa_mes_ant, dias_atraso_mes_ant,
    inadimplente_mes_ant, valor_pagar_media_3m, inadimplencia_acumulada, pagamentos_totais,
    taxa_inadimplencia_cliente
FROM extended_set
"""
