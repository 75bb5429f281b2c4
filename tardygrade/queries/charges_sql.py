"""DuckDB reference SQL for ``tardygrade.queries.charges``."""

from tardygrade.queries.inputs_sql import (
    CHARGE_COLUMNS,
    EMAIL_CLASS,
    WITH_CHARGES,
    WITH_REVISIONS,
)

LABEL_CHARGES = f"""{WITH_CHARGES}
SELECT row_id, id_cliente, safra_ref, dias_atraso, inadimplente FROM past
"""

ENRICH_CHARGES = f"""{WITH_CHARGES}
SELECT row_id, master_row, profile_row, {CHARGE_COLUMNS}, data_cadastro, dominio_email, segmento,
    praca, renda_mes_anterior, no_funcionarios
FROM joined WHERE origin = 'past'
"""

DATE_FEATURES = f"""{WITH_CHARGES}
SELECT row_id, master_row, prazo_cobranca, dias_desde_cadastro, mes_vencimento,
    dia_semana_vencimento
FROM with_master WHERE origin = 'past'
"""

EMAIL_DOMAIN_CLASS = f"""
SELECT row_id, id_cliente, {EMAIL_CLASS} AS tipo_dominio_email FROM customer_master
"""

INCOME_RATIOS = f"""{WITH_CHARGES}
SELECT row_id, profile_row, renda_por_funcionario, valor_pagar_sobre_renda
FROM with_profile WHERE origin = 'past'
"""

SORT_PANEL = """
SELECT row_id, id_cliente, safra_ref,
    row_number() OVER (ORDER BY id_cliente NULLS LAST, safra_ref NULLS LAST, row_id)
        AS panel_position
FROM past_charges
"""

UNION_HISTORY_SCORING = f"""{WITH_CHARGES}
SELECT origin, row_id, {CHARGE_COLUMNS}, inadimplente FROM stacked
"""

FLAG_NEW_CHARGES = f"""{WITH_CHARGES}
SELECT row_id, id_cliente, safra_ref, (nota_bureau >= 0.3)::INT AS flag_aggressive,
    (nota_bureau >= 0.5)::INT AS flag_standard, (nota_bureau >= 0.8)::INT AS flag_conservative
FROM new
"""

MERGE_CHARGE_REVISIONS = f"""{WITH_REVISIONS}
SELECT row_id, revision_id, {CHARGE_COLUMNS}, inadimplente FROM revised
"""

CUSTOMERS_TO_CONTACT = f"""{WITH_CHARGES}
SELECT safra_ref, id_cliente,
    row_number() OVER (PARTITION BY safra_ref ORDER BY max(nota_bureau) DESC, id_cliente)
        AS contact_rank,
    count(*) AS n_scored, count(*) FILTER (nota_bureau >= 0.5) AS n_flagged,
    max(nota_bureau) AS max_score,
    sum(valor_a_pagar) FILTER (nota_bureau >= 0.5) AS flagged_amount,
    min(data_vencimento) FILTER (nota_bureau >= 0.5) AS first_due
FROM new WHERE id_cliente IS NOT NULL AND nota_bureau IS NOT NULL
GROUP BY safra_ref, id_cliente HAVING max(nota_bureau) >= 0.5
"""
