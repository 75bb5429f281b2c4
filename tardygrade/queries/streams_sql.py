"""DuckDB SQL for the final results of ``tardygrade.queries.streams``."""

from tardygrade.queries.files_sql import READ_CHARGE_FILES
from tardygrade.queries.inputs_sql import WITH_CHARGES, WITH_REVISIONS

STREAM_INGEST_CHARGES = f"""
SELECT dataset, safra_ref, count(*) AS n_charges, count(DISTINCT id_cliente) AS n_customers,
    sum(valor_a_pagar) AS total_amount
FROM ({READ_CHARGE_FILES}) GROUP BY dataset, safra_ref
"""

STREAM_COHORT_DEFAULT_RATES = f"""{WITH_CHARGES}
SELECT safra_ref, count(*) AS n_charges, sum(inadimplente)::BIGINT AS n_defaults,
    count(*) FILTER (nota_bureau >= 0.5) AS n_flagged,
    count(*) FILTER (nota_bureau >= 0.5 AND inadimplente = 1) AS n_caught,
    avg(inadimplente) AS default_share
FROM past GROUP BY safra_ref
"""

STREAM_CUSTOMER_HISTORY = f"""{WITH_CHARGES}
SELECT id_cliente, count(*) AS n_charges, sum(inadimplente)::BIGINT AS n_defaults,
    avg(inadimplente) AS default_rate, max(row_id) FILTER (recency = 1) AS last_row_id,
    max(inadimplente) FILTER (recency = 1) AS last_label,
    avg(valor_a_pagar) FILTER (recency <= 3) AS mean_amount_last3,
    avg(taxa) FILTER (recency <= 3) AS mean_rate_last3
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_cliente ORDER BY safra_ref DESC NULLS FIRST, row_id DESC) AS recency
    FROM past WHERE id_cliente IS NOT NULL)
GROUP BY id_cliente
"""

STREAM_LABEL_CORRECTIONS = f"""{WITH_REVISIONS}
SELECT row_id, w.revision_id, w.id_cliente, p.inadimplente AS old_label,
    w.inadimplente AS new_label, n_revisions
FROM winners w LEFT JOIN past p USING (row_id)
JOIN (
    SELECT row_id, count(DISTINCT revision_id) AS n_revisions FROM charge_revisions GROUP BY row_id
) USING (row_id)
"""
