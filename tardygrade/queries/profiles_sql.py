"""DuckDB SQL for the exact results of ``tardygrade.queries.profiles``."""

from tardygrade.queries.inputs_sql import WITH_CHARGES, finite

CLASS_DISTRIBUTION = f"""{WITH_CHARGES}
SELECT inadimplente, count(*) AS n_charges, count(*) / (SELECT count(*) FROM past) AS label_share
FROM past GROUP BY inadimplente
"""

COHORT_SUMMARY = f"""{WITH_CHARGES}
SELECT safra_ref, (row_number() OVER (ORDER BY safra_ref NULLS LAST))::INT AS cohort_no,
    count(*) AS n_charges, count(DISTINCT id_cliente) AS n_customers,
    sum(inadimplente)::BIGINT AS n_defaults, count(*) - count(data_pagamento) AS n_unpaid,
    avg(inadimplente) AS default_share
FROM past GROUP BY safra_ref
"""

JOIN_FAN_OUT_AUDIT = f"""{WITH_CHARGES},
matches AS (
    SELECT origin, safra_ref, count(DISTINCT master_row) AS m, count(DISTINCT profile_row) AS p,
        count(*) AS copies
    FROM joined GROUP BY origin, row_id, safra_ref)
SELECT origin, safra_ref, count(*) AS n_charges,
    count(*) FILTER (m = 0) AS n_no_master, count(*) FILTER (m > 1) AS n_many_masters,
    count(*) FILTER (p = 0) AS n_no_profile, count(*) FILTER (p > 1) AS n_many_profiles,
    sum(copies)::BIGINT AS n_joined_rows
FROM matches GROUP BY origin, safra_ref
"""

NULL_PROFILE = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'DATE' THEN 'date' ELSE 'number' END
        AS column_kind,
    (SELECT count(*) FROM {table}) AS n_rows, (count(*) OVER ())::INT AS n_columns,
    (SELECT count(*) FROM {table})
        - count(cell) FILTER (column_type <> 'DOUBLE' OR isfinite(TRY_CAST(cell AS DOUBLE)))
        AS n_missing
FROM (DESCRIBE {table})
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE cell) USING (column_name)
GROUP BY column_name, column_type
""" for table in ("customer_master", "monthly_profiles", "past_charges", "new_charges"))

COLUMN_MEDIANS = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count({finite(name)}) AS n_values,
    median({finite(name)}) AS median_value
FROM {table}
"""
    for table, names in {
        "past_charges": ("valor_a_pagar", "taxa", "nota_bureau"),
        "new_charges": ("valor_a_pagar", "taxa", "nota_bureau"),
        "monthly_profiles": ("renda_mes_anterior", "no_funcionarios"),
    }.items()
    for name in names
)
