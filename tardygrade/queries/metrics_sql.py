"""DuckDB SQL for the exact results of ``tardygrade.queries.metrics``."""

from tardygrade.queries.inputs_sql import WITH_CHARGES


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _with_mid_rank(table: str, partition_clause: str = "") -> str:
    """Build a subquery that adds each row's mid-rank by score, for the rank-sum AUC formula."""
    window_spec = f"{partition_clause} ORDER BY score"
    mid_rank = f"(rank() OVER ({window_spec}) + count(*) OVER ({window_spec})) / 2"
    return f"(SELECT *, {mid_rank} AS mid_rank FROM {table})"


_LATE = "count(*) FILTER (late)"
_ON_TIME = "count(*) FILTER (NOT late)"
_AUC = f"""(sum(mid_rank) FILTER (late) - {_LATE} * ({_LATE} + 1) / 2)
    / nullif({_LATE} * {_ON_TIME}, 0)"""

_WITH_SCORES = f"""{WITH_CHARGES},
scored AS (
    SELECT safra_ref, inadimplente = 1 AS late, nota_bureau AS score
    FROM past WHERE nota_bureau IS NOT NULL),
outcomes AS (
    SELECT count(*) AS n,
        count(*) FILTER (score >= 0.5 AND late) AS tp,
        count(*) FILTER (score >= 0.5 AND NOT late) AS fp,
        count(*) FILTER (score < 0.5 AND late) AS fn,
        count(*) FILTER (score < 0.5 AND NOT late) AS tn
    FROM scored),
points AS (
    SELECT *, (SELECT {_LATE} FROM scored) - tp AS fn FROM (
        SELECT DISTINCT score AS threshold, {_LATE} OVER (ORDER BY score DESC) AS tp,
            {_ON_TIME} OVER (ORDER BY score DESC) AS fp
        FROM scored UNION ALL SELECT NULL, 0, 0))
"""

ROC_AUC = f"""{_WITH_SCORES}
SELECT {_LATE} AS n_defaults, {_ON_TIME} AS n_on_time, {_AUC} AS auc FROM {_with_mid_rank("scored")}
"""

AUC_BY_COHORT = f"""{_WITH_SCORES}
SELECT *, avg(auc) OVER () AS mean_auc FROM (
    SELECT safra_ref, {_LATE} AS n_defaults, {_ON_TIME} AS n_on_time, {_AUC} AS auc
    FROM {_with_mid_rank("scored", "PARTITION BY safra_ref")} GROUP BY safra_ref)
"""

CONFUSION_MATRIX = f"""{_WITH_SCORES}
SELECT unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS n_charges
FROM outcomes
"""

CLASSIFICATION_REPORT = f"""{_WITH_SCORES},
classes AS (
    SELECT *, {_ratio_or_zero("2 * p * r", "p + r")} AS f FROM (
        SELECT 'class_0' AS name, {_ratio_or_zero("tn", "tn + fn")} AS p, {_ratio_or_zero("tn", "tn + fp")} AS r,
            tn + fp AS n FROM outcomes
        UNION ALL
        SELECT 'class_1', {_ratio_or_zero("tp", "tp + fp")}, {_ratio_or_zero("tp", "tp + fn")}, tp + fn
        FROM outcomes))
SELECT name AS report_row, p AS precision_value, r AS recall_value, f AS f1_value, n AS support
FROM classes
UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted_avg', {_ratio_or_zero("sum(p * n)", "sum(n)")},
    {_ratio_or_zero("sum(r * n)", "sum(n)")}, {_ratio_or_zero("sum(f * n)", "sum(n)")}, sum(n)::BIGINT FROM classes
UNION ALL SELECT 'accuracy', a, a, a, n FROM (SELECT {_ratio_or_zero("tp + tn", "n")} AS a, n FROM outcomes)
"""

PRECISION_RECALL_CURVE = f"""{_WITH_SCORES}
SELECT threshold, tp + fp AS n_flagged,
    CASE WHEN threshold IS NULL THEN 1 ELSE tp / (tp + fp) END AS precision_value,
    CASE WHEN threshold IS NULL THEN 0 WHEN tp + fn = 0 THEN 1 ELSE tp / (tp + fn) END
        AS recall_value
FROM points
"""

THRESHOLD_SWEEP = f"""{_WITH_SCORES}
SELECT policy_name, threshold,
    (SELECT count(*) FROM scored WHERE score >= threshold) AS n_flagged, n_caught, n_missed,
    {_ratio_or_zero("n_caught", "(SELECT count(*) FROM scored WHERE score >= threshold)")}
        AS precision_value,
    {_ratio_or_zero("n_caught", "n_caught + n_missed")} AS recall_value
FROM (
    SELECT *, (SELECT {_LATE} FROM scored WHERE score >= threshold) AS n_caught,
        (SELECT {_LATE} FROM scored WHERE score < threshold) AS n_missed
    FROM (VALUES ('aggressive', 0.3::DOUBLE), ('standard', 0.5), ('conservative', 0.8))
        policies(policy_name, threshold))
"""

CHEAPEST_THRESHOLD = f"""{_WITH_SCORES}
SELECT miss_cost, threshold, fn AS n_missed, fp AS n_false_alarms, miss_cost * fn + fp AS total_cost
FROM (SELECT *, unnest([2, 5, 20]) AS miss_cost FROM points)
QUALIFY row_number() OVER (
    PARTITION BY miss_cost ORDER BY total_cost, threshold DESC NULLS FIRST) = 1
"""

EVALUATION_REPORT = f"""{_WITH_SCORES}
SELECT n AS n_rows, (SELECT count(DISTINCT score) FROM scored) AS n_thresholds,
    (SELECT {_AUC} FROM {_with_mid_rank("scored")}) AS auc, tp, fp, fn, tn,
    {_ratio_or_zero("tp + tn", "n")} AS accuracy, {_ratio_or_zero("tp", "tp + fp")} AS precision_value,
    {_ratio_or_zero("tp", "tp + fn")} AS recall_value, {_ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1_value
FROM outcomes
"""

_SCREENED_COLUMNS = """['valor_a_pagar', 'taxa', 'nota_bureau', 'prazo_cobranca', 'mes_vencimento',
    'dias_atraso']"""

LEAKAGE_SCREEN = f"""{WITH_CHARGES},
cells AS (
    SELECT * FROM (
        SELECT inadimplente = 1 AS late, unnest({_SCREENED_COLUMNS}) AS column_name,
            unnest([valor_a_pagar, taxa, nota_bureau, data_vencimento - data_emissao_documento,
                month(data_vencimento), dias_atraso]) AS score
        FROM past)
    WHERE score IS NOT NULL)
SELECT column_name, count(score) AS n_values, {_AUC} AS auc,
    coalesce(auc >= 0.99 OR auc <= 0.01, false) AS is_suspect
FROM (SELECT unnest({_SCREENED_COLUMNS}) AS column_name)
LEFT JOIN {_with_mid_rank("cells", "PARTITION BY column_name")} USING (column_name)
GROUP BY column_name
"""
