"""DuckDB SQL for the exact results of ``tardygrade.queries.matrices``."""

from tardygrade.queries.history_sql import WITH_FEATURES
from tardygrade.queries.inputs_sql import WITH_CHARGES

_INPUT_NUMERIC_COLUMNS = (
    "valor_a_pagar taxa nota_bureau renda_mes_anterior no_funcionarios"
)
_MAIN_FEATURES = f"""{_INPUT_NUMERIC_COLUMNS} prazo_cobranca dias_desde_cadastro mes_vencimento renda_por_funcionario
    valor_pagar_media_3m taxa_media_3m valor_pagar_vs_media_3m"""
_LABEL_HISTORY_FEATURES = "inadimplente_mes_ant taxa_inadimplencia_cliente"
_EXTENDED_FEATURES = f"""{_INPUT_NUMERIC_COLUMNS} prazo_cobranca dias_desde_cadastro mes_vencimento dia_semana_vencimento
    renda_por_funcionario valor_pagar_sobre_renda valor_pagar_mes_ant taxa_mes_ant
    dias_atraso_mes_ant inadimplente_mes_ant valor_pagar_media_3m taxa_inadimplencia_cliente"""
_CATEGORICAL_COLUMNS = "segmento praca tipo_dominio_email"

_INDICATOR = "'{0}_' || coalesce({0}, 'nan')"
_NAMED_INDICATOR = _INDICATOR + " AS {0}_indicator"
_IMPUTED = (
    "coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER (PARTITION BY origin)) AS {0}"
)
_IMPUTED_OR_ZERO = "coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER (), 0) AS {0}"
_IMPUTED_FROM_TRAINING = "coalesce({0}, (SELECT median({0}) FROM training), 0) AS {0}"
_KNOWN_INDICATOR = (
    "CASE WHEN coalesce({0}, 'nan') = 'nan' OR {0} IN (SELECT {0} FROM training) "
    f"THEN {_INDICATOR} END AS {{0}}_indicator"
)


def _format_columns(template: str, names: str) -> str:
    return ", ".join(template.format(name) for name in names.split())


IMPUTE_MEDIAN = f"""{WITH_CHARGES}
SELECT origin, row_id, profile_row, {_format_columns(_IMPUTED, _INPUT_NUMERIC_COLUMNS)} FROM with_profile
"""

ONE_HOT_ENCODE = f"""{WITH_CHARGES},
named AS (
    SELECT row_id, master_row, {_format_columns(_NAMED_INDICATOR, "praca segmento")}
    FROM with_master WHERE origin = 'past'),
indicators AS (
    SELECT name, (row_number() OVER (ORDER BY name) - 1)::INT AS position
    FROM (SELECT unnest([praca_indicator, segmento_indicator]) AS name FROM named
        UNION SELECT unnest(['praca_nan', 'segmento_nan'])))
SELECT row_id, master_row, (SELECT count(*)::INT FROM indicators) AS n_indicators,
    praca_indicator, p.position AS praca_index, segmento_indicator, s.position AS segmento_index
FROM named JOIN indicators p ON p.name = praca_indicator
JOIN indicators s ON s.name = segmento_indicator
"""

ALIGN_FEATURES = f"""{WITH_CHARGES},
listed AS (
    SELECT origin, unnest([{_format_columns(_INDICATOR, _CATEGORICAL_COLUMNS)}]) AS feature_name FROM with_master
    UNION SELECT origin, unnest([{_format_columns("'{0}'", _MAIN_FEATURES)}, {_format_columns("'{0}_nan'", _CATEGORICAL_COLUMNS)}])
        FROM (VALUES ('past'), ('new')) sides(origin)
    UNION SELECT 'past', unnest([{_format_columns("'{0}'", _LABEL_HISTORY_FEATURES)}]))
SELECT feature_name, (row_number() OVER (ORDER BY feature_name) - 1)::INT AS feature_index,
    bool_or(origin = 'past') AS in_past, bool_or(origin = 'new') AS in_new
FROM listed GROUP BY feature_name
"""

MODEL_MATRIX = f"""{WITH_FEATURES}
SELECT row_id, master_row, profile_row, inadimplente, {_format_columns(_IMPUTED, _MAIN_FEATURES)},
    {_format_columns(_IMPUTED, _LABEL_HISTORY_FEATURES)}, {_format_columns(_NAMED_INDICATOR, _CATEGORICAL_COLUMNS)}
FROM main_set
"""

SCORING_MATRIX = f"""{WITH_FEATURES}
SELECT row_id, master_row, profile_row, {_format_columns(_IMPUTED_OR_ZERO, _MAIN_FEATURES)},
    {_format_columns("0::DOUBLE AS {0}", _LABEL_HISTORY_FEATURES)}, {_format_columns(_NAMED_INDICATOR, _CATEGORICAL_COLUMNS)}
FROM new_alone
"""

FEATURE_DRIFT = f"""{WITH_FEATURES},
sides AS (
    SELECT true AS is_past, [{_format_columns("{0}::DOUBLE", f"{_MAIN_FEATURES} {_LABEL_HISTORY_FEATURES}")}] AS numbers,
        [{_format_columns(_INDICATOR, _CATEGORICAL_COLUMNS)}] AS levels FROM main_set
    UNION ALL SELECT false, [{_format_columns("{0}::DOUBLE", _MAIN_FEATURES)}, 0, 0], [{_format_columns(_INDICATOR, _CATEGORICAL_COLUMNS)}]
    FROM new_alone),
every_level AS (
    SELECT unnest(levels) AS level FROM sides UNION SELECT unnest([{_format_columns("'{0}_nan'", _CATEGORICAL_COLUMNS)}])),
cells AS (
    SELECT is_past, unnest([{_format_columns("'{0}'", f"{_MAIN_FEATURES} {_LABEL_HISTORY_FEATURES}")}]) AS feature_name,
        unnest(numbers) AS given FROM sides
    UNION ALL SELECT is_past, level, list_contains(levels, level)::INT
    FROM (SELECT *, unnest((SELECT list(level) FROM every_level)) AS level FROM sides)),
imputed AS (
    SELECT *, coalesce(given, median(given) OVER (PARTITION BY feature_name, is_past)) AS x
    FROM cells),
ranked AS (
    SELECT *, count(x) FILTER (is_past) OVER up_to / nullif(count(x) FILTER (is_past) OVER whole, 0)
        - count(x) FILTER (NOT is_past) OVER up_to
            / nullif(count(x) FILTER (NOT is_past) OVER whole, 0) AS gap
    FROM imputed
    WINDOW whole AS (PARTITION BY feature_name),
        up_to AS (PARTITION BY feature_name ORDER BY round(x, 6)))
SELECT feature_name, count(x) FILTER (is_past) AS n_past, count(x) FILTER (NOT is_past) AS n_new,
    count(x) FILTER (is_past AND given IS NULL) AS n_filled_past,
    count(x) FILTER (NOT is_past AND given IS NULL) AS n_filled_new,
    avg(x) FILTER (is_past) AS mean_past, avg(x) FILTER (NOT is_past) AS mean_new,
    max(abs(gap)) AS ks_distance
FROM ranked GROUP BY feature_name
"""

MODEL_MATRIX_EXTENDED = f"""{WITH_FEATURES}
SELECT origin, row_id, master_row, profile_row, nullif(inadimplente, -1) AS inadimplente,
    {_format_columns(_IMPUTED, _EXTENDED_FEATURES)}, {_format_columns(_NAMED_INDICATOR, _CATEGORICAL_COLUMNS)}
FROM extended_set
"""

APPLY_TRAINING_ENCODING = f"""{WITH_CHARGES},
training AS (SELECT * FROM joined WHERE origin = 'past')
SELECT row_id, master_row, profile_row, {_format_columns(_IMPUTED_FROM_TRAINING, _INPUT_NUMERIC_COLUMNS)},
    {_format_columns(_KNOWN_INDICATOR, "segmento praca")}
FROM joined WHERE origin = 'new'
"""

TEMPORAL_HOLDOUT = """
WITH cutoff AS (
    SELECT DISTINCT safra_ref FROM past_charges WHERE safra_ref IS NOT NULL
    ORDER BY safra_ref DESC LIMIT 1 OFFSET 2)
SELECT *, CASE WHEN safra_ref < cutoff_cohort THEN 'train'
    WHEN safra_ref >= cutoff_cohort THEN 'valid' END AS split_name
FROM (SELECT row_id, safra_ref, (SELECT safra_ref FROM cutoff) AS cutoff_cohort FROM past_charges)
"""
