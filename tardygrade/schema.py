"""Column names and declared types of the billing data.

The columns keep the Portuguese names of the source systems. The schema is open: a table may
have more columns than are declared here, and each extra column becomes a model feature.
"""

# Row keys: a row's position in the source, and the ids of the rows joined to it.
ORIGIN = "origin"
ROW_ID = "row_id"
MASTER_ROW = "master_row"
PROFILE_ROW = "profile_row"
JOINED_KEY = (ROW_ID, MASTER_ROW, PROFILE_ROW)

# Values of ORIGIN.
PAST = "past"
NEW = "new"

# Input columns.
CUSTOMER = "id_cliente"
COHORT = "safra_ref"
REGISTRATION_DATE = "data_cadastro"
EMAIL_DOMAIN = "dominio_email"
SEGMENT = "segmento"
AREA = "praca"
INCOME = "renda_mes_anterior"
EMPLOYEE_COUNT = "no_funcionarios"
ISSUE_DATE = "data_emissao_documento"
DUE_DATE = "data_vencimento"
PAYMENT_DATE = "data_pagamento"
AMOUNT = "valor_a_pagar"
RATE = "taxa"
BUREAU_GRADE = "nota_bureau"
REVISION_ID = "revision_id"
REVISED_AT = "revisado_em"

CHARGE_NUMERIC_COLUMNS = (AMOUNT, RATE, BUREAU_GRADE)
PROFILE_NUMERIC_COLUMNS = (INCOME, EMPLOYEE_COUNT)
INPUT_NUMERIC_COLUMNS = CHARGE_NUMERIC_COLUMNS + PROFILE_NUMERIC_COLUMNS

# Outcome and model output.
DAYS_LATE = "dias_atraso"
LABEL = "inadimplente"
FEATURES = "features"
FOLD = "fold"
PROBABILITY = "probabilidade_inadimplencia"

# Features derived from a single row.
BILLING_TERM = "prazo_cobranca"
TENURE = "dias_desde_cadastro"
DUE_MONTH = "mes_vencimento"
DUE_WEEKDAY = "dia_semana_vencimento"
EMAIL_CLASS = "tipo_dominio_email"
INCOME_PER_EMPLOYEE = "renda_por_funcionario"
AMOUNT_TO_INCOME = "valor_pagar_sobre_renda"

# Features derived from the customer's earlier charges. Lags and windows count charges, not months.
PREVIOUS_AMOUNT = "valor_pagar_mes_ant"
PREVIOUS_RATE = "taxa_mes_ant"
PREVIOUS_DAYS_LATE = "dias_atraso_mes_ant"
PREVIOUS_LABEL = "inadimplente_mes_ant"
MEAN_AMOUNT = "valor_pagar_media_3m"
MEAN_RATE = "taxa_media_3m"
AMOUNT_TREND = "valor_pagar_vs_media_3m"
PRIOR_CHARGES = "pagamentos_totais"
PRIOR_DEFAULTS = "inadimplencia_acumulada"
DEFAULT_RATE = "taxa_inadimplencia_cliente"

# The four input tables.
CUSTOMER_MASTER = "customer_master"
MONTHLY_PROFILES = "monthly_profiles"
PAST_CHARGES = "past_charges"
NEW_CHARGES = "new_charges"

# Revisions of past charges, and raw files as tables of lines.
CHARGE_REVISIONS = "charge_revisions"
INPUT_LINES = "input_lines"
SCORE_LINES = "score_lines"

CHARGE_TYPES = {
    CUSTOMER: "bigint",
    COHORT: "string",
    ISSUE_DATE: "date",
    DUE_DATE: "date",
    PAYMENT_DATE: "date",
    AMOUNT: "double",
    RATE: "double",
    BUREAU_GRADE: "double",
}

DECLARED_TYPES = {
    CUSTOMER_MASTER: {
        CUSTOMER: "bigint",
        REGISTRATION_DATE: "date",
        EMAIL_DOMAIN: "string",
    },
    MONTHLY_PROFILES: {
        CUSTOMER: "bigint",
        COHORT: "string",
        INCOME: "double",
        EMPLOYEE_COUNT: "double",
    },
    PAST_CHARGES: CHARGE_TYPES,
    NEW_CHARGES: {
        name: dtype for name, dtype in CHARGE_TYPES.items() if name != PAYMENT_DATE
    },
}

# Names reserved for generated columns. An input column with such a name gets a numeric suffix.
RESERVED_COLUMNS = frozenset(
    {
        *(ORIGIN, MASTER_ROW, PROFILE_ROW, FEATURES, FOLD, PROBABILITY),
        *(BILLING_TERM, TENURE, DUE_MONTH, DUE_WEEKDAY),
        *(EMAIL_CLASS, INCOME_PER_EMPLOYEE, AMOUNT_TO_INCOME),
        *(PREVIOUS_AMOUNT, PREVIOUS_RATE, PREVIOUS_DAYS_LATE, PREVIOUS_LABEL),
        *(
            MEAN_AMOUNT,
            MEAN_RATE,
            AMOUNT_TREND,
            PRIOR_CHARGES,
            PRIOR_DEFAULTS,
            DEFAULT_RATE,
        ),
    }
)
