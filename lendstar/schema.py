"""Column specification of the loan-application feed and of the warehouse built from it.

Everything the generic operators need to know about the credit domain is declared
here as data: the 42 delivered fields in feed order, how each one is typed and
stored, the category domains, the region and channel-group maps and the
boolean tokens.  The operators in :mod:`lendstar.operators` read these tables and
contain no credit-specific column lists of their own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 business fields of one delivered line, in feed order.
BUSINESS_COLUMNS: tuple[str, ...] = (
    "application_id",
    "customer_id",
    "application_date",
    "uf",
    "channel",
    "age",
    "gender",
    "education",
    "employment_type",
    "months_employed",
    "monthly_income",
    "bank_relationship_months",
    "marital_status",
    "dependents",
    "housing_status",
    "credit_history_months",
    "previous_loans",
    "previous_defaults",
    "bureau_inquiries_90d",
    "open_credit_lines",
    "credit_utilization",
    "delinquency_12m",
    "avg_payment_delay_days",
    "monthly_existing_debt",
    "requested_amount",
    "loan_purpose",
    "term_months",
    "estimated_installment",
    "debt_to_income",
    "digital_behavior_score",
    "device_age_months",
    "email_age_months",
    "phone_verified",
    "document_consistency",
    "ip_risk_score",
    "credit_score_internal",
    "risk_band",
    "approved",
    "approved_amount",
    "interest_rate_monthly",
    "default_90d",
    "fraud_confirmed",
)

LINEAGE_COLUMNS: tuple[str, ...] = ("source_file", "ingested_at")
RAW_COLUMNS: tuple[str, ...] = BUSINESS_COLUMNS + LINEAGE_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)

# Identifiers: trimmed, blank to NULL, case kept; stored as varchar(30).
ID_COLUMNS: tuple[str, ...] = ("application_id", "customer_id")
ID_MAX_LENGTH = 30
UPPER_CATEGORIES: tuple[str, ...] = ("uf", "gender", "risk_band")
LOWER_CATEGORIES: tuple[str, ...] = (
    "channel",
    "education",
    "employment_type",
    "marital_status",
    "housing_status",
    "loan_purpose",
)

INTEGER_COLUMNS: tuple[str, ...] = (
    "age",
    "months_employed",
    "bank_relationship_months",
    "dependents",
    "credit_history_months",
    "previous_loans",
    "previous_defaults",
    "bureau_inquiries_90d",
    "open_credit_lines",
    "delinquency_12m",
    "term_months",
    "device_age_months",
    "email_age_months",
    "credit_score_internal",
)

# Decimal fields with their stored (precision, scale).  Rules judge the unrounded
# value; staging stores the value rounded half up to this scale.
DECIMAL_COLUMNS: dict[str, tuple[int, int]] = {
    "monthly_income": (12, 2),
    "credit_utilization": (6, 3),
    "avg_payment_delay_days": (12, 2),
    "monthly_existing_debt": (12, 2),
    "requested_amount": (12, 2),
    "estimated_installment": (12, 2),
    "debt_to_income": (6, 3),
    "digital_behavior_score": (5, 2),
    "ip_risk_score": (5, 2),
    "approved_amount": (12, 2),
    "interest_rate_monthly": (6, 4),
}
# Parsed, not yet stored decimals keep every digit a 20-integer-digit value can have.
PARSED_DECIMAL = T.DecimalType(38, 18)

BOOLEAN_COLUMNS: tuple[str, ...] = (
    "phone_verified",
    "document_consistency",
    "approved",
    "default_90d",
    "fraud_confirmed",
)
DATE_COLUMNS: tuple[str, ...] = ("application_date",)

# Boolean tokens of the feed, compared after trimming spaces and lower-casing.
TRUE_TOKENS: tuple[str, ...] = ("1", "true", "t", "yes")
FALSE_TOKENS: tuple[str, ...] = ("0", "false", "f", "no")

# Category domains (valid values after cleaning).
CHANNELS: tuple[str, ...] = ("app_android", "app_ios", "web", "parceiro", "whatsapp")
GENDERS: tuple[str, ...] = ("F", "M", "NA")
EDUCATION_LEVELS: tuple[str, ...] = (
    "fundamental",
    "medio",
    "superior_incompleto",
    "superior",
    "pos_graduacao",
)
EMPLOYMENT_TYPES: tuple[str, ...] = (
    "clt",
    "autonomo",
    "mei",
    "servidor_publico",
    "desempregado",
    "aposentado",
)
MARITAL_STATUSES: tuple[str, ...] = (
    "solteiro",
    "casado",
    "divorciado",
    "uniao_estavel",
    "viuvo",
)
HOUSING_STATUSES: tuple[str, ...] = (
    "alugado",
    "proprio_quitado",
    "proprio_financiado",
    "familia",
    "outro",
)
LOAN_PURPOSES: tuple[str, ...] = (
    "capital_giro",
    "consumo",
    "renegociacao",
    "educacao",
    "saude",
    "reforma",
    "veiculo",
    "emergencia",
)
RISK_BANDS: tuple[str, ...] = ("A", "B", "C", "D", "E")

# Brazilian regions by state code; any other code is 'Desconhecida'.
REGIONS: dict[str, tuple[str, ...]] = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MT", "MS"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
UNKNOWN_REGION = "Desconhecida"
COUNTRY = "Brasil"

# Channel groups; any other channel is 'other'.
CHANNEL_GROUPS: dict[str, tuple[str, ...]] = {
    "mobile_app": ("app_android", "app_ios"),
    "web": ("web",),
    "partner": ("parceiro",),
    "messaging": ("whatsapp",),
}
OTHER_CHANNEL_GROUP = "other"

# Attributes of the customer, credit-profile and digital-profile dimensions.
CUSTOMER_ATTRIBUTES: tuple[str, ...] = (
    "age",
    "gender",
    "education",
    "employment_type",
    "months_employed",
    "monthly_income",
    "marital_status",
    "dependents",
    "housing_status",
    "bank_relationship_months",
    "credit_history_months",
)
CREDIT_PROFILE_ATTRIBUTES: tuple[str, ...] = (
    "previous_loans",
    "previous_defaults",
    "bureau_inquiries_90d",
    "open_credit_lines",
    "credit_utilization",
    "delinquency_12m",
    "avg_payment_delay_days",
    "monthly_existing_debt",
    "debt_to_income",
)
DIGITAL_PROFILE_ATTRIBUTES: tuple[str, ...] = (
    "digital_behavior_score",
    "device_age_months",
    "email_age_months",
    "phone_verified",
    "document_consistency",
    "ip_risk_score",
)
# Request, decision and outcome values carried by the fact.
FACT_MEASURES: tuple[str, ...] = (
    "requested_amount",
    "loan_purpose",
    "term_months",
    "estimated_installment",
    "credit_score_internal",
    "risk_band",
    "approved",
    "approved_amount",
    "interest_rate_monthly",
    "default_90d",
    "fraud_confirmed",
)


def stored_type(column: str) -> T.DataType:
    """Spark type a business field has once it is stored in staging."""
    if column in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[column]
        return T.DecimalType(p, s)
    if column in INTEGER_COLUMNS:
        return T.IntegerType()
    if column in BOOLEAN_COLUMNS:
        return T.BooleanType()
    if column in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()

