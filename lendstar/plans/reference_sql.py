"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

These are independent restatements of the queries, written against the raw
``loan_applications`` (and ``batch_control``) tables registered as views.
Tests run them in DuckDB and compare with the Spark results.  Rounding is done
on scaled integers so both engines round half up exactly once.
"""

from __future__ import annotations

from lendstar.schema import (
    BOOLEAN_COLUMNS,
    BUSINESS_COLUMNS,
    CHANNELS,
    DECIMAL_COLUMNS,
    EDUCATION_LEVELS,
    EMPLOYMENT_TYPES,
    FALSE_TOKENS,
    GENDERS,
    HOUSING_STATUSES,
    INTEGER_COLUMNS,
    LOAN_PURPOSES,
    LOWER_CATEGORIES,
    MARITAL_STATUSES,
    REGIONS,
    CHANNEL_GROUPS,
    RISK_BANDS,
    TRUE_TOKENS,
    UPPER_CATEGORIES,
)

_WS = r"[ \t\n\x0B\f\r]"


def _words(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _typed_select() -> str:
    cols = []
    for c in BUSINESS_COLUMNS:
        if c in ("application_id", "customer_id"):
            cols.append(f"nullif(trim({c}, ' '), '') AS {c}")
        elif c in UPPER_CATEGORIES:
            cols.append(f"upper(nullif(trim({c}, ' '), '')) AS {c}")
        elif c in LOWER_CATEGORIES:
            cols.append(f"lower(nullif(trim({c}, ' '), '')) AS {c}")
        elif c in INTEGER_COLUMNS:
            cols.append(
                f"CASE WHEN regexp_full_match({c}, '{_WS}*[+-]?[0-9]+{_WS}*') "
                f"THEN TRY_CAST(regexp_extract({c}, '[+-]?[0-9]+') AS INTEGER) END AS {c}"
            )
        elif c in DECIMAL_COLUMNS:
            num = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
            cols.append(
                f"CASE WHEN regexp_full_match({c}, '{_WS}*{num}{_WS}*') "
                f"THEN TRY_CAST(regexp_extract({c}, '{num}') AS DECIMAL(38,18)) END AS {c}"
            )
        elif c in BOOLEAN_COLUMNS:
            cols.append(
                f"CASE WHEN lower(trim({c}, ' ')) IN ({_words(TRUE_TOKENS)}) THEN TRUE "
                f"WHEN lower(trim({c}, ' ')) IN ({_words(FALSE_TOKENS)}) THEN FALSE END AS {c}"
            )
        else:
            d = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
            cols.append(
                f"CASE WHEN regexp_full_match({c}, '{_WS}*{d}{_WS}*') THEN TRY_CAST("
                f"regexp_extract({c}, '{d}', 1) || '-' || lpad(regexp_extract({c}, '{d}', 2), 2, '0') || '-' || "
                f"lpad(regexp_extract({c}, '{d}', 3), 2, '0') AS DATE) END AS {c}"
            )
    return ",\n    ".join(cols)


def _rules() -> list[tuple[str, str]]:
    def must(cond: str) -> str:
        return f"NOT coalesce({cond}, FALSE)"

    def fires(cond: str) -> str:
        return f"coalesce({cond}, FALSE)"

    money = [c for c, spec in DECIMAL_COLUMNS.items() if spec == (12, 2)]
    too_big = " OR ".join(f"abs(round({c}, 2)) >= 10000000000" for c in money)
    return [
        ("missing_application_id", "application_id IS NULL"),
        ("duplicate_application_id", "application_id IS NOT NULL AND id_count > 1"),
        ("missing_customer_id", "customer_id IS NULL"),
        ("missing_source_file", "source_file IS NULL"),
        ("missing_raw_ingested_at", "ingested_at IS NULL"),
        ("invalid_application_date", "application_date IS NULL"),
        ("invalid_uf", must("regexp_full_match(uf, '[A-Z]{2}')")),
        ("invalid_channel", must(f"channel IN ({_words(CHANNELS)})")),
        ("invalid_age", must("age BETWEEN 18 AND 80")),
        ("invalid_gender", must(f"gender IN ({_words(GENDERS)})")),
        ("invalid_education", must(f"education IN ({_words(EDUCATION_LEVELS)})")),
        ("invalid_employment_type", must(f"employment_type IN ({_words(EMPLOYMENT_TYPES)})")),
        ("invalid_months_employed", must("months_employed >= 0")),
        ("invalid_monthly_income", must("monthly_income > 0")),
        ("invalid_bank_relationship_months", must("bank_relationship_months >= 0")),
        ("invalid_marital_status", must(f"marital_status IN ({_words(MARITAL_STATUSES)})")),
        ("invalid_dependents", must("dependents >= 0")),
        ("invalid_housing_status", must(f"housing_status IN ({_words(HOUSING_STATUSES)})")),
        ("invalid_credit_history_months", must("credit_history_months >= 0")),
        ("invalid_previous_loans", must("previous_loans >= 0")),
        ("invalid_previous_defaults", must("previous_defaults >= 0")),
        ("defaults_greater_than_previous_loans", fires("previous_defaults > previous_loans")),
        ("invalid_bureau_inquiries_90d", must("bureau_inquiries_90d >= 0")),
        ("invalid_open_credit_lines", must("open_credit_lines >= 0")),
        ("invalid_credit_utilization", must("credit_utilization BETWEEN 0 AND 1")),
        ("invalid_delinquency_12m", must("delinquency_12m >= 0")),
        ("invalid_avg_payment_delay_days", must("avg_payment_delay_days >= 0")),
        ("invalid_monthly_existing_debt", must("monthly_existing_debt >= 0")),
        ("invalid_requested_amount", must("requested_amount > 0")),
        ("invalid_loan_purpose", must(f"loan_purpose IN ({_words(LOAN_PURPOSES)})")),
        ("invalid_term_months", must("term_months > 0")),
        ("invalid_estimated_installment", must("estimated_installment > 0")),
        ("invalid_debt_to_income", must("debt_to_income BETWEEN 0 AND 2.5")),
        ("invalid_digital_behavior_score", must("digital_behavior_score BETWEEN 0 AND 100")),
        ("invalid_device_age_months", must("device_age_months >= 0")),
        ("invalid_email_age_months", must("email_age_months >= 0")),
        ("invalid_phone_verified", "phone_verified IS NULL"),
        ("invalid_document_consistency", "document_consistency IS NULL"),
        ("invalid_ip_risk_score", must("ip_risk_score BETWEEN 0 AND 100")),
        ("invalid_credit_score_internal", must("credit_score_internal BETWEEN 250 AND 950")),
        ("invalid_risk_band", must(f"risk_band IN ({_words(RISK_BANDS)})")),
        ("invalid_approved", "approved IS NULL"),
        ("invalid_approved_amount", must("approved_amount >= 0")),
        ("approved_amount_greater_than_requested", fires("approved_amount > requested_amount")),
        ("approved_application_without_amount", fires("approved AND approved_amount <= 0")),
        ("rejected_application_with_approved_amount", fires("NOT approved AND approved_amount <> 0")),
        ("invalid_interest_rate_monthly", must("interest_rate_monthly BETWEEN 0 AND 1")),
        ("invalid_default_90d", "default_90d IS NULL"),
        ("invalid_fraud_confirmed", "fraud_confirmed IS NULL"),
        (
            "value_exceeds_storage",
            fires(f"length(application_id) > 30 OR length(customer_id) > 30 OR {too_big}"),
        ),
    ]


def _stored(c: str) -> str:
    if c in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[c]
        return f"CAST(round({c}, {s}) AS DECIMAL({p},{s})) AS {c}"
    return c


def _region_case(col: str) -> str:
    arms = " ".join(f"WHEN {col} IN ({_words(m)}) THEN '{r}'" for r, m in REGIONS.items())
    return f"CASE {arms} ELSE 'Desconhecida' END"


def _group_case(col: str) -> str:
    arms = " ".join(f"WHEN {col} IN ({_words(m)}) THEN '{g}'" for g, m in CHANNEL_GROUPS.items())
    return f"CASE {arms} ELSE 'other' END"


STAGING_CTES = f"""
typed AS (
  SELECT
    {_typed_select()},
    source_file, ingested_at, application_id AS raw_application_id
  FROM loan_applications
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY application_id) AS id_count FROM typed
),
validated AS (
  SELECT *, list_filter([{", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in _rules())}], lambda x: x IS NOT NULL) AS errors
  FROM counted
),
staging AS (
  SELECT {", ".join(_stored(c) for c in BUSINESS_COLUMNS)}, source_file, ingested_at AS raw_ingested_at
  FROM validated WHERE len(errors) = 0
),
rowview AS (
  SELECT *, {_region_case('uf')} AS region, {_group_case('channel')} AS channel_group,
    year(application_date) AS year, quarter(application_date) AS quarter, month(application_date) AS month,
    strftime(application_date, '%B') AS month_name, weekofyear(application_date) AS week_of_year
  FROM staging
)"""


def _rate(n: str, d: str) -> str:
    return f"CASE WHEN {d} > 0 THEN CAST(CAST((20000 * ({n}) + ({d})) // (2 * ({d})) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END"


def _mean(total: str, n: str, total_scale: int, scale: int, precision: int) -> str:
    units = f"CAST(({total}) * {10 ** total_scale} AS HUGEINT)"
    factor = 10 ** (scale - total_scale)
    step = "0." + "0" * (scale - 1) + "1"
    return (
        f"CASE WHEN ({n}) > 0 THEN CAST(sign({units}) * ((2 * abs({units}) * {factor} + ({n})) // (2 * ({n}))) "
        f"AS DECIMAL(38,0)) * {step} END::DECIMAL({precision},{scale})"
    )


_A = "approved IS TRUE"
_D = "default_90d IS TRUE"
_F = "fraud_confirmed IS TRUE"


def _measures(names: list[str]) -> str:
    m = {
        "total_applications": "count(*)",
        "total_customers": "count(DISTINCT customer_id)",
        "approved_applications": f"count(*) FILTER (WHERE {_A})",
        "rejected_applications": "count(*) FILTER (WHERE approved IS FALSE)",
        "approval_rate_pct": _rate(f"count(*) FILTER (WHERE {_A})", "count(*)"),
        "rejection_rate_pct": _rate("count(*) FILTER (WHERE approved IS FALSE)", "count(*)"),
        "total_requested_amount": "CAST(coalesce(sum(requested_amount), 0) AS DECIMAL(22,2))",
        "total_approved_amount": f"CAST(coalesce(sum(approved_amount) FILTER (WHERE {_A}), 0) AS DECIMAL(22,2))",
        "avg_requested_amount": _mean("sum(requested_amount)", "count(requested_amount)", 2, 2, 14),
        "avg_approved_amount": _mean(
            f"sum(approved_amount) FILTER (WHERE {_A})", f"count(approved_amount) FILTER (WHERE {_A})", 2, 2, 14
        ),
        "defaulted_approved_applications": f"count(*) FILTER (WHERE {_A} AND {_D})",
        "default_rate_90d_pct": _rate(f"count(*) FILTER (WHERE {_A} AND {_D})", f"count(*) FILTER (WHERE {_A})"),
        "confirmed_fraud_cases": f"count(*) FILTER (WHERE {_F})",
        "fraud_rate_pct": _rate(f"count(*) FILTER (WHERE {_F})", "count(*)"),
        "exposure_default_90d": f"CAST(coalesce(sum(approved_amount) FILTER (WHERE {_A} AND {_D}), 0) AS DECIMAL(22,2))",
        "avg_credit_score": _mean("sum(credit_score_internal)", "count(credit_score_internal)", 0, 2, 6),
        "avg_debt_to_income": _mean("sum(debt_to_income)", "count(debt_to_income)", 3, 4, 6),
        "avg_credit_utilization": _mean("sum(credit_utilization)", "count(credit_utilization)", 3, 4, 5),
        "avg_interest_rate_monthly": _mean("sum(interest_rate_monthly)", "count(interest_rate_monthly)", 4, 4, 6),
        "unverified_phone_cases": "count(*) FILTER (WHERE phone_verified IS FALSE)",
        "inconsistent_document_cases": "count(*) FILTER (WHERE document_consistency IS FALSE)",
        "avg_ip_risk_score": _mean("sum(ip_risk_score)", "count(ip_risk_score)", 2, 2, 5),
        "max_ip_risk_score": "max(ip_risk_score)",
        "avg_digital_behavior_score": _mean("sum(digital_behavior_score)", "count(digital_behavior_score)", 2, 2, 5),
        "requested_amount_confirmed_fraud": f"CAST(coalesce(sum(requested_amount) FILTER (WHERE {_F}), 0) AS DECIMAL(22,2))",
        "approved_exposure_confirmed_fraud": f"CAST(coalesce(sum(approved_amount) FILTER (WHERE {_A} AND {_F}), 0) AS DECIMAL(22,2))",
    }
    return ",\n  ".join(f"{m[n]} AS {n}" for n in names)


def _mart(source: str, keys: list[str], names: list[str]) -> str:
    k = ", ".join(keys)
    return f"WITH {STAGING_CTES}\nSELECT {k},\n  {_measures(names)}\nFROM {source} GROUP BY {k}"


_DAILY = [
    "total_applications", "approved_applications", "rejected_applications", "approval_rate_pct",
    "rejection_rate_pct", "total_requested_amount", "total_approved_amount", "avg_requested_amount",
    "avg_approved_amount", "defaulted_approved_applications", "default_rate_90d_pct", "confirmed_fraud_cases",
    "fraud_rate_pct", "exposure_default_90d",
]
_RISK = [
    "total_applications", "approved_applications", "rejected_applications", "approval_rate_pct",
    "avg_credit_score", "avg_debt_to_income", "avg_credit_utilization", "total_requested_amount",
    "total_approved_amount", "defaulted_approved_applications", "default_rate_90d_pct", "exposure_default_90d",
    "confirmed_fraud_cases", "fraud_rate_pct",
]
_FRAUD = [
    "total_applications", "confirmed_fraud_cases", "fraud_rate_pct", "unverified_phone_cases",
    "inconsistent_document_cases", "avg_ip_risk_score", "max_ip_risk_score", "avg_digital_behavior_score",
    "requested_amount_confirmed_fraud", "approved_exposure_confirmed_fraud",
]
_SEGMENT = [
    "total_applications", "total_customers", "approved_applications", "approval_rate_pct",
    "total_requested_amount", "total_approved_amount", "avg_approved_amount", "avg_interest_rate_monthly",
    "defaulted_approved_applications", "default_rate_90d_pct", "exposure_default_90d", "confirmed_fraud_cases",
    "fraud_rate_pct",
]

RISK_BAND_PERFORMANCE = _mart("rowview", ["risk_band"], _RISK)
DAILY_KPIS = _mart("rowview", ["application_date", "year", "quarter", "month", "month_name", "week_of_year"], _DAILY)
MONTHLY_KPIS = _mart("rowview", ["year", "month", "month_name"], _DAILY)
FRAUD_MONITORING = _mart("rowview", ["application_date", "uf", "region", "channel", "channel_group"], _FRAUD)
KPIS_BY_CHANNEL = _mart("rowview", ["channel", "channel_group"], _SEGMENT)
KPIS_BY_REGION = _mart("rowview", ["region", "uf"], _SEGMENT)
KPIS_BY_DIGITAL_SIGNALS = _mart("rowview", ["phone_verified", "document_consistency"], _SEGMENT)

STAGING_RECONCILIATION = f"""WITH {STAGING_CTES}
SELECT r.n AS raw_rows, v.n AS valid_rows, j.n AS rejected_rows, v.n + j.n AS processed_rows, r.n = v.n + j.n AS passed
FROM (SELECT count(*) n FROM validated) r, (SELECT count(*) n FROM validated WHERE len(errors) = 0) v,
     (SELECT count(*) n FROM validated WHERE len(errors) > 0) j"""

REJECTION_SUMMARY = f"""WITH {STAGING_CTES}
SELECT array_to_string(errors, '; ') AS rejection_reason, count(*) AS rejected_rows
FROM validated WHERE len(errors) > 0 GROUP BY 1 ORDER BY 2 DESC, 1"""

RULE_FAILURE_COUNTS = f"""WITH {STAGING_CTES},
codes AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{code}')" for i, (code, _) in enumerate(_rules(), start=1))}) t(rule_number, rule_code))
SELECT CAST(rule_number AS INTEGER) AS rule_number, rule_code,
  (SELECT count(*) FROM validated WHERE list_contains(errors, rule_code)) AS failed_rows,
  (SELECT count(*) FROM validated WHERE len(errors) = 1 AND errors[1] = rule_code) AS only_failure_rows
FROM codes ORDER BY rule_number"""

REPEATED_RAW_IDS = f"""WITH {STAGING_CTES}
SELECT application_id, count(*) AS occurrences, count(DISTINCT source_file) AS source_files
FROM typed WHERE application_id IS NOT NULL GROUP BY application_id HAVING count(*) >= 2"""

RAW_GATE = """SELECT count(*) AS total_rows, count(DISTINCT application_id) AS distinct_ids,
  count(*) > 0 AND count(*) = count(DISTINCT application_id) AS passed,
  CASE WHEN count(*) > 0 AND count(*) = count(DISTINCT application_id) THEN NULL
       WHEN count(*) = 0 THEN 'A carga RAW terminou sem registros.'
       ELSE 'A RAW possui application_id duplicado: total=' || count(*) || ', distintos=' || count(DISTINCT application_id) END AS message
FROM loan_applications"""

RAW_PROFILE = """SELECT count(*) AS raw_rows, count(DISTINCT application_id) AS distinct_applications,
  min(application_date) AS min_application_date, max(application_date) AS max_application_date,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM loan_applications"""

LOCATION_DIMENSION = f"""WITH {STAGING_CTES}
SELECT CAST(row_number() OVER (ORDER BY uf) AS BIGINT) AS location_key, uf, {_region_case('uf')} AS region, 'Brasil' AS country
FROM (SELECT DISTINCT uf FROM staging)"""

CHANNEL_DIMENSION = f"""WITH {STAGING_CTES}
SELECT CAST(row_number() OVER (ORDER BY channel) AS BIGINT) AS channel_key, channel, {_group_case('channel')} AS channel_group
FROM (SELECT DISTINCT channel FROM staging)"""

CALENDAR_DIMENSION = f"""WITH {STAGING_CTES}
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, day(d) AS day, month(d) AS month,
  strftime(d, '%B') AS month_name, quarter(d) AS quarter, year(d) AS year, weekofyear(d) AS week_of_year,
  isodow(d) AS day_of_week, strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(application_date), max(application_date), INTERVAL 1 DAY)) AS d FROM staging)"""

DISTINCT_CUSTOMERS_DAILY = f"""WITH {STAGING_CTES},
firsts AS (SELECT customer_id, min(application_date) AS d FROM staging GROUP BY 1)
SELECT s.application_date, count(*) AS applications, count(DISTINCT s.customer_id) AS distinct_customers,
  coalesce(max(f.n), 0) AS new_customers
FROM staging s LEFT JOIN (SELECT d, count(*) n FROM firsts GROUP BY d) f ON f.d = s.application_date
GROUP BY s.application_date"""

CUSTOMER_DIMENSION = f"""WITH {STAGING_CTES},
latest AS (
  SELECT * FROM staging
  QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY application_date DESC, raw_ingested_at DESC, application_id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, age, gender, education,
  employment_type, months_employed, monthly_income, marital_status, dependents, housing_status,
  bank_relationship_months, credit_history_months
FROM latest"""

FACT_SAMPLE = f"""WITH {STAGING_CTES}
SELECT application_id, application_date, customer_id, uf, channel, requested_amount, approved, default_90d,
  fraud_confirmed
FROM staging ORDER BY application_date, application_id LIMIT 10"""

LAYER_ROW_COUNTS = f"""WITH {STAGING_CTES}
SELECT count(*) AS fact_rows, count(*) AS application_360_rows,
  count(DISTINCT application_date) AS daily_kpi_rows, count(DISTINCT risk_band) AS risk_band_rows,
  (SELECT count(*) FROM (SELECT DISTINCT application_date, uf, channel FROM staging)) AS fraud_monitoring_rows,
  count(*) AS training_rows
FROM staging"""

TRUSTED_RECONCILIATION = f"""WITH {STAGING_CTES}
SELECT count(*) AS staging_rows, count(*) AS fact_rows,
  count(DISTINCT customer_id) AS customers, count(DISTINCT uf) AS locations, count(DISTINCT channel) AS channels,
  (SELECT count(*) FROM (SELECT DISTINCT previous_loans, previous_defaults, bureau_inquiries_90d, open_credit_lines,
     credit_utilization, delinquency_12m, avg_payment_delay_days, monthly_existing_debt, debt_to_income FROM staging))
    AS credit_profiles,
  (SELECT count(*) FROM (SELECT DISTINCT digital_behavior_score, device_age_months, email_age_months, phone_verified,
     document_consistency, ip_risk_score FROM staging)) AS digital_profiles,
  CAST(date_diff('day', min(application_date), max(application_date)) + 1 AS BIGINT) AS calendar_days,
  TRUE AS passed
FROM staging"""

NULL_COUNT_REPORT = f"""WITH {STAGING_CTES}
SELECT 'staging' AS layer, c AS column_name, n AS null_rows FROM (
  SELECT 'application_id' c, count(*) FILTER (WHERE application_id IS NULL) n FROM staging UNION ALL
  SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM staging UNION ALL
  SELECT 'application_date', count(*) FILTER (WHERE application_date IS NULL) FROM staging UNION ALL
  SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL) FROM staging UNION ALL
  SELECT 'raw_ingested_at', count(*) FILTER (WHERE raw_ingested_at IS NULL) FROM staging)
UNION ALL
SELECT 'application_360', c, n FROM (
  SELECT 'application_id' c, count(*) FILTER (WHERE application_id IS NULL) n FROM staging UNION ALL
  SELECT 'application_date', count(*) FILTER (WHERE application_date IS NULL) FROM staging UNION ALL
  SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM staging UNION ALL
  SELECT 'uf', count(*) FILTER (WHERE uf IS NULL) FROM staging UNION ALL
  SELECT 'channel', count(*) FILTER (WHERE channel IS NULL) FROM staging UNION ALL
  SELECT 'requested_amount', count(*) FILTER (WHERE requested_amount IS NULL) FROM staging UNION ALL
  SELECT 'approved', count(*) FILTER (WHERE approved IS NULL) FROM staging UNION ALL
  SELECT 'risk_band', count(*) FILTER (WHERE risk_band IS NULL) FROM staging)"""

BATCH_HISTORY = """WITH runs AS (
  SELECT * FROM (SELECT DISTINCT * FROM batch_control WHERE pipeline_name = 'credit_incremental')
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY completed_at DESC NULLS LAST, status) = 1
)
SELECT batch_id, pipeline_name, source_file, status, started_at, completed_at, raw_rows, valid_rows,
  rejected_rows, fact_rows, error_message
FROM runs ORDER BY started_at DESC, batch_id LIMIT 5"""

REFERENCE_SQL: dict[str, str] = {
    "raw_gate": RAW_GATE,
    "raw_profile": RAW_PROFILE,
    "staging_reconciliation": STAGING_RECONCILIATION,
    "rejection_summary": REJECTION_SUMMARY,
    "rule_failure_counts": RULE_FAILURE_COUNTS,
    "repeated_raw_ids": REPEATED_RAW_IDS,
    "risk_band_performance": RISK_BAND_PERFORMANCE,
    "daily_kpis": DAILY_KPIS,
    "monthly_kpis": MONTHLY_KPIS,
    "fraud_monitoring": FRAUD_MONITORING,
    "kpis_by_channel": KPIS_BY_CHANNEL,
    "kpis_by_region": KPIS_BY_REGION,
    "kpis_by_digital_signals": KPIS_BY_DIGITAL_SIGNALS,
    "location_dimension": LOCATION_DIMENSION,
    "channel_dimension": CHANNEL_DIMENSION,
    "calendar_dimension": CALENDAR_DIMENSION,
    "customer_dimension": CUSTOMER_DIMENSION,
    "fact_sample": FACT_SAMPLE,
    "layer_row_counts": LAYER_ROW_COUNTS,
    "trusted_reconciliation": TRUSTED_RECONCILIATION,
    "null_count_report": NULL_COUNT_REPORT,
    "batch_history": BATCH_HISTORY,
}
