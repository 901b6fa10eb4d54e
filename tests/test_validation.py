"""Rule, parsing and rounding edge cases on small hand-made feeds.

All rows here are made up for the tests: one valid base line, with single
fields overridden to sit on either side of a rule's boundary.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from lendstar.operators import validation
from lendstar.schema import RAW_SCHEMA

BASE = {
    "application_id": "APP000000000001",
    "customer_id": "CUS00000000001",
    "application_date": "2024-03-15",
    "uf": "SP",
    "channel": "app_android",
    "age": "35",
    "gender": "F",
    "education": "superior",
    "employment_type": "clt",
    "months_employed": "48",
    "monthly_income": "5000.00",
    "bank_relationship_months": "60",
    "marital_status": "casado",
    "dependents": "1",
    "housing_status": "alugado",
    "credit_history_months": "120",
    "previous_loans": "3",
    "previous_defaults": "1",
    "bureau_inquiries_90d": "2",
    "open_credit_lines": "4",
    "credit_utilization": "0.350",
    "delinquency_12m": "0",
    "avg_payment_delay_days": "1.50",
    "monthly_existing_debt": "800.00",
    "requested_amount": "10000.00",
    "loan_purpose": "consumo",
    "term_months": "24",
    "estimated_installment": "520.00",
    "debt_to_income": "0.400",
    "digital_behavior_score": "70.00",
    "device_age_months": "20",
    "email_age_months": "30",
    "phone_verified": "1",
    "document_consistency": "true",
    "ip_risk_score": "10.00",
    "credit_score_internal": "700",
    "risk_band": "B",
    "approved": "1",
    "approved_amount": "9000.00",
    "interest_rate_monthly": "0.0400",
    "default_90d": "0",
    "fraud_confirmed": "no",
    "source_file": "applications_20240316.csv",
    "ingested_at": datetime(2024, 3, 16, 2, 0, 0),
}


def feed(spark, overrides: list[dict]):
    rows = []
    for i, o in enumerate(overrides):
        row = dict(BASE, application_id=f"APP{i:012d}")
        row.update(o)
        rows.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def errors_of(spark, overrides: list[dict]) -> list[list[str]]:
    validated = validation.evaluate_rules(feed(spark, overrides))
    by_id = {r["_raw"]["application_id"]: list(r["validation_errors"]) for r in validated.collect()}
    return [by_id[f"APP{i:012d}"] if "application_id" not in o else by_id[o["application_id"]] for i, o in enumerate(overrides)]


@pytest.mark.parametrize(
    "field,value,code",
    [
        ("age", "17", "invalid_age"),
        ("age", "81", "invalid_age"),
        ("credit_score_internal", "249", "invalid_credit_score_internal"),
        ("credit_score_internal", "951", "invalid_credit_score_internal"),
        ("credit_utilization", "1.0004", "invalid_credit_utilization"),
        ("age", "30.0", "invalid_age"),
        ("age", "1e3", "invalid_age"),
        ("approved", "y", "invalid_approved"),
        ("approved", "sim", "invalid_approved"),
        ("approved", "\ttrue", "invalid_approved"),
        ("monthly_income", "1,5", "invalid_monthly_income"),
        ("monthly_income", "NaN", "invalid_monthly_income"),
        ("monthly_income", "R$ 100", "invalid_monthly_income"),
        ("application_date", "31/12/2025", "invalid_application_date"),
        ("application_date", "2024-02-30", "invalid_application_date"),
        ("application_date", "20240105", "invalid_application_date"),
        ("uf", "S P", "invalid_uf"),
        ("uf", "\tSP", "invalid_uf"),
        ("channel", "telefone", "invalid_channel"),
        ("channel", "ápp_android", "invalid_channel"),
        ("debt_to_income", "2.5001", "invalid_debt_to_income"),
        ("customer_id", "   ", "missing_customer_id"),
        ("source_file", None, "missing_source_file"),
        ("ingested_at", None, "missing_raw_ingested_at"),
        ("default_90d", "", "invalid_default_90d"),
        ("customer_id", "C" * 31, "value_exceeds_storage"),
        ("requested_amount", "9999999999.995", "value_exceeds_storage"),
        ("ip_risk_score", "10000000000", "value_exceeds_storage"),
    ],
)
def test_single_rule_fires(spark, field, value, code):
    (errors,) = errors_of(spark, [{field: value}])
    assert code in errors


@pytest.mark.parametrize(
    "field,value",
    [
        ("age", "18"),
        ("age", "80"),
        ("age", " 35 "),
        ("age", "+35"),
        ("credit_score_internal", "250"),
        ("credit_score_internal", "950"),
        ("gender", "NA"),
        ("gender", " f "),
        ("approved", " YES "),
        ("monthly_income", "0.004"),
        ("monthly_income", "5e3"),
        ("monthly_income", " 5000.5 "),
        ("application_date", "2024-2-3"),
        ("application_date", " 2024-01-05 "),
        ("application_date", "\t2024-01-05"),
        ("channel", " WEB "),
        ("fraud_confirmed", "F"),
        ("debt_to_income", "2.5"),
        ("credit_utilization", "1"),
    ],
)
def test_boundary_values_pass(spark, field, value):
    (errors,) = errors_of(spark, [{field: value}])
    assert errors == []


def test_reason_order_and_cross_field_nulls(spark):
    rows = [
        {"age": "17", "risk_band": "F"},
        {"approved_amount": None},
        {"previous_loans": "1", "previous_defaults": "2"},
        {"approved": "1", "requested_amount": "100.00", "approved_amount": "100.01"},
        {"approved": "1", "approved_amount": "0"},
        {"approved": "0", "approved_amount": "1.00"},
    ]
    got = errors_of(spark, rows)
    assert got[0] == ["invalid_age", "invalid_risk_band"]
    assert got[1] == ["invalid_approved_amount"]
    assert got[2] == ["defaults_greater_than_previous_loans"]
    assert got[3] == ["approved_amount_greater_than_requested"]
    assert got[4] == ["approved_application_without_amount"]
    assert got[5] == ["rejected_application_with_approved_amount"]


def test_every_copy_of_a_repeated_id_is_rejected(spark):
    rows = [
        {"application_id": "APP1"},
        {"application_id": " APP1 "},
        {"application_id": "app1"},
        {"application_id": "   "},
        {"application_id": None},
    ]
    validated = validation.evaluate_rules(feed(spark, rows)).collect()
    by_raw = {r["_raw"]["application_id"]: list(r["validation_errors"]) for r in validated}
    assert by_raw["APP1"] == ["duplicate_application_id"]
    assert by_raw[" APP1 "] == ["duplicate_application_id"]
    assert by_raw["app1"] == []
    assert by_raw["   "] == ["missing_application_id"]
    assert by_raw[None] == ["missing_application_id"]


def test_staging_rounds_after_validating_and_quarantine_keeps_the_line(spark):
    rows = [
        {"application_id": "A1", "monthly_income": "0.004", "credit_utilization": "0.3335"},
        {"application_id": "A2", "age": "17", "gender": None, "ingested_at": datetime(2024, 3, 16, 2, 0, 0, 123456)},
    ]
    validated = validation.evaluate_rules(feed(spark, rows))
    staging = validation.accept_valid(validated, datetime(2026, 1, 1)).collect()
    rejected = validation.quarantine(validated, datetime(2026, 1, 1)).collect()
    assert len(staging) == 1 and len(rejected) == 1
    assert staging[0]["monthly_income"] == Decimal("0.00")
    assert staging[0]["credit_utilization"] == Decimal("0.334")
    import json

    record = json.loads(rejected[0]["raw_record"])
    assert set(record) == set(RAW_SCHEMA.fieldNames())
    assert record["gender"] is None and record["age"] == "17"
    assert record["ingested_at"] == "2024-03-16T02:00:00.123456"
    assert rejected[0]["rejection_reason"] == "invalid_age; invalid_gender"


def test_standardisation_keeps_id_case_and_other_spaces(spark):
    rows = [{"application_id": " App7 ", "uf": " sp ", "loan_purpose": " CONSUMO", "customer_id": "\tCUS1"}]
    out = validation.standardize_text(feed(spark, rows)).collect()[0]
    assert out["application_id"] == "App7"
    assert out["uf"] == "SP"
    assert out["loan_purpose"] == "consumo"
    assert out["customer_id"] == "\tCUS1"
    assert out["age"] == "35"


def test_outcomes_may_be_blank_in_a_per_file_load(spark):
    rows = [
        {"application_id": "A1", "default_90d": "", "fraud_confirmed": None},
        {"application_id": "A2", "default_90d": "maybe"},
    ]
    validated = validation.evaluate_rules(feed(spark, rows), outcomes_optional=True).collect()
    by_id = {r["application_id"]: list(r["validation_errors"]) for r in validated}
    assert by_id["A1"] == []
    assert by_id["A2"] == ["invalid_default_90d"]
