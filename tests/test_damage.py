"""Every check of the analytics layer fails on a layer in which one value is wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendstar.operators import checks
from lendstar.plans.refresh import full_refresh
from lendstar.sources.tables import materialize

MARTS = {"daily": "daily_kpis", "risk": "risk_band_performance", "fraud": "fraud_monitoring", "training": "model_training_dataset"}


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    """The stored application view, marts, staging and fact of a sound build."""
    wh = full_refresh(spark, small_dir)
    stored = {"view": materialize(wh.application_360, "view"), "staging": wh.staging, "fact": materialize(wh.fact, "fact")}
    return stored | {name: materialize(getattr(wh, mart), name).coalesce(1) for name, mart in MARTS.items()}


def with_one(df, column, value, where="true"):
    """``df`` with ``column`` set to ``value`` in the first row that meets ``where``."""
    rows = df.withColumn("__row", F.monotonically_increasing_id())
    first = rows.where(where).agg(F.min("__row")).first()[0]
    assert first is not None
    return rows.withColumn(column, F.when(F.col("__row") == first, F.expr(value).cast(df.schema[column].dataType)).otherwise(F.col(column))).drop("__row")


def observed(df) -> dict:
    """The one row of a check, or of a check that lists names and numbers, as a dict."""
    if "violations" in df.columns:
        return {x["check_name"]: x["violations"] for x in df.collect()}
    return df.first().asDict()


STAGING = lambda df: checks.violation_counts(df, "staging", checks.staging_violation_conditions())
FACT = lambda df: checks.violation_counts(df, "fact", checks.fact_violation_conditions())

# (layer to damage, column, wrong value, rows it may strike, check, what it must report)
ONE_ROW = [
    ("staging", "age", "17", "true", STAGING, {"invalid_age": 1}),
    ("staging", "monthly_income", "0", "true", STAGING, {"invalid_income": 1}),
    ("staging", "approved_amount", "requested_amount + 1", "true", STAGING, {"invalid_approved_amount": 1}),
    ("staging", "risk_band", "'F'", "true", STAGING, {"invalid_risk_band": 1}),
    ("fact", "credit_score_internal", "951", "true", FACT, {"invalid_score": 1}),
    ("fact", "date_key", "date_key + 1", "true", FACT, {"invalid_date_key": 1}),
    ("view", "decision_status", "'rejected'", "approved", checks.derived_field_check, {"invalid_approved_status": 1}),
    ("view", "default_90d_flag", "1 - default_90d_flag", "true", checks.derived_field_check, {"invalid_default_flag": 1}),
    ("view", "installment_to_income", "null", "true", checks.derived_field_check, {"invalid_installment_income_ratio": 1}),
    ("daily", "application_date", "null", "true", checks.daily_kpi_sanity, {"null_dates": 1, "duplicate_dates": 1}),
    ("daily", "fraud_rate_pct", "101", "true", checks.daily_kpi_sanity, {"invalid_fraud_rates": 1}),
    ("daily", "approval_rate_pct", "approval_rate_pct / 2 + 1", "approval_rate_pct > 50", checks.daily_kpi_sanity, {"invalid_decision_rate_sum": 1}),
    ("risk", "default_rate_90d_pct", "-1", "true", checks.risk_band_sanity, {"invalid_default_rates": 1}),
    ("risk", "approved_applications", "approved_applications + 1", "true", checks.risk_band_sanity, {"invalid_decision_counts": 1}),
    ("fraud", "uf", "null", "true", checks.fraud_monitoring_sanity, {"null_group_keys": 1}),
    ("fraud", "confirmed_fraud_cases", "total_applications + 1", "true", checks.fraud_monitoring_sanity, {"fraud_count_greater_than_total": 1}),
    ("training", "eligible_default_model", "true", "not eligible_default_model", checks.eligibility_check, {"invalid_default_eligibility": 1}),
    ("training", "eligible_fraud_model", "false", "eligible_fraud_model", checks.eligibility_check, {"missing_fraud_eligibility": 1}),
]


@pytest.mark.parametrize("layer, column, value, where, check, expected", ONE_ROW, ids=[f"{x[0]}-{x[1]}" for x in ONE_ROW])
def test_one_wrong_value_is_counted(layers, layer, column, value, where, check, expected):
    sound = observed(check(layers[layer]))
    found = observed(check(with_one(layers[layer], column, value, where)))
    assert {k: v for k, v in found.items() if v != sound[k]} == expected and not any(sound.values())


RECONCILED = [
    ("daily", "total_requested_amount", checks.daily_kpi_reconciliation, "requested_amount_difference"),
    ("risk", "total_applications", checks.risk_band_reconciliation, "application_count_difference"),
    ("fraud", "requested_amount_confirmed_fraud", checks.fraud_reconciliation, "fraud_requested_amount_difference"),
]


@pytest.mark.parametrize("layer, column, check, difference", RECONCILED, ids=[x[0] for x in RECONCILED])
def test_a_mart_that_is_off_by_one_is_reported(layers, layer, column, check, difference):
    assert observed(check(layers[layer], layers["view"]))[difference] == 0
    damaged = with_one(layers[layer], column, f"{column} + 1", f"{column} is not null")
    assert observed(check(damaged, layers["view"]))[difference] == 1


def test_wrong_rates_bands_and_grain_are_named(layers):
    assert checks.daily_rate_mismatches(layers["daily"]).count() == 0
    assert checks.daily_rate_mismatches(with_one(layers["daily"], "approval_rate_pct", "approval_rate_pct + 1")).count() == 1
    assert observed(checks.risk_band_domain_check(with_one(layers["risk"], "risk_band", "'X'")))["unexpected_bands"] == ["X"]
    view = layers["view"]
    grain = checks.grain_check(layers["fact"], view.unionByName(view.limit(1)), layers["training"]).where("layer = 'application_360'").first()
    assert grain["child_rows"] == grain["parent_rows"] + 1 == grain["distinct_ids"] + 1


def test_target_distribution_counts_every_row_once(layers):
    rows = layers["training"].collect()
    keys = ("selection_approved", "target_default_90d", "target_fraud_confirmed", "eligible_default_model", "eligible_fraud_model")
    counts: dict = {}
    for x in rows:
        key = tuple(x[k] for k in keys)
        counts[key] = counts.get(key, 0) + 1
    assert {tuple(x)[:5]: x["rows"] for x in checks.target_distribution(layers["training"]).collect()} == counts
