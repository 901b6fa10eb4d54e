"""Checks must fail on damaged layers; sketches and models meet their bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendstar.operators import analytics, checks
from lendstar.plans.refresh import full_refresh
from lendstar.plans.warehouse import MART_VIEWS


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    return full_refresh(spark, small_dir)


def test_clean_build_passes_all_gates(spark, warehouse):
    warehouse.publish_marts()
    for gate in (warehouse.staging_gate(), warehouse.trusted_gate(), warehouse.analytics_gate()):
        failed = [r["check_name"] for r in gate.collect() if not r["passed"]]
        assert failed == []
    spark.catalog.dropTempView(next(iter(MART_VIEWS)))
    gate = {r["check_name"]: r for r in warehouse.analytics_gate().collect()}
    assert gate["catalog.missing_views"]["observed"] == 1 and not gate["catalog.missing_views"]["passed"]


def test_damaged_star_is_reported(spark, small_dir, warehouse):
    fact = warehouse.fact
    dims = warehouse.dims
    one_location = dims.location.orderBy("location_key").first()["location_key"]
    lost_rows = fact.where(F.col("location_key") == one_location).count()
    damaged = full_refresh(spark, small_dir)
    damaged_fact = fact.unionByName(fact.orderBy("application_id").limit(1))
    broken_location = dims.location.where(F.col("location_key") != one_location)
    damaged.use_layers(staging=warehouse.staging, rejected=warehouse.rejected)
    from lendstar.operators.star import Dimensions

    damaged.use_layers(
        dims=Dimensions(
            calendar=dims.calendar,
            customer=dims.customer,
            location=broken_location,
            channel=dims.channel,
            credit_profile=dims.credit_profile,
            digital_risk=dims.digital_risk,
        )
    )
    damaged.use_layers(fact=damaged_fact)
    orphans = damaged.orphan_key_counts.first()
    assert orphans["orphan_location"] == lost_rows
    assert orphans["orphan_customer"] == 0
    doubled = fact.orderBy("application_id").first()
    seen = {"fact"} if doubled["location_key"] == one_location else {"fact", "application_360", "model_training_dataset"}
    assert {(r["layer"], r["occurrences"]) for r in damaged.duplicate_key_report().collect()} == {(x, 2) for x in seen}
    gate = {r["check_name"]: r for r in damaged.trusted_gate().collect()}
    assert gate["staging_minus_fact"]["observed"] == -1
    assert gate["orphan_location"]["passed"] is False
    rec = damaged.trusted_reconciliation().first()
    assert rec["passed"] is False


def test_raw_gate_fails_on_repeats_and_empty(spark, small_dir):
    from lendstar.sources.feed import read_applications

    raw = read_applications(spark, small_dir)
    empty = checks.raw_gate(raw.limit(0)).first()
    assert empty["passed"] is False and empty["message"] == "A carga RAW terminou sem registros."
    doubled = checks.raw_gate(raw.unionByName(raw.limit(1))).first()
    assert doubled["passed"] is False and doubled["message"].startswith("A RAW possui application_id duplicado")


def test_approx_distinct_customers_within_bound(spark, medium_dir):
    staging = full_refresh(spark, medium_dir).staging
    exact = {r["application_date"]: r["distinct_customers"] for r in analytics.distinct_customers_daily(staging).collect()}
    for r in analytics.approx_distinct_customers_daily(staging).collect():
        truth = exact[r["application_date"]]
        assert abs(r["approx_customers"] - truth) <= max(2, 0.05 * truth)


def test_quantiles_within_five_percent(spark, medium_dir):
    staging = full_refresh(spark, medium_dir).staging
    pdf = staging.select("risk_band", F.col("requested_amount").cast("double").alias("v")).toPandas()
    got = {r["risk_band"]: r for r in analytics.amount_quantiles_by_risk_band(staging).collect()}
    for band, group in pdf.groupby("risk_band"):
        values = sorted(group["v"])
        n = len(values)
        for q, col in ((0.5, "p50_requested"), (0.9, "p90_requested"), (0.99, "p99_requested")):
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert abs(got[band][col] - exact) <= 0.05 * exact
