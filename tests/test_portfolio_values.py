"""Portfolio measures on small made-up loans with known results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendstar.operators import analytics, star
from lendstar.plans.refresh import full_refresh

LOAN = (
    "application_date date, customer_id string, risk_band string, approved boolean, approved_amount decimal(12,2), "
    "interest_rate_monthly double, term_months int, default_90d boolean, fraud_confirmed boolean"
)


def loans(spark, *rows):
    return spark.createDataFrame(rows, LOAN)


def loan(day, amount, customer="c", band="A", approved=True, rate=0.0, term=12, default=False, fraud=False):
    return day, customer, band, approved, Decimal(amount), rate, term, default, fraud


def test_growth_compares_calendar_months(spark):
    """A month without applications hides only the growth that needs it."""
    found = analytics.portfolio_growth(
        loans(
            spark,
            loan(date(2024, 1, 5), 100),
            loan(date(2024, 2, 5), 150, "d"),
            loan(date(2024, 4, 5), 60),
            loan(date(2025, 1, 5), 300),
            loan(date(2025, 3, 5), 10),
            loan(date(2025, 4, 5), 0, approved=False),
        )
    ).collect()
    assert [(r["month_over_month_growth_pct"], r["year_over_year_growth_pct"]) for r in found] == [
        (None, None), (50, None), (None, None), (None, 200), (None, None), (-100, -100),
    ]
    assert [r["cumulative_originated_amount"] for r in found] == [100, 250, 310, 610, 620, 620]


def test_fraud_detection_splits_caught_and_missed(spark):
    day = date(2024, 1, 5)
    found = analytics.fraud_detection_rate(
        loans(spark, loan(day, 100, fraud=True), loan(day, 50, approved=False, fraud=True), loan(day, 70))
    ).first()
    assert (found["confirmed_frauds"], found["caught_at_decision"], found["missed_at_decision"]) == (2, 1, 1)
    assert (found["detection_rate_pct"], found["missed_exposure"]) == (50, 100)


def test_orphans_count_every_row_of_a_lost_key(spark):
    names = ["customer_key", "location_key", "channel_key", "credit_profile_key", "digital_risk_key", "date_key"]
    fact = spark.createDataFrame([(1,) * 6] * 5 + [(2,) * 6, (None,) * 6], ", ".join(f"{x} bigint" for x in names))
    whole = fact.where("date_key is not null").distinct()
    dims = star.Dimensions(
        calendar=whole, customer=whole.where("customer_key = 2"), location=whole, channel=whole, credit_profile=whole, digital_risk=whole
    )
    found = star.orphan_key_counts(fact, dims).first()
    assert found["orphan_customer"] == 6 and found["orphan_date"] == 1


def test_application_keys_cover_the_fact(spark, small_dir):
    fact = full_refresh(spark, small_dir).fact
    n, low, high, distinct = fact.agg(
        F.count("*"), F.min("application_key"), F.max("application_key"), F.count_distinct("application_key")
    ).first()
    assert (low, high, distinct) == (1, n, n)
