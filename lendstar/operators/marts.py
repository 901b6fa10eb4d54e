"""Analytical marts over the star.

Every mart is one grouped aggregation over the application view (or over the
subset of the star it reads) using the shared measures of
:mod:`lendstar.functions.measures`.  Nothing is materialised: a mart is a plan,
and Catalyst prunes each one down to the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.functions.measures import aggregate_measures, is_false, is_true, rounded_ratio
from lendstar.schema import (
    CREDIT_PROFILE_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    DIGITAL_PROFILE_ATTRIBUTES,
    FACT_MEASURES,
)

CALENDAR_ATTRIBUTES = (
    "day",
    "month",
    "month_name",
    "quarter",
    "year",
    "week_of_year",
    "day_of_week",
    "day_name",
    "is_weekend",
)

APPLICATION_360_COLUMNS: tuple[str, ...] = (
    "application_key",
    "application_id",
    "date_key",
    "customer_key",
    "customer_id",
    "location_key",
    "channel_key",
    "credit_profile_key",
    "digital_risk_key",
    "application_date",
    *CALENDAR_ATTRIBUTES,
    "uf",
    "region",
    "country",
    "channel",
    "channel_group",
    *CUSTOMER_ATTRIBUTES,
    *CREDIT_PROFILE_ATTRIBUTES,
    *DIGITAL_PROFILE_ATTRIBUTES,
    *FACT_MEASURES,
    "decision_status",
    "approved_flag",
    "default_90d_flag",
    "fraud_confirmed_flag",
    "requested_amount_to_income",
    "installment_to_income",
)

# Columns of the application view that reveal the decision or its aftermath;
# none of them may feed a model.
LEAKAGE_COLUMNS = (
    "approved_amount",
    "interest_rate_monthly",
    "decision_status",
    "approved_flag",
    "default_90d_flag",
    "fraud_confirmed_flag",
)


def decision_status(approved: str = "approved"):
    return (
        F.when(is_true(approved), F.lit("approved"))
        .when(is_false(approved), F.lit("rejected"))
        .otherwise(F.lit("unknown"))
    )


def flag(c: str):
    """1 when true, 0 otherwise (NULL included)."""
    return F.when(is_true(c), F.lit(1)).otherwise(F.lit(0))


def income_ratio(amount: str, income: str = "monthly_income"):
    """amount / income to 4 places, half up; NULL on zero income."""
    return rounded_ratio(F.col(amount), F.col(income), 4, 18)


def with_derived_fields(view: DataFrame) -> DataFrame:
    """Decision status, three 0/1 flags and the two income ratios.

    The income ratios divide by the customer dimension's (latest) income.
    """
    return view.withColumns(
        {
            "decision_status": decision_status(),
            "approved_flag": flag("approved"),
            "default_90d_flag": flag("default_90d"),
            "fraud_confirmed_flag": flag("fraud_confirmed"),
            "requested_amount_to_income": income_ratio("requested_amount"),
            "installment_to_income": income_ratio("estimated_installment"),
        }
    )


def application_360(star: DataFrame) -> DataFrame:
    """One row per application: the star flattened, plus derived fields."""
    return with_derived_fields(star).select(*APPLICATION_360_COLUMNS)


DAILY_MEASURES = (
    "total_applications",
    "approved_applications",
    "rejected_applications",
    "approval_rate_pct",
    "rejection_rate_pct",
    "total_requested_amount",
    "total_approved_amount",
    "avg_requested_amount",
    "avg_approved_amount",
    "defaulted_approved_applications",
    "default_rate_90d_pct",
    "confirmed_fraud_cases",
    "fraud_rate_pct",
    "exposure_default_90d",
)

RISK_MEASURES = (
    "total_applications",
    "approved_applications",
    "rejected_applications",
    "approval_rate_pct",
    "avg_credit_score",
    "avg_debt_to_income",
    "avg_credit_utilization",
    "total_requested_amount",
    "total_approved_amount",
    "defaulted_approved_applications",
    "default_rate_90d_pct",
    "exposure_default_90d",
    "confirmed_fraud_cases",
    "fraud_rate_pct",
)

FRAUD_MEASURES = (
    "total_applications",
    "confirmed_fraud_cases",
    "fraud_rate_pct",
    "unverified_phone_cases",
    "inconsistent_document_cases",
    "avg_ip_risk_score",
    "max_ip_risk_score",
    "avg_digital_behavior_score",
    "requested_amount_confirmed_fraud",
    "approved_exposure_confirmed_fraud",
)

SEGMENT_MEASURES = (
    "total_applications",
    "total_customers",
    "approved_applications",
    "approval_rate_pct",
    "total_requested_amount",
    "total_approved_amount",
    "avg_approved_amount",
    "avg_interest_rate_monthly",
    "defaulted_approved_applications",
    "default_rate_90d_pct",
    "exposure_default_90d",
    "confirmed_fraud_cases",
    "fraud_rate_pct",
)

def daily_kpis(view: DataFrame) -> DataFrame:
    """KPIs per application date that has applications."""
    keys = ["application_date", "year", "quarter", "month", "month_name", "week_of_year"]
    return aggregate_measures(view, keys, DAILY_MEASURES)


def monthly_kpis(view: DataFrame) -> DataFrame:
    """The daily measures recomputed over each calendar month's rows."""
    return aggregate_measures(view, ["year", "month", "month_name"], DAILY_MEASURES)


def risk_band_performance(view: DataFrame) -> DataFrame:
    """Approval, default, fraud and exposure measures per risk band."""
    return aggregate_measures(view, ["risk_band"], RISK_MEASURES)


def fraud_monitoring(view: DataFrame) -> DataFrame:
    """Observed fraud signals by day, state and channel; no score is computed."""
    keys = ["application_date", "uf", "region", "channel", "channel_group"]
    return aggregate_measures(view, keys, FRAUD_MEASURES)


def segment_kpis(view: DataFrame, by: list[str]) -> DataFrame:
    """The segment measures (volume, customers, approval, amounts, mean interest
    rate, default and fraud) for any grouping of the application view."""
    return aggregate_measures(view, by, SEGMENT_MEASURES)


TRAINING_FEATURES: tuple[str, ...] = (
    "uf",
    "region",
    "channel",
    "channel_group",
    *CUSTOMER_ATTRIBUTES,
    *CREDIT_PROFILE_ATTRIBUTES,
    "requested_amount",
    "loan_purpose",
    "term_months",
    "estimated_installment",
    "requested_amount_to_income",
    "installment_to_income",
    *DIGITAL_PROFILE_ATTRIBUTES,
)


def model_training_dataset(app360: DataFrame) -> DataFrame:
    """Pre-decision features, both targets and the two model eligibility flags.

    Post-decision fields are left out so no model learns from the decision.
    """
    return app360.select(
        "application_id",
        "application_date",
        *TRAINING_FEATURES,
        F.col("approved").alias("selection_approved"),
        F.col("default_90d").alias("target_default_90d"),
        F.col("fraud_confirmed").alias("target_fraud_confirmed"),
        (
            is_true("approved") & F.col("default_90d").isNotNull() & is_false("fraud_confirmed")
        ).alias("eligible_default_model"),
        F.col("fraud_confirmed").isNotNull().alias("eligible_fraud_model"),
    )
