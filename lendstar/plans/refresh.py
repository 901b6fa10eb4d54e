"""Ready-made jobs over a folder of input tables.

Each function takes a session and the folder holding ``loan_applications``
(and, where needed, ``outcome_reports`` and ``batch_control``) as Parquet, and
returns the result as a DataFrame.  Queries over the full-refresh warehouse
build its layers lazily from the feed; Spark plans each query end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.operators import checks, marts, validation
from lendstar.plans.warehouse import Warehouse
from lendstar.sources.feed import read_applications


def full_refresh(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The lazy layers of one full refresh of the application feed."""
    return Warehouse(read_applications(spark, tables_dir))


# ---------------------------------------------------------------- raw and staging


def raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines under the 44-column raw schema, unchanged."""
    return read_applications(spark, tables_dir)


def standardized_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.standardize_text(read_applications(spark, tables_dir))


def typed_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).typed


def rule_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.rule_evaluation(full_refresh(spark, tables_dir).validated)


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.rule_failure_counts(full_refresh(spark, tables_dir).validated)


def repeated_raw_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.repeated_raw_ids(full_refresh(spark, tables_dir).typed)


def staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).staging


def rejected_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).rejected


def raw_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.raw_gate(read_applications(spark, tables_dir))


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.raw_profile(read_applications(spark, tables_dir))


def staging_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).staging_reconciliation()


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.rejection_summary(full_refresh(spark, tables_dir).rejected)


def staging_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).staging_gate()


def staging_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.staging_sample(full_refresh(spark, tables_dir).staging_plan)


# ---------------------------------------------------------------- star


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).dims.calendar


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).dims.customer


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).dims.location


def channel_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).dims.channel


def credit_profile_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).dims.credit_profile


def digital_risk_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).dims.digital_risk


def application_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).fact


def orphan_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).orphan_key_counts


def trusted_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).trusted_reconciliation()


def trusted_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).trusted_gate()


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).duplicate_key_report()


def null_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).null_count_report()


def rule_violation_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).rule_violation_recheck()


def fact_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_refresh(spark, tables_dir)
    return checks.fact_sample(wh.fact, wh.dims)


# ---------------------------------------------------------------- marts


def application_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).application_360


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).daily_kpis


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).monthly_kpis


def risk_band_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).risk_band_performance


def fraud_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).fraud_monitoring


def model_training_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).model_training_dataset


def kpis_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).segment_kpis(["channel", "channel_group"])


def kpis_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).segment_kpis(["region", "uf"])


def kpis_by_employment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).segment_kpis(["employment_type"])


def kpis_by_digital_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).segment_kpis(["phone_verified", "document_consistency"])


# ---------------------------------------------------------------- analytics checks


def grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).grain_check()


def derived_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.derived_field_check(full_refresh(spark, tables_dir).application_360)


def daily_kpi_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_refresh(spark, tables_dir)
    return checks.daily_kpi_reconciliation(wh.daily_kpis, wh.application_360)


def daily_kpi_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.daily_kpi_sanity(full_refresh(spark, tables_dir).daily_kpis)


def daily_rate_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.daily_rate_mismatches(full_refresh(spark, tables_dir).daily_kpis)


def risk_band_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.risk_band_domain_check(full_refresh(spark, tables_dir).risk_band_performance)


def risk_band_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_refresh(spark, tables_dir)
    return checks.risk_band_reconciliation(wh.risk_band_performance, wh.application_360)


def risk_band_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.risk_band_sanity(full_refresh(spark, tables_dir).risk_band_performance)


def fraud_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_refresh(spark, tables_dir)
    return checks.fraud_reconciliation(wh.fraud_monitoring, wh.application_360)


def fraud_monitoring_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.fraud_monitoring_sanity(full_refresh(spark, tables_dir).fraud_monitoring)


def eligibility_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.eligibility_check(full_refresh(spark, tables_dir).model_training_dataset)


def target_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.target_distribution(full_refresh(spark, tables_dir).model_training_dataset)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_refresh(spark, tables_dir).layer_row_counts()


def analytics_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = full_refresh(spark, tables_dir)
    warehouse.publish_marts()
    return warehouse.analytics_gate()


