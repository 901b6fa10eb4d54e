"""Jobs about customers and risk over the current applications of a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import backtest, customer_versions, decisions, fairness, history, models, risk_factors, rings
from lendstar.plans.incremental import incremental_load, merged_outcomes
from lendstar.session import work_dir
from lendstar.sources.feed import read_outcome_reports
from lendstar.sources.tables import materialize, read_table, replace_table


def _with_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(merged_outcomes(spark, tables_dir, incremental_load(spark, tables_dir).state), "current-applications")


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers linked by shared digital profiles, with their ring's applications and confirmed frauds."""
    return rings.fraud_rings(_with_outcomes(spark, tables_dir))


def customer_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of the customer's earlier applications on the day of each application."""
    return history.history_features(incremental_load(spark, tables_dir).state, read_outcome_reports(spark, tables_dir))


def risk_factor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes known before the decision, ranked by how they separate defaulted loans."""
    return risk_factors.rank_risk_factors(_with_outcomes(spark, tables_dir))


def credit_decision_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions on all applications from 2026 on, by models trained on those before."""
    root, applications = work_dir(spark, "credit-decisions"), incremental_load(spark, tables_dir).state
    decisions.train_policy(applications, os.path.join(root, "policy"))
    later = applications.where(F.col("application_date") >= F.lit(models.CUTOFF))
    decided = decisions.decide(later, os.path.join(root, "policy"), os.path.join(root, "decisions"))
    return decided.select("application_id", "default_probability", "fraud_probability", "decision")


def write_customer_history(applications: DataFrame, root: str) -> DataFrame:
    """Store under ``root`` the customers' dated versions and, per application, the version
    valid on its date; return the stored versions."""
    path = os.path.join(root, "customer_versions")
    replace_table(customer_versions.customer_versions(applications), path)
    versions = read_table(applications.sparkSession, path)
    replace_table(customer_versions.link_versions(applications, versions), os.path.join(root, "application_versions"))
    return versions


def customer_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's past attributes with the dates they held."""
    return write_customer_history(incremental_load(spark, tables_dir).state, work_dir(spark, "customer-history"))


def approval_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rates by gender, age and marital status beside those of equal risk."""
    state = materialize(incremental_load(spark, tables_dir).state, "current-state")
    return fairness.approval_fairness(merged_outcomes(spark, tables_dir, state))


def challenger_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A baseline and a challenger default model per quarter, each trained on what was settled before it."""
    view = decisions.training_view(incremental_load(spark, tables_dir).state)
    return backtest.backtest(view, work_dir(spark, "challenger-backtest"))
