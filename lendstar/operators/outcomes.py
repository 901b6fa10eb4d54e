"""Late outcomes: default and fraud results reported after the decision.

A report counts when its trimmed application id matches a current
application, its outcome names default_90d or fraud_confirmed and its value is
a boolean token.  Per application and outcome the counting report with the
latest ``reported_at`` wins, ties going to the larger ``report_id``; its value
replaces the feed's value.  The winner is an ordinary ``max_by`` aggregate, so
reports can be folded in any order and in any number of batches: a report
arriving late with an older ``reported_at`` never overrides a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.functions.parse import parse_bool

OUTCOMES = ("default_90d", "fraud_confirmed")


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Reports with a trimmed id, a canonical outcome name and a parsed value."""
    return reports.select(
        "report_id",
        F.trim(F.col("application_id")).alias("application_id"),
        F.lower(F.trim(F.col("outcome"))).alias("outcome"),
        parse_bool(F.col("outcome_value")).alias("value"),
        "reported_at",
    )


def _rejection_reason(known: str) -> F.Column:
    return (
        F.when(F.col("application_id").isNull() | (F.col("application_id") == ""), F.lit("missing_application_id"))
        .when(~F.col("outcome").isin(*OUTCOMES) | F.col("outcome").isNull(), F.lit("unknown_outcome"))
        .when(F.col("value").isNull(), F.lit("invalid_outcome_value"))
        .when(F.col(known).isNull(), F.lit("unknown_application"))
    )


def split_reports(reports: DataFrame, applications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counting reports, reports kept aside with a reason)."""
    ids = applications.select(F.col("application_id").alias("__known"))
    tagged = normalize_reports(reports).join(ids, F.col("application_id") == F.col("__known"), "left")
    tagged = tagged.withColumn("reason", _rejection_reason("__known"))
    counting = tagged.where(F.col("reason").isNull()).drop("__known", "reason")
    aside = tagged.where(F.col("reason").isNotNull()).drop("__known")
    return counting, aside


def winning_reports(counting: DataFrame) -> DataFrame:
    """Per application: the winning value and report id of each outcome.

    Computed by partial aggregation, so an application with many reports costs
    one row per task in the shuffle.
    """
    order = F.struct("reported_at", "report_id")
    aggs = []
    for outcome in OUTCOMES:
        mine = F.col("outcome") == F.lit(outcome)
        aggs.append(
            F.max_by(F.when(mine, F.struct("value", "report_id")), F.when(mine, order)).alias(f"__{outcome}")
        )
        aggs.append(F.max(F.when(mine, order)).alias(f"__{outcome}_order"))
    grouped = counting.groupBy("application_id").agg(*aggs)
    return grouped.select(
        "application_id",
        *[
            c
            for outcome in OUTCOMES
            for c in (
                F.col(f"__{outcome}.value").alias(f"{outcome}_value"),
                F.col(f"__{outcome}.report_id").alias(f"{outcome}_report_id"),
                F.col(f"__{outcome}_order").alias(f"{outcome}_order"),
            )
        ],
    )


def apply_outcomes(applications: DataFrame, winners: DataFrame) -> DataFrame:
    """Applications with outcomes replaced by the winning reports' values."""
    joined = applications.join(winners, "application_id", "left")
    return joined.withColumns(
        {
            "default_90d": F.when(
                F.col("default_90d_report_id").isNotNull(), F.col("default_90d_value")
            ).otherwise(F.col("default_90d")),
            "fraud_confirmed": F.when(
                F.col("fraud_confirmed_report_id").isNotNull(), F.col("fraud_confirmed_value")
            ).otherwise(F.col("fraud_confirmed")),
            "default_report_id": F.col("default_90d_report_id"),
            "fraud_report_id": F.col("fraud_confirmed_report_id"),
        }
    ).drop(*[f"{o}_{s}" for o in OUTCOMES for s in ("value", "report_id", "order")])


def outcome_view(merged: DataFrame) -> DataFrame:
    return merged.select("application_id", "default_90d", "fraud_confirmed", "default_report_id", "fraud_report_id")
