"""Portfolio and feed monitoring over the current applications.

The current applications are those of the incremental load with the latest
reported outcomes.  They are stored once per job, as several branches read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendstar.functions.measures import is_true, rate_pct
from lendstar.operators import periods
from lendstar.operators.dimensions import region_of
from lendstar.operators.validation import ERRORS, rule_codes
from lendstar.plans.incremental import incremental_load, merged_outcomes
from lendstar.plans.refresh import full_refresh
from lendstar.session import work_dir
from lendstar.sources.feed import read_default_cases, read_outcome_reports
from lendstar.sources.tables import materialize, read_table, replace_table

SETTLED_MONTHS = 3


def current_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(merged_outcomes(spark, tables_dir, incremental_load(spark, tables_dir).state), "current-applications")


def rejection_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per delivery file and rule, beside the share in all earlier files.

    The windows run over one row per file, or per file and rule.
    """
    codes = rule_codes()
    files = incremental_load(spark, tables_dir).validated.groupBy("source_file").agg(
        F.min("ingested_at").alias("first_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.array(*[F.struct(F.lit(c).alias("rule_code"), F.count_if(F.array_contains(ERRORS, c)).alias("rejected_lines")) for c in codes]).alias("rules"),
    )
    arrival = Window.orderBy(F.col("source_file").isNull(), F.col("first_at").asc_nulls_last(), "source_file")
    rows = files.withColumn("file_order", F.row_number().over(arrival)).select(
        "source_file", "file_order", "total_lines", F.inline("rules")
    )
    earlier = Window.partitionBy("rule_code").orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)
    share = lambda rejected, total: (F.lit(100.0) * rejected / total).cast("double")
    return rows.select(
        "source_file", "file_order", "rule_code", "total_lines", "rejected_lines",
        share(F.col("rejected_lines"), F.col("total_lines")).alias("rejected_pct"),
        share(F.sum("rejected_lines").over(earlier), F.sum("total_lines").over(earlier)).alias("earlier_rejected_pct"),
    )


def vintage_default_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative default rate of approved loans one, two and three months after origination.

    A default is dated by the first collection case, else by the report that
    told of it, else at 90 days; the third month counts every default.
    """
    loans = current_applications(spark, tables_dir).where("approved")
    cases = read_default_cases(spark, tables_dir).groupBy(F.trim("application_id").alias("application_id")).agg(
        F.min("defaulted_on").alias("case_date")
    )
    reports = read_outcome_reports(spark, tables_dir).select(F.col("report_id").alias("default_report_id"), "observed_on")
    dated = loans.join(cases, "application_id", "left").join(reports, "default_report_id", "left")
    days = F.datediff(F.coalesce("case_date", "observed_on", F.date_add("application_date", 90)), "application_date")
    months = range(1, SETTLED_MONTHS + 1)
    counted = dated.groupBy(F.trunc("application_date", "month").alias("origination_month")).agg(
        F.count(F.lit(1)).alias("approved_applications"),
        F.count_if(F.col("default_90d").isNull()).alias("outcome_unknown"),
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("months_since_origination"),
                    F.count_if(is_true("default_90d") & (F.lit(m == SETTLED_MONTHS) | (days <= 30 * m))).alias("cumulative_defaults"),
                )
                for m in months
            ]
        ).alias("curve"),
    )
    return counted.select("origination_month", "approved_applications", "outcome_unknown", F.inline("curve")).select(
        "origination_month", "months_since_origination", "approved_applications", "outcome_unknown", "cumulative_defaults",
        rate_pct(F.col("cumulative_defaults"), F.col("approved_applications")).alias("default_rate_pct"),
    )


def observed_loss_given_default(cases: DataFrame, loans: DataFrame) -> DataFrame:
    """One row: the share of exposure not recovered in the last closed case of each loan."""
    closed = cases.withColumn("application_id", F.trim("application_id")).where(
        "closed_on IS NOT NULL AND exposure_amount > 0 AND recovered_amount BETWEEN 0 AND exposure_amount"
    )
    last = closed.join(loans.select("application_id"), "application_id", "left_semi").groupBy("application_id").agg(
        F.max_by(F.struct("exposure_amount", "recovered_amount"), F.struct("closed_on", "case_id")).alias("last")
    )
    recovered, exposed = (F.sum(f"last.{x}").cast("double") for x in ("recovered_amount", "exposure_amount"))
    return last.agg((1 - recovered / exposed).alias("lgd"))


def expected_loss_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected loss of approved loans per channel and region.

    The chance of default is that observed in the loan's risk band, and the loss
    given default that observed in collections.
    """
    loans = current_applications(spark, tables_dir).where("approved")
    bands = loans.groupBy("risk_band").agg(
        F.count_if("default_90d").alias("defaults"), F.count("default_90d").alias("known")
    ).select("risk_band", F.when(F.col("known") > 0, F.col("defaults") / F.col("known")).alias("pd"))
    lgd = observed_loss_given_default(read_default_cases(spark, tables_dir), loans)
    # One row per channel, region and band first, so the joins are small.
    parts = (
        loans.groupBy("channel", region_of(F.col("uf")).alias("region"), "risk_band")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("approved_amount").alias("amount"))
        .join(F.broadcast(bands), "risk_band", "left")
        .crossJoin(F.broadcast(lgd))
        .withColumn("loss", F.col("amount").cast("double") * F.col("pd") * F.col("lgd"))
    )
    known = F.count("loss") == F.count(F.lit(1))
    return parts.groupBy("channel", "region").agg(
        F.sum("n").alias("approved_applications"),
        F.sum("amount").cast("decimal(22,2)").alias("exposure"),
        F.when(known, F.sum("loss")).alias("expected_loss"),
    ).withColumn(
        "expected_loss_pct", F.when(F.col("exposure") != 0, 100 * F.col("expected_loss") / F.col("exposure").cast("double"))
    )


def approval_cutoff_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and default rate above every credit-score cutoff.

    Applications are summed per score first; scores have a fixed range, which
    bounds the window.
    """
    observed = is_true("approved") & F.col("default_90d").isNotNull()
    defaulted = is_true("approved") & is_true("default_90d")
    scores = current_applications(spark, tables_dir).groupBy(F.col("credit_score_internal").alias("score_cutoff")).agg(
        F.count(F.lit(1)).alias("passing_applications"),
        F.sum("requested_amount").alias("passing_requested_amount"),
        F.count_if(observed).alias("observed_loans"),
        F.count_if(defaulted).alias("observed_defaults"),
        F.sum(F.when(defaulted, F.col("approved_amount")).otherwise(0)).alias("exposure_default_90d"),
    )
    above = Window.orderBy(F.desc("score_cutoff"))
    everything = Window.orderBy(F.desc("score_cutoff")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = scores.select(
        "score_cutoff", F.sum("passing_applications").over(everything).alias("everyone"),
        *[F.sum(c).over(above).alias(c) for c in scores.columns[1:]],
    )
    return summed.select(
        "score_cutoff", "passing_applications",
        rate_pct(F.col("passing_applications"), F.col("everyone")).alias("approval_rate_pct"),
        F.col("passing_requested_amount").cast("decimal(22,2)").alias("passing_requested_amount"),
        "observed_loans", "observed_defaults",
        rate_pct(F.col("observed_defaults"), F.col("observed_loans")).alias("default_rate_pct"),
        F.col("exposure_default_90d").cast("decimal(22,2)").alias("exposure_default_90d"),
    )


def trailing_period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs of the 7, 30, 90 and 365 days up to each day, from one stored summary per day."""
    path = os.path.join(work_dir(spark, "period-kpis"), "daily_summaries")
    replace_table(periods.daily_summaries(full_refresh(spark, tables_dir).staging), path)
    return periods.period_kpis(read_table(spark, path))
