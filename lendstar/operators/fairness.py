"""Whether applicants of equal risk are approved equally often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.functions.measures import approved, defaulted
from lendstar.sources.tables import materialize


def group_counts(applications: DataFrame) -> DataFrame:
    """Applications and outcomes per attribute, group_value and risk band."""
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    groups = {"gender": F.col("gender"), "age": decade, "marital_status": F.col("marital_status")}
    structs = [F.struct(F.lit(name).alias("attribute"), value.alias("group_value")) for name, value in groups.items()]
    observed = approved() & F.col("default_90d").isNotNull()
    return (
        applications.select("risk_band", "approved", "default_90d", F.inline(F.array(*structs)))
        .groupBy("attribute", "group_value", "risk_band")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(approved()).alias("approved_applications"),
            F.count_if(observed).alias("observed_loans"),
            F.count_if(observed & defaulted()).alias("defaulted_loans"),
        )
    )


def approval_fairness(applications: DataFrame) -> DataFrame:
    """Approval rates by gender, age decade and marital status beside those expected.

    A group's expected rate is what it would have if each of its applications were
    approved as often as all applications of the same risk band, so a ratio below 1
    means fewer approvals than the group's risk accounts for.  A missing value or
    band counts as a group or band of its own.
    """
    counts = materialize(group_counts(applications), "group-counts")
    # Every application is counted once under each attribute.
    bands = counts.where("attribute = 'gender'").groupBy(F.col("risk_band").alias("band")).agg(
        (F.sum("approved_applications") / F.sum("applications")).alias("band_rate")
    )
    # One row per risk band.
    joined = counts.join(F.broadcast(bands), F.col("risk_band").eqNullSafe(F.col("band")))
    totals = joined.groupBy("attribute", "group_value").agg(
        *[F.sum(c).alias(c) for c in ("applications", "approved_applications", "observed_loans", "defaulted_loans")],
        (F.sum(F.col("applications") * F.col("band_rate")) / F.sum("applications")).alias("expected_approval_rate"),
    )
    rate = F.col("approved_applications") / F.col("applications")
    return totals.select(
        "attribute",
        "group_value",
        "applications",
        "approved_applications",
        rate.alias("approval_rate"),
        "expected_approval_rate",
        F.try_divide(rate, F.col("expected_approval_rate")).alias("approval_ratio"),
        "observed_loans",
        F.try_divide(F.col("defaulted_loans"), F.col("observed_loans")).alias("default_rate"),
    )
