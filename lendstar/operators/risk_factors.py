"""How strongly each attribute known before the decision separates defaulted loans.

All attributes are counted in one pass, per value.  Numeric values are ranked by
sums over those counts: first within ranges of values, then over the ranges, so no
task sorts all values of an attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendstar.schema import BUSINESS_COLUMNS, DECIMAL_COLUMNS, INTEGER_COLUMNS
from lendstar.sources.tables import materialize

NOT_KNOWN_BEFORE = (
    "application_id", "customer_id", "application_date", "credit_score_internal", "risk_band", "approved", "approved_amount",
    "interest_rate_monthly", "default_90d", "fraud_confirmed",
)
FACTORS = tuple(c for c in BUSINESS_COLUMNS if c not in NOT_KNOWN_BEFORE)
NUMERIC_FACTORS = tuple(c for c in FACTORS if c in INTEGER_COLUMNS or c in DECIMAL_COLUMNS)
GROUPS, RANGES = 10, 64


def value_counts(loans: DataFrame) -> DataFrame:
    """feature, text or number (its value), and the defaulted and other loans with it."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = [
        F.struct(F.lit(c).alias("feature"), (text if c in NUMERIC_FACTORS else F.col(c).cast("string")).alias("text"),
                 (F.col(c).cast("double") if c in NUMERIC_FACTORS else number).alias("number"))
        for c in FACTORS
    ]
    return loans.select("default_90d", F.inline(F.array(*values))).groupBy("feature", "text", "number").agg(
        F.count_if("default_90d").alias("defaulted"), F.count_if(~F.col("default_90d")).alias("others")
    )


def with_smaller(numbers: DataFrame) -> DataFrame:
    """Per-value counts of numeric features with ``smaller``, the number of loans with a smaller value."""
    cuts = numbers.groupBy("feature").agg(F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], F.lit(1000)).alias("cuts"))
    # One row per feature.
    ranged = numbers.join(F.broadcast(cuts), "feature").withColumn("range", F.size(F.filter("cuts", lambda x: x <= F.col("number")))).drop("cuts")
    loans = F.col("defaulted") + F.col("others")
    lower = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("feature", "range").agg(F.sum(loans).alias("held")).withColumn("offset", F.coalesce(F.sum("held").over(lower), F.lit(0)))
    within = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    # At most RANGES rows per feature.
    return ranged.withColumn("below", F.coalesce(F.sum(loans).over(within), F.lit(0))).join(
        F.broadcast(offsets.select("feature", "range", "offset")), ["feature", "range"]
    ).withColumn("smaller", F.col("offset") + F.col("below"))


def rank_risk_factors(applications: DataFrame) -> DataFrame:
    """feature, information_value and importance_rank of the 32 attributes known before the decision.

    Only approved applications with a known default outcome and without fraud count.
    Text and flags are grouped by value and numbers by tenths of the loans; NULL is a
    group of its own.  Without defaulted or without other loans all values are NULL,
    and features rank by name.
    """
    loans = applications.where("approved and default_90d is not null and not fraud_confirmed")
    counts = materialize(value_counts(loans), "value-counts")
    totals = counts.where(F.col("feature") == FACTORS[0]).agg(F.sum("defaulted").alias("all_defaulted"), F.sum("others").alias("all_others"))
    is_number = F.col("number").isNotNull()
    tenth = F.call_function("div", F.lit(GROUPS) * F.col("smaller"), F.col("all_defaulted") + F.col("all_others"))
    grouped = (
        with_smaller(counts.where(is_number)).crossJoin(F.broadcast(totals))
        .select("feature", tenth.cast("string").alias("part"), "defaulted", "others")
        .union(counts.where(~is_number).select("feature", "text", "defaulted", "others"))
        .groupBy("feature", "part").agg(F.sum("defaulted").alias("defaulted"), F.sum("others").alias("others"))
    )
    bad = F.try_divide(F.col("defaulted") + 0.5, F.col("all_defaulted"))
    good = F.try_divide(F.col("others") + 0.5, F.col("all_others"))
    values = grouped.crossJoin(F.broadcast(totals)).groupBy("feature").agg(F.sum((good - bad) * F.log(good / bad)).alias("information_value"))
    names = applications.sparkSession.createDataFrame([(c,) for c in FACTORS], "feature string")
    order = Window.orderBy(F.round("information_value", 9).desc_nulls_last(), "feature")
    return names.join(values, "feature", "left").select("feature", "information_value", F.row_number().over(order).alias("importance_rank"))
