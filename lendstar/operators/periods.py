"""KPIs of any period from one stored summary per day.

A summary holds exact sums, a HyperLogLog sketch of the day's customers, which can be
merged so that a customer of several days counts once, and a histogram of requested
amounts.  The histogram's buckets grow by ``GROWTH``, so a quantile taken from it is
within 3 percent of the exact one whatever the amounts are.  The work of answering
follows the number of days, not that of applications.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendstar.functions.measures import approved

PERIODS = (7, 30, 90, 365)
GROWTH = 1.06
LEAST_AMOUNT, AMOUNT_LIMIT = 0.01, 1e10  # what a stored amount can be, but for zero
LAST_BUCKET = 1 + math.ceil(math.log(AMOUNT_LIMIT / LEAST_AMOUNT, GROWTH))
SKETCH_BITS = 14  # a standard error of 0.8 percent, in 16 KB a day at most


def amount_bucket(amount: Column) -> Column:
    """0 for amounts below a cent, else a number that rises by one for each growth by 6 percent."""
    value = amount.cast("double")
    return F.when(value < LEAST_AMOUNT, 0).otherwise(1 + F.floor(F.log(value / LEAST_AMOUNT) / math.log(GROWTH))).cast("int")


def bucket_amount(bucket: Column) -> Column:
    """The amount that is at most 3 percent off any amount of the bucket."""
    middle = LEAST_AMOUNT * 2 * GROWTH / (1 + GROWTH)
    return F.when(bucket == 0, F.lit(0.0)).otherwise(middle * F.pow(F.lit(GROWTH), bucket - 1))


def daily_summaries(applications: DataFrame) -> DataFrame:
    """One row per application_date: its sums, customer sketch and amounts (bucket to count)."""
    sums = applications.groupBy("application_date").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(approved()).alias("approved_applications"),
        F.sum("requested_amount").cast("decimal(22,2)").alias("total_requested_amount"),
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"),
    )
    counts = applications.groupBy("application_date", amount_bucket(F.col("requested_amount")).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    amounts = counts.groupBy("application_date").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("amounts"))
    return sums.join(amounts, "application_date")


def _quantiles(summaries: DataFrame, periods: Sequence[int]) -> DataFrame:
    """period_end, days, p50_requested and p90_requested.

    What a period has in a bucket is the running count at its end less that before
    its start, so no day is added up once per period.
    """
    every_bucket = F.explode(F.sequence(F.lit(0), F.lit(LAST_BUCKET)))
    day = F.unix_date("application_date")
    grid = summaries.select("application_date", day.alias("day"), "amounts", every_bucket.alias("bucket")).withColumn("n", F.coalesce(F.try_element_at("amounts", "bucket"), F.lit(0)))
    by_day = Window.partitionBy("bucket").orderBy("day")
    until = lambda days_ago: F.coalesce(F.sum("n").over(by_day.rangeBetween(Window.unboundedPreceding, -days_ago)), F.lit(0))
    held = grid.select("application_date", "bucket", *[(until(0) - until(d)).alias(f"n{d}") for d in periods])
    per_period = held.select("application_date", "bucket", F.explode(F.array(*[F.struct(F.lit(d).alias("days"), F.col(f"n{d}").alias("n")) for d in periods])).alias("x"))
    per_period = per_period.select("application_date", "x.days", "bucket", "x.n").where("n > 0")
    one = Window.partitionBy("application_date", "days")
    ranked = per_period.withColumns({"below": F.sum("n").over(one.orderBy("bucket")), "total": F.sum("n").over(one)})
    quantile = lambda tenths: bucket_amount(F.min(F.when(F.col("below") * 10 >= F.col("total") * tenths, F.col("bucket"))))
    return ranked.groupBy(F.col("application_date").alias("period_end"), "days").agg(quantile(5).alias("p50_requested"), quantile(9).alias("p90_requested"))


def period_kpis(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """KPIs of the periods of so many days that end on each day with applications."""
    ends = summaries.select(F.col("application_date").alias("period_end"), F.explode(F.array(*map(F.lit, periods))).alias("days"))
    days = ends.select("*", F.explode(F.sequence(F.date_sub("period_end", F.col("days") - 1), "period_end")).alias("application_date"))
    merged = days.join(summaries.drop("amounts"), "application_date").groupBy("period_end", "days").agg(
        F.sum("applications").alias("applications"),
        F.sum("approved_applications").alias("approved_applications"),
        F.sum("total_requested_amount").cast("decimal(22,2)").alias("total_requested_amount"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"),
    )
    return merged.join(_quantiles(summaries, periods), ["period_end", "days"])
