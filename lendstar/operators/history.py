"""What was known of a customer on the day of each application.

Applications and outcome reports are first summed per customer and day.  So a
customer with very many applications has no more rows than days when the sums up
to each day are taken, and no pair of applications is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendstar.operators.outcomes import OUTCOMES, split_reports

RECENT_DAYS = 90
_SUMS = ("applications", "approved", "approved_amount", *OUTCOMES)


def outcome_changes(applications: DataFrame, reports: DataFrame) -> DataFrame:
    """customer_id, day and, per outcome, by how much the number of applications known to
    have it changes that day.

    A report is known from the day after it arrived and replaces earlier ones.  It
    counts for later applications only, so not before the day after its own application.
    """
    counting, _ = split_reports(reports, applications)
    in_turn = Window.partitionBy("application_id", "outcome").orderBy("reported_at", "report_id")
    value = F.col("value").cast("int")
    changes = counting.withColumn("change", value - F.coalesce(F.lag(value).over(in_turn), F.lit(0))).where("change != 0")
    day = F.greatest(F.unix_date(F.to_date("reported_at")), F.unix_date("application_date")) + 1
    dated = changes.join(applications.select("application_id", "customer_id", "application_date"), "application_id")
    return dated.select("customer_id", day.alias("day"), *[F.when(F.col("outcome") == x, F.col("change")).otherwise(0).alias(x) for x in OUTCOMES])


def history_features(applications: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per application with counts of the customer's applications of earlier days.

    Known defaults and frauds are as reported before the application's day began, so
    reports that arrive later change no row.  Outcomes in ``applications`` carry no
    date and are ignored.
    """
    day = F.unix_date("application_date").alias("day")
    none = F.lit(0)
    amount = F.when(F.col("approved"), F.col("approved_amount")).otherwise(0).cast("decimal(22,2)")
    own = applications.select(
        "customer_id", day, F.lit(1).alias("applications"), F.coalesce(F.col("approved").cast("int"), none).alias("approved"),
        F.coalesce(amount, none).alias("approved_amount"), *[none.alias(x) for x in OUTCOMES],
    )
    known = outcome_changes(applications, reports).select(
        "customer_id", "day", none.alias("applications"), none.alias("approved"), none.cast("decimal(22,2)").alias("approved_amount"), *OUTCOMES
    )
    days = own.unionByName(known).groupBy("customer_id", "day").agg(*[F.sum(x).alias(x) for x in _SUMS])
    by_day = Window.partitionBy("customer_id").orderBy("day")
    before, recent, so_far = (by_day.rangeBetween(a, b) for a, b in ((Window.unboundedPreceding, -1), (-RECENT_DAYS, -1), (Window.unboundedPreceding, 0)))
    total = lambda column, window: F.coalesce(F.sum(column).over(window), none)
    features = days.select(
        "customer_id",
        "day",
        "applications",
        total("applications", before).alias("previous_applications"),
        total("applications", recent).alias("previous_applications_90d"),
        total("approved", before).alias("previous_approved"),
        total("approved_amount", before).cast("decimal(22,2)").alias("previous_approved_amount"),
        (F.col("day") - F.max(F.when(F.col("applications") > 0, F.col("day"))).over(before)).alias("days_since_previous"),
        total("default_90d", so_far).alias("known_defaults"),
        total("fraud_confirmed", so_far).alias("known_frauds"),
    ).where("applications > 0").drop("applications")
    return applications.select("application_id", "customer_id", "application_date", day).join(features, ["customer_id", "day"]).select(
        "application_id", "customer_id", "application_date", *features.columns[2:]
    )
