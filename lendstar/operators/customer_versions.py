"""What each customer stated about themselves over time, as dated versions.

Applications are first reduced to one row per customer and day.  So a customer
with very many applications has no more rows than days when versions are told apart
or looked up, and no interval is compared with every application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendstar.schema import CUSTOMER_ATTRIBUTES

VERSION_COLUMNS: tuple[str, ...] = ("customer_id", "version", "valid_from", "valid_to", "is_current", *CUSTOMER_ATTRIBUTES, "applications")


def customer_versions(applications: DataFrame) -> DataFrame:
    """One row per customer and version: the attributes and the dates they held.

    A day's attributes are those of its application with the largest id.  The first
    day starts version 1, and each day on which an attribute differs from the day
    before it (NULL equals NULL) the next.  ``applications`` counts those dated
    within the version; ``valid_to`` of the current version is NULL.
    """
    days = applications.groupBy("customer_id", "application_date").agg(
        F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), "application_id").alias("stated"), F.count(F.lit(1)).alias("applications")
    )
    by_day = Window.partitionBy("customer_id").orderBy("application_date")
    starts = F.row_number().over(by_day) == 1
    changed = starts | ~F.col("stated").eqNullSafe(F.lag("stated").over(by_day))
    numbered = days.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_day).cast("int"))
    versions = numbered.groupBy("customer_id", "version").agg(
        F.min("application_date").alias("valid_from"), F.min_by("stated", "application_date").alias("stated"), F.sum("applications").alias("applications")
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version"))
    dated = versions.withColumns({"valid_to": F.date_sub(next_start, 1), "is_current": next_start.isNull()})
    return dated.select(*[F.col(f"stated.{c}").alias(c) if c in CUSTOMER_ATTRIBUTES else c for c in VERSION_COLUMNS])


def link_versions(applications: DataFrame, versions: DataFrame) -> DataFrame:
    """application_id, customer_id and the customer's version valid on the application's date.

    The version is NULL if the customer is unknown or was first seen later.
    """
    days = applications.select("customer_id", F.col("application_date").alias("day")).distinct()
    starts = versions.select("customer_id", F.col("valid_from").alias("day"), "version")
    events = days.withColumn("version", F.lit(None).cast("int")).unionByName(starts)
    per_day = events.groupBy("customer_id", "day").agg(F.max("version").alias("version"))
    valid = F.max("version").over(Window.partitionBy("customer_id").orderBy("day"))
    known = per_day.select("customer_id", F.col("day").alias("application_date"), valid.alias("version"))
    return applications.select("application_id", "customer_id", "application_date").join(known, ["customer_id", "application_date"], "left").select(
        "application_id", "customer_id", "version"
    )
