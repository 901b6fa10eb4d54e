"""Name the applications that differ between staging, the star and the incremental load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.functions.calendar import date_key
from lendstar.operators.row_differences import labelled, row_differences
from lendstar.operators.skew import join_unique_dimension
from lendstar.operators.star import Dimensions
from lendstar.plans.incremental import IncrementalLoad
from lendstar.plans.warehouse import Warehouse
from lendstar.schema import BUSINESS_COLUMNS, CREDIT_PROFILE_ATTRIBUTES, CUSTOMER_ATTRIBUTES, DIGITAL_PROFILE_ATTRIBUTES
from lendstar.sources.feed import read_applications
from lendstar.sources.tables import materialize

# The customer dimension has only the latest attributes, so the star can't give an application's own ones.
STAR_FIELDS: tuple[str, ...] = tuple(c for c in BUSINESS_COLUMNS if c not in CUSTOMER_ATTRIBUTES)


def star_rows(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The fields that the star holds of each application, every key resolved.

    No row is lost: a key without a dimension row gives NULLs, and so does a date key
    that isn't that of the date.
    """
    rows = join_unique_dimension(fact, dims.customer.select("customer_key", "customer_id"), "customer_key", how="left")
    rows = rows.join(F.broadcast(dims.location.select("location_key", "uf")), "location_key", "left")
    rows = rows.join(F.broadcast(dims.channel.select("channel_key", "channel")), "channel_key", "left")
    rows = rows.join(dims.credit_profile.select("credit_profile_key", *CREDIT_PROFILE_ATTRIBUTES), "credit_profile_key", "left")
    rows = rows.join(dims.digital_risk.select("digital_risk_key", *DIGITAL_PROFILE_ATTRIBUTES), "digital_risk_key", "left")
    day = F.when(F.col("date_key") == date_key("application_date"), F.col("application_date"))
    return rows.withColumn("application_date", day).select(*STAR_FIELDS)


def compare_layers(staging: DataFrame, star: DataFrame, incremental: DataFrame) -> DataFrame:
    """One row per comparison and application that isn't the same in staging and the other table."""
    found = labelled({
        "star": row_differences(staging, star, "application_id", STAR_FIELDS),
        "incremental": row_differences(staging, incremental, "application_id", BUSINESS_COLUMNS),
    })
    return found.withColumnsRenamed({"left_rows": "staging_rows", "right_rows": "other_rows"})


def row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications lost, doubled or changed on the way to the star, or by loading file by file."""
    raw = read_applications(spark, tables_dir)
    wh = Warehouse(raw)
    star = materialize(star_rows(wh.fact, wh.dims), "star-rows")
    return compare_layers(wh.staging, star, materialize(IncrementalLoad(raw).state, "current-state"))
