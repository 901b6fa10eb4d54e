"""The application fact and joins across the star.

The fact resolves six keys for every staged application.  States and channels
join by broadcast (their dimensions are bounded by a code domain); customers
join with hot customers split off (:mod:`lendstar.operators.skew`); the two
fact-sized profile snapshots join by shuffle.  The date key is the date itself as
yyyymmdd, so it needs no lookup.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.functions.calendar import calendar_fields, date_key
from lendstar.operators.dimensions import channel_group_of, region_of
from lendstar.operators.keys import hash_keys
from lendstar.operators.skew import join_unique_dimension
from lendstar.schema import (
    COUNTRY,
    CREDIT_PROFILE_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    DIGITAL_PROFILE_ATTRIBUTES,
    FACT_MEASURES,
)


@dataclass(frozen=True)
class Dimensions:
    calendar: DataFrame
    customer: DataFrame
    location: DataFrame
    channel: DataFrame
    credit_profile: DataFrame
    digital_risk: DataFrame


FACT_COLUMNS: tuple[str, ...] = (
    "application_key",
    "application_id",
    "customer_key",
    "location_key",
    "channel_key",
    "credit_profile_key",
    "digital_risk_key",
    "date_key",
    "application_date",
    *FACT_MEASURES,
)


def lookup_snapshot_key(
    df: DataFrame, dim: DataFrame, attributes: Iterable[str], key: str
) -> DataFrame:
    """Inner join on every attribute with NULL equal to NULL; adds ``key``."""
    attrs = list(attributes)
    right = dim.select(key, *[F.col(a).alias(f"__dim_{a}") for a in attrs])
    cond = [F.col(a).eqNullSafe(F.col(f"__dim_{a}")) for a in attrs]
    return df.join(right, cond, "inner").drop(*[f"__dim_{a}" for a in attrs])


def dimension_keys(rows: DataFrame, dims: Dimensions, hot_customers: list | None = None, with_attributes: bool = False) -> DataFrame:
    """application_id with the keys of its customer, credit profile and digital profile,
    and ``with_attributes`` the customer's latest attributes, named customer_*.

    ``rows`` have one row per application_id.  Each join carries the id and the
    columns it compares, so no wide row is shuffled.  An application without a
    dimension row is missing here.
    """
    attributes = [F.col(a).alias(f"customer_{a}") for a in CUSTOMER_ATTRIBUTES if with_attributes]
    customers = dims.customer.select("customer_id", "customer_key", *attributes)
    keys = join_unique_dimension(rows.select("application_id", "customer_id"), customers, "customer_id", hot=hot_customers).drop("customer_id")
    for dim, attributes, key in (
        (dims.credit_profile, CREDIT_PROFILE_ATTRIBUTES, "credit_profile_key"), (dims.digital_risk, DIGITAL_PROFILE_ATTRIBUTES, "digital_risk_key")
    ):
        found = lookup_snapshot_key(rows.select("application_id", *attributes), dim, attributes, key)
        keys = keys.join(found.select("application_id", key), "application_id")
    return keys


def resolve_keys(staging: DataFrame, dims: Dimensions, hot_customers: list | None = None) -> DataFrame:
    """Staged applications with their six dimension keys and the customer's latest attributes.

    The profile snapshots hold the application's own values and the state and
    channel dimensions are code maps, so the joined row already carries every
    column the application view reads; both the fact and the view are
    projections of this frame.  A row matching no dimension row is dropped by
    the inner joins; the trusted reconciliation detects the loss.

    Keys are found and applications numbered by narrow rows, so the wide row is
    shuffled only once.
    """
    numbered = hash_keys(staging.select("application_id"), ["application_id"], "application_key")
    keys = dimension_keys(staging, dims, hot_customers, with_attributes=True).join(numbered, "application_id")
    located = staging.join(F.broadcast(dims.location), "uf").join(F.broadcast(dims.channel), "channel")
    return located.join(keys, "application_id").withColumn("date_key", date_key("application_date"))


def build_fact(staging: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per staged application with six dimension keys."""
    return fact_of(resolve_keys(staging, dims))


def fact_of(resolved: DataFrame) -> DataFrame:
    return resolved.select(*FACT_COLUMNS)


def _calendar_attributes() -> dict:
    return {
        name: col
        for name, col in calendar_fields("application_date").items()
        if name not in ("date_key", "full_date")
    }


def row_view(staging: DataFrame) -> DataFrame:
    """Staged rows with the location, channel and calendar attributes the star
    would give them.  Those dimensions are pure functions of the row's own
    values, so marts that read no customer attribute need no join at all."""
    return staging.withColumns(
        {
            "region": region_of(F.col("uf")),
            "country": F.lit(COUNTRY),
            "channel_group": channel_group_of(F.col("channel")),
            **_calendar_attributes(),
        }
    )


def view_of(resolved: DataFrame) -> DataFrame:
    """The star as one flat row per application: customer attributes from the
    customer dimension (latest values), calendar attributes from the date."""
    return resolved.drop(*CUSTOMER_ATTRIBUTES).withColumns(
        {a: F.col(f"customer_{a}") for a in CUSTOMER_ATTRIBUTES}
    ).withColumns(_calendar_attributes())


STAR_DIMENSIONS = ("customer", "location", "channel", "credit_profile", "digital_risk")


def star_join(fact: DataFrame, dims: Dimensions, include: Iterable[str] = STAR_DIMENSIONS) -> DataFrame:
    """Fact joined by surrogate key to the chosen dimensions, calendar attributes
    derived from the date.

    Every fact key resolves to exactly one row of each dimension built in the
    same run, so leaving out a dimension a consumer does not read changes no
    row; marts pass only the dimensions whose columns they use.
    """
    wanted = set(include)
    star = fact
    if "location" in wanted:
        star = star.join(F.broadcast(dims.location), "location_key")
    if "channel" in wanted:
        star = star.join(F.broadcast(dims.channel), "channel_key")
    if "customer" in wanted:
        star = join_unique_dimension(star, dims.customer, "customer_key")
    if "credit_profile" in wanted:
        star = star.join(dims.credit_profile, "credit_profile_key")
    if "digital_risk" in wanted:
        star = star.join(dims.digital_risk, "digital_risk_key")
    return star.withColumns(_calendar_attributes())


def orphan_key_counts(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Per foreign key, fact rows whose key has no dimension row (NULL included).

    Rows are counted per key before the join, so a key that many rows share
    reaches it as one row.
    """
    checks = [
        ("orphan_customer", "customer_key", dims.customer),
        ("orphan_location", "location_key", dims.location),
        ("orphan_channel", "channel_key", dims.channel),
        ("orphan_credit_profile", "credit_profile_key", dims.credit_profile),
        ("orphan_digital_profile", "digital_risk_key", dims.digital_risk),
        ("orphan_date", "date_key", dims.calendar),
    ]
    counts = None
    for name, key, dim in checks:
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        missing = per_key.join(dim.select(key), key, "left_anti").agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias(name)
        )
        counts = missing if counts is None else counts.crossJoin(missing)
    return counts

