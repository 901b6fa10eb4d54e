"""Dimension builders of the star schema, all derived from staging.

Two dimensions are bounded by a code domain (states are two letters, channels a
five-word list after validation) and are numbered in one task and broadcast.
The customer and the two profile snapshots grow with the data: they are built
by partial aggregation and keyed without a global window (see
:mod:`lendstar.operators.keys`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.functions.calendar import calendar_columns
from lendstar.operators.keys import hash_keys, ordered_keys, small_table_keys
from lendstar.schema import (
    CHANNEL_GROUPS,
    COUNTRY,
    CREDIT_PROFILE_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    DIGITAL_PROFILE_ATTRIBUTES,
    OTHER_CHANNEL_GROUP,
    REGIONS,
    UNKNOWN_REGION,
)


def _lookup(value: Column, groups: dict[str, tuple[str, ...]], default: str) -> Column:
    out = None
    for label, members in groups.items():
        out = (F.when if out is None else out.when)(value.isin(*members), F.lit(label))
    return out.otherwise(F.lit(default))


def region_of(uf: Column) -> Column:
    return _lookup(uf, REGIONS, UNKNOWN_REGION)


def channel_group_of(channel: Column) -> Column:
    return _lookup(channel, CHANNEL_GROUPS, OTHER_CHANNEL_GROUP)


def calendar_between(first: Column, last: Column, df: DataFrame) -> DataFrame:
    """One calendar row per day from the single-row bounds ``first``..``last``."""
    days = df.agg(first.alias("lo"), last.alias("hi")).where(F.col("lo").isNotNull())
    return days.select(F.explode(F.sequence("lo", "hi")).alias("d")).select(
        *calendar_columns("d")
    )


def calendar_dimension(staging: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest valid application date."""
    return calendar_between(
        F.min("application_date"), F.max("application_date"), staging
    )


def latest_per_key(
    df: DataFrame, key: str, attributes: tuple[str, ...], recency: list[Column]
) -> DataFrame:
    """One row per ``key`` with ``attributes`` taken together from its most
    recent row by ``recency`` (compared left to right).

    ``max_by`` is a plain aggregate, so it is computed map-side first: a key
    holding a large share of all rows costs one row per task in the shuffle,
    not a sorted partition of its own.
    """
    picked = F.max_by(F.struct(*attributes), F.struct(*recency)).alias("__latest")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"__latest.{a}").alias(a) for a in attributes])


def customer_dimension(staging: DataFrame, cuts: list | None = None) -> DataFrame:
    """Latest attributes per customer; keys 1..n in ascending customer_id.

    ``cuts`` are optional range cut points for the key assignment (see
    :func:`lendstar.operators.keys.ordered_keys`).
    """
    latest = latest_per_key(
        staging,
        "customer_id",
        CUSTOMER_ATTRIBUTES,
        [F.col("application_date"), F.col("raw_ingested_at"), F.col("application_id")],
    )
    keyed = ordered_keys(latest, ["customer_id"], "customer_key", cuts)
    return keyed.select("customer_key", "customer_id", *CUSTOMER_ATTRIBUTES)


def location_dimension(staging: DataFrame) -> DataFrame:
    """Each state code seen, with its region and country."""
    states = staging.select("uf").distinct()
    keyed = small_table_keys(states, ["uf"], "location_key")
    return keyed.select(
        "location_key",
        "uf",
        region_of(F.col("uf")).alias("region"),
        F.lit(COUNTRY).alias("country"),
    )


def channel_dimension(staging: DataFrame) -> DataFrame:
    """Each channel seen, with its channel group."""
    channels = staging.select("channel").distinct()
    keyed = small_table_keys(channels, ["channel"], "channel_key")
    return keyed.select(
        "channel_key", "channel", channel_group_of(F.col("channel")).alias("channel_group")
    )


def snapshot_dimension(staging: DataFrame, attributes: tuple[str, ...], key: str) -> DataFrame:
    """One row per distinct attribute tuple (NULL equal to NULL), keyed 1..n."""
    tuples = staging.select(*attributes).distinct()
    return hash_keys(tuples, list(attributes), key).select(key, *attributes)


def credit_profile_dimension(staging: DataFrame) -> DataFrame:
    return snapshot_dimension(staging, CREDIT_PROFILE_ATTRIBUTES, "credit_profile_key")


def digital_risk_dimension(staging: DataFrame) -> DataFrame:
    return snapshot_dimension(staging, DIGITAL_PROFILE_ATTRIBUTES, "digital_risk_key")
