"""Rings of customers whose applications share digital profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.operators.components import smallest_members
from lendstar.operators.skew import join_unique_dimension
from lendstar.schema import DIGITAL_PROFILE_ATTRIBUTES
from lendstar.sources.tables import materialize


def profile_links(applications: DataFrame) -> DataFrame:
    """Each customer (node) linked to the smallest customer (root) of every profile they share.

    That joins all customers of a profile without naming their pairs.
    """
    profile = F.md5(F.to_json(F.struct(*DIGITAL_PROFILE_ATTRIBUTES), {"ignoreNullFields": "false"})).alias("profile")
    held = materialize(applications.select("customer_id", profile).distinct(), "customer-profiles")
    shared = held.groupBy("profile").agg(F.min("customer_id").alias("root"), F.max("customer_id").alias("last")).where("root != last")
    return join_unique_dimension(held, shared.select("profile", "root"), "profile").where("customer_id != root").select(
        F.col("customer_id").alias("node"), "root"
    )


def fraud_rings(applications: DataFrame) -> DataFrame:
    """One row per customer linked to another one by a digital profile, directly or through others.

    ``ring_id`` is the ring's smallest customer_id by its bytes.  The counts cover all
    applications of the ring's customers.  NULL attributes of a profile equal NULL.
    """
    links = smallest_members(materialize(profile_links(applications), "profile-links"))
    members = links.select(F.col("node").alias("customer_id"), F.col("root").alias("ring_id")).union(
        links.select("root", "root").distinct()
    )
    per_customer = applications.groupBy("customer_id").agg(F.count("*").alias("applications"), F.count_if("fraud_confirmed").alias("frauds"))
    counted = materialize(members.join(per_customer, "customer_id"), "ring-members")
    rings = counted.groupBy("ring_id").agg(
        F.count("*").alias("ring_customers"), F.sum("applications").alias("ring_applications"), F.sum("frauds").alias("ring_confirmed_frauds")
    )
    return join_unique_dimension(counted.select("customer_id", "ring_id"), rings, "ring_id").select(
        "customer_id", "ring_id", "ring_customers", "ring_applications", "ring_confirmed_frauds"
    )
