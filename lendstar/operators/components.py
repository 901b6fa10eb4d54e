"""Connected components of a table of links, by alternating star contractions.

Each round hangs the neighbours of every node under the smallest of them, once
over larger and once over smaller neighbours, until only stars are left.  That
takes a number of rounds in the order of the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.sources.tables import materialize


def _over_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _over_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).distinct()


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()


def smallest_members(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (two columns of the same kind) that isn't its
    component's smallest: node, and that smallest node as root.

    ``links`` is read twice; store it first if it is costly.  Links with a NULL
    and links of a node to itself count for nothing.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    seen = _state(links)
    while True:
        links = materialize(_over_smaller(_over_larger(links)), "components")
        state = _state(links)
        if state == seen:
            return links
        seen = state
