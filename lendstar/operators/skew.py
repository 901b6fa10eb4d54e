"""Joins on a key that a few values dominate.

A feed can route a large share of its rows to one customer.  A shuffle join
would send all of them to one task.  Here the keys holding at least
1/``max_hot_keys`` of the rows are found first (a partial aggregation over the
key column), which bounds them to ``max_hot_keys`` values.  Rows with those
keys join the matching dimension rows by broadcast, since the dimension has one
row per key, so at most ``max_hot_keys`` rows; the other rows join by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1000


def hot_keys(df: DataFrame, key: str, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> list:
    """Values of ``key`` holding at least 1/max_hot_keys of the non-NULL rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    # One row; both readers of the counts share their shuffle.
    total = F.broadcast(counts.agg(F.sum("__n").alias("__total")))
    hot = counts.crossJoin(total).where(F.col("__n") * max_hot_keys >= F.col("__total"))
    return [r[key] for r in hot.select(key).collect()]


def join_unique_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    hot: list | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join of ``facts`` to ``dim`` (one row per ``key``), hot keys split off.

    ``hot``: the result of :func:`hot_keys`, for callers that have it already.
    """
    if hot is None:
        hot = hot_keys(facts, key, max_hot_keys)
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = facts.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = facts.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
