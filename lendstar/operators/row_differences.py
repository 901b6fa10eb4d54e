"""Find the rows in which two copies of a table differ, reading few of them closely.

1. Both copies are summed into buckets of ids: the number of rows and the sum of
   their digests.  Only these sums are compared.
2. In buckets that differ, the same is done for each id.
3. Only rows of ids that differ are compared field by field.

So copies that agree cost one pass each and a shuffle of one row per bucket and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.sources.tables import materialize

BUCKETS = 1 << 16


def row_digest(columns: Sequence[str]) -> Column:
    """64 bits of a row as a decimal, which can be summed; NULLs count by their place."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(missing, *columns).cast("decimal(20,0)")


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def _unequal(left: DataFrame, right: DataFrame, by: Column, name: str, columns: Sequence[str]) -> DataFrame:
    """Values of ``by`` whose rows differ in number or digest, with left_rows and right_rows."""
    sides = [
        df.select(by.alias(name), row_digest(columns).alias("digest"), F.lit(own).alias("l"), F.lit(1 - own).alias("r")) for df, own in ((left, 1), (right, 0))
    ]
    signed = F.when(F.col("l") == 1, F.col("digest")).otherwise(-F.col("digest"))
    sums = sides[0].unionByName(sides[1]).groupBy(name).agg(F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"), F.sum(signed).alias("rest"))
    return sums.where("left_rows != right_rows or rest != 0").drop("rest")


def row_differences(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """One row per ``key`` whose rows aren't the same in both tables, repeats counted.

    Columns: the key, left_rows, right_rows, and changed_fields, those of ``columns``
    that differ (NULL equals NULL) if each table has one row, else NULL.  A NULL key
    is a key like any other.  Both tables need the same types, and should be stored,
    as they are read three times.
    """
    left, right = (df.select(key, *[c for c in columns if c != key]) for df in (left, right))
    # Both lists are stored, so that each pass has a plan of its own.
    doubtful = F.broadcast(materialize(_unequal(left, right, _bucket(key, buckets), "bucket", columns).select("bucket"), "unequal-buckets"))
    near = [df.withColumn("bucket", _bucket(key, buckets)).join(doubtful, "bucket", "left_semi").drop("bucket") for df in (left, right)]
    unequal = materialize(_unequal(*near, F.col(key), key, columns), "unequal-keys")

    single = unequal.where("left_rows = 1 and right_rows = 1").select(F.col(key).alias("__key"))
    ours, theirs = (
        df.join(single, F.col(key).eqNullSafe(F.col("__key")), "left_semi").select(F.col(key).alias(f"__{side}"), F.struct(*columns).alias(side))
        for df, side in zip(near, ("ours", "theirs"))
    )
    differs = [F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), F.lit(c)) for c in columns]
    fields = ours.join(theirs, F.col("__ours").eqNullSafe(F.col("__theirs"))).select("__ours", F.array_compact(F.array(*differs)).alias("changed_fields"))
    return unequal.join(fields, F.col(key).eqNullSafe(F.col("__ours")), "left").select(key, "left_rows", "right_rows", "changed_fields")


def labelled(comparisons: dict[str, DataFrame]) -> DataFrame:
    """The differences of several comparisons under their names."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("comparison"), *df.columns) for name, df in comparisons.items()])
