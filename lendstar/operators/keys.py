"""Surrogate keys 1..n without a single-partition window.

A global ``row_number()`` pulls every row into one task.  Instead rows are
split into buckets, numbered inside each bucket by one windowed sort, and
shifted by the row count of all earlier buckets.  The per-bucket counts form a
table with one row per bucket, so broadcasting it has a known bound.

* Keys whose order is open use a hash of the ordering columns as the bucket.
* Keys that must follow the natural-key order use range buckets cut at sampled
  values of the ordering columns.  The cut points only affect balance, never the
  result: a bucket is a pure function of the value, so keys are deterministic
  and a recomputed plan yields the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__key_bucket"
_ROW = "__key_row"
_OFFSET = "__key_offset"

# Sample size used to cut range buckets; bounded so the driver holds little.
_SAMPLE_ROWS = 20_000
# Range buckets are found by a nested CASE; this keeps the expression small.
_MAX_RANGE_BUCKETS = 1024


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _number(df: DataFrame, bucket: Column, order: Sequence[Column], key: str) -> DataFrame:
    bucketed = df.withColumn(_BUCKET, bucket)
    numbered = bucketed.withColumn(
        _ROW, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order))
    )
    counts = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _BUCKET,
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    # One row per bucket: the bucket count bounds this side.
    return (
        numbered.join(F.broadcast(offsets), _BUCKET)
        .withColumn(key, (F.col(_OFFSET) + F.col(_ROW)).cast("bigint"))
        .drop(_BUCKET, _ROW, _OFFSET)
    )


def hash_keys(
    df: DataFrame, columns: Sequence[str], key: str, buckets: int | None = None
) -> DataFrame:
    """Unique keys 1..n whose assignment to rows is open but deterministic.

    Rows that are equal on ``columns`` are interchangeable, so which of them gets
    which key does not change the result as a multiset.  There are several buckets
    for each shuffle partition, so that partitions get about equal shares.
    """
    n = buckets or 8 * default_buckets(df)
    bucket = F.pmod(F.xxhash64(*columns), F.lit(n))
    order = [F.col(c).asc_nulls_first() for c in columns]
    return _number(df, bucket, order, key)


def range_cuts(values: DataFrame, buckets: int) -> list[tuple]:
    """Up to ``buckets - 1`` cut points, each a value per column, from a bounded
    sample.  Any cut points give correct keys; good ones give even buckets, so
    the sample is drawn from all distinct rows by a hash of their values."""
    if buckets <= 1:
        return []
    sample = (
        values.dropna()
        .distinct()
        .orderBy(F.xxhash64(*values.columns), *values.columns)
        .limit(_SAMPLE_ROWS)
        .collect()
    )
    distinct = sorted(tuple(r) for r in sample)
    if len(distinct) < 2:
        return []
    step = max(1, len(distinct) // buckets)
    return distinct[step::step][: buckets - 1]


def ordered_keys(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    cuts: list | None = None,
) -> DataFrame:
    """Keys 1..n in ascending order of ``columns`` (NULLs first).

    Rows are cut into ranges at ``cuts``, which hold values of all or the leading
    columns and are sampled from ``df`` when not given.  They are numbered inside
    their range and shifted by the sizes of all lower ranges.
    """
    order = [F.col(c).asc_nulls_first() for c in columns]
    if cuts is None:
        cuts = range_cuts(df.select(*columns), min(default_buckets(df), _MAX_RANGE_BUCKETS))
    return _number(df, _range_bucket(columns, cuts), order, key)


def _is_below(columns: Sequence[str], cut: tuple) -> Column:
    """Whether a row sorts before ``cut``, by the first column that differs; NULL sorts first."""
    value = F.col(columns[0])
    below = value.isNull() | (value < F.lit(cut[0]))
    if len(cut) == 1:
        return below
    return below | ((value == F.lit(cut[0])) & _is_below(columns[1:], cut[1:]))


def _range_bucket(columns: Sequence[str], cuts: list) -> Column:
    """Index of the range holding a row among sorted ``cuts``: a balanced binary
    search written as nested CASE, so it costs log2(len(cuts)) compares.  A cut on
    one column may be the plain value."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        cut = cuts[mid] if isinstance(cuts[mid], tuple) else (cuts[mid],)
        return F.when(_is_below(columns, cut), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(cuts))


def small_table_keys(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Keys 1..n in order of ``columns`` for a table whose size has a known small
    bound (a code domain such as states or channels): one task numbers it."""
    order = [F.col(c).asc_nulls_first() for c in columns]
    return df.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
