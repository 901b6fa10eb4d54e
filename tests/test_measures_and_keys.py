"""Exact rounding, calendar attributes and surrogate keys."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from lendstar.functions.calendar import calendar_columns
from lendstar.functions.measures import aggregate_measures, rate_pct, rounded_mean
from lendstar.operators import keys
from lendstar.operators.keys import hash_keys, ordered_keys, small_table_keys


def test_rate_rounds_half_up_once(spark):
    row = spark.range(1).select(
        rate_pct(F.lit(201), F.lit(20000)).alias("a"),
        rate_pct(F.lit(1), F.lit(3)).alias("b"),
        rate_pct(F.lit(2), F.lit(3)).alias("c"),
        rate_pct(F.lit(5), F.lit(0)).alias("d"),
        rate_pct(F.lit(7), F.lit(7)).alias("e"),
    ).first()
    assert row["a"] == Decimal("1.01")
    assert row["b"] == Decimal("33.33")
    assert row["c"] == Decimal("66.67")
    assert row["d"] is None
    assert row["e"] == Decimal("100.00")


def test_mean_is_exact_not_avg(spark):
    # 100.00 spread over 20,001 rows: the exact mean rounds to 0.00.
    df = spark.range(20001).select(
        F.when(F.col("id") == 0, F.lit(Decimal("100.00"))).otherwise(F.lit(Decimal("0.00"))).cast("decimal(12,2)").alias("v")
    )
    got = df.agg(rounded_mean(F.sum("v"), F.count("v"), 2, 2, 14).alias("m")).first()["m"]
    assert got == Decimal("0.00")
    half = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)], "v decimal(12,2)")
    assert half.agg(rounded_mean(F.sum("v"), F.count("v"), 2, 2, 14).alias("m")).first()["m"] == Decimal("0.01")


def test_day_without_approvals(spark):
    rows = [(date(2024, 1, 1), False, Decimal("100.00"), Decimal("0.00"), None, False)] * 3
    df = spark.createDataFrame(
        rows,
        "application_date date, approved boolean, requested_amount decimal(12,2), approved_amount decimal(12,2), "
        "default_90d boolean, fraud_confirmed boolean",
    )
    out = aggregate_measures(
        df,
        ["application_date"],
        ["total_approved_amount", "avg_approved_amount", "default_rate_90d_pct", "exposure_default_90d", "rejection_rate_pct"],
    ).first()
    assert out["total_approved_amount"] == Decimal("0.00")
    assert out["avg_approved_amount"] is None
    assert out["default_rate_90d_pct"] is None
    assert out["exposure_default_90d"] == Decimal("0.00")
    assert out["rejection_rate_pct"] == Decimal("100.00")


def test_iso_calendar(spark):
    row = spark.createDataFrame([(date(2024, 12, 30),)], "d date").select(*calendar_columns("d")).first()
    assert row["date_key"] == 20241230
    assert (row["year"], row["week_of_year"], row["day_of_week"]) == (2024, 1, 1)
    assert row["day_name"] == "Monday" and row["month_name"] == "December"
    assert row["is_weekend"] is False


def test_hash_keys_are_one_to_n_and_survive_repartitioning(spark):
    df = spark.range(5000).select((F.col("id") % 1777).alias("a"), (F.col("id") % 7).alias("b")).distinct()
    n = df.count()
    keyed = hash_keys(df, ["a", "b"], "k", buckets=16)
    again = hash_keys(df.repartition(5), ["a", "b"], "k", buckets=16)
    first = {(r["a"], r["b"]): r["k"] for r in keyed.collect()}
    second = {(r["a"], r["b"]): r["k"] for r in again.collect()}
    assert sorted(first.values()) == list(range(1, n + 1))
    assert first == second


def test_ordered_keys_follow_the_natural_order(spark):
    ids = [f"CUS{i:011d}" for i in range(0, 3000, 7)] + ["AAA", "zzz", "CUS"]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    keyed = ordered_keys(df.repartition(6), ["customer_id"], "customer_key", cuts=["CUS00000000500", "CUS00000002000"])
    got = sorted((r["customer_key"], r["customer_id"]) for r in keyed.collect())
    assert [c for _, c in got] == sorted(ids)
    assert [k for k, _ in got] == list(range(1, len(ids) + 1))
    sampled = ordered_keys(df, ["customer_id"], "customer_key")
    assert sorted((r["customer_key"], r["customer_id"]) for r in sampled.collect()) == got


def test_ordered_keys_split_one_large_file(spark, monkeypatch):
    rows = [(1, f"C{i:04d}") for i in range(3000)] + [(i % 3 + 2, f"B{i:02d}") for i in range(30)] + [(None, "A"), (1, None)]
    df = spark.createDataFrame(rows, "file bigint, customer_id string").repartition(4)
    monkeypatch.setattr(keys, "_SAMPLE_ROWS", 400)
    monkeypatch.setattr(keys, "default_buckets", lambda df: 8)
    got = sorted((r["k"], r["file"], r["customer_id"]) for r in ordered_keys(df, ["file", "customer_id"], "k").collect())
    assert [x[1:] for x in got] == sorted(rows, key=lambda x: (x[0] or 0, x[1] or ""))
    assert [x[0] for x in got] == list(range(1, len(rows) + 1))
    monkeypatch.setattr(keys, "_number", lambda df, bucket, order, key: df.groupBy(bucket.alias("bucket")).count())
    sizes = [r["count"] for r in ordered_keys(df, ["file", "customer_id"], "k").collect()]
    assert len(sizes) == 8 and max(sizes) < 1000


def test_range_cuts_ignore_repeats(spark, monkeypatch):
    monkeypatch.setattr(keys, "_SAMPLE_ROWS", 50)
    values = spark.range(20_000).select((F.col("id") % 20).alias("v"))
    assert len(keys.range_cuts(values, 4)) == 3


def test_small_table_keys(spark):
    df = spark.createDataFrame([("SP",), ("AC",), ("ZZ",)], "uf string")
    got = {r["uf"]: r["k"] for r in small_table_keys(df, ["uf"], "k").collect()}
    assert got == {"AC": 1, "SP": 2, "ZZ": 3}


def test_hot_key_join_equals_plain_join(spark):
    from lendstar.operators.skew import hot_keys, join_unique_dimension

    # Made-up facts: key 0 holds half of all rows, a few rows have no key.
    facts = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(0)).when(F.col("id") % 97 == 1, F.lit(None)).otherwise(F.col("id") % 300).alias("k"),
        F.col("id"),
    )
    dim = spark.range(300).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    assert 0 in hot_keys(facts, "k", 100)
    split = join_unique_dimension(facts, dim, "k", 100)
    plain = facts.join(dim, "k")
    assert sorted(map(tuple, split.select("id", "k", "v").collect())) == sorted(map(tuple, plain.select("id", "k", "v").collect()))
