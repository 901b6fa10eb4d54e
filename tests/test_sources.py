"""CSV ingestion keeps every value as delivered; tables replace and upsert."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lendstar.schema import BUSINESS_COLUMNS
from lendstar.sources.feed import ingest_csv, read_feed, stamp_lineage
from lendstar.sources.tables import read_table, replace_table, upsert


def test_csv_values_arrive_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="lendstar-csv-")
    header = ",".join(BUSINESS_COLUMNS)
    # Made-up delivery: padded id, quoted comma, quoted empty text, unquoted empty field.
    fields = ["  APP1 ", "CUS1", "2024-01-02", '"S,P"', '""', ""] + ["x"] * (len(BUSINESS_COLUMNS) - 6)
    with open(os.path.join(folder, "applications_20240102.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(fields) + "\n")
    raw = stamp_lineage(ingest_csv(spark, folder), ingested_at=datetime(2024, 1, 2, 3, 0))
    row = raw.first()
    assert row["application_id"] == "  APP1 "
    assert row["uf"] == "S,P"
    assert row["channel"] == ""
    assert row["age"] is None
    assert row["source_file"] == "applications_20240102.csv"
    assert row["ingested_at"] == datetime(2024, 1, 2, 3, 0)


def test_replace_never_appends_and_upsert_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="lendstar-table-"), "t")
    df = spark.range(5).select(F.col("id").alias("k"), F.lit("a").alias("v"))
    replace_table(df, path)
    replace_table(df, path)
    assert read_table(spark, path).count() == 5
    updates = spark.range(3, 8).select(F.col("id").alias("k"), F.lit("b").alias("v"))
    once = upsert(read_table(spark, path), updates, ["k"])
    twice = upsert(once, updates, ["k"])
    expected = sorted([(0, "a"), (1, "a"), (2, "a")] + [(k, "b") for k in range(3, 8)])
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_a_feed_with_other_columns_fails(spark, small_dir):
    feed = spark.read.parquet(os.path.join(small_dir, "loan_applications.parquet")).limit(3)
    for name, changed in (("missing", feed.drop("customer_id")), ("extra", feed.withColumn("note", F.lit("x")))):
        path = os.path.join(tempfile.mkdtemp(prefix="lendstar-feed-"), name)
        changed.write.parquet(path)
        with pytest.raises(ValueError, match="customer_id|note"):
            read_feed(spark, path)
