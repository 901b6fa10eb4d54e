"""Loading files into the growing star: stored keys, repeated loads and failed ones."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendstar.operators import incremental as inc
from lendstar.operators.star import FACT_COLUMNS
from lendstar.plans import star_load
from lendstar.plans.incremental import IncrementalLoad
from lendstar.schema import CREDIT_PROFILE_ATTRIBUTES, CUSTOMER_ATTRIBUTES, DIGITAL_PROFILE_ATTRIBUTES
from lendstar.sources.feed import read_applications
from lendstar.sources.tables import materialize

TABLES = (
    "raw_history", "quarantine", "dim_calendar", "dim_customer", "dim_location", "dim_channel", "dim_credit_profile", "dim_digital_risk",
    "applications", "fact", "reconciliation",
)
MEMBERS = {
    "customer_key": ("customer_id",), "location_key": ("uf",), "channel_key": ("channel",),
    "credit_profile_key": CREDIT_PROFILE_ATTRIBUTES, "digital_risk_key": DIGITAL_PROFILE_ATTRIBUTES, "application_key": ("application_id",),
}


def rows(df) -> list[tuple]:
    return sorted((tuple(x) for x in df.collect()), key=repr)


@pytest.fixture(scope="module")
def halves(spark, small_dir):
    """The small feed, its earlier files, and a root into which both were loaded in turn, the whole feed twice."""
    raw = materialize(read_applications(spark, small_dir), "feed")
    middle = inc.file_order(raw).where("file_rank = 12").first()["file_ingested_at"]
    early = raw.where(F.col("ingested_at") <= F.lit(middle))
    root = tempfile.mkdtemp(prefix="lendstar-star-")
    first = rows(star_load.load_files(early, root).latest("fact", "application_id"))
    log = star_load.load_files(raw, root)
    before = {name: rows(log.read(name)) for name in TABLES}
    audit = rows(spark.read.parquet(f"{root}/audit"))
    star_load.load_files(raw, root)
    return raw, root, log, first, before, audit


def test_a_second_run_changes_nothing(spark, halves):
    raw, root, log, _, before, audit = halves
    assert {name: rows(log.read(name)) for name in TABLES} == before
    assert rows(spark.read.parquet(f"{root}/audit")) == audit
    assert len(before["raw_history"]) == raw.count()
    files = raw.where("source_file is not null").select("source_file").distinct().count()
    assert Counter(x.status for x in spark.read.parquet(f"{root}/audit").collect()) == {"running": files, "completed": files}


def test_two_loads_equal_one_and_keep_all_keys(spark, halves):
    raw, _, log, first, _, _ = halves
    single = IncrementalLoad(raw)
    state = log.latest("applications", "application_id")
    assert rows(state.select(*inc.STATE_COLUMNS)) == rows(single.state)
    fact = log.latest("fact", "application_id").select(*FACT_COLUMNS)
    assert rows(fact.drop(*MEMBERS, "date_key")) == rows(state.select(*[c for c in FACT_COLUMNS if c not in MEMBERS and c != "date_key"]))
    keys = {x[FACT_COLUMNS.index("application_id")]: x[0] for x in first}
    now = {x.application_id: x.application_key for x in fact.collect()}
    assert all(now[k] == v for k, v in keys.items()) and min(v for k, v in now.items() if k not in keys) > max(keys.values())
    customers = log.latest("dim_customer", "customer_id").select("customer_id", *CUSTOMER_ATTRIBUTES)
    assert rows(customers) == rows(single.customers.select("customer_id", *CUSTOMER_ATTRIBUTES))


def test_keys_are_shared_exactly_by_members_and_follow_the_files(spark, halves):
    raw, _, log, _, _, _ = halves
    joined = log.latest("fact", "application_id").select("application_id", *[k for k in MEMBERS if k != "application_key"], "application_key").join(
        log.latest("applications", "application_id").drop("application_key"), "application_id"
    ).collect()
    seen = {}
    for x in IncrementalLoad(raw).valid.collect():
        for key, columns in MEMBERS.items():
            member = key, *(x[c] for c in columns)
            seen[member] = min(seen.get(member, x.file_rank), x.file_rank)
    for key, columns in MEMBERS.items():
        pairs = {(x[key], (key, *(x[c] for c in columns))) for x in joined}
        assert len(pairs) == len({k for k, _ in pairs}) == len({m for _, m in pairs}) and min(k for k, _ in pairs) > 0
        ranks = [seen[m] for _, m in sorted(pairs, key=lambda x: x[0])]
        assert ranks == sorted(ranks), key
    days = {x.date_key for x in log.read("dim_calendar").collect()}
    assert len(days) == log.read("dim_calendar").count() and {x.date_key for x in log.latest("fact", "application_id").collect()} <= days


def test_a_failed_load_leaves_no_trace_and_is_made_up_for(spark, small_dir, monkeypatch):
    raw = read_applications(spark, small_dir).limit(200)
    root = tempfile.mkdtemp(prefix="lendstar-failed-")
    with monkeypatch.context() as broken:
        broken.setattr(star_load, "merge_fact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            star_load.load_files(raw, root)
    log = star_load.LoadLog(spark, root)
    assert log.read("raw_history") is None and log.latest("fact", "application_id") is None
    files = raw.where("source_file is not null").select("source_file").distinct().count()
    audit = lambda: Counter(x.status for x in spark.read.parquet(f"{root}/audit").collect())
    assert audit() == {"running": files, "failed": files}
    assert star_load.load_files(raw, root).read("raw_history").count() == 200
    assert audit() == {"running": 2 * files, "failed": files, "completed": files}


def test_lines_without_a_file_name_are_kept_once_each(spark, small_dir):
    lines = read_applications(spark, small_dir).limit(30).withColumn("source_file", F.lit(None).cast("string"))
    lines = materialize(lines, "stray-lines")
    root = tempfile.mkdtemp(prefix="lendstar-stray-")
    some = lines.orderBy("application_id", "age").limit(10)
    star_load.load_files(materialize(some, "some"), root)
    log = star_load.load_files(lines, root)
    star_load.load_files(lines, root)
    expected = lines.select(inc.record_hash()).distinct().count()
    assert log.read("quarantine").count() == log.read("raw_history").count() >= expected
    assert log.read("raw_history").select("record_hash").distinct().count() == expected
    assert log.latest("fact", "application_id").count() == 0
