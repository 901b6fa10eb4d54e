"""Customer versions, replayed lines, row differences, KPI revisions and period KPIs against
brute force, on rows made up for the tests and on the small tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendstar.operators import customer_versions, incremental, periods, replay, revisions
from lendstar.operators.row_differences import row_differences
from lendstar.plans import bootstrap, reconciliation, replays, star_load
from lendstar.plans.incremental import IncrementalLoad
from lendstar.plans.warehouse import Warehouse
from lendstar.schema import CUSTOMER_ATTRIBUTES, RAW_SCHEMA, stored_type
from lendstar.sources.feed import read_applications
from lendstar.sources.tables import materialize, read_table
from tests.test_validation import BASE

DAY = dt.timedelta(1)


def rows(df) -> list[tuple]:
    return sorted((tuple(x) for x in df.collect()), key=repr)


# Customer versions


def test_versions_match_brute_force(spark):
    rng, first = random.Random(3), dt.date(2025, 1, 1)
    stated = lambda: (rng.choice([30, 31, None]), *[None] * 9, rng.choice([1, 2]))
    applications = [(f"A{i}", "hot" if i % 3 else rng.choice(["Ana", "ana", "b"]), first + rng.randrange(60) * DAY, *stated()) for i in range(300)]
    kinds = ", ".join(f"{c} {stored_type(c).simpleString()}" for c in CUSTOMER_ATTRIBUTES)
    df = spark.createDataFrame(applications, f"application_id string, customer_id string, application_date date, {kinds}")
    versions = materialize(customer_versions.customer_versions(df), "versions")

    expected, links = [], {}
    for customer in {x[1] for x in applications}:
        own, found = sorted((x for x in applications if x[1] == customer), key=lambda x: (x[2], x[0])), []
        last_of_day = {x[2]: x[3:] for x in own}
        for day, values in last_of_day.items():
            if not found or found[-1][1] != values:
                found.append([day, values, 0])
            found[-1][2] += sum(x[2] == day for x in own)
            links |= {x[0]: len(found) for x in own if x[2] == day}
        for i, (day, values, n) in enumerate(found):
            current = i + 1 == len(found)
            expected.append((customer, i + 1, day, None if current else found[i + 1][0] - DAY, current, *values, n))
    assert rows(versions) == sorted(expected, key=repr) and len(expected) > 50
    assert {x[0]: x[2] for x in customer_versions.link_versions(df, versions).collect()} == links
    earlier = df.limit(1).withColumn("application_date", F.lit(first - DAY))
    assert customer_versions.link_versions(earlier, versions).first()["version"] is None


# Replay of the quarantine


@pytest.fixture(scope="module")
def replayed(spark):
    """Made-up lines, each wrong in its own way, replayed twice."""
    wrong = [
        {"application_id": "fine"},
        {"application_id": "dated", "application_date": "05/03/2024"},
        {"application_id": "no-day", "application_date": "31/02/2024"},
        {"application_id": "comma", "monthly_income": "5000,50", "credit_utilization": "0,35"},
        {"application_id": "commas", "monthly_income": "5,000,50"},
        {"application_id": "blank", "channel": "\u00a0web\u200b\t", "uf": "\u3000SP"},
        {"application_id": "half", "application_date": "05/03/2024", "age": "7"},
        {"application_id": "fine\u200b", "age": "x"},
        {"application_id": "\u2003twin", "application_date": "05/03/2024"},
        {"application_id": "twin", "monthly_income": "1,5"},
        {"application_id": "same", "age": "40"}, {"application_id": "same", "age": "41"},
        {"application_id": None, "loan_purpose": 'quoted " text \\ \n'},
    ]
    at = dt.datetime(2024, 3, 16, 1, 2, 3, 456789)
    feed = spark.createDataFrame([tuple({**BASE, **x, "ingested_at": at}[c] for c in RAW_SCHEMA.names) for x in wrong], RAW_SCHEMA)
    root = tempfile.mkdtemp(prefix="lendstar-replay-")
    staged, rejected = bootstrap.write_staging(Warehouse(feed), root)
    lines, log = read_table(spark, os.path.join(root, "lines")), os.path.join(root, "replays")
    first = replays.replay_quarantine(lines, log)
    after = [rows(x) for x in replays.staging_and_quarantine(lines, log)]
    second = replays.replay_quarantine(lines, log)
    return feed, rows(staged), rows(rejected), first, after, second, [rows(x) for x in replays.staging_and_quarantine(lines, log)]


def test_only_notation_is_mended(replayed):
    feed, _, _, first, _, _, _ = replayed
    verdicts = {(x.application_id, x.remaining_reason) for x in first.collect()}
    twin = "duplicate_application_id"
    assert verdicts == {
        ("dated", None), ("comma", None), ("blank", None), ("no-day", "invalid_application_date"), ("commas", "invalid_monthly_income"), ("half", "invalid_age"),
        ("fine", f"{twin}; invalid_age"), ("twin", twin), ("same", twin), (None, "missing_application_id; invalid_loan_purpose"),
    }
    accepted = {x.application_id: x for x in first.where("accepted").collect()}
    assert accepted["comma"].monthly_income == Decimal("5000.50") and accepted["dated"].application_date == dt.date(2024, 3, 5)
    assert accepted["blank"].channel == "web" and accepted["blank"].raw_ingested_at == feed.first()["ingested_at"]


def test_accepted_lines_are_staged_once_and_the_rest_stays(replayed):
    feed, staged, rejected, first, after, second, last = replayed
    assert second.where("accepted").count() == 0 and after == last
    assert set(staged) < set(after[0]) and len(after[0]) == len(staged) + 3
    assert set(after[1]) < set(rejected) and len(after[0]) + len(after[1]) == feed.count()


def test_unchanged_lines_keep_their_reasons(spark, odd_dir):
    rejected = materialize(Warehouse(read_applications(spark, odd_dir)).rejected, "rejected")
    original = replay.original_lines(rejected)
    assert original.count() == rejected.count() > 50
    clean = original.where(" and ".join(f"{c} is not distinct from btrim({c}) and coalesce(not {c} rlike '[,/\\u00a0\\u200b\\t]', true)" for c in BASE if c not in ("source_file", "ingested_at")))
    verdicts = replay.judge_again(rejected, spark.createDataFrame([], "application_id string")).join(clean.select("rejection_id"), "rejection_id").collect()
    reasons = lambda text: [x for x in (text or "").split("; ") if x != "duplicate_application_id"]
    assert verdicts and all(reasons(x.rejection_reason) == reasons(x.remaining_reason) for x in verdicts)


# Row differences


@pytest.mark.parametrize("buckets", [1, 7, 1 << 16])
def test_differences_match_brute_force(spark, buckets):
    rng = random.Random(buckets)
    left = [(f"k{i}", rng.choice([1, None]), Decimal(i), None) for i in range(500)] + [("two", 1, None, "a"), ("two", 2, None, "a"), (None, 1, None, None)]
    right = left[5:] + [left[9], ("new", 1, None, None), ("K20", 1, None, None)]
    right[20] = (right[20][0], 5, right[20][2], "b")
    right[30] = (right[30][0], right[30][1], None, right[30][2] and "x")
    right[right.index(("two", 2, None, "a"))] = ("two", 3, None, "a")
    right[right.index((None, 1, None, None))] = (None, None, 1, None)
    fields = ("id", "x", "y", "z")
    tables = [spark.createDataFrame([(a, b, None if c is None else Decimal(c), d) for a, b, c, d in x], "id string, x int, y decimal(9,2), z string") for x in (left, right)]
    found = {x[0]: (x[1], x[2], x[3]) for x in row_differences(*tables, "id", fields, buckets).collect()}
    sides, expected = [defaultdict(Counter), defaultdict(Counter)], {}
    for side, table in zip(sides, (left, right)):
        for x in table:
            side[x[0]][x] += 1
    for key in sides[0].keys() | sides[1].keys():
        a, b = sides[0][key], sides[1][key]
        if a != b:
            one = a.total() == b.total() == 1
            expected[key] = a.total(), b.total(), [f for f, u, v in zip(fields, *a, *b) if u != v] if one else None
    assert found == expected and len(expected) == 12


def test_a_damaged_fact_row_is_named_and_a_right_star_has_none(spark, small_dir):
    raw = read_applications(spark, small_dir)
    wh = Warehouse(raw)
    fact = materialize(wh.fact, "fact")
    compare = lambda fact: rows(row_differences(wh.staging, reconciliation.star_rows(fact, wh.dims), "application_id", reconciliation.STAR_FIELDS))
    assert compare(fact) == []
    a, b, c, d = (x.application_id for x in fact.select("application_id").orderBy("application_id").limit(4).collect())
    of = lambda x: F.col("application_id") == x
    damaged = fact.where(~of(a)).unionByName(fact.where(of(b))).withColumns({
        "approved_amount": F.when(of(c), F.col("approved_amount") + 1).otherwise(F.col("approved_amount")).cast("decimal(12,2)"),
        "location_key": F.when(of(d), -1).otherwise(F.col("location_key")),
    })
    assert compare(damaged) == sorted([(a, 1, 0, None), (b, 1, 2, None), (c, 1, 1, ["approved_amount"]), (d, 1, 1, ["uf"])], key=repr)


# KPI revisions


def test_revisions_match_states_after_each_file_in_one_load_or_two(spark, small_dir):
    load = IncrementalLoad(read_applications(spark, small_dir))
    found = {(x.source_file, x.application_date): tuple(x)[2:14] for x in revisions.kpi_revisions(load.classified).collect()}

    def kpis(state: dict) -> dict:
        days = defaultdict(lambda: [0] * 6)
        for x in state.values():
            yes = x.approved is True
            own = 1, yes, x.requested_amount, x.approved_amount if yes else 0, yes and x.default_90d is True, x.fraud_confirmed is True
            days[x.application_date] = [a + b for a, b in zip(days[x.application_date], own)]
        return days

    state, before, expected = {}, {}, {}
    files = defaultdict(list)
    for x in load.valid.collect():
        files[x.file_rank, x.source_file].append(x)
    for (_, file), lines in sorted(files.items()):
        state |= {x.application_id: x for x in lines}
        after = kpis(state)
        for day in after.keys() | before.keys():
            old, new = before.get(day, [0] * 6), after.get(day, [0] * 6)
            if old != new:
                expected[file, day] = (*new, *[a - b for a, b in zip(new, old)])
        before = after
    assert found == expected and any(x[6] == 0 for x in found.values())


def test_revisions_continue_over_loads(spark, small_dir):
    raw = materialize(read_applications(spark, small_dir), "feed")
    middle = incremental.file_order(raw).where("file_rank = 300").first() or incremental.file_order(raw).orderBy("file_rank").first()
    root = tempfile.mkdtemp(prefix="lendstar-revisions-")
    star_load.load_files(raw.where(F.col("ingested_at") <= F.lit(middle["file_ingested_at"])), root)
    log = star_load.load_files(raw, root)
    stored = log.read("kpi_revisions")
    assert log.committed()[1:] and rows(stored.select(*revisions.REVISION_COLUMNS)) == rows(
        revisions.kpi_revisions(IncrementalLoad(raw).classified).select(*revisions.REVISION_COLUMNS)
    )
    now = revisions.current_kpis(stored).where("total_applications > 0").select("application_date", "total_applications")
    assert rows(now) == rows(log.latest("applications", "application_id").groupBy("application_date").count())


# Period KPIs


def test_period_kpis_match_brute_force(spark):
    rng, first = random.Random(5), dt.date(2024, 1, 1)
    amounts = [Decimal("0.00"), Decimal("0.01"), Decimal("9999999999.99")] + [Decimal(round(100 * math.exp(rng.uniform(0, 12)))) / 100 for _ in range(50)]
    days = rng.sample(range(500), 60)
    applications = [(first + rng.choice(days) * DAY, f"c{min(rng.randrange(3000), rng.randrange(3000))}", rng.choice([True, False, None]), rng.choice(amounts)) for _ in range(6000)]
    df = spark.createDataFrame(applications, "application_date date, customer_id string, approved boolean, requested_amount decimal(12,2)")
    found = periods.period_kpis(materialize(periods.daily_summaries(df), "summaries")).collect()
    assert len(found) == len({(x.period_end, x.days) for x in found}) == 4 * len({x[0] for x in applications})
    for x in found:
        own = [a for a in applications if x.period_end - (x.days - 1) * DAY <= a[0] <= x.period_end]
        assert (x.applications, x.approved_applications, x.total_requested_amount) == (len(own), sum(a[2] is True for a in own), sum(a[3] for a in own))
        customers, ordered = len({a[1] for a in own}), sorted(a[3] for a in own)
        assert abs(x.approx_customers - customers) <= max(2, 0.05 * customers)
        for tenths, value in ((5, x.p50_requested), (9, x.p90_requested)):
            exact = float(ordered[-(-len(own) * tenths // 10) - 1])
            assert abs(value - exact) <= 0.03 * exact
