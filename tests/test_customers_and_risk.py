"""Fraud rings, customer history, risk factors and bulk decisions against brute force, on
applications made up for the tests, and the decisions' quality on the larger tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from decimal import Decimal

import pytest

from lendstar.operators import decisions, history, risk_factors, rings
from lendstar.schema import DIGITAL_PROFILE_ATTRIBUTES, stored_type


# Fraud rings


def test_rings_match_brute_force_with_a_profile_shared_by_many(spark):
    rng = random.Random(1)
    profile = lambda x: (Decimal(x), x, None if x % 3 else x, bool(x % 2), None, Decimal(1))
    rows = [(f"c{rng.randrange(300)}", *profile(rng.randrange(20, 400)), rng.choice([True, False, None])) for _ in range(330)]
    rows += [(f"hot{i}", *profile(1), i % 50 == 0) for i in range(600)]  # one profile of very many customers
    rows += [("hot7", *profile(2), True), ("Zoe", *profile(2), None), ("zoe", *profile(3), None), ("lone", *profile(4), True), ("lone", *profile(4), True)]
    kinds = ", ".join(f"{c} {stored_type(c).simpleString()}" for c in DIGITAL_PROFILE_ATTRIBUTES)
    found = {x.customer_id: tuple(x) for x in rings.fraud_rings(spark.createDataFrame(rows, f"customer_id string, {kinds}, fraud_confirmed boolean")).collect()}

    ring = {x[0]: {x[0]} for x in rows}
    holders: dict[tuple, str] = {}
    for x in rows:
        one, other = ring[x[0]], ring[holders.setdefault(x[1:7], x[0])]
        if one is not other:
            one |= other
            for customer in other:
                ring[customer] = one
    expected = {}
    for customer, members in ring.items():
        own = [x for x in rows if x[0] in members] if len(members) > 1 and customer == min(members) else None
        if own:
            expected |= {m: (m, customer, len(members), len(own), sum(x[7] is True for x in own)) for m in members}
    assert found == expected and found["Zoe"][2] >= 601 and "lone" not in found and "zoe" not in found


def test_no_shared_profile_gives_no_ring(spark):
    kinds = ", ".join(f"{c} {stored_type(c).simpleString()}" for c in DIGITAL_PROFILE_ATTRIBUTES)
    assert rings.fraud_rings(spark.createDataFrame([], f"customer_id string, {kinds}, fraud_confirmed boolean")).count() == 0


# Customer history

APPLICATION = "application_id string, customer_id string, application_date date, approved boolean, approved_amount decimal(12,2)"
REPORT = "report_id bigint, application_id string, outcome string, outcome_value string, observed_on date, reported_at timestamp_ntz, source string"


def made_up_history(seed: int, days: int):
    rng, first = random.Random(seed), dt.date(2025, 1, 1)
    applications = []
    for i in range(400):
        customer = "hot" if i % 3 == 0 else rng.choice(["Ana", "ana", "b", "c"])
        approved = rng.random() < 0.6
        applications.append((f"A{i}", customer, first + dt.timedelta(rng.randrange(days)), approved, Decimal(rng.randint(100, 900)) if approved else Decimal(0)))
    reports = []
    for i in range(500):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(-5, days), hours=rng.choice([0, 0, 13]))
        reports.append((i, f" A{rng.randrange(420)} ", rng.choice(["default_90d", "FRAUD_CONFIRMED ", "other"]), rng.choice(["1", "true", "0", "no", "?"]), at.date(), at, "desk"))
    return applications, reports


def brute_history(applications, reports):
    out = []
    for one, customer, day, _, _ in applications:
        earlier = [x for x in applications if x[1] == customer and x[2] < day]
        known = {"default_90d": 0, "fraud_confirmed": 0}
        for x in earlier:
            for outcome in known:
                told = [r for r in reports if r[1].strip() == x[0] and r[2].strip().lower() == outcome and r[3] != "?" and r[5] < dt.datetime.combine(day, dt.time())]
                known[outcome] += bool(told) and max(told, key=lambda r: (r[5], r[0]))[3] in ("1", "true")
        approved = [x for x in earlier if x[3]]
        out.append((
            one, customer, day, len(earlier), sum((day - x[2]).days <= 90 for x in earlier), len(approved), sum((x[4] for x in approved), Decimal(0)),
            min(((day - x[2]).days for x in earlier), default=None), *known.values(),
        ))
    return sorted(out)


@pytest.mark.parametrize("seed, days", [(1, 30), (2, 400)])
def test_history_matches_brute_force_and_ignores_later_reports(spark, seed, days):
    applications, reports = made_up_history(seed, days)
    table = spark.createDataFrame(applications, APPLICATION)
    features = lambda told: sorted(tuple(x) for x in history.history_features(table, spark.createDataFrame(told, REPORT)).collect())
    found = features(reports)
    assert found == brute_history(applications, reports) and sum(x[8] for x in found) > 50
    late = dt.datetime(2027, 1, 1)
    assert features([*reports, *[(1000 + i, f"A{i}", "default_90d", "1", late.date(), late, "desk") for i in range(400)]]) == found


# Risk factors


def test_risk_factors_match_brute_force(spark):
    rng, rows = random.Random(4), []
    for _ in range(700):
        bad = rng.random() < 0.2
        value = {c: rng.choice(["x", "y", None]) if stored_type(c).simpleString() == "string" else rng.random() < 0.5 for c in risk_factors.FACTORS}
        value |= {c: rng.randrange(3) if i % 4 == 0 else rng.randrange(500) + 90 * bad * (i % 4) for i, c in enumerate(risk_factors.NUMERIC_FACTORS)}
        value |= {c: Decimal(x) / 10 for c, x in value.items() if "decimal" in stored_type(c).simpleString()}
        rows.append({**value, "approved": rng.random() < 0.9, "default_90d": rng.choice([bad, bad, None]), "fraud_confirmed": rng.choice([False, False, False, True, None])})
    kinds = ", ".join(f"{c} {stored_type(c).simpleString()}" for c in rows[0])
    found = risk_factors.rank_risk_factors(spark.createDataFrame([tuple(x.values()) for x in rows], kinds)).collect()

    loans = [x for x in rows if x["approved"] and x["default_90d"] is not None and x["fraud_confirmed"] is False]
    totals = [sum(x["default_90d"] is side for x in loans) for side in (True, False)]
    expected = {}
    for c in risk_factors.FACTORS:
        groups: dict = {}
        for x in loans:
            key = 10 * sum(y[c] < x[c] for y in loans) // len(loans) if c in risk_factors.NUMERIC_FACTORS else x[c]
            groups.setdefault(key, [0, 0])[not x["default_90d"]] += 1
        shares = [[(n + 0.5) / total for n, total in zip(counts, totals)] for counts in groups.values()]
        expected[c] = sum((g - b) * math.log(g / b) for b, g in shares)
    assert {x.feature: x.information_value for x in found} == pytest.approx(expected)
    ranked = sorted(expected, key=lambda c: (-round(expected[c], 9), c))
    assert [x.feature for x in sorted(found, key=lambda x: x.importance_rank)] == ranked and len(ranked) == 32
    nothing = risk_factors.rank_risk_factors(spark.createDataFrame([], kinds)).collect()
    assert [(x.feature, x.information_value) for x in sorted(nothing, key=lambda x: x.importance_rank)] == [(c, None) for c in sorted(risk_factors.FACTORS)]


# Decisions


def test_a_higher_probability_never_gets_a_milder_decision(spark):
    steps = [0.0, 0.1, 0.2, 0.5, 1.0]
    rows = spark.createDataFrame([(a, b) for a in steps for b in steps], "default_probability double, fraud_probability double")
    found = rows.withColumn("decision", decisions.decision({"default_probability": (0.1, 0.5), "fraud_probability": (0.2, 0.2)})).collect()
    severity = {(x[0], x[1]): decisions.DECISIONS.index(x[2]) for x in found}
    assert all(severity[x] <= severity[y] for x in severity for y in severity if x[0] <= y[0] and x[1] <= y[1])
    assert set(severity.values()) == {0, 1, 2}
