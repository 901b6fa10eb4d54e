"""Approval fairness, the quarterly backtest and the default explanations against brute
force, on applications made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lendstar.operators import backtest, explanations, fairness
from lendstar.operators.marts import TRAINING_FEATURES


# Fairness


def test_fairness_matches_brute_force(spark):
    rng = random.Random(3)
    maybe = lambda: rng.choice([True, False, None])
    rows = [(rng.choice(["F", "M", None]), rng.choice([9, 19, 20, 35, 104, None]), rng.choice(["solteiro", "casado"]), rng.choice(["A", "B", "E", None]), maybe(), maybe()) for _ in range(500)]
    rows += [("NA", 70, "viuvo", "D", False, None)] * 2  # a band without approvals
    found = fairness.approval_fairness(spark.createDataFrame(rows, "gender string, age int, marital_status string, risk_band string, approved boolean, default_90d boolean")).collect()

    bands, groups = defaultdict(list), defaultdict(list)
    for x in rows:
        bands[x[3]].append(x[4] is True)
        for key in (("gender", x[0]), ("age", None if x[1] is None else str(x[1] // 10 * 10)), ("marital_status", x[2])):
            groups[key].append(x)
    expected = {}
    for key, own in groups.items():
        rate = sum(x[4] is True for x in own) / len(own)
        fair = sum(sum(bands[x[3]]) / len(bands[x[3]]) for x in own) / len(own)
        seen = [x[5] for x in own if x[4] and x[5] is not None]
        expected[key] = (len(own), sum(x[4] is True for x in own), rate, fair, rate / fair if fair else None, len(seen), sum(seen) / len(seen) if seen else None)
    assert {(x[0], x[1]) for x in found} == set(expected) and len(found) == len(expected)
    for x in found:
        assert list(x[2:]) == [y if y is None else pytest.approx(y) for y in expected[x[0], x[1]]]
    for name in ("gender", "age", "marital_status"):
        assert sum(x.applications * x.expected_approval_rate for x in found if x.attribute == name) == pytest.approx(sum(x[4] is True for x in rows))


# Backtest


def test_area_counts_equal_probabilities_half(spark):
    rng = random.Random(5)
    rows = [(name, rng.randrange(top) / top, rng.random() < 0.3) for name, top in (("few", 4), ("many", 5000)) for _ in range(700)]
    rows += [("one class", 0.5, True), ("few", None, True)]
    found = {x.feature: x.auc for x in backtest.exact_auc(spark.createDataFrame(rows, "feature string, number double, defaulted boolean")).collect()}
    for name in ("few", "many"):
        bad, good = ([x[1] for x in rows if x[0] == name and x[1] is not None and x[2] is side] for side in (True, False))
        assert found[name] == pytest.approx(sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good))
    assert found["one class"] is None


# Explanations


def log_odds(p: float) -> float:
    return math.log(p / (1 - p))
