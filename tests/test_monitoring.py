"""Monitoring jobs against plain pandas over the same current applications."""

from __future__ import annotations

import datetime as dt

import pytest

from lendstar.operators.dimensions import region_of
from lendstar.operators.validation import ERRORS, rule_codes
from lendstar.plans import monitoring
from lendstar.plans.incremental import incremental_load
from lendstar.sources.feed import read_default_cases, read_outcome_reports


@pytest.fixture(scope="module")
def current(spark, small_dir):
    from pyspark.sql import functions as F

    return monitoring.current_applications(spark, small_dir).withColumn("region", region_of(F.col("uf"))).toPandas()


def half_up(n: int, d: int) -> float | None:
    return (20000 * n + d) // (2 * d) / 100 if d else None


def test_rejection_trend(spark, small_dir):
    lines = incremental_load(spark, small_dir).validated.select("source_file", "ingested_at", ERRORS).toPandas()
    files = lines.groupby("source_file", dropna=False).agg(first=("ingested_at", "min"), total=("ingested_at", "size")).reset_index()
    files["last"] = files.source_file.isna()
    files = files.sort_values(["last", "first", "source_file"], na_position="last", ignore_index=True)
    found = {(x.file_order, x.rule_code): x for x in monitoring.rejection_trend(spark, small_dir).collect()}
    codes = rule_codes()
    assert len(codes) == 50 and len(found) == 50 * len(files)
    failed = lines.explode(ERRORS).groupby(["source_file", ERRORS], dropna=False).size().to_dict()
    before = dict.fromkeys(codes, 0)
    lines_before = 0
    for i, file in files.iterrows():
        for code in codes:
            row, n = found[i + 1, code], failed.get((file.source_file, code), 0)
            assert row.total_lines == file.total and row.rejected_pct == pytest.approx(100 * row.rejected_lines / file.total)
            if not file["last"]:
                assert row.source_file == file.source_file and row.rejected_lines == n
            expected = 100 * before[code] / lines_before if lines_before else None
            assert row.earlier_rejected_pct == (None if expected is None else pytest.approx(expected))
            before[code] += row.rejected_lines
        lines_before += file.total


def test_vintage_default_curves(spark, small_dir, current):
    cases = read_default_cases(spark, small_dir).toPandas()
    cases["application_id"] = cases.application_id.str.strip(" ")
    first = cases.dropna(subset=["defaulted_on"]).groupby("application_id").defaulted_on.min().to_dict()
    observed = read_outcome_reports(spark, small_dir).toPandas().set_index("report_id").observed_on.to_dict()
    expected: dict = {}
    for x in current[current.approved.eq(True)].itertuples():
        month = expected.setdefault(x.application_date.replace(day=1), [0, 0, 0, 0, 0])
        month[0] += 1
        month[1] += x.default_90d is None
        if x.default_90d:
            date = first.get(x.application_id) or observed.get(x.default_report_id) or x.application_date + dt.timedelta(90)
            for m in (1, 2, 3):
                month[1 + m] += m == 3 or (date - x.application_date).days <= 30 * m
    rows = monitoring.vintage_default_curves(spark, small_dir).collect()
    assert len(rows) == 3 * len(expected)
    for x in rows:
        loans, unknown, *curve = expected[x.origination_month]
        n = curve[x.months_since_origination - 1]
        assert (x.approved_applications, x.outcome_unknown, x.cumulative_defaults) == (loans, unknown, n)
        assert float(x.default_rate_pct) == half_up(n, loans)


def test_expected_loss_by_channel(spark, small_dir, current):
    loans = current[current.approved.eq(True)]
    cases = read_default_cases(spark, small_dir).toPandas()
    cases["application_id"] = cases.application_id.str.strip(" ")
    cases = cases[cases.application_id.isin(loans.application_id) & cases.closed_on.notna()]
    cases = cases[(cases.exposure_amount > 0) & (cases.recovered_amount >= 0) & (cases.recovered_amount <= cases.exposure_amount)]
    last = cases.sort_values(["closed_on", "case_id"]).groupby("application_id").tail(1)
    lgd = 1 - float(last.recovered_amount.sum()) / float(last.exposure_amount.sum())
    known = loans[loans.default_90d.notna()]
    chance = known.groupby("risk_band").default_90d.apply(lambda x: x.astype(bool).mean())
    loss = loans.approved_amount.astype(float) * loans.risk_band.map(chance) * lgd
    expected = loans.assign(loss=loss).groupby(["channel", "region"]).agg(n=("loss", "size"), loss=("loss", "sum"), amount=("approved_amount", "sum"))
    rows = monitoring.expected_loss_by_channel(spark, small_dir).collect()
    assert len(rows) == len(expected)
    for x in rows:
        want = expected.loc[(x.channel, x.region)]
        assert (x.approved_applications, x.exposure) == (want.n, want.amount)
        assert x.expected_loss == pytest.approx(want.loss)
        assert x.expected_loss_pct == pytest.approx(100 * want.loss / float(want.amount))


def test_approval_cutoff_tradeoff(spark, small_dir, current):
    rows = monitoring.approval_cutoff_tradeoff(spark, small_dir).collect()
    assert {x.score_cutoff for x in rows} == set(current.credit_score_internal)
    for x in rows[:: max(1, len(rows) // 40)]:
        above = current[current.credit_score_internal >= x.score_cutoff]
        loans = above[above.approved.eq(True) & above.default_90d.notna()]
        bad = loans[loans.default_90d.astype(bool)]
        assert (x.passing_applications, x.observed_loans, x.observed_defaults) == (len(above), len(loans), len(bad))
        assert x.passing_requested_amount == above.requested_amount.sum() and x.exposure_default_90d == bad.approved_amount.sum()
        assert float(x.approval_rate_pct) == half_up(len(above), len(current))
        assert (None if x.default_rate_pct is None else float(x.default_rate_pct)) == half_up(len(bad), len(loans))
