"""Exact KPI arithmetic shared by every mart.

Rates and means are computed on scaled integers held in ``decimal(38,0)`` and
rounded half up exactly once.  This avoids two traps: ``avg`` of a decimal rounds
at an intermediate scale, and decimal division rounds at scale 6 before a second
rounding could be applied.  Each measure is declared once in :data:`MEASURES`
and any mart picks the ones it reports by name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def is_true(c: str | Column) -> Column:
    """SQL ``IS TRUE``: NULL counts as not true."""
    col = F.col(c) if isinstance(c, str) else c
    return col.eqNullSafe(F.lit(True))


def is_false(c: str | Column) -> Column:
    """SQL ``IS FALSE``: NULL counts as not false."""
    col = F.col(c) if isinstance(c, str) else c
    return col.eqNullSafe(F.lit(False))


def approved() -> Column:
    """A: the application was approved."""
    return is_true("approved")


def declined() -> Column:
    """The application was declined (approved is false)."""
    return is_false("approved")


def defaulted() -> Column:
    """D: the 90-day default outcome is true."""
    return is_true("default_90d")


def fraud() -> Column:
    """F: fraud was confirmed."""
    return is_true("fraud_confirmed")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative decimal(38,0) a and positive b."""
    return ((a - a % b) / b).cast(_WIDE)


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """100 x n / d rounded half up to 2 places as decimal(5,2); NULL when d is 0."""
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    hundredths = _floor_div(n * F.lit(20000) + d, d * F.lit(2))
    return F.when(d > 0, (hundredths / F.lit(100)).cast(T.DecimalType(5, 2)))


def rounded_mean(
    total: Column, count: Column, total_scale: int, scale: int, precision: int
) -> Column:
    """total / count rounded half up (away from zero) to ``scale`` places, once.

    ``total`` is an exact sum with ``total_scale`` fractional digits (0 for an
    integer sum); the result is decimal(precision, scale), NULL when count is 0.
    """
    if scale < total_scale:
        raise ValueError("rounded_mean only widens the scale")
    units = (total * F.lit(10**total_scale)).cast(_WIDE)
    magnitude = F.abs(units) * F.lit(10 ** (scale - total_scale))
    c = count.cast(_WIDE)
    rounded = _floor_div(magnitude * F.lit(2) + c, c * F.lit(2))
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    return F.when(c > 0, (signed / F.lit(10**scale)).cast(T.DecimalType(precision, scale)))


def rounded_ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """numerator / denominator (non-negative decimals of scale <= 2) rounded half up.

    NULL when the denominator is 0 or NULL.  Both operands are lifted to integers
    at a common scale of 2 so the quotient is rounded exactly once.
    """
    n = (numerator * F.lit(100)).cast(_WIDE)
    d = (denominator * F.lit(100)).cast(_WIDE)
    rounded = _floor_div(F.abs(n) * F.lit(2 * 10**scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -rounded).otherwise(rounded)
    return F.when(d > 0, (signed / F.lit(10**scale)).cast(T.DecimalType(precision, scale)))


@dataclass(frozen=True)
class Measure:
    """A named mart measure.

    ``partials`` are aggregate expressions (named) the measure needs from the
    grouped rows; ``final`` builds the reported column from those partials.  Two
    measures that need the same partial share it, so every mart runs one
    aggregation.
    """

    name: str
    partials: tuple[tuple[str, Callable[[], Column]], ...]
    final: Callable[[], Column]


def _p(name: str) -> Column:
    return F.col(f"__{name}")


_PARTIALS: dict[str, Callable[[], Column]] = {
    "rows": lambda: F.count(F.lit(1)),
    "approved": lambda: F.count_if(approved()),
    "declined": lambda: F.count_if(declined()),
    "defaulted_approved": lambda: F.count_if(approved() & defaulted()),
    "fraud": lambda: F.count_if(fraud()),
    "requested_sum": lambda: F.sum("requested_amount"),
    "requested_n": lambda: F.count("requested_amount"),
    "approved_sum": lambda: F.sum(F.when(approved(), F.col("approved_amount"))),
    "approved_n": lambda: F.count(F.when(approved(), F.col("approved_amount"))),
    "default_exposure": lambda: F.sum(F.when(approved() & defaulted(), F.col("approved_amount"))),
    "score_sum": lambda: F.sum("credit_score_internal"),
    "score_n": lambda: F.count("credit_score_internal"),
    "dti_sum": lambda: F.sum("debt_to_income"),
    "dti_n": lambda: F.count("debt_to_income"),
    "util_sum": lambda: F.sum("credit_utilization"),
    "util_n": lambda: F.count("credit_utilization"),
    "rate_sum": lambda: F.sum("interest_rate_monthly"),
    "rate_n": lambda: F.count("interest_rate_monthly"),
    "ip_sum": lambda: F.sum("ip_risk_score"),
    "ip_n": lambda: F.count("ip_risk_score"),
    "ip_max": lambda: F.max("ip_risk_score"),
    "digital_sum": lambda: F.sum("digital_behavior_score"),
    "digital_n": lambda: F.count("digital_behavior_score"),
    "unverified_phone": lambda: F.count_if(is_false("phone_verified")),
    "inconsistent_document": lambda: F.count_if(is_false("document_consistency")),
    "fraud_requested": lambda: F.sum(F.when(fraud(), F.col("requested_amount"))),
    "fraud_approved": lambda: F.sum(F.when(approved() & fraud(), F.col("approved_amount"))),
    "customers": lambda: F.count_distinct(F.col("customer_id")),
    "approved_outcome_unknown": lambda: F.count_if(approved() & F.col("default_90d").isNull()),
}


def _measure(name: str, needs: Sequence[str], final: Callable[[], Column]) -> Measure:
    return Measure(name, tuple((n, _PARTIALS[n]) for n in needs), final)


def _money(partial: str) -> Callable[[], Column]:
    return lambda: F.coalesce(_p(partial), F.lit(0)).cast("decimal(22,2)")


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in (
        _measure("total_applications", ["rows"], lambda: _p("rows")),
        _measure("total_customers", ["customers"], lambda: _p("customers")),
        _measure("approved_applications", ["approved"], lambda: _p("approved")),
        _measure("rejected_applications", ["declined"], lambda: _p("declined")),
        _measure(
            "approval_rate_pct", ["approved", "rows"], lambda: rate_pct(_p("approved"), _p("rows"))
        ),
        _measure(
            "rejection_rate_pct", ["declined", "rows"], lambda: rate_pct(_p("declined"), _p("rows"))
        ),
        _measure("total_requested_amount", ["requested_sum"], _money("requested_sum")),
        _measure("total_approved_amount", ["approved_sum"], _money("approved_sum")),
        _measure(
            "avg_requested_amount",
            ["requested_sum", "requested_n"],
            lambda: rounded_mean(_p("requested_sum"), _p("requested_n"), 2, 2, 14),
        ),
        _measure(
            "avg_approved_amount",
            ["approved_sum", "approved_n"],
            lambda: rounded_mean(_p("approved_sum"), _p("approved_n"), 2, 2, 14),
        ),
        _measure(
            "defaulted_approved_applications",
            ["defaulted_approved"],
            lambda: _p("defaulted_approved"),
        ),
        _measure(
            "default_rate_90d_pct",
            ["defaulted_approved", "approved"],
            lambda: rate_pct(_p("defaulted_approved"), _p("approved")),
        ),
        _measure("confirmed_fraud_cases", ["fraud"], lambda: _p("fraud")),
        _measure("fraud_rate_pct", ["fraud", "rows"], lambda: rate_pct(_p("fraud"), _p("rows"))),
        _measure("exposure_default_90d", ["default_exposure"], _money("default_exposure")),
        _measure(
            "avg_credit_score",
            ["score_sum", "score_n"],
            lambda: rounded_mean(_p("score_sum"), _p("score_n"), 0, 2, 6),
        ),
        _measure(
            "avg_debt_to_income",
            ["dti_sum", "dti_n"],
            lambda: rounded_mean(_p("dti_sum"), _p("dti_n"), 3, 4, 6),
        ),
        _measure(
            "avg_credit_utilization",
            ["util_sum", "util_n"],
            lambda: rounded_mean(_p("util_sum"), _p("util_n"), 3, 4, 5),
        ),
        _measure(
            "avg_interest_rate_monthly",
            ["rate_sum", "rate_n"],
            lambda: rounded_mean(_p("rate_sum"), _p("rate_n"), 4, 4, 6),
        ),
        _measure("unverified_phone_cases", ["unverified_phone"], lambda: _p("unverified_phone")),
        _measure(
            "inconsistent_document_cases",
            ["inconsistent_document"],
            lambda: _p("inconsistent_document"),
        ),
        _measure(
            "avg_ip_risk_score",
            ["ip_sum", "ip_n"],
            lambda: rounded_mean(_p("ip_sum"), _p("ip_n"), 2, 2, 5),
        ),
        _measure("max_ip_risk_score", ["ip_max"], lambda: _p("ip_max")),
        _measure(
            "avg_digital_behavior_score",
            ["digital_sum", "digital_n"],
            lambda: rounded_mean(_p("digital_sum"), _p("digital_n"), 2, 2, 5),
        ),
        _measure(
            "requested_amount_confirmed_fraud", ["fraud_requested"], _money("fraud_requested")
        ),
        _measure(
            "approved_exposure_confirmed_fraud", ["fraud_approved"], _money("fraud_approved")
        ),
        _measure(
            "approved_outcome_unknown",
            ["approved_outcome_unknown"],
            lambda: _p("approved_outcome_unknown"),
        ),
    )
}


def aggregate_measures(df, keys: Sequence[str], names: Sequence[str]):
    """Group ``df`` by ``keys`` and report the named measures, in that order.

    One hash aggregation computes every partial (partial aggregation happens
    map-side, so a hot key costs one row per task in the shuffle); a projection
    then turns partials into rates, means and zero-filled sums.
    """
    partials: dict[str, Column] = {}
    for name in names:
        for pname, build in MEASURES[name].partials:
            partials.setdefault(pname, build().alias(f"__{pname}"))
    grouped = df.groupBy(*keys).agg(*partials.values()) if keys else df.agg(*partials.values())
    return grouped.select(*keys, *[MEASURES[n].final().alias(n) for n in names])
