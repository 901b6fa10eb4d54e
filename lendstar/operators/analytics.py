"""Portfolio analytics over staged or current applications.

All of these are grouped aggregations.  Distinct and first-time customer counts
aggregate per customer first (map-side partial aggregation), so the one
customer holding a large share of all rows never forms a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendstar.functions.measures import approved, defaulted, fraud, is_false, rate_pct

# Loss given default assumed for unsecured personal credit when none is
# observed (the Basel foundation value for senior unsecured exposures).
DEFAULT_LGD = 0.45


def distinct_customers_daily(staging: DataFrame) -> DataFrame:
    """Applications, distinct customers and first-time customers per day."""
    per_day = staging.groupBy("application_date").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )
    first = (
        staging.groupBy("customer_id")
        .agg(F.min("application_date").alias("application_date"))
        .groupBy("application_date")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    return per_day.join(first, "application_date", "left").select(
        "application_date",
        "applications",
        "distinct_customers",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
    )


def approx_distinct_customers_daily(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact applications and a HyperLogLog++ estimate of customers.

    With a relative standard deviation of 1% a 5% error is five deviations.
    """
    return staging.groupBy("application_date").agg(
        F.count(F.lit(1)).alias("applications"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def amount_quantiles_by_risk_band(staging: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of requested amounts per band
    (a mergeable quantile sketch; rank error at most 1/accuracy)."""
    q = F.percentile_approx(F.col("requested_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        staging.groupBy("risk_band")
        .agg(F.count(F.lit(1)).alias("applications"), q.alias("__q"))
        .select(
            "risk_band",
            "applications",
            F.col("__q")[0].alias("p50_requested"),
            F.col("__q")[1].alias("p90_requested"),
            F.col("__q")[2].alias("p99_requested"),
        )
    )


def _month(c: str = "application_date") -> Column:
    return F.trunc(F.col(c), "month").alias("month")


def portfolio_growth(staging: DataFrame) -> DataFrame:
    """Monthly originations with cumulative totals and growth rates.

    The running totals use a window over months, a list bounded by the calendar
    span, after the rows have been aggregated to one per month.  Growth compares
    with the calendar month one or twelve before; it is NULL if that month has no
    applications or nothing was originated in it.
    """
    monthly = staging.groupBy(_month()).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(approved()).alias("approved_loans"),
        F.coalesce(F.sum(F.when(approved(), F.col("approved_amount"))), F.lit(0)).cast("decimal(22,2)").alias(
            "originated_amount"
        ),
        F.count_distinct(F.when(approved(), F.col("customer_id"))).alias("borrowers"),
    )
    ordered = Window.orderBy("month")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_number = Window.orderBy(F.year("month") * 12 + F.month("month"))

    def growth(months: int) -> Column:
        before = F.sum("originated_amount").over(by_number.rangeBetween(-months, -months))
        return F.round((F.try_divide(F.col("originated_amount"), before) - 1) * 100, 2)

    return monthly.select(
        "month",
        "applications",
        "approved_loans",
        "borrowers",
        "originated_amount",
        F.sum("originated_amount").over(running).cast("decimal(24,2)").alias("cumulative_originated_amount"),
        F.sum("approved_loans").over(running).alias("cumulative_approved_loans"),
        growth(1).alias("month_over_month_growth_pct"),
        growth(12).alias("year_over_year_growth_pct"),
    ).orderBy("month")


def fraud_detection_rate(current: DataFrame) -> DataFrame:
    """Per application month: confirmed frauds, those declined at decision time
    (caught) and those approved (missed), the detection rate and missed exposure."""
    frauds = current.where(fraud())
    monthly = frauds.groupBy(_month()).agg(
        F.count(F.lit(1)).alias("confirmed_frauds"),
        F.count_if(is_false("approved")).alias("caught_at_decision"),
        F.count_if(approved()).alias("missed_at_decision"),
        F.coalesce(F.sum(F.when(approved(), F.col("approved_amount"))), F.lit(0)).cast("decimal(22,2)").alias(
            "missed_exposure"
        ),
    )
    return monthly.select(
        "month",
        "confirmed_frauds",
        "caught_at_decision",
        "missed_at_decision",
        rate_pct(F.col("caught_at_decision"), F.col("confirmed_frauds")).alias("detection_rate_pct"),
        "missed_exposure",
    ).orderBy("month")


def _loss_inputs(current: DataFrame, segment: list[str]) -> DataFrame:
    approved_loans = current.where(approved())
    known = F.col("default_90d").isNotNull()
    return approved_loans.groupBy(*segment).agg(
        F.count(F.lit(1)).alias("approved_loans"),
        F.sum(F.col("approved_amount").cast("double")).alias("exposure"),
        F.count_if(known).alias("matured_loans"),
        F.count_if(defaulted()).alias("defaulted_loans"),
        F.sum(F.when(defaulted(), F.col("approved_amount").cast("double"))).alias("defaulted_exposure"),
        F.sum(_interest_income()).alias("scheduled_interest"),
        F.sum(_capital_years()).alias("capital_years"),
    )


def _interest_income() -> Column:
    """Scheduled interest of an amortising loan: n x P r / (1 - (1 + r)^-n) - P."""
    p = F.col("approved_amount").cast("double")
    r = F.col("interest_rate_monthly").cast("double")
    n = F.col("term_months").cast("double")
    payment = F.when(r > 0, F.try_divide(p * r, 1 - F.pow(1 + r, -n))).otherwise(F.try_divide(p, n))
    return payment * n - p


def _capital_years() -> Column:
    """Scheduled balance summed over the years it is owed: each month's interest is
    the balance times the rate; without interest the balance falls evenly."""
    p = F.col("approved_amount").cast("double")
    r = F.col("interest_rate_monthly").cast("double")
    n = F.col("term_months").cast("double")
    return F.when(r > 0, F.try_divide(_interest_income(), r)).otherwise(p * (n + 1) / 2) / 12


def expected_loss(current: DataFrame, segment: list[str], lgd: float = DEFAULT_LGD) -> DataFrame:
    """EL = PD x LGD x EAD per segment of the approved portfolio.

    PD is the observed 90-day default rate among approved loans whose outcome is
    known; EAD is the approved amount; LGD is a parameter.
    """
    inputs = _loss_inputs(current, segment)
    pd_ = F.try_divide(F.col("defaulted_loans"), F.col("matured_loans"))
    return inputs.select(
        *segment,
        "approved_loans",
        F.round("exposure", 2).alias("exposure_at_default"),
        "matured_loans",
        "defaulted_loans",
        F.round(pd_, 6).alias("probability_of_default"),
        F.lit(lgd).alias("loss_given_default"),
        F.round(pd_ * F.lit(lgd) * F.col("exposure"), 2).alias("expected_loss"),
        F.round(pd_ * F.lit(lgd) * 100, 4).alias("expected_loss_rate_pct"),
        F.round(F.coalesce("defaulted_exposure", F.lit(0.0)), 2).alias("defaulted_exposure"),
    ).orderBy(*segment)


def risk_adjusted_return(current: DataFrame, segment: list[str], lgd: float = DEFAULT_LGD) -> DataFrame:
    """Interest that is likely to be paid minus expected loss, per segment.

    A loan that defaults is taken to pay no interest, so the scheduled interest
    counts with the chance of no default.  Both rates are per year of capital
    owed, so that segments with different terms compare.
    """
    inputs = _loss_inputs(current, segment)
    pd_ = F.try_divide(F.col("defaulted_loans"), F.col("matured_loans"))
    el = pd_ * F.lit(lgd) * F.col("exposure")
    interest = (1 - pd_) * F.col("scheduled_interest")

    def yearly(income: Column) -> Column:
        return F.round(F.try_divide(income, F.col("capital_years")) * 100, 4)

    return inputs.select(
        *segment,
        "approved_loans",
        F.round("exposure", 2).alias("exposure"),
        F.round("scheduled_interest", 2).alias("scheduled_interest"),
        F.round(interest, 2).alias("expected_interest"),
        F.round(el, 2).alias("expected_loss"),
        F.round(interest - el, 2).alias("risk_adjusted_income"),
        yearly(interest - el).alias("risk_adjusted_return_pct"),
        yearly(F.col("scheduled_interest")).alias("gross_yield_pct"),
    ).orderBy(*segment)
