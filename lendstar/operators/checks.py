"""Quality gates, reconciliations and audits between the warehouse layers.

Each check is a small DataFrame computed over whole tables: counts come from
one aggregation per table (partial aggregation keeps the shuffles to one row
per task) and sides are combined with a cross join of one-row results.  Checks
return their verdicts; callers decide whether a failure stops a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.functions.calendar import date_key
from lendstar.functions.measures import approved, declined, defaulted, fraud, is_false, is_true, rate_pct
from lendstar.operators.marts import LEAKAGE_COLUMNS, income_ratio
from lendstar.operators.validation import ERRORS, rule_codes
from lendstar.schema import RISK_BANDS


def _one_row(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.agg(*[e.alias(n) for n, e in exprs.items()])


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def cross_all(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


def _unpivot(wide: DataFrame, ids: dict[str, Column], names: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn a one-row table of counts into one row per count (stack)."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    stacked = wide.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})")
    return stacked.select(*[c.alias(k) for k, c in ids.items()], label, value)


# ---------------------------------------------------------------- raw layer


def raw_gate(raw: DataFrame) -> DataFrame:
    """Fails when raw is empty or ids as delivered are not all present and distinct."""
    counts = _one_row(
        raw,
        {
            "total_rows": F.count(F.lit(1)),
            "distinct_ids": F.count_distinct(F.col("application_id")),
        },
    )
    passed = (F.col("total_rows") > 0) & (F.col("total_rows") == F.col("distinct_ids"))
    message = (
        F.when(passed, F.lit(None).cast("string"))
        .when(F.col("total_rows") == 0, F.lit("A carga RAW terminou sem registros."))
        .otherwise(
            F.format_string(
                "A RAW possui application_id duplicado: total=%d, distintos=%d",
                F.col("total_rows"),
                F.col("distinct_ids"),
            )
        )
    )
    return counts.select("total_rows", "distinct_ids", passed.alias("passed"), message.alias("message"))


def raw_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct ids and the ranges of the date (as text) and of load times."""
    return _one_row(
        raw,
        {
            "raw_rows": F.count(F.lit(1)),
            "distinct_applications": F.count_distinct(F.col("application_id")),
            "min_application_date": F.min("application_date"),
            "max_application_date": F.max("application_date"),
            "first_ingested_at": F.min("ingested_at"),
            "last_ingested_at": F.max("ingested_at"),
        },
    )


def repeated_raw_ids(typed: DataFrame) -> DataFrame:
    """Cleaned ids on two or more raw lines, with how often and in how many files."""
    return (
        typed.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.col("source_file")).alias("source_files"),
        )
        .where(F.col("occurrences") >= 2)
    )


def rule_failure_counts(validated: DataFrame) -> DataFrame:
    """Per rule code: rows failing it, and rows failing only it (zeros kept)."""
    codes = rule_codes()
    exprs = {}
    for i, code in enumerate(codes, start=1):
        exprs[f"f{i}"] = F.count_if(F.array_contains(ERRORS, code))
        exprs[f"o{i}"] = F.count_if((F.size(ERRORS) == 1) & (F.try_element_at(ERRORS, F.lit(1)) == code))
    wide = _one_row(validated, exprs)
    rows = ", ".join(
        f"{i}, '{code}', f{i}, o{i}" for i, code in enumerate(codes, start=1)
    )
    return wide.selectExpr(
        f"stack({len(codes)}, {rows}) as (rule_number, rule_code, failed_rows, only_failure_rows)"
    ).select(
        F.col("rule_number").cast("int"),
        "rule_code",
        F.col("failed_rows").cast("bigint"),
        F.col("only_failure_rows").cast("bigint"),
    )


# ---------------------------------------------------------------- staging layer


def staging_reconciliation(raw: DataFrame, staging: DataFrame, rejected: DataFrame) -> DataFrame:
    counts = cross_all(
        row_count(raw, "raw_rows"),
        row_count(staging, "valid_rows"),
        row_count(rejected, "rejected_rows"),
    )
    processed = F.col("valid_rows") + F.col("rejected_rows")
    return counts.select(
        "raw_rows",
        "valid_rows",
        "rejected_rows",
        processed.alias("processed_rows"),
        (F.col("raw_rows") == processed).alias("passed"),
    )


def duplicate_keys(df: DataFrame, layer: str, key: str = "application_id") -> DataFrame:
    """Keys on more than one row of ``df`` (a NULL key forms one group)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(layer).alias("layer"), key, "occurrences")
    )


STAGING_NULL_COLUMNS = ("application_id", "customer_id", "application_date", "source_file", "raw_ingested_at")
VIEW_NULL_COLUMNS = (
    "application_id",
    "application_date",
    "customer_id",
    "uf",
    "channel",
    "requested_amount",
    "approved",
    "risk_band",
)


def null_counts(df: DataFrame, layer: str, columns: Sequence[str]) -> DataFrame:
    wide = _one_row(df, {c: F.count_if(F.col(c).isNull()) for c in columns})
    return _unpivot(wide, {"layer": F.lit(layer)}, columns, "column_name", "null_rows")


def _band_invalid(c: str = "risk_band") -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*RISK_BANDS)


def _outside(c: str, lo: int, hi: int) -> Column:
    return (F.col(c) < lo) | (F.col(c) > hi)


def staging_violation_conditions() -> dict[str, Column]:
    return {
        "invalid_age": _outside("age", 18, 80),
        "invalid_income": F.col("monthly_income") <= 0,
        "invalid_requested_amount": F.col("requested_amount") <= 0,
        "invalid_approved_amount": F.col("approved_amount") > F.col("requested_amount"),
        "invalid_score": _outside("credit_score_internal", 250, 950),
        "invalid_risk_band": _band_invalid(),
    }


def fact_violation_conditions() -> dict[str, Column]:
    return {
        "invalid_requested_amount": F.col("requested_amount") <= 0,
        "invalid_approved_amount": F.col("approved_amount") > F.col("requested_amount"),
        "invalid_risk_band": _band_invalid(),
        "invalid_score": _outside("credit_score_internal", 250, 950),
        "invalid_date_key": F.col("date_key") != date_key("application_date"),
    }


def violation_counts(df: DataFrame, layer: str, conditions: dict[str, Column]) -> DataFrame:
    """Rows breaking each condition; a NULL operand is not counted."""
    wide = _one_row(df, {n: F.count_if(c) for n, c in conditions.items()})
    return _unpivot(wide, {"layer": F.lit(layer)}, list(conditions), "check_name", "violations")


def rejection_summary(rejected: DataFrame) -> DataFrame:
    return (
        rejected.groupBy("rejection_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .orderBy(F.desc("rejected_rows"), F.asc("rejection_reason"))
    )


def staging_sample(staging: DataFrame, n: int = 10) -> DataFrame:
    return (
        staging.orderBy("application_date", "application_id")
        .limit(n)
        .select(
            "application_id",
            "application_date",
            "age",
            "monthly_income",
            "requested_amount",
            "approved",
            "default_90d",
            "source_file",
            "staging_loaded_at",
        )
    )


def _verdicts(observations: DataFrame) -> DataFrame:
    return observations.select(
        "check_name", "observed", (F.col("observed") == 0).alias("passed")
    )


def _check_rows(wide: DataFrame, names: Sequence[str], cast: str = "bigint") -> DataFrame:
    pairs = ", ".join(f"'{n}', cast(`{n}` as {cast})" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, observed)")


def staging_gate(raw: DataFrame, staging: DataFrame, rejected: DataFrame) -> DataFrame:
    rec = staging_reconciliation(raw, staging, rejected).select(
        (F.col("raw_rows") - F.col("valid_rows") - F.col("rejected_rows")).alias(
            "raw_minus_valid_minus_rejected"
        )
    )
    dups = duplicate_keys(staging, "staging").agg(F.count(F.lit(1)).alias("duplicate_application_ids"))
    nulls = _one_row(staging, {f"null_{c}": F.count_if(F.col(c).isNull()) for c in STAGING_NULL_COLUMNS})
    viol = _one_row(staging, {n: F.count_if(c) for n, c in staging_violation_conditions().items()})
    names = (
        ["raw_minus_valid_minus_rejected", "duplicate_application_ids"]
        + [f"null_{c}" for c in STAGING_NULL_COLUMNS]
        + list(staging_violation_conditions())
    )
    return _verdicts(_check_rows(cross_all(rec, dups, nulls, viol), names))


# ---------------------------------------------------------------- trusted layer


def trusted_reconciliation(staging: DataFrame, fact: DataFrame, dims) -> DataFrame:
    counts = cross_all(
        row_count(staging, "staging_rows"),
        row_count(fact, "fact_rows"),
        row_count(dims.customer, "customers"),
        row_count(dims.location, "locations"),
        row_count(dims.channel, "channels"),
        row_count(dims.credit_profile, "credit_profiles"),
        row_count(dims.digital_risk, "digital_profiles"),
        row_count(dims.calendar, "calendar_days"),
    )
    return counts.withColumn("passed", F.col("staging_rows") == F.col("fact_rows"))


def trusted_gate(staging: DataFrame, fact: DataFrame, orphans: DataFrame) -> DataFrame:
    diff = cross_all(row_count(staging, "s"), row_count(fact, "f")).select(
        (F.col("s") - F.col("f")).alias("staging_minus_fact")
    )
    dups = duplicate_keys(fact, "fact").agg(F.count(F.lit(1)).alias("duplicate_application_ids"))
    viol = _one_row(fact, {n: F.count_if(c) for n, c in fact_violation_conditions().items()})
    names = (
        ["staging_minus_fact", "duplicate_application_ids"]
        + list(fact_violation_conditions())
        + orphans.columns
    )
    return _verdicts(_check_rows(cross_all(diff, dups, viol, orphans), names))


def fact_sample(fact: DataFrame, dims, n: int = 10) -> DataFrame:
    """First fact rows by date then id, with customer, state and channel resolved.

    The limit runs before the joins, so only ``n`` rows meet the dimensions.
    """
    first = fact.orderBy("application_date", "application_id").limit(n)
    joined = (
        first.join(dims.customer.select("customer_key", "customer_id"), "customer_key")
        .join(F.broadcast(dims.location.select("location_key", "uf")), "location_key")
        .join(F.broadcast(dims.channel.select("channel_key", "channel")), "channel_key")
    )
    return joined.orderBy("application_date", "application_id").select(
        "application_id",
        "application_date",
        "customer_id",
        "uf",
        "channel",
        "requested_amount",
        "approved",
        "default_90d",
        "fraud_confirmed",
    )


# ---------------------------------------------------------------- analytics layer


def grain_check(fact: DataFrame, app360: DataFrame, training: DataFrame) -> DataFrame:
    view = cross_all(
        row_count(fact, "parent_rows"),
        _one_row(
            app360,
            {"child_rows": F.count(F.lit(1)), "distinct_ids": F.count_distinct(F.col("application_id"))},
        ),
    ).select(
        F.lit("application_360").alias("layer"),
        "parent_rows",
        "child_rows",
        "distinct_ids",
        F.lit(None).cast("bigint").alias("eligible_default_rows"),
        F.lit(None).cast("bigint").alias("eligible_fraud_rows"),
    )
    train = cross_all(
        row_count(app360, "parent_rows"),
        _one_row(
            training,
            {
                "child_rows": F.count(F.lit(1)),
                "distinct_ids": F.count_distinct(F.col("application_id")),
                "eligible_default_rows": F.count_if(is_true("eligible_default_model")),
                "eligible_fraud_rows": F.count_if(is_true("eligible_fraud_model")),
            },
        ),
    ).select(
        F.lit("model_training_dataset").alias("layer"),
        "parent_rows",
        "child_rows",
        "distinct_ids",
        "eligible_default_rows",
        "eligible_fraud_rows",
    )
    return view.unionByName(train)


def derived_field_check(app360: DataFrame) -> DataFrame:
    def flag_wrong(flag: str, source: str) -> Column:
        expected = F.when(is_true(source), F.lit(1)).otherwise(F.lit(0))
        return ~F.col(flag).eqNullSafe(expected)

    return _one_row(
        app360,
        {
            "invalid_approved_status": F.count_if(
                is_true("approved") & ~F.col("decision_status").eqNullSafe(F.lit("approved"))
            ),
            "invalid_rejected_status": F.count_if(
                is_false("approved") & ~F.col("decision_status").eqNullSafe(F.lit("rejected"))
            ),
            "invalid_approved_flag": F.count_if(flag_wrong("approved_flag", "approved")),
            "invalid_default_flag": F.count_if(flag_wrong("default_90d_flag", "default_90d")),
            "invalid_fraud_flag": F.count_if(flag_wrong("fraud_confirmed_flag", "fraud_confirmed")),
            "invalid_requested_income_ratio": F.count_if(
                ~F.col("requested_amount_to_income").eqNullSafe(income_ratio("requested_amount"))
            ),
            "invalid_installment_income_ratio": F.count_if(
                ~F.col("installment_to_income").eqNullSafe(income_ratio("estimated_installment"))
            ),
        },
    )


def _money_sum(value: Column, cond: Column | None = None) -> Column:
    picked = value if cond is None else F.when(cond, value)
    return F.coalesce(F.sum(picked), F.lit(0)).cast("decimal(22,2)")


def daily_kpi_reconciliation(daily: DataFrame, app360: DataFrame) -> DataFrame:
    mart = _one_row(
        daily,
        {
            "analytics_total_applications": F.sum("total_applications"),
            "analytics_approved_applications": F.sum("approved_applications"),
            "analytics_rejected_applications": F.sum("rejected_applications"),
            "analytics_defaulted_approved": F.sum("defaulted_approved_applications"),
            "analytics_confirmed_fraud": F.sum("confirmed_fraud_cases"),
            "m_req": _money_sum(F.col("total_requested_amount")),
            "m_app": _money_sum(F.col("total_approved_amount")),
            "m_exp": _money_sum(F.col("exposure_default_90d")),
        },
    )
    direct = _one_row(
        app360,
        {
            "direct_total_applications": F.count(F.lit(1)),
            "direct_approved_applications": F.count_if(approved()),
            "direct_rejected_applications": F.count_if(declined()),
            "direct_defaulted_approved": F.count_if(approved() & defaulted()),
            "direct_confirmed_fraud": F.count_if(fraud()),
            "d_req": _money_sum(F.col("requested_amount")),
            "d_app": _money_sum(F.col("approved_amount"), approved()),
            "d_exp": _money_sum(F.col("approved_amount"), approved() & defaulted()),
        },
    )
    pairs = []
    for x in ("total_applications", "approved_applications", "rejected_applications", "defaulted_approved", "confirmed_fraud"):
        pairs += [
            F.coalesce(F.col(f"analytics_{x}"), F.lit(0)).cast("bigint").alias(f"analytics_{x}"),
            F.col(f"direct_{x}").cast("bigint").alias(f"direct_{x}"),
        ]
    return cross_all(mart, direct).select(
        *pairs,
        (F.col("m_req") - F.col("d_req")).cast("decimal(22,2)").alias("requested_amount_difference"),
        (F.col("m_app") - F.col("d_app")).cast("decimal(22,2)").alias("approved_amount_difference"),
        (F.col("m_exp") - F.col("d_exp")).cast("decimal(22,2)").alias("default_exposure_difference"),
    )


def _rate_bad(c: str) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 100))


def daily_kpi_sanity(daily: DataFrame) -> DataFrame:
    total = F.col("approval_rate_pct") + F.col("rejection_rate_pct")
    return _one_row(
        daily,
        {
            "null_dates": F.count_if(F.col("application_date").isNull()),
            "duplicate_dates": F.count(F.lit(1)) - F.count_distinct(F.col("application_date")),
            "invalid_approval_rates": F.count_if(_rate_bad("approval_rate_pct")),
            "invalid_rejection_rates": F.count_if(_rate_bad("rejection_rate_pct")),
            "invalid_default_rates": F.count_if(_rate_bad("default_rate_90d_pct")),
            "invalid_fraud_rates": F.count_if(_rate_bad("fraud_rate_pct")),
            "invalid_decision_rate_sum": F.count_if(F.abs(total - F.lit(100)) > F.lit(0.01).cast("decimal(3,2)")),
        },
    )


def daily_rate_mismatches(daily: DataFrame) -> DataFrame:
    recomputed = daily.select(
        "application_date",
        "approval_rate_pct",
        rate_pct(F.col("approved_applications"), F.col("total_applications")).alias("recalculated_approval_rate"),
        "rejection_rate_pct",
        rate_pct(F.col("rejected_applications"), F.col("total_applications")).alias("recalculated_rejection_rate"),
        "default_rate_90d_pct",
        rate_pct(F.col("defaulted_approved_applications"), F.col("approved_applications")).alias(
            "recalculated_default_rate"
        ),
        "fraud_rate_pct",
        rate_pct(F.col("confirmed_fraud_cases"), F.col("total_applications")).alias("recalculated_fraud_rate"),
    )
    differs = (
        F.coalesce(F.col("approval_rate_pct") != F.col("recalculated_approval_rate"), F.lit(False))
        | F.coalesce(F.col("rejection_rate_pct") != F.col("recalculated_rejection_rate"), F.lit(False))
        | ~F.col("default_rate_90d_pct").eqNullSafe(F.col("recalculated_default_rate"))
        | F.coalesce(F.col("fraud_rate_pct") != F.col("recalculated_fraud_rate"), F.lit(False))
    )
    return recomputed.where(differs)


def risk_band_domain_check(risk: DataFrame) -> DataFrame:
    unexpected = F.when(
        F.col("risk_band").isNull() | ~F.col("risk_band").isin(*RISK_BANDS),
        F.struct(F.col("risk_band").alias("b")),
    )
    return _one_row(
        risk,
        {
            "risk_band_rows": F.count(F.lit(1)),
            "distinct_risk_bands": F.count_distinct(F.col("risk_band")),
            "min_risk_band": F.min("risk_band"),
            "max_risk_band": F.max("risk_band"),
            # The mart has one row per band, so this list is bounded by it.
            "unexpected_bands": F.sort_array(F.transform(F.collect_list(unexpected), lambda s: s["b"])),
        },
    )


def _direct_counts(app360: DataFrame) -> DataFrame:
    return _one_row(
        app360,
        {
            "d_rows": F.count(F.lit(1)),
            "d_approved": F.count_if(approved()),
            "d_rejected": F.count_if(declined()),
            "d_fraud": F.count_if(fraud()),
            "d_requested": _money_sum(F.col("requested_amount")),
            "d_approved_amount": _money_sum(F.col("approved_amount"), approved()),
            "d_fraud_requested": _money_sum(F.col("requested_amount"), fraud()),
            "d_fraud_approved": _money_sum(F.col("approved_amount"), approved() & fraud()),
        },
    )


def risk_band_reconciliation(risk: DataFrame, app360: DataFrame) -> DataFrame:
    mart = _one_row(
        risk,
        {
            "m_rows": F.coalesce(F.sum("total_applications"), F.lit(0)),
            "m_approved": F.coalesce(F.sum("approved_applications"), F.lit(0)),
            "m_rejected": F.coalesce(F.sum("rejected_applications"), F.lit(0)),
            "m_requested": _money_sum(F.col("total_requested_amount")),
            "m_approved_amount": _money_sum(F.col("total_approved_amount")),
        },
    )
    return cross_all(mart, _direct_counts(app360)).select(
        (F.col("m_rows") - F.col("d_rows")).cast("bigint").alias("application_count_difference"),
        (F.col("m_approved") - F.col("d_approved")).cast("bigint").alias("approved_count_difference"),
        (F.col("m_rejected") - F.col("d_rejected")).cast("bigint").alias("rejected_count_difference"),
        (F.col("m_requested") - F.col("d_requested")).cast("decimal(22,2)").alias("requested_amount_difference"),
        (F.col("m_approved_amount") - F.col("d_approved_amount")).cast("decimal(22,2)").alias(
            "approved_amount_difference"
        ),
    )


def risk_band_sanity(risk: DataFrame) -> DataFrame:
    return _one_row(
        risk,
        {
            "invalid_approval_rates": F.count_if(_rate_bad("approval_rate_pct")),
            "invalid_default_rates": F.count_if(_rate_bad("default_rate_90d_pct")),
            "invalid_fraud_rates": F.count_if(_rate_bad("fraud_rate_pct")),
            "invalid_decision_counts": F.count_if(
                (F.col("approved_applications") + F.col("rejected_applications")) != F.col("total_applications")
            ),
        },
    )


def fraud_reconciliation(fraud: DataFrame, app360: DataFrame) -> DataFrame:
    mart = _one_row(
        fraud,
        {
            "m_rows": F.coalesce(F.sum("total_applications"), F.lit(0)),
            "m_fraud": F.coalesce(F.sum("confirmed_fraud_cases"), F.lit(0)),
            "m_fraud_requested": _money_sum(F.col("requested_amount_confirmed_fraud")),
            "m_fraud_approved": _money_sum(F.col("approved_exposure_confirmed_fraud")),
        },
    )
    return cross_all(mart, _direct_counts(app360)).select(
        (F.col("m_rows") - F.col("d_rows")).cast("bigint").alias("application_count_difference"),
        (F.col("m_fraud") - F.col("d_fraud")).cast("bigint").alias("fraud_count_difference"),
        (F.col("m_fraud_requested") - F.col("d_fraud_requested")).cast("decimal(22,2)").alias(
            "fraud_requested_amount_difference"
        ),
        (F.col("m_fraud_approved") - F.col("d_fraud_approved")).cast("decimal(22,2)").alias(
            "fraud_approved_exposure_difference"
        ),
    )


FRAUD_GROUP_KEYS = ("application_date", "uf", "region", "channel", "channel_group")


def fraud_monitoring_sanity(fraud: DataFrame) -> DataFrame:
    keys = [F.col(k) for k in FRAUD_GROUP_KEYS]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | k.isNull()
    return _one_row(
        fraud,
        {
            # A struct is never NULL, so NULL counts as a value of its own.
            "duplicate_group_keys": F.count(F.lit(1)) - F.count_distinct(F.struct(*keys)),
            "null_group_keys": F.count_if(any_null),
            "invalid_fraud_rates": F.count_if(_rate_bad("fraud_rate_pct")),
            "fraud_count_greater_than_total": F.count_if(
                F.col("confirmed_fraud_cases") > F.col("total_applications")
            ),
        },
    )


def eligibility_check(training: DataFrame) -> DataFrame:
    default_ok = (
        is_true("selection_approved")
        & F.col("target_default_90d").isNotNull()
        & is_false("target_fraud_confirmed")
    )
    fraud_ok = F.col("target_fraud_confirmed").isNotNull()
    return _one_row(
        training,
        {
            "invalid_default_eligibility": F.count_if(is_true("eligible_default_model") & ~default_ok),
            "invalid_fraud_eligibility": F.count_if(is_true("eligible_fraud_model") & ~fraud_ok),
            "missing_default_eligibility": F.count_if(default_ok & ~is_true("eligible_default_model")),
            "missing_fraud_eligibility": F.count_if(fraud_ok & ~is_true("eligible_fraud_model")),
        },
    )


def target_distribution(training: DataFrame) -> DataFrame:
    keys = [
        "selection_approved",
        "target_default_90d",
        "target_fraud_confirmed",
        "eligible_default_model",
        "eligible_fraud_model",
    ]
    return (
        training.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(
            F.desc_nulls_first("selection_approved"),
            F.desc_nulls_first("target_default_90d"),
            F.desc_nulls_first("target_fraud_confirmed"),
            F.desc_nulls_first("eligible_default_model"),
            F.desc_nulls_first("eligible_fraud_model"),
        )
    )


def layer_row_counts(fact, app360, daily, risk, fraud, training) -> DataFrame:
    return cross_all(
        row_count(fact, "fact_rows"),
        row_count(app360, "application_360_rows"),
        row_count(daily, "daily_kpi_rows"),
        row_count(risk, "risk_band_rows"),
        row_count(fraud, "fraud_monitoring_rows"),
        row_count(training, "training_rows"),
    )


def leakage_column_count(training: DataFrame) -> int:
    """How many post-decision columns the training view carries (0 when clean)."""
    return sum(1 for c in LEAKAGE_COLUMNS if c in training.columns)
