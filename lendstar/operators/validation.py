"""Standardise, type and validate raw applications; split them into staging and
quarantine.

The whole layer is one narrow projection after an aggregation of the ids alone,
which finds the repeated ones, so each raw row is parsed once and judged by all
rules in the same pass.  The original 44 raw fields ride along in a struct, ``_raw``, that
only the quarantine branch reads; Catalyst prunes it from the staging branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.functions.parse import (
    blank_to_null,
    clean_id,
    clean_lower,
    clean_upper,
    parse_bool,
    parse_date,
    parse_decimal,
    parse_int,
)
from lendstar.schema import (
    BOOLEAN_COLUMNS,
    BUSINESS_COLUMNS,
    CHANNELS,
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    EDUCATION_LEVELS,
    EMPLOYMENT_TYPES,
    GENDERS,
    HOUSING_STATUSES,
    ID_COLUMNS,
    ID_MAX_LENGTH,
    INTEGER_COLUMNS,
    LOAN_PURPOSES,
    LOWER_CATEGORIES,
    MARITAL_STATUSES,
    RAW_COLUMNS,
    RISK_BANDS,
    UPPER_CATEGORIES,
    stored_type,
)
from lendstar.sources.tables import materialize

RAW_STRUCT = "_raw"
ERRORS = "validation_errors"
_DUPLICATE = "_duplicate_key"
_CLEAN_ID = "_clean_id"


# ---------------------------------------------------------------- cleaning


def standardize_text(raw: DataFrame) -> DataFrame:
    """Trim ids and categories, blank to NULL; upper- or lower-case categories."""
    cleaned = {c: clean_id(c) for c in ID_COLUMNS}
    cleaned.update({c: clean_upper(c) for c in UPPER_CATEGORIES})
    cleaned.update({c: clean_lower(c) for c in LOWER_CATEGORIES})
    return raw.withColumns(cleaned)


def cast_columns(df: DataFrame) -> DataFrame:
    """Parse the 31 numeric, boolean and date fields; unparsable values are NULL."""
    typed: dict[str, Column] = {}
    typed.update({c: parse_int(c) for c in INTEGER_COLUMNS})
    typed.update({c: parse_decimal(c) for c in DECIMAL_COLUMNS})
    typed.update({c: parse_bool(c) for c in BOOLEAN_COLUMNS})
    typed.update({c: parse_date(c) for c in DATE_COLUMNS})
    return df.withColumns(typed)


def typed_applications(raw: DataFrame) -> DataFrame:
    """Raw lines with ids and categories cleaned and the other fields typed."""
    return cast_columns(standardize_text(raw)).select(*RAW_COLUMNS)


# ---------------------------------------------------------------- repeated keys


# A list of repeated keys of up to this many bytes is sent to every task.
MOST_BROADCAST_BYTES = 64_000_000


def repeated_keys(df: DataFrame, key: str, scope: Sequence[str] = ()) -> DataFrame:
    """The non-NULL values of ``key`` that occur more than once within ``scope``.

    Reads only those columns.  The result is stored, as its size decides how it is joined.
    """
    keys = [*scope, key]
    counts = df.where(F.col(key).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("__occurrences"))
    return materialize(counts.where(F.col("__occurrences") > 1).select(*keys), "repeated-keys")


def flag_duplicate_keys(
    df: DataFrame, key: str, scope: Sequence[str] = (), flag: str = _DUPLICATE, others: DataFrame | None = None
) -> DataFrame:
    """Flag rows whose non-NULL ``key`` occurs more than once within ``scope``.

    Rows of ``others``, which has the key columns, count too.

    Only the key columns are shuffled to find the repeated keys.  Their list is
    measured: up to ``MOST_BROADCAST_BYTES`` it is sent to the rows, which then stay
    where they are; beyond that both sides are shuffled.  Rows with a NULL key
    join on a salted value that matches nothing instead of piling into one task.
    """
    keys = [*scope, key]
    counted = df.select(*keys) if others is None else df.select(*keys).unionByName(others)
    repeated = repeated_keys(counted, key, scope)
    size = repeated.agg(F.sum(sum((F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)) + 16 for k in keys), F.lit(0)))).first()[0] or 0
    named = repeated.select(*[F.col(k).alias(f"__dup_{k}") for k in keys], F.lit(True).alias(flag))
    if size <= MOST_BROADCAST_BYTES:
        named = F.broadcast(named)
    salt = F.concat(F.lit("\u0000\u0000null-"), (F.rand(29) * 1024).cast("int").cast("string"))
    cond = [F.col("__join_key") == F.col(f"__dup_{key}")] + [F.col(k).eqNullSafe(F.col(f"__dup_{k}")) for k in scope]
    return (
        df.withColumn("__join_key", F.coalesce(F.col(key), salt))
        .join(named, cond, "left")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        .drop("__join_key", *[f"__dup_{k}" for k in keys])
    )


# ---------------------------------------------------------------- rules


def _must(cond: Column) -> Column:
    """A 'must be' rule: fails unless the condition is true (NULL fails too)."""
    return F.when(cond, F.lit(False)).otherwise(F.lit(True))


def _fires(cond: Column) -> Column:
    """A cross-field rule: fails only when the condition is true (NULL passes)."""
    return F.coalesce(cond, F.lit(False))


def _between(c: str, lo, hi) -> Column:
    return _must(F.col(c).between(F.lit(lo), F.lit(hi)))


def _nonneg(c: str) -> Column:
    return _must(F.col(c) >= F.lit(0))


def _positive(c: str) -> Column:
    return _must(F.col(c) > F.lit(0))


def _in(c: str, values: Sequence[str]) -> Column:
    return _must(F.col(c).isin(*values))


def _boolean(c: str, optional: bool) -> Column:
    if not optional:
        return F.col(c).isNull()
    # Unknown outcomes may be blank; a token that is not boolean still fails.
    return F.col(c).isNull() & blank_to_null(F.col(f"{RAW_STRUCT}.{c}")).isNotNull()


# Fields stored with two places: amounts and scores.
_TWO_PLACE = [c for c, (_, places) in DECIMAL_COLUMNS.items() if places == 2]


def rule_catalogue(outcomes_optional: bool = False) -> list[tuple[str, Column]]:
    """The validation rules in catalogue order: (code, failure condition).

    Codes 1-49 are the business rules; code 50 rejects values the stored types
    cannot hold (ids over 30 characters, 2-place values of 10^10 or more).
    """
    col = F.col
    too_long = (F.length(col("application_id")) > ID_MAX_LENGTH) | (
        F.length(col("customer_id")) > ID_MAX_LENGTH
    )
    too_big = F.lit(False)
    for c in _TWO_PLACE:
        too_big = too_big | (F.abs(F.round(col(c), 2)) >= F.lit(Decimal(10**10)))
    return [
        ("missing_application_id", col("application_id").isNull()),
        ("duplicate_application_id", col(_DUPLICATE)),
        ("missing_customer_id", col("customer_id").isNull()),
        ("missing_source_file", col("source_file").isNull()),
        ("missing_raw_ingested_at", col("ingested_at").isNull()),
        ("invalid_application_date", col("application_date").isNull()),
        ("invalid_uf", _must(col("uf").rlike(r"^[A-Z]{2}\z"))),
        ("invalid_channel", _in("channel", CHANNELS)),
        ("invalid_age", _between("age", 18, 80)),
        ("invalid_gender", _in("gender", GENDERS)),
        ("invalid_education", _in("education", EDUCATION_LEVELS)),
        ("invalid_employment_type", _in("employment_type", EMPLOYMENT_TYPES)),
        ("invalid_months_employed", _nonneg("months_employed")),
        ("invalid_monthly_income", _positive("monthly_income")),
        ("invalid_bank_relationship_months", _nonneg("bank_relationship_months")),
        ("invalid_marital_status", _in("marital_status", MARITAL_STATUSES)),
        ("invalid_dependents", _nonneg("dependents")),
        ("invalid_housing_status", _in("housing_status", HOUSING_STATUSES)),
        ("invalid_credit_history_months", _nonneg("credit_history_months")),
        ("invalid_previous_loans", _nonneg("previous_loans")),
        ("invalid_previous_defaults", _nonneg("previous_defaults")),
        (
            "defaults_greater_than_previous_loans",
            _fires(col("previous_defaults") > col("previous_loans")),
        ),
        ("invalid_bureau_inquiries_90d", _nonneg("bureau_inquiries_90d")),
        ("invalid_open_credit_lines", _nonneg("open_credit_lines")),
        ("invalid_credit_utilization", _between("credit_utilization", 0, 1)),
        ("invalid_delinquency_12m", _nonneg("delinquency_12m")),
        ("invalid_avg_payment_delay_days", _nonneg("avg_payment_delay_days")),
        ("invalid_monthly_existing_debt", _nonneg("monthly_existing_debt")),
        ("invalid_requested_amount", _positive("requested_amount")),
        ("invalid_loan_purpose", _in("loan_purpose", LOAN_PURPOSES)),
        ("invalid_term_months", _positive("term_months")),
        ("invalid_estimated_installment", _positive("estimated_installment")),
        ("invalid_debt_to_income", _between("debt_to_income", 0, Decimal("2.5"))),
        ("invalid_digital_behavior_score", _between("digital_behavior_score", 0, 100)),
        ("invalid_device_age_months", _nonneg("device_age_months")),
        ("invalid_email_age_months", _nonneg("email_age_months")),
        ("invalid_phone_verified", col("phone_verified").isNull()),
        ("invalid_document_consistency", col("document_consistency").isNull()),
        ("invalid_ip_risk_score", _between("ip_risk_score", 0, 100)),
        ("invalid_credit_score_internal", _between("credit_score_internal", 250, 950)),
        ("invalid_risk_band", _in("risk_band", RISK_BANDS)),
        ("invalid_approved", col("approved").isNull()),
        ("invalid_approved_amount", _nonneg("approved_amount")),
        (
            "approved_amount_greater_than_requested",
            _fires(col("approved_amount") > col("requested_amount")),
        ),
        (
            "approved_application_without_amount",
            _fires(col("approved") & (col("approved_amount") <= F.lit(0))),
        ),
        (
            "rejected_application_with_approved_amount",
            _fires(~col("approved") & (col("approved_amount") != F.lit(0))),
        ),
        ("invalid_interest_rate_monthly", _between("interest_rate_monthly", 0, 1)),
        ("invalid_default_90d", _boolean("default_90d", outcomes_optional)),
        ("invalid_fraud_confirmed", _boolean("fraud_confirmed", outcomes_optional)),
        ("value_exceeds_storage", _fires(too_long | too_big)),
    ]


def rule_codes() -> tuple[str, ...]:
    """Codes of the rule catalogue in order (needs an active session)."""
    return tuple(code for code, _ in rule_catalogue())


def evaluate_rules(
    raw: DataFrame,
    duplicate_scope: Sequence[str] = (),
    outcomes_optional: bool = False,
    carried: Sequence[str] = (),
    other_ids: DataFrame | None = None,
) -> DataFrame:
    """Typed rows with ``validation_errors``: the failed codes in catalogue order.

    ``duplicate_scope`` limits the repeated-id rule to rows sharing those columns
    (a per-file load uses ``source_file``); ``outcomes_optional`` lets blank
    default and fraud outcomes pass as unknown.  ``carried`` columns stay as they
    are.  ``other_ids`` has an application_id for each row stored before that the
    repeated-id rule must look at too.
    """
    keyed = raw.select(*RAW_COLUMNS, *carried, clean_id("application_id").alias(_CLEAN_ID))
    others = None if other_ids is None else other_ids.select(F.col("application_id").alias(_CLEAN_ID))
    marked = flag_duplicate_keys(keyed, _CLEAN_ID, duplicate_scope, others=others).drop(_CLEAN_ID)
    whole = marked.select(F.struct(*RAW_COLUMNS).alias(RAW_STRUCT), *RAW_COLUMNS, *carried, _DUPLICATE)
    flagged = cast_columns(standardize_text(whole))
    failures = [F.when(cond, F.lit(code)) for code, cond in rule_catalogue(outcomes_optional)]
    return flagged.withColumn(ERRORS, F.array_compact(F.array(*failures))).drop(_DUPLICATE)


def rule_evaluation(validated: DataFrame) -> DataFrame:
    """Per raw line: the id as delivered, the cleaned id, the file and its errors."""
    return validated.select(
        F.col(f"{RAW_STRUCT}.application_id").alias("raw_application_id"),
        "application_id",
        "source_file",
        ERRORS,
    )


# ---------------------------------------------------------------- split


def row_ids() -> Column:
    """Unique positive row ids without a shuffle (partition index in the high
    bits, row position in the low bits).  Only uniqueness is promised; a
    projection, so readers that do not need the id prune it away."""
    return F.monotonically_increasing_id() + F.lit(1)


def store_values(df: DataFrame) -> list[Column]:
    """The 42 business fields narrowed to their stored types (half-up rounding)."""
    return [F.col(c).cast(stored_type(c)).alias(c) for c in BUSINESS_COLUMNS]


def accept_valid(validated: DataFrame, loaded_at) -> DataFrame:
    """Rows failing no rule, narrowed to stored scale, with lineage and load time."""
    valid = validated.where(F.size(ERRORS) == 0).select(
        *store_values(validated),
        "source_file",
        F.col("ingested_at").alias("raw_ingested_at"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("staging_loaded_at"),
    )
    return valid.select(
        row_ids().alias("staging_record_id"),
        *BUSINESS_COLUMNS,
        "source_file",
        "raw_ingested_at",
        "staging_loaded_at",
    )


def raw_record() -> Column:
    """The original line as JSON: NULLs present, times to the microsecond."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.to_json(F.col(RAW_STRUCT), options)


def quarantine(validated: DataFrame, rejected_at) -> DataFrame:
    """Rows failing any rule: cleaned ids, the untouched line as JSON and reasons."""
    rejected = validated.where(F.size(ERRORS) > 0).select(
        "application_id",
        "customer_id",
        raw_record().alias("raw_record"),
        F.array_join(ERRORS, "; ").alias("rejection_reason"),
        "source_file",
        F.col("ingested_at").alias("raw_ingested_at"),
        F.lit(rejected_at).cast("timestamp_ntz").alias("rejected_at"),
    )
    return rejected.select(
        row_ids().alias("rejection_id"),
        "application_id",
        "customer_id",
        "raw_record",
        "rejection_reason",
        "source_file",
        "raw_ingested_at",
        "rejected_at",
    )


STAGED, REJECTED = "staging", "rejected"


def split_lines(validated: DataFrame, at) -> DataFrame:
    """Every line as it will be stored: in ``layer`` staging with its typed fields, or
    in layer rejected with its reasons and the untouched line.

    Written once and partitioned by ``layer``, it gives both tables from one pass
    over the feed; :func:`staged_lines` and :func:`rejected_lines` read them.
    """
    valid = F.size(ERRORS) == 0
    kept_as_is = ("application_id", "customer_id")
    return validated.select(
        F.when(valid, F.lit(STAGED)).otherwise(F.lit(REJECTED)).alias("layer"),
        row_ids().alias("line_id"),
        *[F.col(c) if c in kept_as_is else F.when(valid, F.col(c).cast(stored_type(c))).alias(c) for c in BUSINESS_COLUMNS],
        F.when(~valid, raw_record()).alias("raw_record"),
        F.when(~valid, F.array_join(ERRORS, "; ")).alias("rejection_reason"),
        "source_file",
        F.col("ingested_at").alias("raw_ingested_at"),
        F.lit(at).cast("timestamp_ntz").alias("stored_at"),
    )


def staged_lines(lines: DataFrame) -> DataFrame:
    """The staging rows of a stored :func:`split_lines` table, as by :func:`accept_valid`."""
    return lines.where(F.col("layer") == STAGED).select(
        F.col("line_id").alias("staging_record_id"), *BUSINESS_COLUMNS, "source_file", "raw_ingested_at", F.col("stored_at").alias("staging_loaded_at")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of a stored :func:`split_lines` table, as by :func:`quarantine`."""
    return lines.where(F.col("layer") == REJECTED).select(
        F.col("line_id").alias("rejection_id"), "application_id", "customer_id", "raw_record", "rejection_reason", "source_file", "raw_ingested_at",
        F.col("stored_at").alias("rejected_at"),
    )
