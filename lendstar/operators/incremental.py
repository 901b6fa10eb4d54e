"""Incremental loading: apply feed files in arrival order to a current state.

Loading files one by one would run one Spark job per file.  The same result is
computed set-wise: every valid row is ranked by its file's arrival order, and
within an application the rows are compared with the row before them (the
state after the previous file is exactly that row, whether it was applied or
unchanged).  A row is an insert when nothing precedes it, an update when any of
its 42 stored fields differs (NULL equal to NULL) and unchanged otherwise.
The final state is each application's last row.  Because the rule only looks at
neighbours, applying files in any grouping of batches - one at a time, all at
once, or in stream micro-batches on top of a stored state - gives the same
state.

Each file is validated on its own: the repeated-id rule looks only within the
file, and blank outcomes are accepted as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendstar.operators.keys import ordered_keys
from lendstar.operators.validation import REJECTED, STAGED, evaluate_rules
from lendstar.schema import BUSINESS_COLUMNS, CUSTOMER_ATTRIBUTES, RAW_COLUMNS

STATE_COLUMNS: tuple[str, ...] = (*BUSINESS_COLUMNS, "first_source_file", "last_source_file")
_RANK = "file_rank"
PIPELINE = "credit_incremental"
_COUNTS = ("raw_rows", "valid_rows", "rejected_rows", "fact_rows")


def file_order(raw: DataFrame) -> DataFrame:
    """Arrival order of the feed's files: by ingestion time, then file name.

    One row per file; the ordering window is bounded by the number of files.
    """
    files = (
        raw.where(F.col("source_file").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy("source_file")
        .agg(F.min("ingested_at").alias("file_ingested_at"))
    )
    order = Window.orderBy(F.col("file_ingested_at"), F.col("source_file"))
    return files.withColumn(_RANK, F.row_number().over(order).cast("bigint"))


def validate_files(raw: DataFrame) -> DataFrame:
    """Per-file validation of the feed (repeated ids within a file, outcomes optional)."""
    return evaluate_rules(raw, duplicate_scope=["source_file"], outcomes_optional=True)


def valid_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Valid rows of stored lines (see :func:`~lendstar.operators.validation.split_lines`) with their file's rank."""
    return lines.where(F.col("layer") == STAGED).select(*BUSINESS_COLUMNS, "source_file").join(files.select("source_file", _RANK), "source_file")


def record_hash(columns=BUSINESS_COLUMNS) -> Column:
    """Digest of the raw business fields: equal exactly when all fields are equal,
    NULL differing from empty text (JSON keeps the two apart)."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def batch_id_of(source_file: Column) -> Column:
    """A batch id per file (one shared batch for lines without a file name)."""
    digest = F.sha2(F.coalesce(source_file, F.lit("\u0000no-file")), 256)
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def tag_batches(raw: DataFrame) -> DataFrame:
    """Raw lines with their load batch id and record hash."""
    return raw.select(*RAW_COLUMNS, batch_id_of(F.col("source_file")).alias("batch_id"), record_hash().alias("record_hash"))


def append_to_history(history: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Lines that the history lacks, tagged; appending a file twice is a no-op.

    A line without a file name is new unless the history has an equal one, with
    the same load time, also without a file name.
    """
    tagged = tag_batches(raw)
    if history is None:
        return tagged
    named = tagged.join(history.where(F.col("source_file").isNotNull()).select("batch_id").distinct(), "batch_id", "left_anti")
    stray = history.where(F.col("source_file").isNull()).select(F.col("record_hash").alias("__hash"), F.col("ingested_at").alias("__at")).distinct()
    same = (F.col("record_hash") == F.col("__hash")) & F.col("ingested_at").eqNullSafe(F.col("__at"))
    unnamed = tagged.where(F.col("source_file").isNull()).join(stray, same, "left_anti")
    return named.where(F.col("source_file").isNotNull()).select(*tagged.columns).unionByName(unnamed.select(*tagged.columns))


def values_digest() -> Column:
    """A digest of the 42 stored fields; NULLs count by their place, as hashing skips them."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in BUSINESS_COLUMNS])
    return F.struct(F.xxhash64(missing, *BUSINESS_COLUMNS), F.hash(missing, *BUSINESS_COLUMNS))


def classify_changes(rows: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Every valid row with its action against the state before its file.

    ``rows`` are valid rows with ``file_rank``; ``state`` (optional) holds the
    current applications, which count as coming before every row.  One pass over
    the rows of each application adds: ``action`` (NULL for rows of the state);
    ``is_last``, true for the row that is the state from now on;
    ``first_source_file`` and ``last_source_file`` as of that row; ``changed``,
    whether a row up to it was inserted or updated; and ``inserted_rank``.
    """
    none = F.lit(None).cast("string")
    events = rows.select(*BUSINESS_COLUMNS, _RANK, "source_file", none.alias("__first"), none.alias("__last"), F.lit(False).alias("is_state"))
    if state is not None:
        events = events.unionByName(
            state.select(
                *BUSINESS_COLUMNS, F.lit(0).cast("bigint").alias(_RANK), none.alias("source_file"),
                F.col("first_source_file").alias("__first"), F.col("last_source_file").alias("__last"), F.lit(True).alias("is_state"),
            )
        )
    # Rows of one application: bounded by the number of files that deliver it.
    by_file = Window.partitionBy("application_id").orderBy(_RANK)
    so_far = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digested = events.withColumn("__digest", values_digest())
    action = (
        F.when(F.col("is_state"), none)
        .when(F.col("__before").isNull(), F.lit("insert"))
        .when(F.col("__before") == F.col("__digest"), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    acted = digested.withColumns({"__before": F.lag("__digest").over(by_file), "is_last": F.lead(_RANK).over(by_file).isNull()}).withColumn("action", action)
    inserted, applied = F.col("action") == "insert", F.col("action").isin("insert", "update")
    return acted.withColumns(
        {
            "first_source_file": F.first(F.coalesce("__first", F.when(inserted, F.col("source_file"))), ignorenulls=True).over(so_far),
            "last_source_file": F.last(F.coalesce("__last", F.when(applied, F.col("source_file"))), ignorenulls=True).over(so_far),
            "changed": F.coalesce(F.max(applied).over(so_far), F.lit(False)),
            "inserted_rank": F.min(F.when(inserted, F.col(_RANK))).over(so_far),
        }
    ).drop("__digest", "__before", "__first", "__last")


def change_actions(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("is_state")).select("source_file", "application_id", "action")


def current_state(classified: DataFrame) -> DataFrame:
    """Each application's latest values with the files that inserted it and that
    last changed it."""
    return classified.where("is_last").select(*STATE_COLUMNS)


def batch_reconciliation(lines: DataFrame, actions: DataFrame) -> DataFrame:
    """Per file: raw, valid and rejected lines and the insert/update/unchanged split."""
    valid = F.col("layer") == STAGED
    lines = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(valid).alias("__valid"), F.count_if(~valid).alias("rejected_rows"),
    )
    split = actions.groupBy("source_file").agg(
        F.count_if(F.col("action") == "insert").alias("inserted_rows"),
        F.count_if(F.col("action") == "update").alias("updated_rows"),
        F.count_if(F.col("action") == "unchanged").alias("unchanged_rows"),
    )
    joined = lines.join(split, lines["source_file"].eqNullSafe(split["source_file"]), "left").select(
        lines["source_file"],
        "raw_rows",
        F.col("__valid").cast("bigint").alias("valid_rows"),
        "rejected_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted_rows", "updated_rows", "unchanged_rows")],
    )
    return joined.withColumn(
        "balanced",
        (F.col("raw_rows") == F.col("valid_rows") + F.col("rejected_rows"))
        & (F.col("valid_rows") == F.col("inserted_rows") + F.col("updated_rows") + F.col("unchanged_rows")),
    )


def merge_customers(
    rows: DataFrame, state: DataFrame | None = None, all_keys: DataFrame | None = None
) -> DataFrame:
    """Customer state after the valid ``rows`` (with ``file_rank``).

    Attributes come from the customer's row with the greatest application date,
    then the latest file; the state keeps that row's recency in ``recency`` so a
    later batch of older rows cannot overwrite it.  A known customer keeps its
    key; customers first seen in ``rows`` get keys after the current maximum, in
    order of the file that first brought them, then customer_id.  ``state`` may
    be just the customers ``rows`` touch; ``all_keys`` then supplies every key
    already given out.
    """
    recency = F.struct(F.col("application_date"), F.col(_RANK), F.col("application_id"))
    candidates = rows.select("customer_id", *CUSTOMER_ATTRIBUTES, recency.alias("recency"))
    if state is not None:
        candidates = candidates.unionByName(state.select("customer_id", *CUSTOMER_ATTRIBUTES, "recency"))
    latest = candidates.groupBy("customer_id").agg(
        F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), F.col("recency")).alias("__a"),
        F.max(F.col("recency")).alias("recency"),
    ).select("customer_id", *[F.col(f"__a.{a}").alias(a) for a in CUSTOMER_ATTRIBUTES], "recency")
    first_seen = rows.groupBy("customer_id").agg(F.min(_RANK).alias("__first_rank"))
    if state is None:
        keyed = ordered_keys(latest.join(first_seen, "customer_id"), ["__first_rank", "customer_id"], "customer_key")
        return keyed.select("customer_key", "customer_id", *CUSTOMER_ATTRIBUTES, "recency")
    known = state.select("customer_id", "customer_key")
    # New keys continue after the largest key of the whole dimension, which may
    # hold more customers than the part of it passed in as ``state``.
    keys_so_far = state.select("customer_key") if all_keys is None else all_keys
    offset = keys_so_far.agg(F.coalesce(F.max("customer_key"), F.lit(0)).alias("__offset"))
    fresh = latest.join(known, "customer_id", "left_anti").join(first_seen, "customer_id")
    new_keys = ordered_keys(fresh, ["__first_rank", "customer_id"], "__new_key").crossJoin(offset).select(
        (F.col("__new_key") + F.col("__offset")).cast("bigint").alias("customer_key"),
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "recency",
    )
    kept = latest.join(known, "customer_id").select("customer_key", "customer_id", *CUSTOMER_ATTRIBUTES, "recency")
    return kept.unionByName(new_keys)


def customer_dimension_of(state: DataFrame) -> DataFrame:
    return state.select("customer_key", "customer_id", *CUSTOMER_ATTRIBUTES)


def rejected_raw(lines: DataFrame) -> DataFrame:
    """Quarantined lines of a per-file load, with reasons and the original line."""
    return lines.where(F.col("layer") == REJECTED).select(
        "source_file", F.get_json_object("raw_record", "$.application_id").alias("raw_application_id"), "raw_record", "rejection_reason"
    )


def open_runs(raw: DataFrame) -> DataFrame:
    """A running audit row for each file of ``raw``."""
    return raw.where(F.col("source_file").isNotNull()).select("source_file").distinct().select(
        batch_id_of(F.col("source_file")).alias("batch_id"),
        F.lit(PIPELINE).alias("pipeline_name"),
        "source_file",
        F.lit("running").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit("incremental").alias("load_type"),
        F.lit("lendstar").alias("created_by"),
        F.current_timestamp().alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        *[F.lit(None).cast("bigint").alias(c) for c in _COUNTS],
    )


def close_runs(opened: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """The closing audit row of each opened run; a file over two batches has one run."""
    counts = reconciliation.withColumn("fact_rows", F.col("inserted_rows") + F.col("updated_rows") + F.col("unchanged_rows"))
    runs = opened.groupBy("batch_id", "pipeline_name", "source_file", "load_type", "created_by").agg(F.min("started_at").alias("started_at"))
    return runs.join(counts, "source_file").select(
        "batch_id", "pipeline_name", "source_file",
        F.when(F.col("balanced"), "completed").otherwise("failed").alias("status"),
        F.when(~F.col("balanced"), F.format_string("raw=%d, valid=%d, rejected=%d, applied=%d", *_COUNTS)).alias("error_message"),
        "load_type", "created_by", "started_at", F.current_timestamp().alias("completed_at"),
        *[F.col(c).cast("bigint").alias(c) for c in _COUNTS],
    )


def fail_runs(opened: DataFrame, message: str) -> DataFrame:
    """A failed audit row for each opened run."""
    return opened.withColumns({"status": F.lit("failed"), "error_message": F.lit(message), "completed_at": F.current_timestamp()})
