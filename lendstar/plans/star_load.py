"""Load feed files into a star that grows: six dimensions first, then the fact.

Surrogate keys are stored with their members and never change.  A load reads only
lines that the raw history lacks, so running the same files again changes nothing,
and it compares and writes only the applications that those lines touch.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.functions.calendar import date_key
from lendstar.operators import incremental as inc
from lendstar.operators import star
from lendstar.operators.dimensions import calendar_between, channel_group_of, region_of
from lendstar.operators.keys import ordered_keys
from lendstar.operators.revisions import kpi_revisions
from lendstar.operators.validation import split_lines
from lendstar.schema import COUNTRY, CREDIT_PROFILE_ATTRIBUTES, CUSTOMER_ATTRIBUTES, DIGITAL_PROFILE_ATTRIBUTES, RAW_COLUMNS
from lendstar.sources.feed import spread
from lendstar.sources.load_log import LOAD, LoadLog
from lendstar.sources.tables import append_table, materialize, read_table

FILES, RANK = "files", "file_rank"


class UnbalancedLoad(RuntimeError):
    """A load whose rows don't add up; nothing of it becomes visible."""


def new_members(rows: DataFrame, known: DataFrame | None, members: Sequence[str], key: str) -> DataFrame:
    """Members of a dimension that ``known`` lacks, with keys above all given so far.

    NULL equals NULL.  Keys follow the rank of the first file with the member.
    """
    found = rows.groupBy(*members).agg(F.min(RANK).alias("__rank"))
    offset = 0
    if known is not None:
        offset = known.agg(F.max(key)).first()[0] or 0
        old = known.select(*[F.col(m).alias(f"__old_{m}") for m in members])
        found = found.join(old, [F.col(m).eqNullSafe(F.col(f"__old_{m}")) for m in members], "left_anti")
    # The hash only spreads members of one file over tasks; equal hashes may take turns.
    found = materialize(found.withColumn("__spread", F.xxhash64(*members)), f"new-{key}")
    return ordered_keys(found, ["__rank", "__spread"], key).select((F.col(key) + offset).cast("bigint").alias(key), *members)


def merge_dimensions(log: LoadLog, load: str, valid: DataFrame) -> star.Dimensions:
    """Store what ``valid`` adds to the six dimensions and return them with it."""

    def grown(name: str, fresh: DataFrame) -> DataFrame:
        known, fresh = log.read(name), log.write(name, load, fresh)
        return fresh if known is None else known.drop(LOAD).unionByName(fresh)

    states = new_members(valid, log.read("dim_location"), ["uf"], "location_key").withColumns({"region": region_of(F.col("uf")), "country": F.lit(COUNTRY)})
    channels = new_members(valid, log.read("dim_channel"), ["channel"], "channel_key").withColumn("channel_group", channel_group_of(F.col("channel")))
    location, channel = grown("dim_location", states), grown("dim_channel", channels)
    credit = grown("dim_credit_profile", new_members(valid, log.read("dim_credit_profile"), CREDIT_PROFILE_ATTRIBUTES, "credit_profile_key"))
    digital = grown("dim_digital_risk", new_members(valid, log.read("dim_digital_risk"), DIGITAL_PROFILE_ATTRIBUTES, "digital_risk_key"))

    known_days, dates = log.read("dim_calendar"), valid.select("application_date")
    if known_days is not None:
        dates = dates.union(known_days.agg(F.min("full_date")).union(known_days.agg(F.max("full_date"))))
    days = calendar_between(F.min("application_date"), F.max("application_date"), dates)
    if known_days is not None:
        days = days.join(known_days.select("date_key"), "date_key", "left_anti").select(*days.columns)
    calendar = grown("dim_calendar", days)

    before = log.latest("dim_customer", "customer_id")
    touched = None
    if before is not None:
        touched = materialize(before.join(valid.select("customer_id").distinct(), "customer_id", "left_semi"), "touched-customers")
    log.write("dim_customer", load, inc.merge_customers(valid, touched, before))
    customers = read_table(log.spark, log.part("dim_customer", load)).select("customer_key", "customer_id", *CUSTOMER_ATTRIBUTES)
    # Only customers of this load are looked up, and all of them are in its part.
    return star.Dimensions(calendar, customers, location, channel, credit, digital)


def merge_fact(log: LoadLog, load: str, changed: DataFrame, dims: star.Dimensions) -> DataFrame:
    """Store the fact rows of the applications that this load inserted or updated."""
    located = changed.join(F.broadcast(dims.location), "uf").join(F.broadcast(dims.channel), "channel")
    rows = located.join(star.dimension_keys(changed, dims), "application_id").withColumn("date_key", date_key("application_date"))
    return log.write("fact", load, rows.select(*star.FACT_COLUMNS))


def merge_applications(log: LoadLog, load: str, classified: DataFrame, before: DataFrame | None) -> DataFrame:
    """Store the applications that this load inserted or updated; an update keeps its key."""
    changed = classified.where("is_last and changed")
    inserted = changed.where("inserted_rank is not null").select("application_id", "inserted_rank")
    offset = 0 if before is None else before.agg(F.max("application_key")).first()[0] or 0
    keys = ordered_keys(inserted, ["inserted_rank", "application_id"], "application_key").select("application_id", (F.col("application_key") + offset).alias("application_key"))
    if before is not None:
        keys = keys.unionByName(before.select("application_id", "application_key").join(changed.select("application_id"), "application_id", "left_semi"))
    return log.write("applications", load, changed.select(*inc.STATE_COLUMNS).join(keys, "application_id"))


def load_files(raw: DataFrame, root: str) -> LoadLog:
    """Load the files of ``raw`` that the warehouse under ``root`` doesn't have yet.

    Tables (see :class:`~lendstar.sources.load_log.LoadLog`): raw_history, quarantine,
    dim_calendar, dim_customer, dim_location, dim_channel, dim_credit_profile,
    dim_digital_risk, applications, fact, kpi_revisions and reconciliation.  Folder ``audit`` gets a
    running row per new file and then a completed or failed one, also when the load
    stops with an error.  A file is known by its name: lines that come later under
    the name of a loaded file are left out.  Lines without a file name are
    quarantined, each once.
    """
    spark = raw.sparkSession
    log = LoadLog(spark, root)
    load = log.new_load()
    fresh = log.write("raw_history", load, inc.append_to_history(log.read("raw_history"), raw))
    if fresh.isEmpty():
        return log
    audit = os.path.join(root, "audit")
    opened = materialize(inc.open_runs(fresh), "opened-runs")
    append_table(opened, audit)
    try:
        reconciliation = _apply(log, load, fresh.select(*RAW_COLUMNS))
        log.commit(load)
    except Exception as error:
        append_table(inc.fail_runs(opened, f"{type(error).__name__}: {error}"[:1000]), audit)
        raise
    append_table(inc.close_runs(opened, reconciliation), audit)
    return log


def _apply(log: LoadLog, load: str, fresh: DataFrame) -> DataFrame:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    lines = materialize(split_lines(inc.validate_files(spread(fresh)), now), "lines-per-file", ["layer"])
    log.write("quarantine", load, inc.rejected_raw(lines))

    ranked = log.read(FILES)
    after = 0 if ranked is None else ranked.agg(F.max(RANK)).first()[0] or 0
    files = log.write(FILES, load, inc.file_order(fresh).withColumn(RANK, F.col(RANK) + after))
    valid = inc.valid_rows(lines, files)

    before = log.latest("applications", "application_id")
    touched = None if before is None else before.join(valid.select("application_id").distinct(), "application_id", "left_semi")
    classified = materialize(inc.classify_changes(valid, touched), "classified")
    reconciliation = log.write("reconciliation", load, inc.batch_reconciliation(lines, inc.change_actions(classified)))
    if unbalanced := reconciliation.where(~F.col("balanced")).count():
        raise UnbalancedLoad(f"{unbalanced} files don't add up")

    log.write("kpi_revisions", load, kpi_revisions(classified, log.read("kpi_revisions")))
    dims = merge_dimensions(log, load, classified.where(~F.col("is_state")))
    changed = merge_applications(log, load, classified, before)
    fact = merge_fact(log, load, changed, dims)
    if (wanted := changed.count()) != (found := fact.count()):
        raise UnbalancedLoad(f"{wanted} changed applications became {found} rows of the fact")
    return reconciliation
