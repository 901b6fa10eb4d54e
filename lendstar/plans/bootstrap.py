"""The full-refresh job: rebuild the whole warehouse from one feed.

Each layer is written to storage (replacing the previous contents) and read
back before the next layer is built, so every stage starts from files: a lost
executor re-runs at most one stage, and no plan carries the lineage of the whole
pipeline.  The three gates are evaluated on the stored layers; a failed
reconciliation stops the run and the audit log records it as failed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import checks, star, validation
from lendstar.operators.audit import AuditLog
from lendstar.plans.warehouse import RunContext, Warehouse, _utc_now
from lendstar.sources.feed import read_applications
from lendstar.sources.tables import read_table, replace_table

BOOTSTRAP_PIPELINE = "credit_bootstrap_initial_load"
BOOTSTRAP_LOAD_TYPE = "bootstrap"

DIMENSION_TABLES = ("calendar", "customer", "location", "channel", "credit_profile", "digital_risk")


class GateFailure(RuntimeError):
    """A reconciliation gate failed and stopped the run."""


@dataclass
class RefreshResult:
    warehouse: Warehouse
    closing_row: DataFrame
    gates: dict[str, DataFrame]
    gate_report: DataFrame | None  # stored verdicts; None if the run stopped before


def load_raw(spark: SparkSession, feed: DataFrame, root: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replace the raw layer with the feed and evaluate the raw gate.

    In strict mode a failed gate (empty feed, NULL or repeated ids as delivered)
    stops the load before anything after raw is written.
    """
    replace_table(feed, os.path.join(root, "raw"))
    raw = read_table(spark, os.path.join(root, "raw"))
    gate = checks.raw_gate(raw)
    if strict:
        verdict = gate.first()
        if not verdict["passed"]:
            raise GateFailure(verdict["message"])
    return raw, gate


def write_staging(wh: Warehouse, root: str, counts: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace staging and the quarantine, written in one pass over the feed, and return both as stored.

    Every raw row must be in one of them, or the run fails.  ``counts`` gets
    valid_rows and rejected_rows.
    """
    spark = wh.raw.sparkSession
    replace_table(validation.split_lines(wh.validated, wh.run.started_at), os.path.join(root, "lines"), ["layer"])
    lines = read_table(spark, os.path.join(root, "lines"))
    staging, rejected = validation.staged_lines(lines), validation.rejected_lines(lines)
    raw_rows, valid_rows, rejected_rows = wh.raw.count(), staging.count(), rejected.count()
    if counts is not None:
        counts |= {"valid_rows": valid_rows, "rejected_rows": rejected_rows}
    if raw_rows != valid_rows + rejected_rows:
        raise GateFailure(f"{raw_rows} raw rows became {valid_rows} staged and {rejected_rows} rejected ones")
    return staging, rejected


def report_gates(gates: dict[str, DataFrame], root: str) -> DataFrame:
    """Evaluate the gates and store their checks under ``root``: gate, check_name,
    observed and passed, and per gate one row ``overall`` that counts the failed checks."""
    parts = [
        gate.select(
            F.lit(name).alias("gate"),
            F.col("check_name") if "check_name" in gate.columns else F.lit("raw_gate").alias("check_name"),
            F.col("observed").cast("decimal(22,2)") if "observed" in gate.columns else F.lit(None).cast("decimal(22,2)").alias("observed"),
            "passed",
        )
        for name, gate in gates.items()
    ]
    path = os.path.join(root, "gates")
    replace_table(reduce(DataFrame.unionByName, parts), os.path.join(path, "part=checks"))
    checks_stored = read_table(gates["raw"].sparkSession, os.path.join(path, "part=checks"))
    overall = checks_stored.groupBy("gate").agg(F.count_if(~F.col("passed")).cast("decimal(22,2)").alias("observed"))
    replace_table(
        overall.select("gate", F.lit("overall").alias("check_name"), "observed", (F.col("observed") == 0).alias("passed")),
        os.path.join(path, "part=overall"),
    )
    return read_table(gates["raw"].sparkSession, path).drop("part")


def full_refresh(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    run: RunContext | None = None,
    strict_raw: bool = False,
    pipeline: str = BOOTSTRAP_PIPELINE,
    load_type: str = BOOTSTRAP_LOAD_TYPE,
    source_file: str | None = None,
) -> RefreshResult:
    """Run one full refresh into ``root`` and return its closing audit row."""
    run = run or RunContext()
    audit = AuditLog(spark, os.path.join(root, "audit_log"))
    audit.open_run(run.batch_id, pipeline, load_type, source_file, run.started_at, run.created_by)
    gates: dict[str, DataFrame] = {}
    report = None
    counts = {"raw_rows": None, "valid_rows": None, "rejected_rows": None, "fact_rows": None}
    failure = None
    wh = None
    try:
        raw, gates["raw"] = load_raw(spark, feed, root, strict_raw)
        counts["raw_rows"] = raw.count()

        wh = Warehouse(raw, run)
        staging, rejected = write_staging(wh, root, counts)
        gates["staging"] = checks.staging_gate(raw, staging, rejected)

        stored = Warehouse(raw, run)
        stored.use_layers(staging=staging, rejected=rejected)
        for name in DIMENSION_TABLES:
            replace_table(getattr(stored.dims, name), os.path.join(root, f"dim_{name}"))
        dims = star.Dimensions(
            **{name: read_table(spark, os.path.join(root, f"dim_{name}")) for name in DIMENSION_TABLES}
        )
        stored.use_layers(dims=dims)
        replace_table(stored.fact, os.path.join(root, "fact"))
        fact = read_table(spark, os.path.join(root, "fact"))
        stored.use_layers(fact=fact)
        counts["fact_rows"] = fact.count()
        gates["trusted"] = stored.trusted_gate()
        if counts["valid_rows"] != counts["fact_rows"]:
            raise GateFailure(
                f"{counts['valid_rows']} staged rows became {counts['fact_rows']} rows of the fact"
            )
        stored.publish_marts()
        gates["analytics"] = stored.analytics_gate()
        report = report_gates(gates, root)
        wh = stored
    except GateFailure as exc:
        failure = str(exc)
    except Exception as exc:
        failure = f"{type(exc).__name__}: {exc}"
        _close(spark, audit, run, counts, failure)
        raise
    closing = _close(spark, audit, run, counts, failure)
    return RefreshResult(wh, closing, gates, report)


def _close(spark: SparkSession, audit: AuditLog, run: RunContext, counts: dict, failure: str | None) -> DataFrame:
    frame = spark.createDataFrame(
        [tuple(counts[c] for c in ("raw_rows", "valid_rows", "rejected_rows", "fact_rows"))],
        "raw_rows bigint, valid_rows bigint, rejected_rows bigint, fact_rows bigint",
    )
    return audit.close_run(run.batch_id, frame, _utc_now(), failure)


CLOSING_COLUMNS = (
    "batch_id",
    "pipeline_name",
    "load_type",
    "status",
    "raw_rows",
    "valid_rows",
    "rejected_rows",
    "fact_rows",
    "started_at",
    "completed_at",
    "error_message",
)


def bootstrap_refresh(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Full refresh of the feed in ``tables_dir`` into ``root``; the closing row."""
    result = full_refresh(spark, read_applications(spark, tables_dir), root)
    return result.closing_row.select(*CLOSING_COLUMNS)
