"""Jobs that write tables or keep state: the full refresh, the raw load and the
audit log.  Each takes a session and the folder of input tables and returns
its result as a DataFrame; tables go to a new folder under the session's
checkpoint root (see :func:`lendstar.session.work_dir`)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import audit as audit_ops
from lendstar.operators import checks
from lendstar.plans import bootstrap
from lendstar.plans.warehouse import RunContext, Warehouse, _utc_now
from lendstar.session import work_dir
from lendstar.sources.feed import APPLICATIONS_TABLE, read_applications, read_audit_log

INCREMENTAL_PIPELINE = "credit_incremental"


def raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw layer with the delivered lines and gate it (non-strict)."""
    root = work_dir(spark, "raw-load")
    raw, gate = bootstrap.load_raw(spark, read_applications(spark, tables_dir), root, strict=False)
    gate.collect()
    return raw


def staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write staging and the quarantine, reconcile them with raw, and return staging."""
    wh = Warehouse(read_applications(spark, tables_dir), RunContext())
    return bootstrap.write_staging(wh, work_dir(spark, "staging"))[0]


def rejected_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine written by the same run as staging."""
    wh = Warehouse(read_applications(spark, tables_dir), RunContext())
    return bootstrap.write_staging(wh, work_dir(spark, "staging"))[1]


def bootstrap_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole warehouse in one full refresh; the closing audit row."""
    return bootstrap.bootstrap_refresh(spark, tables_dir, work_dir(spark, "bootstrap"))


def batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open a run in a fresh audit log, count the four layers of a full refresh
    of the feed and close the run; the run's two audit rows."""
    run = RunContext()
    log = audit_ops.AuditLog(spark, os.path.join(work_dir(spark, "audit"), "audit_log"))
    log.open_run(
        run.batch_id,
        bootstrap.BOOTSTRAP_PIPELINE,
        bootstrap.BOOTSTRAP_LOAD_TYPE,
        f"{APPLICATIONS_TABLE}.parquet",
        run.started_at,
        run.created_by,
    )
    wh = Warehouse(read_applications(spark, tables_dir), run)
    rejected = wh.rejected  # before staging, so that one pass over the feed writes both
    counts = checks.cross_all(
        checks.row_count(wh.raw, "raw_rows"),
        checks.row_count(wh.staging, "valid_rows"),
        checks.row_count(rejected, "rejected_rows"),
        checks.row_count(wh.fact, "fact_rows"),
    )
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    log.close_run(run.batch_id, counts, _utc_now())
    return log.run_rows(run.batch_id).select(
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
        "source_file",
    )


def batch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five latest runs of the incremental pipeline in the audit log."""
    return audit_ops.batch_history(read_audit_log(spark, tables_dir), INCREMENTAL_PIPELINE, 5)


def resume_pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files the incremental load still has to run, in run order."""
    feed = read_applications(spark, tables_dir)
    log = read_audit_log(spark, tables_dir)
    return audit_ops.pending_files(feed, log, INCREMENTAL_PIPELINE)
