"""The writing full refresh: audit rows, strict raw gate and run locking."""

from __future__ import annotations

import os
import tempfile

import pytest

from lendstar.operators.audit import AuditLog
from lendstar.plans import bootstrap
from lendstar.plans.warehouse import RunContext
from lendstar.sources.feed import read_applications


def test_refresh_closes_completed_and_rerun_replaces(spark, small_dir):
    root = tempfile.mkdtemp(prefix="lendstar-refresh-")
    feed = read_applications(spark, small_dir)
    first = bootstrap.full_refresh(spark, feed, root).closing_row.first()
    second = bootstrap.full_refresh(spark, feed, root).closing_row.first()
    assert first["status"] == "completed" and first["error_message"] is None
    assert first["raw_rows"] == first["valid_rows"] + first["rejected_rows"]
    assert first["valid_rows"] == first["fact_rows"]
    assert [second[c] for c in ("raw_rows", "valid_rows", "rejected_rows", "fact_rows")] == [
        first[c] for c in ("raw_rows", "valid_rows", "rejected_rows", "fact_rows")
    ]
    assert spark.read.parquet(os.path.join(root, "lines", "layer=staging")).count() == first["valid_rows"]
    log = AuditLog(spark, os.path.join(root, "audit_log")).read()
    assert log.count() == 4
    assert spark.catalog.tableExists("vw_credit_risk_analysis")


def test_strict_raw_gate_fails_the_run(spark, small_dir):
    root = tempfile.mkdtemp(prefix="lendstar-strict-")
    feed = read_applications(spark, small_dir)
    closing = bootstrap.full_refresh(spark, feed, root, strict_raw=True).closing_row.first()
    assert closing["status"] == "failed"
    assert closing["error_message"].startswith("A RAW possui application_id duplicado")
    assert not os.path.exists(os.path.join(root, "lines"))


def test_second_open_run_is_refused(spark):
    log = AuditLog(spark, os.path.join(tempfile.mkdtemp(prefix="lendstar-audit-"), "audit_log"))
    run = RunContext()
    log.open_run(run.batch_id, "credit_incremental", "incremental", "applications_20240101.csv", run.started_at, "tests")
    with pytest.raises(RuntimeError):
        log.open_run("other", "credit_incremental", "incremental", "applications_20240102.csv", run.started_at, "tests")
    with pytest.raises(RuntimeError):
        log.close_run("never-opened", spark.createDataFrame([(1, 1, 0, 1)], "raw_rows bigint, valid_rows bigint, rejected_rows bigint, fact_rows bigint"), run.started_at)
    counts = spark.createDataFrame([(10, 8, 1, 8)], "raw_rows bigint, valid_rows bigint, rejected_rows bigint, fact_rows bigint")
    closing = log.close_run(run.batch_id, counts, run.started_at).first()
    assert closing["status"] == "failed"
    assert closing["error_message"] == "Falha de reconciliação RAW/STAGING: raw=10, valid=8, rejected=1"
