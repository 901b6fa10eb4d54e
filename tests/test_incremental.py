"""The set-wise incremental load equals loading the files one by one."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lendstar.operators import incremental as inc
from lendstar.plans.incremental import IncrementalLoad, late_outcome_merge, write_outcomes
from lendstar.schema import BUSINESS_COLUMNS
from lendstar.sources.feed import read_applications, read_outcome_reports
from lendstar.sources.tables import materialize
from lendstar.streaming.applications import run_application_stream, store_batch
from lendstar.streaming.outcomes import current_outcomes, run_outcome_stream


def deliver_file(df, target: str) -> None:
    """Write ``df`` as one Parquet file at ``target``, as a feed delivery arrives."""
    staging = tempfile.mkdtemp(prefix="lendstar-delivery-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    (part,) = [f for f in os.listdir(os.path.join(staging, "out")) if f.endswith(".parquet")]
    os.rename(os.path.join(staging, "out", part), target)


def brute_force(valid_rows):
    """Apply files one at a time in rank order with plain Python."""
    by_rank: dict[int, list] = {}
    for r in valid_rows:
        by_rank.setdefault(r["file_rank"], []).append(r)
    state: dict[str, dict] = {}
    actions = {}
    for rank in sorted(by_rank):
        for r in by_rank[rank]:
            values = tuple(r[c] for c in BUSINESS_COLUMNS)
            key = r["application_id"]
            if key not in state:
                state[key] = {"v": values, "first": r["source_file"], "last": r["source_file"]}
                actions[(r["source_file"], key)] = "insert"
            elif state[key]["v"] != values:
                state[key].update(v=values, last=r["source_file"])
                actions[(r["source_file"], key)] = "update"
            else:
                actions[(r["source_file"], key)] = "unchanged"
    return state, actions


def test_set_wise_load_equals_file_by_file(spark, small_dir):
    load = IncrementalLoad(read_applications(spark, small_dir))
    state, actions = brute_force(load.valid.collect())
    got_state = {
        r["application_id"]: {"v": tuple(r[c] for c in BUSINESS_COLUMNS), "first": r["first_source_file"], "last": r["last_source_file"]}
        for r in load.state.collect()
    }
    got_actions = {(r["source_file"], r["application_id"]): r["action"] for r in load.actions.collect()}
    assert got_state == state
    assert got_actions == actions
    recon = load.reconciliation.collect()
    assert all(r["balanced"] for r in recon)
    assert sum(r["inserted_rows"] for r in recon) == len(state)


def test_outcome_merge_stores_its_tables(spark, small_dir):
    fact, root = IncrementalLoad(read_applications(spark, small_dir)).state, tempfile.mkdtemp(prefix="lendstar-outcomes-")
    reports = read_outcome_reports(spark, small_dir)
    merged = write_outcomes(fact, reports, root)
    assert merged.count() == fact.count()
    aside = spark.read.parquet(os.path.join(root, "reports_set_aside"))
    assert 0 < aside.count() < reports.count() and aside.where("reason IS NULL").count() == 0


def test_batches_on_top_of_state_equal_one_load(spark, small_dir):
    load = IncrementalLoad(read_applications(spark, small_dir))
    files = sorted(x["file_rank"] for x in load.files.collect())
    half = files[len(files) // 2]
    first = inc.current_state(inc.classify_changes(load.valid.where(F.col("file_rank") <= half)))
    second = inc.classify_changes(load.valid.where(F.col("file_rank") > half), materialize(first, "first-half"))
    expected = sorted(tuple(r) for r in load.state.collect())
    assert sorted(tuple(r) for r in inc.current_state(second).collect()) == expected


def test_stream_restarts_to_the_batch_result(spark, small_dir):
    raw = read_applications(spark, small_dir)
    files = [r["source_file"] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    feed_dir = tempfile.mkdtemp(prefix="lendstar-feed-")
    state_dir = tempfile.mkdtemp(prefix="lendstar-state-")
    cut = len(files) // 2

    def deliver(names, part):
        chosen = raw.where(F.col("source_file").isin(names) | (F.col("source_file").isNull() & F.lit(part == 1)))
        deliver_file(chosen, os.path.join(feed_dir, f"loan_applications_part{part}.parquet"))

    deliver([f for f in files if f is not None][:cut], 0)
    run_application_stream(spark, feed_dir, state_dir)
    deliver([f for f in files if f is not None][cut:], 1)
    streamed = run_application_stream(spark, feed_dir, state_dir)
    expected = IncrementalLoad(raw).state
    assert sorted(tuple(r) for r in streamed.select(*inc.STATE_COLUMNS).collect()) == sorted(
        tuple(r) for r in expected.collect()
    )


def test_stream_of_a_folder_with_split_and_late_files(spark, small_dir):
    """Part files hold halves of each delivery, the newest deliveries come first,
    and one micro-batch is stored twice, as after a crash before its commit."""
    raw = read_applications(spark, small_dir)
    feed_dir, state_dir = tempfile.mkdtemp(prefix="lendstar-feed-"), tempfile.mkdtemp(prefix="lendstar-state-")
    table = os.path.join(feed_dir, "loan_applications.parquet")
    middle = raw.selectExpr("percentile_approx(unix_micros(cast(ingested_at as timestamp)), 0.5)").first()[0]
    late = F.unix_micros(F.col("ingested_at").cast("timestamp")) > middle
    half = F.pmod(F.xxhash64("application_id", "customer_id"), F.lit(2)) == 0
    for part in (late & half, late & ~half, F.coalesce(~late, F.lit(True))):
        raw.where(part).coalesce(1).write.mode("append").parquet(table)
        run_application_stream(spark, feed_dir, state_dir)
    again = materialize(spark.read.parquet(os.path.join(state_dir, "applications", "batch=0")), "batch-again")
    store_batch(state_dir, "applications", again, 0)
    streamed = run_application_stream(spark, feed_dir, state_dir)
    expected = sorted(tuple(r) for r in IncrementalLoad(raw).state.collect())
    assert expected and sorted(tuple(r) for r in streamed.select(*inc.STATE_COLUMNS).collect()) == expected
    closed = spark.read.parquet(os.path.join(state_dir, "audit_closed")).collect()
    named = raw.where("source_file IS NOT NULL")
    assert len(closed) == named.select("source_file").distinct().count()
    assert all(r["status"] == "completed" for r in closed) and sum(r["raw_rows"] for r in closed) == named.count()


def test_outcome_stream_equals_batch_merge(spark, small_dir):
    state_dir = tempfile.mkdtemp(prefix="lendstar-outcomes-")
    reports = read_outcome_reports(spark, small_dir)
    report_dir = tempfile.mkdtemp(prefix="lendstar-reports-")
    # Deliver reports out of order: the newest report ids first.
    ordered = reports.orderBy(F.desc("report_id"))
    n = reports.count()
    newest = ordered.limit(n // 2)
    deliver_file(newest, os.path.join(report_dir, "outcome_reports_a.parquet"))
    deliver_file(reports.join(newest.select("report_id"), "report_id", "left_anti"), os.path.join(report_dir, "outcome_reports_b.parquet"))
    winners = run_outcome_stream(spark, report_dir, state_dir, max_files_per_trigger=1)
    applications = IncrementalLoad(read_applications(spark, small_dir)).state
    streamed = current_outcomes(applications, winners).select(
        "application_id", "default_90d", "fraud_confirmed", "default_report_id", "fraud_report_id"
    )
    batch = late_outcome_merge(spark, small_dir)
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())


def test_raw_history_append_is_idempotent(spark, small_dir):
    raw = read_applications(spark, small_dir)
    first = inc.append_to_history(None, raw)
    again = inc.append_to_history(first, raw)
    assert again.count() == 0
    hashes = first.select("record_hash").distinct().count()
    distinct_lines = raw.select(*BUSINESS_COLUMNS).distinct().count()
    assert hashes == distinct_lines
