"""Streaming jobs over a folder of input tables.

Each job streams the files of the folder into a new state folder under the
session's checkpoint root and returns the final result.  Run against a folder
where files keep arriving, the same functions resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.operators import outcomes
from lendstar.plans.incremental import current_daily_kpis, incremental_load
from lendstar.session import work_dir
from lendstar.streaming.applications import run_application_stream
from lendstar.streaming.outcomes import current_outcomes, run_outcome_stream


def stream_ingest_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application fact kept current by streaming the feed's files."""
    return run_application_stream(spark, tables_dir, work_dir(spark, "application-stream"))


def outcome_stream_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of the current applications after streaming every report."""
    winners = run_outcome_stream(spark, tables_dir, work_dir(spark, "outcome-stream"))
    applications = incremental_load(spark, tables_dir).state
    return outcomes.outcome_view(current_outcomes(applications, winners))


def streaming_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs over the streamed applications with streamed outcomes."""
    root = work_dir(spark, "daily-stream")
    applications = run_application_stream(spark, tables_dir, root)
    winners = run_outcome_stream(spark, tables_dir, root)
    return current_daily_kpis(current_outcomes(applications, winners))
