"""Streaming merge of late outcome reports.

Each micro-batch of reports is stored in its own folder, and the winners (latest
``reported_at``, then larger ``report_id``, per application and outcome) are
taken over all of them.  That doesn't depend on arrival order, so nothing is
dropped for lateness and a late report with an older timestamp never overrides a
newer one.  Whether a report counts is decided when winners meet the current
applications, which may themselves still be arriving.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import outcomes
from lendstar.sources.feed import OUTCOME_SCHEMA
from lendstar.streaming.applications import store_batch, stream_batches


def well_formed(reports: DataFrame) -> DataFrame:
    """Normalised reports that could count: an id, a known outcome and a valid value."""
    normalized = outcomes.normalize_reports(reports)
    return normalized.where(
        F.col("application_id").isNotNull()
        & (F.col("application_id") != "")
        & F.col("outcome").isin(*outcomes.OUTCOMES)
        & F.col("value").isNotNull()
    )


def run_outcome_stream(
    spark: SparkSession, reports_dir: str, root: str, name: str = "outcome_reports*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume every report file now available; the winners of all stored reports."""
    reports = stream_batches(
        spark, os.path.join(reports_dir, name), OUTCOME_SCHEMA, root, "outcomes",
        lambda batch, batch_id: store_batch(root, "outcomes", batch, batch_id), max_files_per_trigger,
    )
    return outcomes.winning_reports(well_formed(reports))


def current_outcomes(applications: DataFrame, winners: DataFrame) -> DataFrame:
    """Applications with their outcomes after the stored winners."""
    return outcomes.apply_outcomes(applications, winners)
