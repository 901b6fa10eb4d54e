"""The load audit log: one appended row per state change of a run.

A run is opened with a ``running`` row and closed with a ``completed`` or
``failed`` row carrying four row counts.  Rows are only ever appended; the
current state of a run is its latest closing row, or its running row while it
has none.  The log itself is a Parquet folder, so its size grows with the
number of runs, not with the data loaded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendstar.sources.feed import AUDIT_SCHEMA

RAW_MISMATCH = "Falha de reconciliação RAW/STAGING: raw=%d, valid=%d, rejected=%d"
FACT_MISMATCH = "Falha de reconciliação STAGING/FACT: valid=%d, fact=%d"


def current_runs(log: DataFrame) -> DataFrame:
    """One row per batch_id: its latest closing row, else its running row.

    Identical repeated closing rows count once.  The window is partitioned by
    batch_id, which holds at most a handful of rows.
    """
    ranked = log.dropDuplicates().withColumn(
        "__rank",
        F.row_number().over(
            Window.partitionBy("batch_id").orderBy(
                F.col("completed_at").desc_nulls_last(), F.col("status").asc()
            )
        ),
    )
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def batch_history(log: DataFrame, pipeline: str, n: int = 5, status: str | None = None) -> DataFrame:
    """A pipeline's ``n`` latest runs by start time, newest first."""
    runs = current_runs(log.where(F.col("pipeline_name") == F.lit(pipeline)))
    if status is not None:
        runs = runs.where(F.col("status") == F.lit(status))
    return (
        runs.orderBy(F.col("started_at").desc(), F.col("batch_id").asc())
        .limit(n)
        .select(
            "batch_id",
            "pipeline_name",
            "source_file",
            "status",
            "started_at",
            "completed_at",
            "raw_rows",
            "valid_rows",
            "rejected_rows",
            "fact_rows",
            "error_message",
        )
    )


def closing_status(raw: Column, valid: Column, rejected: Column, fact: Column) -> tuple[Column, Column]:
    """(status, error_message) of a closing row from the four counts.

    The raw-to-staging mismatch is reported before the staging-to-fact one.
    """
    raw_ok = raw == valid + rejected
    fact_ok = valid == fact
    status = F.when(raw_ok & fact_ok, F.lit("completed")).otherwise(F.lit("failed"))
    message = (
        F.when(~raw_ok, F.format_string(RAW_MISMATCH, raw, valid, rejected))
        .when(~fact_ok, F.format_string(FACT_MISMATCH, valid, fact))
    )
    return status, message


class AuditLog:
    """Append-only audit log stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)
        except Exception as exc:  # an empty log has no files yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], AUDIT_SCHEMA)
            raise

    def _append(self, row: DataFrame) -> None:
        row.select(*AUDIT_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.path)

    def open_runs(self, pipeline: str) -> DataFrame:
        runs = current_runs(self.read().where(F.col("pipeline_name") == F.lit(pipeline)))
        return runs.where(F.col("status") == F.lit("running"))

    def open_run(
        self,
        batch_id: str,
        pipeline: str,
        load_type: str,
        source_file: str | None,
        started_at: datetime,
        created_by: str,
    ) -> None:
        """Append the ``running`` row; refuses a second open run of a pipeline."""
        if self.open_runs(pipeline).limit(1).count() > 0:
            raise RuntimeError(f"pipeline {pipeline} already has a running batch")
        row = self.spark.range(1).select(
            F.lit(batch_id).alias("batch_id"),
            F.lit(pipeline).alias("pipeline_name"),
            F.lit(source_file).cast("string").alias("source_file"),
            F.lit("running").alias("status"),
            F.lit(None).cast("string").alias("error_message"),
            F.lit(load_type).alias("load_type"),
            F.lit(created_by).alias("created_by"),
            F.lit(started_at).cast("timestamp").alias("started_at"),
            F.lit(None).cast("timestamp").alias("completed_at"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("raw_rows", "valid_rows", "rejected_rows", "fact_rows")],
        )
        self._append(row)

    def close_run(self, batch_id: str, counts: DataFrame, completed_at: datetime, failure: str | None = None) -> DataFrame:
        """Append the closing row for an open run and return it.

        ``counts`` is a one-row frame with raw_rows, valid_rows, rejected_rows and
        fact_rows.  ``failure`` marks a run that stopped with an error.
        """
        opened = current_runs(self.read().where(F.col("batch_id") == F.lit(batch_id))).where(
            F.col("status") == F.lit("running")
        )
        if opened.limit(1).count() == 0:
            raise RuntimeError(f"batch {batch_id} has no open running row to close")
        status, message = closing_status(
            F.col("raw_rows"), F.col("valid_rows"), F.col("rejected_rows"), F.col("fact_rows")
        )
        if failure is not None:
            status, message = F.lit("failed"), F.coalesce(message, F.lit(failure))
        closing = opened.drop("raw_rows", "valid_rows", "rejected_rows", "fact_rows").crossJoin(counts).select(
            "batch_id",
            "pipeline_name",
            "source_file",
            status.alias("status"),
            message.alias("error_message"),
            "load_type",
            "created_by",
            "started_at",
            F.lit(completed_at).cast("timestamp").alias("completed_at"),
            *[F.col(c).cast("bigint").alias(c) for c in ("raw_rows", "valid_rows", "rejected_rows", "fact_rows")],
        )
        row = closing.collect()
        self._append(self.spark.createDataFrame(row, AUDIT_SCHEMA))
        return self.read().where(
            (F.col("batch_id") == F.lit(batch_id)) & F.col("completed_at").isNotNull()
        )

    def run_rows(self, batch_id: str) -> DataFrame:
        return self.read().where(F.col("batch_id") == F.lit(batch_id))


def pending_files(feed: DataFrame, log: DataFrame, pipeline: str) -> DataFrame:
    """Files of the feed that no completed run of ``pipeline`` has loaded.

    action is 'new' when the file has no run, 'retry' after a failed run and
    'recover' after a run left running; run_order follows ingestion time (NULL
    last), then file name.  The file list has one row per delivery, so the
    ordering window is bounded by the number of files.
    """
    files = (
        feed.where(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(F.min("ingested_at").alias("ingested_at"))
    )
    runs = current_runs(log.where(F.col("pipeline_name") == F.lit(pipeline))).select(
        "source_file", "status", "started_at", "batch_id"
    )
    per_file = runs.groupBy("source_file").agg(
        F.max(F.col("status") == F.lit("completed")).alias("__done"),
        F.max_by("status", F.struct("started_at", "batch_id")).alias("last_status"),
    )
    pending = files.join(per_file, "source_file", "left").where(~F.coalesce(F.col("__done"), F.lit(False)))
    action = (
        F.when(F.col("last_status").isNull(), F.lit("new"))
        .when(F.col("last_status") == F.lit("failed"), F.lit("retry"))
        .when(F.col("last_status") == F.lit("running"), F.lit("recover"))
    )
    order = Window.orderBy(F.col("ingested_at").asc_nulls_last(), F.col("source_file").asc())
    return pending.select(
        "source_file",
        "ingested_at",
        "last_status",
        action.alias("action"),
        F.row_number().over(order).cast("int").alias("run_order"),
    )
