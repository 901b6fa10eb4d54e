"""Streaming ingestion of the application feed.

Each micro-batch's lines are stored in a folder named by the batch's id, and the
applications are derived from all stored lines by the set-wise rule of the batch
load (:mod:`lendstar.operators.incremental`).  So the result equals the batch
load's however files were grouped, split over batches or delayed.  A batch that
is replayed after a crash replaces its own folder, so each line lands exactly
once, and no stored file is ever changed in place.

A run of each file is opened in the audit log before its lines are stored, and
closed once the stream is consumed and the file's rows are reconciled.  A run
that a crash left open is closed by the restarted stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendstar.operators import incremental as inc
from lendstar.plans.incremental import IncrementalLoad
from lendstar.schema import RAW_COLUMNS, RAW_SCHEMA


def store_batch(root: str, name: str, batch: DataFrame, batch_id: int) -> None:
    """Put a micro-batch in its own folder, in the place of an earlier try."""
    batch.write.mode("overwrite").parquet(os.path.join(root, name, f"batch={batch_id}"))


def stream_batches(spark: SparkSession, pattern: str, schema, root: str, name: str, apply, max_files: int | None) -> DataFrame:
    """Run ``apply(batch, batch_id)`` over all files now there that no earlier run
    has finished, and return every line stored under ``name``."""
    # The stored table exists, with its columns, even before the first line.
    store_batch(root, name, spark.createDataFrame([], schema), -1)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(pattern)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", os.path.join(root, f"_{name}_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(os.path.join(root, name)).select(*schema.fieldNames())


def run_application_stream(
    spark: SparkSession, feed_dir: str, root: str, name: str = "loan_applications*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume every feed file now available and return the current applications.

    ``name`` matches files in ``feed_dir``, or folders of files.  Under ``root``
    the stream keeps the lines, its checkpoint, the audit rows (``audit_open`` and
    ``audit_closed``) and the quarantine; a rerun resumes after the last batch.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        store_batch(root, "audit_open", inc.open_runs(batch), batch_id)
        store_batch(root, "applications", batch, batch_id)

    lines = stream_batches(spark, os.path.join(feed_dir, name), RAW_SCHEMA, root, "applications", apply, max_files_per_trigger)
    load = IncrementalLoad(lines.select(*RAW_COLUMNS))
    load.rejected.write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    store_batch(root, "audit_open", inc.open_runs(lines.limit(0)), -1)
    opened = spark.read.parquet(os.path.join(root, "audit_open"))
    inc.close_runs(opened, load.reconciliation).write.mode("overwrite").parquet(os.path.join(root, "audit_closed"))
    return load.state
