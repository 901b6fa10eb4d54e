"""Writing and reading warehouse tables.

Layers are Parquet folders.  A full refresh replaces a layer; an upsert writes
the merged result to a new folder, because a Parquet table cannot be
overwritten while it is being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the contents of the table at ``path`` (a rerun never appends)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``target`` whose keys they lack.

    New keys are inserted, matching keys take the update's row, other target
    rows stay; applying the same updates again changes nothing.  The caller
    writes the result to a new path.
    """
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the session's
    checkpoint root and read it back.

    Readers get a columnar table (column pruning, filter pushdown, compression)
    and no lineage: a lost executor re-runs only the stages after this one.
    """
    from lendstar.session import work_dir

    spark = df.sparkSession
    path = work_dir(spark, name)
    replace_table(df, path, partition_by)
    return spark.read.parquet(path)
