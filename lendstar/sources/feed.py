"""Reading the application feed and the other input tables.

The feed arrives as delivered lines: 42 text fields, then the file each line
came in and that file's load time.  Readers enforce the text schema, so a
column of another type fails the read instead of being coerced silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendstar.schema import BUSINESS_COLUMNS, RAW_COLUMNS, RAW_SCHEMA

APPLICATIONS_TABLE = "loan_applications"
OUTCOMES_TABLE = "outcome_reports"
AUDIT_TABLE = "batch_control"
CASES_TABLE = "default_cases"

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType(), True),
        T.StructField("application_id", T.StringType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("outcome_value", T.StringType(), True),
        T.StructField("observed_on", T.DateType(), True),
        T.StructField("reported_at", T.TimestampNTZType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("pipeline_name", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("load_type", T.StringType(), True),
        T.StructField("created_by", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("completed_at", T.TimestampType(), True),
        T.StructField("raw_rows", T.LongType(), True),
        T.StructField("valid_rows", T.LongType(), True),
        T.StructField("rejected_rows", T.LongType(), True),
        T.StructField("fact_rows", T.LongType(), True),
    ]
)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A large feed arrives in many splits and is left alone; a feed stored as one
    small row group would otherwise be parsed by a single task.
    """
    spark = df.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Delivered application lines from Parquet, under the enforced raw schema.

    A feed that lacks a column, or has one more, fails here: read under a fixed
    schema, it would load as NULLs or lose the column.
    """
    found = spark.read.parquet(path).columns
    if set(found) != set(RAW_COLUMNS):
        missing, extra = sorted(set(RAW_COLUMNS) - set(found)), sorted(set(found) - set(RAW_COLUMNS))
        raise ValueError(f"the feed doesn't have the raw columns: missing {missing}, unknown {extra}")
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, APPLICATIONS_TABLE))


def read_outcome_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(table_path(tables_dir, OUTCOMES_TABLE))


def read_default_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, CASES_TABLE))


def read_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(table_path(tables_dir, AUDIT_TABLE))


# Stands in for a quoted empty field while Spark parses, so it stays apart from NULL.
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"


def ingest_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read delivered CSV files into the 42 business fields, unchanged.

    Columns bind by position, every value stays text, an empty quoted field stays
    an empty string and a malformed record fails the load.  ``multiline`` allows
    quoted line breaks at the price of one task per file.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS])
    lines = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("emptyValue", _QUOTED_EMPTY)
        .csv(path)
    )
    # An unquoted empty field is NULL; a quoted empty field is empty text.
    return lines.select(
        *[F.when(F.col(c) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(c)).alias(c) for c in BUSINESS_COLUMNS],
        "_metadata",
    )


def stamp_lineage(df: DataFrame, source_file=None, ingested_at=None) -> DataFrame:
    """Add the file each line came in and one ingestion time for the whole load.

    Without an explicit file name the name of the file Spark read the line from
    is used.  ``ingested_at`` is fixed by the caller once per run.
    """
    file_col = F.lit(source_file) if source_file is not None else F.col("_metadata.file_name")
    time_col = (
        F.lit(ingested_at).cast("timestamp_ntz")
        if ingested_at is not None
        else F.localtimestamp()
    )
    return df.withColumns({"source_file": file_col, "ingested_at": time_col}).select(*RAW_COLUMNS)
