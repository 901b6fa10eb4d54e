"""Tables that grow by loads, each load visible as a whole or not at all.

A table under ``root`` is a folder with one part per load.  Parts are only ever
added, and readers see those of committed loads.  So a load that fails halfway
leaves no trace in any table, and the work of a load follows its new rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.sources.tables import append_table, read_table, replace_table

LOAD = "load_number"


class LoadLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def committed(self) -> list[tuple[int, str]]:
        """Number and id of every committed load, in order; one row per load."""
        try:
            commits = read_table(self.spark, os.path.join(self.root, "commits")).orderBy(LOAD).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            commits = []
        return [(x[LOAD], x["load_id"]) for x in commits]

    def part(self, name: str, load_id: str) -> str:
        return os.path.join(self.root, name, load_id)

    def write(self, name: str, load_id: str, rows: DataFrame) -> DataFrame:
        """Store a load's part of a table and return it as stored."""
        replace_table(rows, self.part(name, load_id))
        return read_table(self.spark, self.part(name, load_id))

    def read(self, name: str) -> DataFrame | None:
        """All rows of committed loads with their ``load_number``; None before the first load."""
        parts = [read_table(self.spark, self.part(name, load)).withColumn(LOAD, F.lit(number)) for number, load in self.committed()]
        out = None
        for part in parts:
            out = part if out is None else out.unionByName(part)
        return out

    def latest(self, name: str, key: str) -> DataFrame | None:
        """The row of the latest load for each ``key``, which is unique within a load."""
        rows = self.read(name)
        if rows is None:
            return None
        if len(self.committed()) == 1:
            return rows.drop(LOAD)
        columns = [c for c in rows.columns if c not in (LOAD, key)]
        newest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), LOAD).alias("__row"))
        return newest.select(*[key if c == key else F.col(f"__row.{c}").alias(c) for c in rows.columns if c != LOAD])

    def new_load(self) -> str:
        return uuid.uuid4().hex

    def commit(self, load_id: str) -> None:
        number = max((x for x, _ in self.committed()), default=0) + 1
        append_table(self.spark.createDataFrame([(number, load_id)], f"{LOAD} bigint, load_id string").coalesce(1), os.path.join(self.root, "commits"))
