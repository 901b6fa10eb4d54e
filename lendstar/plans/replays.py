"""Replay the quarantine of a stored load until nothing more can be used.

The stored lines of the load are never rewritten.  Each replay adds the lines that it
accepted as one part, visible as a whole or not at all; staging is the staged lines
and all accepted ones, and the quarantine the lines left.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import replay
from lendstar.operators.validation import rejected_lines, staged_lines
from lendstar.plans.bootstrap import GateFailure, write_staging
from lendstar.plans.warehouse import Warehouse
from lendstar.session import work_dir
from lendstar.sources.feed import read_applications
from lendstar.sources.load_log import LoadLog
from lendstar.sources.tables import read_table


def _with_accepted(lines: DataFrame, accepted: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    staged, rejected = staged_lines(lines), rejected_lines(lines)
    if accepted is None:
        return staged, rejected
    return staged.unionByName(accepted.select(*staged.columns)), rejected.join(accepted.select("rejection_id"), "rejection_id", "left_anti").select(*rejected.columns)


def staging_and_quarantine(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Both tables of the stored ``lines`` (see :func:`~lendstar.operators.validation.split_lines`)
    after all replays under ``root``."""
    return _with_accepted(lines, LoadLog(lines.sparkSession, root).read("accepted"))


def replay_quarantine(lines: DataFrame, root: str) -> DataFrame:
    """Correct and judge the lines still in quarantine, add those that pass to staging,
    and return the verdict on each.

    A line keeps its id when it moves, so it can't be added twice, and another replay
    accepts nothing.  Fails without a change if the lines don't add up afterwards.
    """
    log = LoadLog(lines.sparkSession, root)
    load, before = log.new_load(), log.read("accepted")
    staged, rejected = _with_accepted(lines, before)
    judged = log.write("verdicts", load, replay.judge_again(rejected, staged))
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    moved = judged.where("accepted").withColumns({"staging_record_id": F.col("rejection_id"), "staging_loaded_at": F.lit(now).cast("timestamp_ntz")})
    accepted = log.write("accepted", load, moved.select("rejection_id", *staged.columns))
    if before is not None:
        accepted = before.select(*accepted.columns).unionByName(accepted)
    staged_now, left = (x.count() for x in _with_accepted(lines, accepted))
    if (delivered := lines.count()) != staged_now + left or left != judged.where("not accepted").count():
        raise GateFailure(f"{delivered} delivered lines became {staged_now} staged and {left} quarantined ones")
    log.commit(load)
    return judged


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed into staging and quarantine, replay the quarantine, and report each line's verdict."""
    root = work_dir(spark, "quarantine-replay")
    write_staging(Warehouse(read_applications(spark, tables_dir)), root)
    verdicts = replay_quarantine(read_table(spark, os.path.join(root, "lines")), os.path.join(root, "replays"))
    return verdicts.select("application_id", "source_file", "rejection_reason", "remaining_reason", "accepted")
