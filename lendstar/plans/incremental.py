"""The incremental load over a whole feed, and the late-outcome merge on top.

:class:`IncrementalLoad` applies every file of a feed in arrival order with
the set-wise rule of :mod:`lendstar.operators.incremental`; its layers are the
per-file validation, the change classification, the final application state,
the merged customer dimension and the per-file reconciliation.  The functions
below expose them as jobs over a folder of input tables.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendstar.functions.measures import aggregate_measures
from lendstar.operators import incremental as inc
from lendstar.operators import marts, outcomes
from lendstar.operators.revisions import REVISION_COLUMNS
from lendstar.operators.star import FACT_COLUMNS
from lendstar.operators.validation import split_lines
from lendstar.plans.star_load import load_files
from lendstar.session import work_dir
from lendstar.sources.feed import read_applications, read_outcome_reports, spread
from lendstar.sources.tables import append_table, materialize, read_table, replace_table


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class IncrementalLoad:
    """All files of a feed applied in arrival order, computed set-wise."""

    def __init__(self, raw: DataFrame, checkpoint: bool = True):
        self.raw = raw
        self.checkpoint = checkpoint

    @cached_property
    def validated(self) -> DataFrame:
        """Every line judged within its file, as a plan over the feed."""
        return inc.validate_files(spread(self.raw))

    @cached_property
    def lines(self) -> DataFrame:
        """The judged lines, parsed and written once."""
        lines = split_lines(self.validated, _utc_now())
        return materialize(lines, "lines-per-file", ["layer"]) if self.checkpoint else lines

    @cached_property
    def rejected(self) -> DataFrame:
        return inc.rejected_raw(self.lines)

    @cached_property
    def files(self) -> DataFrame:
        return inc.file_order(self.raw)

    @cached_property
    def valid(self) -> DataFrame:
        return inc.valid_rows(self.lines, self.files)

    @cached_property
    def classified(self) -> DataFrame:
        """Stored, as the state, the actions and the reconciliation all read it."""
        classified = inc.classify_changes(self.valid)
        return materialize(classified, "classified") if self.checkpoint else classified

    @cached_property
    def actions(self) -> DataFrame:
        return inc.change_actions(self.classified)

    @cached_property
    def state(self) -> DataFrame:
        return inc.current_state(self.classified)

    @cached_property
    def customers(self) -> DataFrame:
        return inc.customer_dimension_of(inc.merge_customers(self.valid))

    @cached_property
    def reconciliation(self) -> DataFrame:
        return inc.batch_reconciliation(self.lines, self.actions)


def incremental_load(spark: SparkSession, tables_dir: str) -> IncrementalLoad:
    return IncrementalLoad(read_applications(spark, tables_dir))


def incremental_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications after loading every feed file in arrival order, as
    stored together with the load's other tables (see :func:`~lendstar.plans.star_load.load_files`)."""
    log = load_files(read_applications(spark, tables_dir), work_dir(spark, "incremental-load"))
    return log.latest("applications", "application_id").select(*inc.STATE_COLUMNS)


def application_change_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update or unchanged for every valid row of every file."""
    return incremental_load(spark, tables_dir).actions


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_load(spark, tables_dir).reconciliation


def customer_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_load(spark, tables_dir).customers


def raw_batch_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed to a fresh raw history twice; the second append adds
    nothing, so the history holds each line once with its batch and hash."""
    path = os.path.join(work_dir(spark, "raw-history"), "raw_history")
    feed = read_applications(spark, tables_dir)
    append_table(inc.append_to_history(None, feed), path)
    history = read_table(spark, path)
    append_table(inc.append_to_history(history, feed), path)
    return read_table(spark, path).select(*feed.columns, "batch_id", "record_hash")


def merged_outcomes(spark: SparkSession, tables_dir: str, applications: DataFrame) -> DataFrame:
    counting, _ = outcomes.split_reports(read_outcome_reports(spark, tables_dir), applications)
    return outcomes.apply_outcomes(applications, outcomes.winning_reports(counting))


def write_outcomes(applications: DataFrame, reports: DataFrame, root: str) -> DataFrame:
    """Store under ``root`` the fact with merged outcomes and, with a reason each,
    the reports set aside; return the stored fact."""
    counting, aside = outcomes.split_reports(reports, applications)
    replace_table(aside, os.path.join(root, "reports_set_aside"))
    replace_table(outcomes.apply_outcomes(applications, outcomes.winning_reports(counting)), os.path.join(root, "fact"))
    return read_table(applications.sparkSession, os.path.join(root, "fact"))


def late_outcome_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications' outcomes after the latest counting reports."""
    state = materialize(incremental_load(spark, tables_dir).state, "current-state")
    fact = write_outcomes(state, read_outcome_reports(spark, tables_dir), work_dir(spark, "outcome-merge"))
    return outcomes.outcome_view(fact)


CURRENT_RISK_MEASURES = (*marts.RISK_MEASURES, "approved_outcome_unknown")


def current_risk_band_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-band measures over the merged current state with late outcomes."""
    state = incremental_load(spark, tables_dir).state
    current = merged_outcomes(spark, tables_dir, state)
    return aggregate_measures(current, ["risk_band"], CURRENT_RISK_MEASURES)


def current_daily_kpis(current: DataFrame) -> DataFrame:
    """Daily measures over current applications (outcomes merged)."""
    return aggregate_measures(current, ["application_date"], marts.DAILY_MEASURES)


def incremental_star_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after merging every feed file into the star, with keys that later files keep."""
    log = load_files(read_applications(spark, tables_dir), work_dir(spark, "star-merge"))
    return log.latest("fact", "application_id").select(*FACT_COLUMNS)


def daily_kpi_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days whose KPIs each file changed, with the values after the file and the changes."""
    log = load_files(read_applications(spark, tables_dir), work_dir(spark, "kpi-revisions"))
    return log.read("kpi_revisions").select(*REVISION_COLUMNS)
