"""How each feed file changes the daily KPIs of past days.

An application that a file inserts adds to its day; one that a file updates is
taken off the day it had and added to the one it has now.  Summing these signed
rows gives each file's changes without computing any day anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendstar.functions.measures import approved, defaulted, fraud

_RANK = "file_rank"
_AMOUNT = "decimal(22,2)"
MEASURES: tuple[str, ...] = (
    "total_applications", "approved_applications", "total_requested_amount", "total_approved_amount", "defaulted_approved_applications", "confirmed_fraud_cases",
)
REVISION_COLUMNS: tuple[str, ...] = ("source_file", "application_date", *MEASURES, *[f"{m}_change" for m in MEASURES])


def _amount(column):
    return F.coalesce(column, F.lit(0)).cast(_AMOUNT)


def _own_measures() -> dict:
    """What one application adds to the measures of its day."""
    one = lambda condition: condition.cast("bigint")
    return dict(zip(MEASURES, (
        F.lit(1).cast("bigint"), one(approved()), _amount(F.col("requested_amount")), _amount(F.when(approved(), F.col("approved_amount"))),
        one(approved() & defaulted()), one(fraud()),
    )))


def kpi_revisions(classified: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per file and day whose measures the file changes, with the values after
    the file and the changes, and the file's rank.

    ``classified`` has every valid row of the files and, of earlier loads, the current
    row of each application they touch (see :func:`~lendstar.operators.incremental.classify_changes`).
    ``known`` are the revisions stored so far.
    """
    measured = classified.select("application_id", _RANK, "source_file", "is_state", F.struct("application_date", *[v.alias(k) for k, v in _own_measures().items()]).alias("now"))
    before = F.lag("now").over(Window.partitionBy("application_id").orderBy(_RANK))
    steps = measured.withColumn("before", before).where(~F.col("is_state") & ~F.col("now").eqNullSafe(F.col("before")))
    taken = F.struct(F.col("before.application_date").alias("application_date"), *[(-F.col(f"before.{m}")).alias(m) for m in MEASURES])
    signed = steps.select("source_file", _RANK, F.explode(F.array_compact(F.array("now", F.when(F.col("before").isNotNull(), taken)))).alias("x"))
    changes = signed.select("source_file", _RANK, "x.*").groupBy("source_file", _RANK, "application_date").agg(
        *[F.sum(m).cast(_AMOUNT if m.endswith("amount") else "bigint").alias(f"{m}_change") for m in MEASURES]
    )
    changes = changes.where(" or ".join(f"{m}_change != 0" for m in MEASURES))
    so_far = Window.partitionBy("application_date").orderBy(_RANK)
    after = {m: F.sum(f"{m}_change").over(so_far) for m in MEASURES}
    if known is not None:
        changes = changes.join(current_kpis(known).select("application_date", *[F.col(m).alias(f"__{m}") for m in MEASURES]), "application_date", "left")
        after = {m: value + F.coalesce(F.col(f"__{m}"), F.lit(0)) for m, value in after.items()}
    typed = {m: value.cast(_AMOUNT if m.endswith("amount") else "bigint") for m, value in after.items()}
    return changes.withColumns(typed).select(*REVISION_COLUMNS, _RANK)


def current_kpis(revisions: DataFrame, rank: int | None = None) -> DataFrame:
    """The measures of each day after the last file, or after the file with ``rank``."""
    seen = revisions if rank is None else revisions.where(F.col(_RANK) <= rank)
    newest = seen.groupBy("application_date").agg(F.max_by(F.struct(*MEASURES), _RANK).alias("x"))
    return newest.select("application_date", "x.*")
