"""Decide applications in bulk with saved default and fraud models."""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.operators import marts, models, star
from lendstar.sources.tables import append_table, materialize, read_table, replace_table

TARGETS = (models.DEFAULT_TARGET, models.FRAUD_TARGET)
DECISIONS = ("approve", "manual_review", "reject")
REVIEW_SHARE, REJECT_SHARE = 0.20, 0.05  # of past applications, by each probability


def training_view(applications: DataFrame) -> DataFrame:
    """The models' features and targets from each application's own values."""
    return marts.model_training_dataset(marts.with_derived_fields(star.row_view(applications)))


def train_policy(applications: DataFrame, root: str, before: date = models.CUTOFF) -> None:
    """Train both models on applications dated before ``before`` and save them under
    ``root`` with the limits of the decision rule.

    A probability from which manual review (or rejection) starts is one that the
    given share of past applications reached.
    """
    view = materialize(training_view(applications), "training-view")
    limits = []
    for target in TARGETS:
        models.fit(view, target, before).write().overwrite().save(os.path.join(root, target.output))
        model = PipelineModel.load(os.path.join(root, target.output))
        past = models.score(model, view.where(F.col("application_date") < F.lit(before)), target.output)
        found = past.approxQuantile(target.output, [1 - REVIEW_SHARE, 1 - REJECT_SHARE], 0.001) or [1.0, 1.0]
        limits.append((target.output, *found))
    spark = applications.sparkSession
    replace_table(spark.createDataFrame(limits, "probability string, review_from double, reject_from double").coalesce(1), os.path.join(root, "limits"))


def decision(limits: dict[str, tuple[float, float]]) -> F.Column:
    """The stricter of what the two probabilities call for, so a higher one never makes it milder."""
    strictness = F.greatest(*[(F.col(x) >= review).cast("int") + (F.col(x) >= reject).cast("int") for x, (review, reject) in limits.items()])
    return F.element_at(F.array(*[F.lit(x) for x in DECISIONS]), strictness + 1)


def decide(applications: DataFrame, policy: str, store: str) -> DataFrame:
    """Decide ``applications`` with the models saved under ``policy`` and append the
    decisions to the table ``store``; returns those of this run as stored.

    Each row keeps the run, its time, the policy and the limits, so that it can be
    explained later.
    """
    spark = applications.sparkSession
    limits = {x["probability"]: (x["review_from"], x["reject_from"]) for x in read_table(spark, os.path.join(policy, "limits")).collect()}
    scored = training_view(applications)
    for target in TARGETS:
        model = PipelineModel.load(os.path.join(policy, target.output))
        scored = models.score(model, scored, target.output).select("application_id", "application_date", *marts.TRAINING_FEATURES, *[t.output for t in TARGETS if t == target or t.output in scored.columns])
    run = uuid.uuid4().hex
    rows = scored.select(
        "application_id", *[t.output for t in TARGETS], decision(limits).alias("decision"), F.lit(run).alias("run_id"), F.current_timestamp().alias("decided_at"),
        F.lit(policy).alias("policy"), *[F.lit(x).alias(f"{name}_{kind}_from") for name, both in limits.items() for kind, x in zip(("review", "reject"), both)],
    )
    append_table(rows, store)
    return read_table(spark, store).where(F.col("run_id") == run)
