"""Backtest two forms of default model, quarter by quarter.

For each quarter both learn from the loans whose outcome was settled before it
began, and score the quarter's loans.  Models and scores are stored by quarter.
"""

from __future__ import annotations

import os
from datetime import date, timedelta
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.operators import models
from lendstar.operators.risk_factors import with_smaller
from lendstar.sources.tables import materialize, read_table, replace_table

SETTLED_AFTER = timedelta(days=90)
AT_ONCE = 4  # quarters whose jobs run side by side
SCORES = "quarter_start date, model string, training_loans bigint, defaulted boolean, probability double"


def contenders() -> dict[str, LogisticRegression | RandomForestClassifier]:
    """An estimator for each model, with output columns of its own."""
    return {
        "baseline": LogisticRegression(maxIter=30, regParam=0.01),
        "challenger": RandomForestClassifier(numTrees=40, maxDepth=6, minInstancesPerNode=10, subsamplingRate=0.7, seed=7),
    }


def score_quarter(loans: DataFrame, indexed: PipelineModel, quarter: date, root: str) -> DataFrame:
    """Scores (see ``SCORES``) of the loans of the quarter starting on ``quarter``, by models saved under ``root``.

    Without defaults or without other loans to learn from, no model is saved and
    the probabilities are NULL.
    """
    known = loans.where(F.col("application_date") < F.lit(quarter - SETTLED_AFTER))
    seen = known.agg(F.count("label").alias("loans"), F.coalesce(F.sum("label"), F.lit(0)).alias("defaults")).first()
    scored = loans.where(F.col("quarter_start") == F.lit(quarter))
    probability = dict.fromkeys(contenders(), F.lit(None).cast("double"))
    if 0 < seen["defaults"] < seen["loans"]:
        for name, estimator in contenders().items():
            estimator.setRawPredictionCol(f"{name}_raw").setProbabilityCol(f"{name}_probability").setPredictionCol(f"{name}_class")
            fitted = estimator.fit(known)
            PipelineModel([*indexed.stages, fitted]).save(os.path.join(root, f"quarter={quarter}", name))
            scored = fitted.transform(scored)
            probability[name] = vector_to_array(f"{name}_probability")[1]
    both = [F.struct(F.lit(name).alias("model"), p.alias("probability")) for name, p in probability.items()]
    rows = scored.select((F.col("label") == 1).alias("defaulted"), F.inline(F.array(*both)))
    return rows.select(F.lit(quarter).alias("quarter_start"), "model", F.lit(seen["loans"]).cast("bigint").alias("training_loans"), "defaulted", "probability")


def exact_auc(scores: DataFrame) -> DataFrame:
    """feature and auc: the area under the ROC curve of ``defaulted`` by ``number``, ties counting half.

    Loans are counted per probability and ranked by sums over those counts, so no
    task sorts all of a quarter.  A feature with one class only has a NULL area.
    """
    counts = scores.where("number is not null").groupBy("feature", "number").agg(
        F.count_if("defaulted").alias("defaulted"), F.count_if(~F.col("defaulted")).alias("others")
    )
    ranked = with_smaller(materialize(counts, "probability-counts"))
    # The mean rank of the loans of one probability, counted from 1.
    rank = F.col("smaller") + (F.col("defaulted") + F.col("others") + 1) / 2
    sums = ranked.groupBy("feature").agg(
        F.sum(F.col("defaulted") * rank).alias("ranks"), F.sum("defaulted").cast("double").alias("bad"), F.sum("others").cast("double").alias("good")
    )
    return sums.select("feature", F.try_divide(F.col("ranks") - F.col("bad") * (F.col("bad") + 1) / 2, F.col("bad") * F.col("good")).alias("auc"))


def backtest(training: DataFrame, root: str) -> DataFrame:
    """One row per quarter and model: what it learned from, scored and how well.

    ``training`` is a training view; its loans with a known default outcome and
    without fraud count.  Models are saved under ``root``/models and scores under
    ``root``/scores, both by quarter.
    """
    spark, path = training.sparkSession, os.path.join(root, "scores")
    replace_table(spark.createDataFrame([], SCORES).coalesce(1), os.path.join(path, "part=none"))
    loans = materialize(models.labelled(training, models.DEFAULT_TARGET), "known-loans")
    # Only the names of categories are taken from all loans: one that no settled loan has gets no weight.
    indexed = Pipeline(stages=models.feature_stages()).fit(loans)
    quarter = F.trunc("application_date", "quarter").alias("quarter_start")
    loans = materialize(indexed.transform(loans).select(quarter, "application_date", "label", "features"), "loan-features")
    # One row per calendar quarter.
    quarters = sorted(x[0] for x in loans.select("quarter_start").distinct().collect())

    def run(start: date) -> None:
        replace_table(score_quarter(loans, indexed, start, os.path.join(root, "models")), os.path.join(path, f"part={start}"))

    with ThreadPool(AT_ONCE) as pool:
        pool.map(inheritable_thread_target(spark)(run), quarters)
    scores = read_table(spark, path)

    summary = scores.groupBy("quarter_start", "model").agg(
        F.first("training_loans").alias("training_loans"),
        F.count(F.lit(1)).alias("scored_loans"),
        F.count_if("defaulted").alias("scored_defaults"),
        F.avg("probability").alias("mean_probability"),
    )
    name = F.concat_ws(" ", "quarter_start", "model")
    areas = exact_auc(scores.select(name.alias("feature"), F.col("probability").alias("number"), "defaulted"))
    return summary.join(areas, name == F.col("feature"), "left").select(
        "quarter_start", "model", "training_loans", "scored_loans", "scored_defaults", "auc", "mean_probability"
    )
