"""A default scorecard whose every probability can be taken apart by feature.

Each feature's values fall into levels (numbers into tenths of the training loans),
and a logistic regression gives each level its points.  The log-odds of a loan are
the sum of its points, so a feature's Shapley value is exact: its points for the
loan less its mean points over the training loans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.operators import models
from lendstar.operators.marts import TRAINING_FEATURES
from lendstar.sources.tables import materialize

TENTHS = [i / 10 for i in range(1, 10)]
MISSING = "<null>"


@dataclass(frozen=True)
class Scorecard:
    """``cuts``: where the levels of a number end.  ``points``: per feature and level,
    the log-odds it adds, less the feature's mean.  ``absent``: the same for a level
    that no training loan has.  ``base``: the mean log-odds of the training loans."""

    cuts: dict[str, list[float]]
    points: dict[str, dict[str, float]]
    absent: dict[str, float]
    base: float


def level(feature: str, cuts: dict[str, list[float]]) -> Column:
    """The level that a row's value of ``feature`` falls into."""
    value = F.col(feature)
    if feature in models.NUMERIC_FEATURES:
        ends = F.array(*[F.lit(x) for x in cuts[feature]]).cast("array<double>")
        value = F.when(value.isNotNull(), F.size(F.filter(ends, lambda x: x < F.col(feature).cast("double"))))
    return F.coalesce(value.cast("string"), F.lit(MISSING))


def fit_scorecard(loans: DataFrame) -> Scorecard:
    """Learn from ``loans``: the training features and ``label``, 1 for a default.

    Without defaults or without other loans, no feature has points, and the base
    counts half a loan more of either kind.
    """
    numbers = list(models.NUMERIC_FEATURES)
    found = loans.select(*[F.col(c).cast("double") for c in numbers]).approxQuantile(numbers, TENTHS, 0.001)
    cuts = {c: sorted(set(x)) for c, x in zip(numbers, found)}
    seen = loans.agg(F.count("label").alias("loans"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("defaults")).first()
    others = seen["loans"] - seen["defaults"]
    if not (seen["defaults"] and others):
        nothing = {c: {} for c in TRAINING_FEATURES}
        return Scorecard(cuts, nothing, dict.fromkeys(nothing, 0.0), math.log((seen["defaults"] + 0.5) / (others + 0.5)))

    levels = materialize(loans.select("label", *[level(c, cuts).alias(c) for c in TRAINING_FEATURES]), "feature-levels")
    index, hot = [f"index_{c}" for c in TRAINING_FEATURES], [f"hot_{c}" for c in TRAINING_FEATURES]
    fitted = Pipeline(stages=[
        # The encoder drops the last index, kept for unknown levels: none occurs in training.
        StringIndexer(inputCols=list(TRAINING_FEATURES), outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=hot),
        VectorAssembler(inputCols=hot, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]).fit(levels)
    weights, model = iter(fitted.stages[-1].coefficients.toArray().tolist()), fitted.stages[-1]
    raw = {c: {x: next(weights) for x in names} for c, names in zip(TRAINING_FEATURES, fitted.stages[0].labelsArray)}

    each = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in TRAINING_FEATURES]))
    # One row per feature and level.
    held = levels.select(each).groupBy("feature", "level").count().collect()
    mean = dict.fromkeys(TRAINING_FEATURES, 0.0)
    for x in held:
        mean[x["feature"]] += raw[x["feature"]][x["level"]] * x["count"] / seen["loans"]
    points = {c: {x: p - mean[c] for x, p in own.items()} for c, own in raw.items()}
    return Scorecard(cuts, points, {c: -m for c, m in mean.items()}, model.intercept + sum(mean.values()))


def explain(card: Scorecard, rows: DataFrame) -> DataFrame:
    """One row per application and feature: what the feature adds to the log-odds, and its rank.

    All 36 features of an application are ranked inside its row, without a shuffle.
    """

    def contribution(feature: str) -> Column:
        known = [F.lit(x) for pair in card.points[feature].items() for x in pair]
        absent = F.lit(card.absent[feature])
        return F.coalesce(F.try_element_at(F.create_map(*known), level(feature, card.cuts)), absent) if known else absent

    # Sorted ascending: the largest contribution first, then by name.
    parts = F.array(*[F.struct((-contribution(c)).alias("less"), F.lit(c).alias("feature")) for c in TRAINING_FEATURES])
    ranked = rows.select("application_id", F.array_sort(parts).alias("parts"))
    odds = F.lit(card.base) - F.aggregate("parts", F.lit(0.0), lambda total, x: total + x["less"])
    return ranked.select("application_id", (1 / (1 + F.exp(-odds))).alias("default_probability"), F.posexplode("parts").alias("place", "part")).select(
        "application_id",
        "default_probability",
        F.lit(card.base).alias("base_value"),
        F.col("part.feature").alias("feature"),
        # Adding 0 turns a negative zero into zero.
        (F.lit(0.0) - F.col("part.less")).alias("contribution"),
        (F.col("place") + 1).alias("reason_rank"),
    )


def explain_defaults(training: DataFrame, cutoff: date = models.CUTOFF) -> DataFrame:
    """Explain the default probability of each eligible loan dated on or after ``cutoff``;
    the scorecard learns from those before."""
    target = models.DEFAULT_TARGET
    loans = training.where(F.col(target.eligible))
    known = loans.where(F.col("application_date") < F.lit(cutoff)).select(*TRAINING_FEATURES, F.col(target.label).cast("double").alias("label"))
    return explain(fit_scorecard(known), loans.where(F.col("application_date") >= F.lit(cutoff)))
