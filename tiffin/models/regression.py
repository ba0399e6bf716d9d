"""Regressions that MLlib fits and a native expression scores.

Features must never be null and should be of order 1, such as logarithms. For fitting they are
rounded to hundredths and equal examples are tallied. Every example still counts, but the
optimiser's many passes read a table that stops growing with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.arithmetic import sum_or_zero
from tiffin.sources.scratch import Scratch


def fit_logistic_regression(examples: DataFrame, features: Sequence[Column]) -> Column:
    """Logistic regression on rows that count `positives` and `negatives`.

    Without both outcomes there is nothing to tell apart, and the probability is the smoothed share
    of positives.
    """
    with Scratch(examples.sparkSession) as scratch:
        tallies = scratch.materialize(
            _aggregate_by_features(examples, features, "negatives", "positives")
        )
        negatives, positives = tallies.agg(
            *map(sum_or_zero, ["negatives", "positives"])
        ).first()
        if not negatives or not positives:
            return F.lit((positives + 0.5) / (positives + negatives + 1))
        outcomes = F.posexplode(F.array("negatives", "positives")).alias(
            "label", "weight"
        )
        # A penalty worth one example keeps the fit finite if the outcomes are separable.
        regression = LogisticRegression(
            weightCol="weight", regParam=1 / (positives + negatives)
        )
        model = regression.fit(
            tallies.select("features", outcomes).filter("weight > 0")
        )
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def fit_poisson_regression(examples: DataFrame, features: Sequence[Column]) -> Column:
    """Poisson regression on rows that each count some `events`."""
    cases = examples.withColumn("cases", F.lit(1))
    with Scratch(examples.sparkSession) as scratch:
        tallies = scratch.materialize(
            _aggregate_by_features(cases, features, "cases", "events")
        )
        case_count, events = tallies.agg(*map(sum_or_zero, ["cases", "events"])).first()
        if not events:
            return F.lit(0.0)
        regression = GeneralizedLinearRegression(
            family="poisson", weightCol="cases", regParam=1 / case_count
        )
        model = regression.fit(tallies.withColumn("label", F.expr("events / cases")))
    return F.exp(_linear_predictor(model, features))


def _aggregate_by_features(
    examples: DataFrame, features: Sequence[Column], *counts: str
) -> DataFrame:
    """The counts totalled per vector of `features`."""
    values = F.array(*(F.round(feature.cast("double"), 2) for feature in features))
    return (
        examples.groupBy(values.alias("features"))
        .agg(*(F.sum(count).alias(count) for count in counts))
        .withColumn("features", array_to_vector("features"))
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = zip(features, model.coefficients, strict=True)
    return sum(
        (f.cast("double") * float(weight) for f, weight in terms),
        F.lit(model.intercept),
    )
