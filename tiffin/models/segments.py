"""Customer segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.constraints import all_not_null
from tiffin.sources.scratch import Scratch, materialize

_MAX_ITERATIONS = 100

# The fit converges once no centre moves by more than this many standard deviations.
_TOLERANCE = 0.005

# Maximum fraction of customers that may be closer to another segment's mean than to their own.
_MAX_UNCONVERGED_SHARE = 0.02


def customer_segments(orders: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Segment customers by order count, average basket size and average discount.

    Order count is log-transformed, and all three features are standardised for equal weight.
    Segments are numbered from 0 by ascending order frequency.
    """
    customers = materialize(
        orders.filter(all_not_null("customer_id", "order_items", "discount"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("order_items").alias("avg_items"),
            F.avg("discount").alias("avg_discount"),
        )
    )
    features = [F.log("order_count"), F.col("avg_items"), F.col("avg_discount")]
    if not (scaled := _standardise_features(customers, features)):
        return customers.withColumn("segment", F.lit(0))
    centres = _refine_centres(
        customers, scaled, _fit_k_means(customers, scaled, segments, seed), segments
    )
    return customers.withColumn("segment", _nearest_centre(scaled, centres)["segment"])


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping any that are constant."""
    stats = df.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
        if has_variance
    ]


def _fit_k_means(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit centres on a fine grid weighted by row count, which bounds the training set size."""
    cell = F.array(*(F.round(feature, 2) for feature in features)).alias("cell")
    k_means = KMeans(
        k=k, seed=seed, weightCol="count", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    with Scratch(df.sparkSession) as scratch:
        cell_counts = scratch.materialize(df.groupBy(cell).count())
        model = k_means.fit(cell_counts.withColumn("features", array_to_vector("cell")))
    return [centre.tolist() for centre in model.clusterCenters()]


def _nearest_centre(features: list[Column], centres: list[list[float]]) -> Column:
    """Return a struct of the nearest centre's squared `distance` and index (`segment`)."""
    candidates = [
        F.struct(
            sum(F.pow(x - c, 2) for x, c in zip(features, centre, strict=True)).alias(
                "distance"
            ),
            F.lit(index).alias("segment"),
        )
        for index, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))


def _refine_centres(
    df: DataFrame, features: list[Column], centres: list[list[float]], k: int
) -> list[list[float]]:
    """Refine the fit on unrounded features and return the sorted centres of non-empty clusters.

    The initial fit can miss rare points and cannot resolve differences finer than its grid. Each
    missing centre is seeded at the point farthest from its nearest centre, then Lloyd iterations
    run until few points would be reassigned. The first convergence check usually passes.
    """
    for _ in range(_MAX_ITERATIONS):
        centres = sorted(centres)
        assignments = df.withColumn("nearest", _nearest_centre(features, centres))
        clusters = sorted(
            assignments.groupBy("nearest.segment")
            .agg(
                F.array(*map(F.avg, features)).alias("mean"),
                F.max(F.struct("nearest.distance", F.array(*features))).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        max_distance, farthest_point = max(cluster.farthest for cluster in clusters)
        centres = [centres[cluster.segment] for cluster in clusters]
        if len(centres) < k and max_distance > 0:
            centres.append(farthest_point)
            continue

        means = [cluster.mean for cluster in clusters]
        is_reassigned = (
            _nearest_centre(features, centres)["segment"]
            != _nearest_centre(features, means)["segment"]
        )
        if (
            df.agg(F.avg(is_reassigned.cast("int"))).first()[0]
            <= _MAX_UNCONVERGED_SHARE
        ):
            return centres
        centres = means
    raise RuntimeError(f"The segments did not settle in {_MAX_ITERATIONS} steps.")
