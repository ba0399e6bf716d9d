"""Per-customer discount offers to replace blanket discounts.

Comparing across customers would confound the effect of discounts with who receives them. The model
therefore uses within-customer variation: whether a customer orders more in the week after receiving
larger discounts. This assumes that discounts were not timed to the customer's upcoming demand, so
the offers should be validated in an experiment before rollout.

Each customer has only a few weeks of data, so the model also estimates the distribution of
responses among similar customers and uses it as a prior (empirical Bayes).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.constraints import all_not_null
from tiffin.operators.joins import join_null_safe, skew_safe_join, with_size_stats
from tiffin.operators.rows import create_small_dataframe
from tiffin.sources.scratch import Scratch, materialize

# No discount, plus the lower bound of each discount bucket.
OFFERS = (0, 15, 19, 22)

# Candidate responses, as the relative change in orders per unit of discount.
RESPONSE_GRID = (-0.02, 0.0, 0.02, 0.04, 0.06, 0.08)

# Customer pseudo-counts per response. Without evidence, discounts are assumed to have no effect.
_PRIOR_CUSTOMERS = np.array([0.1 if response else 10 for response in RESPONSE_GRID])

# The fit has converged once no mixture weight changes by more than this in one iteration.
_MIXTURE_TOLERANCE = 1e-8
_MAX_MIXTURE_STEPS = 1_000_000


def targeted_discount_offers(
    history: DataFrame, offers: Sequence[int] = OFFERS
) -> DataFrame:
    """Estimate each customer's response to discounts and select their offer.

    Returns one row per customer with a recorded discount and order cost:

    - `weeks_observed`: the number of weeks with orders whose following week is observed;
    - `usual_discount`, `avg_order_cost`, `weekly_orders`: their historical averages;
    - `response`: the expected relative change in their orders per unit of discount;
    - `response_chance`: the probability that their response is positive;
    - `offer`: whichever of 0 and `offers` maximises expected revenue if `response_chance` exceeds
      0.5, otherwise 0;
    - `extrapolated`: whether the offer is outside the range of discounts they have received;
    - `expected_weekly_gain`: expected revenue at the offer minus that at their usual discount.
    """
    with Scratch(history.sparkSession) as scratch:
        customers = materialize(
            _compute_response_statistics(
                scratch.materialize(_aggregate_customer_weeks(history))
            )
        )

    def estimate_revenue(discount: Column) -> Column:
        demand = F.greatest(
            1 + F.col("response") * (discount - F.col("usual_discount")), F.lit(0)
        )
        return F.col("weekly_orders") * demand * (F.col("avg_order_cost") - discount)

    def score_offer(offer: Column) -> Column:
        return F.struct((-estimate_revenue(offer)).alias("loss"), offer.alias("amount"))

    # Break ties by choosing the smallest offer.
    best_offer = F.array_min(F.transform(F.lit(sorted({0, *offers})), score_offer))
    gain = estimate_revenue(F.col("offer")) - estimate_revenue(F.col("usual_discount"))
    return (
        _with_response(customers)
        .withColumn(
            "offer",
            F.when(F.col("response_chance") > 0.5, best_offer["amount"]).otherwise(0),
        )
        .select(
            "customer_id",
            "weeks_observed",
            "usual_discount",
            "avg_order_cost",
            "weekly_orders",
            "response",
            "response_chance",
            "offer",
            F.expr(
                "offer NOT BETWEEN least_discount AND most_discount AS extrapolated"
            ),
            gain.alias("expected_weekly_gain"),
        )
    )


def _aggregate_customer_weeks(history: DataFrame) -> DataFrame:
    """Aggregate order count, discounts, cost and `next_orders` per customer and active week."""
    weekly = (
        history.filter("week_number IS NOT NULL")
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("week_number").cast("bigint").alias("week"),
            F.max("discount").alias("discount"),
            F.max("order_cost").alias("cost"),
        )
        .groupBy("customer_id", "week")
        .agg(
            F.count("*").alias("orders"),
            F.avg("discount").alias("discount"),
            F.min("discount").alias("least_discount"),
            F.max("discount").alias("most_discount"),
            F.avg("cost").alias("cost"),
        )
    )
    next_week = Window.partitionBy("customer_id").orderBy("week").rangeBetween(1, 1)
    return weekly.withColumn(
        "next_orders", F.zeroifnull(F.sum("orders").over(next_week))
    )


def _compute_response_statistics(weekly: DataFrame) -> DataFrame:
    """Compute each customer's averages and the `score` and `information` of their response.

    These are the slope and curvature at 0 of a Poisson log-likelihood with customer fixed effects.
    Weekly averages are removed first to control for campaigns and the global trend. Both statistics
    are divided by the customer's overdispersion, so bursty ordering is not mistaken for a response.
    """
    baselines = (
        weekly.groupBy("week")
        .agg(
            F.avg("discount").alias("general_discount"),
            F.avg("next_orders").alias("season"),
        )
        .withColumn("last_week", F.max("week").over(Window.partitionBy()))
    )

    def sum_valid(expr: str) -> Column:
        return F.expr(
            f"zeroifnull(sum(if(extra IS NOT NULL AND season > 0, {expr}, NULL)))"
        )

    orders = sum_valid("next_orders")
    exposure = sum_valid("season")
    extra_mean = F.try_divide(sum_valid("season * extra"), exposure)
    extra_variance = (
        F.try_divide(sum_valid("season * extra * extra"), exposure) - extra_mean**2
    )
    chi_squared = (
        F.try_divide(sum_valid("next_orders / season * next_orders") * exposure, orders)
        - orders
    )
    dispersion = F.greatest(F.try_divide(chi_squared, sum_valid("1") - 1), F.lit(1))
    return (
        skew_safe_join(
            weekly, with_size_stats(baselines), ["week"], spread_by="customer_id"
        )
        .withColumn("extra", F.expr("discount - general_discount"))
        .groupBy("customer_id")
        .agg(
            sum_valid("1").alias("weeks_observed"),
            F.avg("discount").alias("usual_discount"),
            F.min("least_discount").alias("least_discount"),
            F.max("most_discount").alias("most_discount"),
            F.avg("cost").alias("avg_order_cost"),
            F.expr("sum(orders) / (max(last_week) - min(week) + 1) AS weekly_orders"),
            (
                (sum_valid("next_orders * extra") - orders * extra_mean) / dispersion
            ).alias("score"),
            F.greatest(orders * extra_variance / dispersion, F.lit(0)).alias(
                "information"
            ),
        )
        .filter(all_not_null("usual_discount", "avg_order_cost"))
        .fillna(0.0, subset="score")
    )


def _with_response(customers: DataFrame) -> DataFrame:
    """Add posterior `response` and `response_chance`, using the peer group mixture as the prior."""
    responses = F.lit(list(RESPONSE_GRID))
    log_likelihoods = F.transform(
        responses, lambda r: r * F.col("score") - r * r * F.col("information") / 2
    )
    scored = (
        customers.withColumns(
            {"discount": F.round("usual_discount"), "fits": log_likelihoods}
        )
        .withColumn("peers", rules.discount_bucket())
        .withColumn(
            "likelihoods", F.expr("transform(fits, fit -> exp(fit - array_max(fits)))")
        )
    )

    def weighted_sum(values: Sequence[float]) -> Column:
        terms = (
            f"{float(v)!r}D * mix[{i}] * likelihoods[{i}]" for i, v in enumerate(values)
        )
        return F.expr(" + ".join(terms))

    marginal = weighted_sum([1] * len(RESPONSE_GRID))
    # Safe to broadcast: there are at most four peer groups.
    return join_null_safe(
        scored, F.broadcast(_fit_peer_group_mixtures(scored)), ["peers"]
    ).withColumns(
        {
            "response": weighted_sum(RESPONSE_GRID) / marginal,
            "response_chance": weighted_sum(
                [response > 0 for response in RESPONSE_GRID]
            )
            / marginal,
        }
    )


def _fit_peer_group_mixtures(customers: DataFrame) -> DataFrame:
    """Fit each peer group's mixture weights over the response grid by expectation-maximisation.

    A customer's likelihoods depend only on `score` and `information`. Rounding them to two decimals
    bounds the number of distinct patterns regardless of the customer count. Only the pattern counts
    are collected to the driver.
    """
    pattern = F.expr("transform(likelihoods, likelihood -> round(likelihood, 2))")
    groups = defaultdict(list)
    for group, likelihoods, count in (
        customers.groupBy("peers", pattern).count().collect()
    ):
        groups[group].append((likelihoods, count))

    mixtures = [
        (group, _fit_mixture_weights(sorted(patterns)))
        for group, patterns in groups.items()
    ]
    return create_small_dataframe(
        customers.sparkSession, mixtures, "peers string, mix array<double>"
    )


def _fit_mixture_weights(patterns: Sequence[tuple[list[float], int]]) -> list[float]:
    likelihoods, counts = map(np.array, zip(*patterns, strict=True))
    weights = np.full(len(RESPONSE_GRID), 1 / len(RESPONSE_GRID))
    for _ in range(_MAX_MIXTURE_STEPS):
        soft_counts = (
            weights * (counts / (likelihoods @ weights) @ likelihoods)
            + _PRIOR_CUSTOMERS
        )
        weights, prev_weights = soft_counts / soft_counts.sum(), weights
        if np.abs(weights - prev_weights).max() <= _MIXTURE_TOLERANCE:
            return weights.tolist()
    raise RuntimeError(
        f"The mix of responses did not converge in {_MAX_MIXTURE_STEPS} steps."
    )
