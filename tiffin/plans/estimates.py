"""Approximate dashboard metrics from fixed-size sketches, built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.arithmetic import sum_or_zero
from tiffin.operators.rows import union_all
from tiffin.plans.views import with_city

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches use only a few bytes.
SKETCH_LOG_SIZE = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Grouping columns for each grain except the grand total, ordered by grouping id.
_GRAINS = {
    "restaurant_week": ["restaurant_id", "week_number"],
    "restaurant": ["restaurant_id"],
    "week": ["week_number"],
}


def approx_active_customers(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per restaurant, week, both and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grains.
    """
    finest_grain = _GRAINS["restaurant_week"]
    sketches = (
        orders.groupBy(*finest_grain)
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("customers"),
        )
        .join(restaurants.select("restaurant_id"), "restaurant_id")
    )
    metrics = (
        sum_or_zero("orders").alias("order_count"),
        _estimate_distinct_count(F.hll_union_agg("customers")).alias(
            "approx_customers"
        ),
    )
    grain = F.get(F.lit(list(_GRAINS)), F.grouping_id().cast("int")).alias("grain")
    groups = sketches.groupingSets(list(_GRAINS.values()), *finest_grain).agg(
        grain, *metrics
    )

    # Unlike a grouping set, a global aggregate returns a row even when there are no orders.
    total = sketches.agg(F.lit("total").alias("grain"), *metrics)
    return union_all([groups, total]).select(
        "grain", *finest_grain, "order_count", "approx_customers"
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count of a sketch independently of insertion order.

    A sketch's direct estimate depends on the order in which values were added. Unioning the
    sketch with itself removes that dependency.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_order_cost_quantiles(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order cost per city and week."""
    quantiles = F.percentile_approx(
        "order_cost", list(_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_city(orders.filter("order_cost IS NOT NULL"), restaurants, "order_id")
        .groupBy("city_name", "week_number")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
