"""Short-term order forecasts per city."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.arithmetic import sum_or_zero
from tiffin.plans.views import get_restaurant_cities
from tiffin.sources.scratch import materialize

# Weekly exponential decay factors for the per-city level and the global trend.
LEVEL_DECAY = 0.7
TREND_DECAY = 0.9


def city_demand_forecast(
    orders: DataFrame, restaurants: DataFrame, horizon: int = 2
) -> DataFrame:
    """Forecast each city's orders for the next `horizon` weeks and backtest the last `horizon`.

    The backtest holds out the weeks it forecasts and includes their `actual_orders`. Most cities
    are too small to estimate their own trend, so all share a global trend. Each city has its own
    level, based on its exponentially weighted order counts.
    """
    weekly = materialize(
        orders.filter(F.col("week_number").isNotNull())
        .groupBy("restaurant_id", "week_number")
        .count()
        .join(get_restaurant_cities(restaurants), "restaurant_id")
        .groupBy("city_name", F.col("week_number").cast("bigint").alias("week"))
        .agg(F.sum("count").alias("orders"))
    )
    totals = dict(weekly.groupBy("week").sum("orders").collect())
    latest_week = max(totals, default=0)

    def build_forecast_struct(origin: int, week: int) -> Column:
        actual = sum_or_zero(F.when(F.col("week") == week, F.col("orders")))
        return F.struct(
            F.lit(week).alias("week_number"),
            F.when(F.lit(week <= latest_week), actual).alias("actual_orders"),
            _forecast(totals, origin, week).alias("forecast_orders"),
        )

    forecasts = [
        build_forecast_struct(origin, origin + weeks_ahead)
        for origin in (latest_week - horizon, latest_week)
        for weeks_ahead in range(1, horizon + 1)
    ]
    cities = weekly.groupBy("city_name").agg(F.array(*forecasts).alias("weeks"))
    return cities.select("city_name", F.inline("weeks"))


def _forecast(totals: dict[int, int], origin: int, target_week: int) -> Column:
    """Build an aggregate forecasting a city's orders in `target_week` from weeks up to `origin`."""
    history = {week: orders for week, orders in totals.items() if week <= origin}
    if not history:
        return F.lit(0.0)
    trend = _fit_weekly_trend(history)
    latest_week = max(history)

    # Normalise by the weighted total of a city at level 1 in the latest week. Weeks in which
    # a city had no orders count too.
    log_exposure = np.logaddexp.reduce(
        [(math.log(LEVEL_DECAY) - trend) * (latest_week - w) for w in history]
    )
    weighted = F.col("orders") * F.pow(LEVEL_DECAY, latest_week - F.col("week"))
    level = sum_or_zero(F.when(F.col("week") <= origin, weighted))
    return level * math.exp(trend * (target_week - origin) - log_exposure)


def _fit_weekly_trend(totals: dict[int, int]) -> float:
    """Estimate the global weekly log growth rate by weighted least squares over all weeks."""
    if len(totals) < 2:
        return 0.0
    weeks, orders = np.array(sorted(totals.items(), reverse=True), float).T
    weights = TREND_DECAY ** np.arange(len(weeks))
    covariances = np.cov(weeks, np.log(orders), aweights=weights)
    return float(covariances[0, 1] / covariances[0, 0])
