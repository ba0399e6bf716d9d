"""City-level market analysis: portfolio classification and revenue lost to cancellations.

The unpartitioned windows in this module run over only a few rows per city and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import sum_or_zero
from tiffin.functions.text import collate_text
from tiffin.plans.views import with_cost_bucket


def _aggregate_by_city(
    df: DataFrame, group_column: str, **aggregates: Column
) -> DataFrame:
    """Compute additive aggregates grouped by standardised city name and `group_column`."""
    canonical_name = F.min("city_name").over(
        Window.partitionBy(collate_text("city_name"))
    )
    return (
        df.groupBy("city_name", group_column)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn("city_name", canonical_name)
        .groupBy("city_name", group_column)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def _array_mean(values: Column) -> Column:
    return F.reduce(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def _grand_total(column: Column | str) -> Column:
    return F.sum(column).over(Window.partitionBy())


def market_portfolio(history: DataFrame) -> DataFrame:
    """Classify each city by revenue share and growth rate.

    `weekly_growth` is the least-squares slope of the city's weekly revenue as a fraction of its
    mean, using 0 for weeks in which only other cities had sales. A city is large if its share is
    at least the average, and high-growth if it grows at least as fast as the whole business.
    `advice` is

    - for a large city, `invest` if it is high-growth and `fix` otherwise;
    - for a small city, `nurture` if it is high-growth and `rethink` otherwise.

    A city whose revenue is not positive has a null growth rate and is never high-growth.
    """
    dated_history = history.filter("week_number IS NOT NULL")
    weekly_revenue = _aggregate_by_city(
        dated_history, "week_number", revenue=sum_or_zero(rules.revenue())
    )
    all_weeks = F.col("calendar")
    mean_week = F.col("middle")
    week_variance = _array_mean(
        F.transform(all_weeks, lambda week: (week - mean_week) ** 2)
    )
    city_stats = (
        weekly_revenue.withColumn(
            "calendar", F.collect_set("week_number").over(Window.partitionBy())
        )
        .withColumn("middle", _array_mean(all_weeks))
        .groupBy("city_name")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum((F.col("week_number") - mean_week) * F.col("revenue")).alias(
                "moment"
            ),
            F.first(week_variance).alias("week_variance"),
        )
    )

    def growth_rate(moment: Column, revenue: Column) -> Column:
        return F.when(
            revenue > 0, F.try_divide(moment, revenue * F.col("week_variance"))
        )

    city_growth = growth_rate(F.col("moment"), F.col("revenue"))
    is_high_growth = (
        F.round(
            city_growth - growth_rate(_grand_total("moment"), _grand_total("revenue")),
            9,
        )
        >= 0
    )
    is_large = F.col("revenue") >= _grand_total("revenue") / _grand_total(F.lit(1))
    advice = F.when(
        is_large, F.when(is_high_growth, "invest").otherwise("fix")
    ).otherwise(F.when(is_high_growth, "nurture").otherwise("rethink"))
    return city_stats.select(
        "city_name",
        "revenue",
        F.try_divide("revenue", _grand_total("revenue")).alias("revenue_share"),
        city_growth.alias("weekly_growth"),
        advice.alias("advice"),
    )


def city_cancellation_losses(history: DataFrame) -> DataFrame:
    """Return each city's revenue lost to excess cancellations, largest loss first.

    Cancellation rates vary with order cost, so each city is compared with the overall rates
    weighted by its own cost bucket mix. Only deliveries with a known status are included.

    - `expected_cancellations`: cancellations expected at the overall rate of each cost bucket;
    - `z_score`: standard deviations above that expectation; 3 or more is unlikely to be chance;
    - `lost_revenue`: the revenue that the cancelled deliveries would have earned;
    - `avoidable_revenue`: lost revenue in excess of the overall loss rate of each cost bucket.
    """
    net_value = F.expr("bigint(order_cost) - discount")
    city_bucket_totals = _aggregate_by_city(
        with_cost_bucket(history.filter(rules.has_known_status())),
        "cost_bucket",
        deliveries=F.count("*"),
        cancelled=F.count_if(rules.is_cancelled()),
        ordered=sum_or_zero(net_value),
        lost=sum_or_zero(F.when(rules.is_cancelled(), net_value)),
    )

    def baseline_rate(numerator: str, denominator: str) -> Column:
        window = Window.partitionBy("cost_bucket")
        return F.try_divide(
            F.sum(numerator).over(window), F.sum(denominator).over(window)
        )

    rates = {
        "rate": baseline_rate("cancelled", "deliveries"),
        "loss_rate": baseline_rate("lost", "ordered"),
    }
    expected = F.expr("sum(deliveries * rate)")
    std_dev = F.expr("sqrt(sum(deliveries * rate * (1 - rate)))")
    return (
        city_bucket_totals.withColumns(rates)
        .groupBy("city_name")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            F.sum("cancelled").alias("cancellations"),
            expected.alias("expected_cancellations"),
            F.try_divide(F.sum("cancelled") - expected, std_dev).alias("z_score"),
            F.sum("lost").alias("lost_revenue"),
            F.expr("sum(lost - zeroifnull(ordered * loss_rate)) AS avoidable_revenue"),
        )
        .orderBy(F.desc("avoidable_revenue"), "city_name")
    )
