"""Executive KPIs across all weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import percentage, ratio, rounded_mean
from tiffin.plans.revenue import weekly_revenue


def total_revenue(delivery_orders: DataFrame) -> DataFrame:
    """Return total revenue to date."""
    return delivery_orders.agg(F.sum(rules.revenue()).alias("total_revenue"))


def total_active_customers(order_restaurants: DataFrame) -> DataFrame:
    """Return the exact count of distinct customers with an order, delivered or not."""
    return order_restaurants.agg(
        F.count_distinct("customer_id").alias("total_customers")
    )


def overall_cancellation_rate(delivery_orders: DataFrame) -> DataFrame:
    """Return the percentage of all deliveries that were cancelled, to two decimal places."""
    rate = percentage(F.count_if(rules.is_cancelled()), F.count("*"), places=2)
    return delivery_orders.agg(rate.alias("cancellation_rate_percent"))


def avg_delivery_rating(delivery_orders: DataFrame) -> DataFrame:
    """Return the mean star rating of all deliveries, to two decimal places."""
    return delivery_orders.agg(
        rounded_mean("star_rating", places=2).alias("avg_delivery_rating")
    )


def highest_revenue_week(delivery_orders: DataFrame) -> DataFrame:
    """Return the week with the highest revenue, breaking ties by earliest week."""
    return (
        weekly_revenue(delivery_orders)
        .orderBy(F.desc("revenue"), "week_number")
        .limit(1)
    )


def executive_summary(
    delivery_orders: DataFrame, order_restaurants: DataFrame
) -> DataFrame:
    """Return all five executive KPIs in one row, scanning each view once."""
    weekly_totals = delivery_orders.groupBy("week_number").agg(
        F.sum(rules.revenue()).alias("revenue"),
        F.count("*").alias("deliveries"),
        F.count_if(rules.is_cancelled()).alias("cancellations"),
        F.sum("star_rating").alias("stars"),
        F.count("star_rating").alias("ratings"),
    )
    best_week_sort_key = F.struct(F.isnull("revenue"), -F.col("revenue"), "week_number")
    metrics = weekly_totals.agg(
        F.sum("revenue").alias("total_revenue"),
        percentage(F.sum("cancellations"), F.sum("deliveries"), places=2).alias("rate"),
        ratio(F.sum("stars"), F.sum("ratings"), places=2).alias("avg_delivery_rating"),
        F.min_by("week_number", best_week_sort_key).alias("best_week"),
        F.max("revenue").alias("best_week_revenue"),
    )
    return metrics.select(
        "total_revenue",
        total_active_customers(order_restaurants).scalar().alias("total_customers"),
        F.col("rate").alias("cancellation_rate_percent"),
        "avg_delivery_rating",
        "best_week",
        "best_week_revenue",
    )
