"""Weekly operational metrics. Cancelled orders are included; null weeks form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import rounded_mean, sum_or_zero
from tiffin.operators.rows import union_all
from tiffin.plans.revenue import with_revenue_share


def weekly_order_volume(customer_orders: DataFrame) -> DataFrame:
    """Count orders per week."""
    return customer_orders.groupBy("week_number").agg(
        F.count("*").alias("no_of_orders")
    )


def weekly_avg_delivery_rating(delivery_orders: DataFrame) -> DataFrame:
    """Return the mean star rating per week."""
    avg_rating = rounded_mean("star_rating").alias("avg_delivery_rating")
    return delivery_orders.groupBy("week_number").agg(avg_rating)


def weekly_avg_order_cost(customer_orders: DataFrame) -> DataFrame:
    """Return the mean order cost before discount per week."""
    avg_cost = rounded_mean("order_cost").alias("avg_order_cost")
    return customer_orders.groupBy("week_number").agg(avg_cost)


def weekly_avg_order_quantity(customer_orders: DataFrame) -> DataFrame:
    """Return the mean number of items per order for each week."""
    avg_quantity = rounded_mean("order_items").alias("avg_quantity")
    return customer_orders.groupBy("week_number").agg(avg_quantity)


def weekly_performance_report(
    customer_orders: DataFrame, delivery_orders: DataFrame
) -> DataFrame:
    """Return weekly KPIs: order volume, mean cost, quantity and rating, revenue and revenue share.

    Weeks that appear in only one of the two views are still included.
    """
    order_metrics = customer_orders.groupBy("week_number").agg(
        F.count("*").alias("no_of_orders"),
        rounded_mean("order_cost").alias("avg_order_cost"),
        rounded_mean("order_items").alias("avg_quantity"),
    )
    delivery_metrics = delivery_orders.groupBy("week_number").agg(
        rounded_mean("star_rating").alias("avg_delivery_rating"),
        F.sum(rules.revenue()).alias("revenue"),
    )
    metric_columns = (
        "avg_order_cost",
        "avg_quantity",
        "avg_delivery_rating",
        "revenue",
    )
    report = (
        union_all([order_metrics, delivery_metrics])
        .groupBy("week_number")
        .agg(
            sum_or_zero("no_of_orders").alias("no_of_orders"),
            *(F.max(column).alias(column) for column in metric_columns),
        )
    )
    return with_revenue_share(report)


def weekly_status_mix(delivery_orders: DataFrame) -> DataFrame:
    """Return the count, order value and share of each delivery status per week and cost bucket."""
    status_totals = delivery_orders.groupBy(
        "week_number",
        rules.cost_bucket().alias("cost_bucket"),
        rules.status_description().alias("delivery_desc"),
    ).agg(
        F.count("*").alias("delivery_count"),
        sum_or_zero("order_cost").alias("order_value"),
    )
    bucket_total = F.sum("delivery_count").over(
        Window.partitionBy("week_number", "cost_bucket")
    )
    return status_totals.withColumn(
        "status_share", F.col("delivery_count") / bucket_total
    )
