"""Revenue trend and change attribution reports.

The unpartitioned windows in this module run over weekly totals, which have one row per week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import percentage, sum_or_zero
from tiffin.functions.constraints import all_not_null
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.running import count_smaller, with_running_totals
from tiffin.operators.spellings import aggregate_by_name
from tiffin.sources.scratch import materialize


def _previous_week_value(column: Column | str) -> Column:
    """Return the value from the previous week present in the data. Null weeks sort first."""
    return F.lag(column).over(Window.orderBy("week_number"))


def weekly_revenue(delivery_orders: DataFrame) -> DataFrame:
    """Sum revenue per week. The total is null if every delivery that week has null revenue."""
    return delivery_orders.groupBy("week_number").agg(
        F.sum(rules.revenue()).alias("revenue")
    )


def with_revenue_share(weekly_totals: DataFrame) -> DataFrame:
    """Add each week's percentage of total revenue."""
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return weekly_totals.withColumn(
        "pct_weekly_revenue", percentage("revenue", total_revenue)
    )


def with_revenue_growth(weekly_totals: DataFrame) -> DataFrame:
    """Add the previous week's revenue and the percentage change from it."""
    change = F.col("revenue") - F.col("previous_revenue")
    return weekly_totals.withColumn(
        "previous_revenue", _previous_week_value("revenue")
    ).withColumn("week_over_week_revenue_pct", percentage(change, "previous_revenue"))


def weekly_revenue_share(delivery_orders: DataFrame) -> DataFrame:
    """Return each week's revenue and its percentage of total revenue."""
    return with_revenue_share(weekly_revenue(delivery_orders))


def week_over_week_revenue(delivery_orders: DataFrame) -> DataFrame:
    """Compute the week-over-week percentage change in revenue, skipping missing weeks."""
    return with_revenue_growth(weekly_revenue(delivery_orders))


def revenue_change_bridge(delivery_orders: DataFrame) -> DataFrame:
    """Split each week's revenue change into volume, price, cancellation and discount effects.

    Revenue is delivery count * (price - cancelled value - discount), using per-delivery averages.
    The volume effect uses the previous week's rates and the rate effects use the current week's
    volume, so the four effects sum to the total change. Deliveries with an unknown status or a
    null cost, discount or week are excluded.
    """
    valid_deliveries = delivery_orders.filter(
        rules.has_known_status() & all_not_null("order_cost", "discount", "week_number")
    )
    weekly_totals = valid_deliveries.groupBy("week_number").agg(
        F.count("*").alias("delivery_count"),
        F.sum(rules.revenue()).alias("revenue"),
        F.sum("order_cost").alias("ordered"),
        sum_or_zero(F.when(rules.is_cancelled(), F.col("order_cost"))).alias(
            "cancelled"
        ),
        sum_or_zero(F.when(~rules.is_cancelled(), F.col("discount"))).alias(
            "discounted"
        ),
    )
    volume = F.col("delivery_count")
    avg_revenue, avg_price, avg_cancelled, avg_discount = (
        F.col(total) / volume
        for total in ("revenue", "ordered", "cancelled", "discounted")
    )
    return weekly_totals.select(
        "week_number",
        "delivery_count",
        "revenue",
        (F.col("revenue") - _previous_week_value("revenue")).alias("revenue_change"),
        (
            (volume - _previous_week_value(volume)) * _previous_week_value(avg_revenue)
        ).alias("volume_effect"),
        (volume * (avg_price - _previous_week_value(avg_price))).alias("price_effect"),
        (volume * (_previous_week_value(avg_cancelled) - avg_cancelled)).alias(
            "cancellation_effect"
        ),
        (volume * (_previous_week_value(avg_discount) - avg_discount)).alias(
            "discount_effect"
        ),
    )


def revenue_decline_contributors(history: DataFrame) -> DataFrame:
    """Compute the revenue change from the first to the last week by country, city and restaurant.

    `loss_rank` 1 is the largest decline within each dimension; ties share a rank.
    """
    first_week, last_week = history.agg(
        F.min("week_number"), F.max("week_number")
    ).first()
    week = F.col("week_number")
    comparison_rows = history.filter((week == first_week) | (week == last_week)).select(
        "week_number",
        rules.revenue().alias("revenue"),
        F.col("country_cd").alias("country"),
        F.col("city_name").alias("city"),
        F.col("restaurant_id").cast("string").alias("restaurant"),
    )
    totals = aggregate_by_name(
        comparison_rows.unpivot(
            ["week_number", "revenue"], None, "dimension", "member"
        ),
        "member",
        within=["dimension"],
        first_revenue=sum_or_zero(F.when(week == first_week, F.col("revenue"))),
        last_revenue=sum_or_zero(F.when(week == last_week, F.col("revenue"))),
    )
    changes = materialize(
        totals.withColumn(
            "revenue_change", F.col("last_revenue") - F.col("first_revenue")
        )
    )
    total_change = (
        changes.filter(F.col("dimension") == "country")
        .agg(F.sum("revenue_change"))
        .scalar()
    )
    ranks = count_smaller(changes, "revenue_change", within=["dimension"])
    return skew_safe_join(changes, ranks, ["dimension", "revenue_change"]).select(
        *changes.columns,
        F.try_divide("revenue_change", total_change).alias("share_of_change"),
        (F.col("smaller") + 1).alias("loss_rank"),
    )


def revenue_per_restaurant(history: DataFrame) -> DataFrame:
    """Sum revenue per restaurant id regardless of name changes, defaulting to 0."""
    return history.groupBy("restaurant_id").agg(
        sum_or_zero(rules.revenue()).alias("revenue")
    )


def revenue_concentration(history: DataFrame) -> DataFrame:
    """Compute cumulative revenue and share across restaurants, ranked by revenue descending."""
    restaurants = revenue_per_restaurant(history).withColumn("restaurants", F.lit(1))
    sort_order = [F.desc("revenue"), F.asc("restaurant_id")]
    return with_running_totals(
        restaurants, sort_order, ["restaurants", "revenue"]
    ).select(
        "restaurant_id",
        "revenue",
        F.col("running_restaurants").alias("revenue_rank"),
        F.col("running_revenue").alias("cumulative_revenue"),
        F.try_divide("running_revenue", "total_revenue").alias("cumulative_share"),
    )
