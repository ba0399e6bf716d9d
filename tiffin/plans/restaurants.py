"""Restaurant and cuisine reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import ratio, sum_or_zero
from tiffin.functions.constraints import all_not_null
from tiffin.functions.text import split_comma_list
from tiffin.operators.changes import build_version_history
from tiffin.operators.joins import join_null_safe, skew_safe_join
from tiffin.operators.spellings import standardise_spelling, aggregate_by_name
from tiffin.plans.revenue import revenue_per_restaurant
from tiffin.plans.views import get_restaurant_cities


def count_cancellations_by_restaurant(
    deliveries: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return restaurants with their total (`deliveries`) and `cancelled` delivery counts.

    Aggregating to one row per restaurant before the join avoids skew from busy restaurants.
    """
    counts = deliveries.groupBy("restaurant_id").agg(
        F.count("*").alias("deliveries"),
        F.count_if(rules.is_cancelled()).alias("cancelled"),
    )
    return counts.join(restaurants, "restaurant_id")


def restaurant_revenue(history: DataFrame) -> DataFrame:
    """Return revenue per restaurant id and name, sorted by revenue descending."""
    totals = aggregate_by_name(
        history,
        "restaurant_name",
        within=["restaurant_id"],
        revenue=F.sum(rules.revenue()),
    )
    return totals.orderBy(F.desc("revenue"), "restaurant_id", "restaurant_name")


def cancellation_by_restaurant_rating(
    deliveries: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Compute the delivery cancellation rate for each restaurant rating tier."""
    return (
        count_cancellations_by_restaurant(deliveries, restaurants)
        .groupBy(rules.restaurant_tier().alias("rating_bucket"))
        .agg(
            F.sum("deliveries").alias("all_orders"),
            F.sum("cancelled").alias("cancellations"),
        )
        .withColumn("rate_of_cancellation", ratio("cancellations", "all_orders"))
    )


def top_restaurants_per_city(
    history: DataFrame, restaurants: DataFrame, top: int = 3
) -> DataFrame:
    """Return each city's `top` restaurants by revenue, with their share of city revenue.

    City totals are aggregated separately so that the window is a pure rank filter. Spark can
    then keep only `top` rows per city in each task before the shuffle.
    """
    revenue_with_city = revenue_per_restaurant(history).join(
        get_restaurant_cities(restaurants, "restaurant_name"), "restaurant_id"
    )
    rank_window = Window.partitionBy("city_name").orderBy(
        F.desc("revenue"), "restaurant_id"
    )
    ranked = revenue_with_city.withColumn("city_rank", F.row_number().over(rank_window))
    city_totals = revenue_with_city.groupBy("city_name").agg(
        F.sum("revenue").alias("city_revenue")
    )
    return join_null_safe(
        ranked.filter(F.col("city_rank") <= top), city_totals, ["city_name"]
    ).select(
        "city_name",
        "city_rank",
        "restaurant_id",
        "restaurant_name",
        "revenue",
        F.try_divide("revenue", "city_revenue").alias("city_share"),
    )


def cuisine_weekly_demand(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate order count, distinct customers and order value by cuisine and week.

    An order counts in full for each distinct cuisine of its restaurant, and under a null cuisine
    if the restaurant lists none.
    """
    exploded_cuisines = restaurants.select(
        "restaurant_id", F.explode_outer(split_comma_list("cuisines")).alias("cuisine")
    )
    restaurant_cuisines = (
        standardise_spelling(exploded_cuisines, "cuisine")
        .groupBy("restaurant_id")
        .agg(F.collect_set("cuisine").alias("cuisines"))
    )
    return (
        skew_safe_join(
            orders, restaurant_cuisines, ["restaurant_id"], spread_by="order_id"
        )
        .withColumn("cuisine", F.explode_outer("cuisines"))
        .groupBy("cuisine", "week_number")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_or_zero("order_cost").alias("order_value"),
        )
    )


def restaurant_version_history(history: DataFrame) -> DataFrame:
    """Track name, address, cuisine and rating changes not captured by the insert-only dimension."""
    attributes = ["restaurant_name", "address", "cuisines", "restaurant_rating"]
    return build_version_history(history, "restaurant_id", attributes)


def restaurant_switching(orders: DataFrame) -> DataFrame:
    """Count customer retentions, losses and gains per restaurant, and find its main competitor.

    A customer's weekly favourite is the restaurant they order from most, with ties broken by the
    lowest id. Between one active week and the customer's next, the favourite is either unchanged
    (`kept`) or counts as `lost` for one restaurant and `won` for another. `main_rival_id` is the
    restaurant that customers switched to most often.
    """
    customer_week_keys = ["customer_id", "week_number"]
    favourites = (
        orders.filter(all_not_null(*customer_week_keys, "restaurant_id"))
        .groupBy(*customer_week_keys, "restaurant_id")
        .count()
        .groupBy(*customer_week_keys)
        .agg(F.expr("min_by(restaurant_id, struct(-count, restaurant_id)) AS before"))
    )
    next_favourite = F.lead("before").over(
        Window.partitionBy("customer_id").orderBy("week_number")
    )
    transitions = (
        favourites.withColumn("after", next_favourite)
        .filter("after IS NOT NULL")
        .groupBy("before", "after")
        .count()
        .withColumn(
            "restaurant_id", F.explode(F.array_distinct(F.array("before", "after")))
        )
    )
    lost_count = F.expr("if(after != restaurant_id, count, NULL)")
    rival_sort_key = F.when(lost_count.isNotNull(), F.struct(-lost_count, "after"))
    return transitions.groupBy("restaurant_id").agg(
        sum_or_zero(F.expr("if(before = after, count, NULL)")).alias("kept"),
        sum_or_zero(lost_count).alias("lost"),
        sum_or_zero(F.expr("if(before != restaurant_id, count, NULL)")).alias("won"),
        F.min_by("after", rival_sort_key).alias("main_rival_id"),
        F.zeroifnull(F.max(lost_count)).alias("lost_to_main_rival"),
    )
