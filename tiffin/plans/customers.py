"""Customer satisfaction, cancellations and the effect of discounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import (
    percentage,
    ratio,
    rounded_mean,
    sum_or_zero,
    multiply_exact,
)
from tiffin.functions.constraints import all_not_null
from tiffin.operators.changes import build_version_history
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import last_week
from tiffin.plans.retention import collect_active_weeks
from tiffin.plans.views import with_outcomes


def _aggregate_by_customer(delivery_orders: DataFrame) -> DataFrame:
    return delivery_orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.count_if(rules.is_cancelled()).alias("cancellations"),
        F.sum("star_rating").alias("stars"),
        F.count("star_rating").alias("ratings"),
    )


def _avg_rating_at_most(threshold: float) -> Column:
    """Check whether the unrounded mean rating is at most `threshold`; null without ratings."""
    return F.col("stars") <= multiply_exact("ratings", threshold)


def customer_cancellation_rate(delivery_orders: DataFrame) -> DataFrame:
    """Return each customer's delivery cancellation rate as a whole percentage, highest first."""
    rate = percentage("cancellations", "total_orders", places=0).alias(
        "cancellation_rate_percent"
    )
    return (
        _aggregate_by_customer(delivery_orders)
        .select("customer_id", "total_orders", "cancellations", rate)
        .orderBy(F.desc("cancellation_rate_percent"), "customer_id")
    )


def customer_avg_rating(delivery_orders: DataFrame) -> DataFrame:
    """Return the mean star rating given by each customer, highest first."""
    return (
        delivery_orders.groupBy("customer_id")
        .agg(rounded_mean("star_rating").alias("avg_rating"))
        .orderBy(F.desc("avg_rating"), "customer_id")
    )


def dissatisfied_customers(
    delivery_orders: DataFrame, max_rating: float = rules.DISSATISFIED_RATING
) -> DataFrame:
    """Return customers whose mean star rating is at most `max_rating`."""
    return (
        _aggregate_by_customer(delivery_orders)
        .filter(_avg_rating_at_most(max_rating))
        .select("customer_id", ratio("stars", "ratings").alias("avg_rating"))
    )


def customer_experience_shares(delivery_orders: DataFrame) -> DataFrame:
    """Return counts and percentages of cancelling, satisfied and dissatisfied customers.

    The satisfaction percentages only include customers with at least one rating.
    """
    counts = _aggregate_by_customer(
        delivery_orders.filter(all_not_null("customer_id"))
    ).agg(
        F.count("*").alias("customer_count"),
        F.count_if(F.col("cancellations") > 0).alias("cancelling_customers"),
        F.count_if(F.col("ratings") > 0).alias("rated_customers"),
        F.count_if(~_avg_rating_at_most(rules.SATISFIED_RATING)).alias(
            "satisfied_customers"
        ),
        F.count_if(_avg_rating_at_most(rules.DISSATISFIED_RATING)).alias(
            "dissatisfied_customers"
        ),
    )

    def compute_percent(numerator: str, denominator: str) -> Column:
        return F.try_divide(F.col(numerator) * 100, denominator)

    return counts.withColumns(
        {
            "cancelling_pct": compute_percent("cancelling_customers", "customer_count"),
            "satisfied_pct": compute_percent("satisfied_customers", "rated_customers"),
            "dissatisfied_pct": compute_percent(
                "dissatisfied_customers", "rated_customers"
            ),
        }
    )


def customer_version_history(history: DataFrame) -> DataFrame:
    """Track the name, e-mail address and country changes that the insert-only dimension omits."""
    return build_version_history(
        history, "customer_id", ["customer_name", "email_address", "country_cd"]
    )


def discount_vs_rating(delivery_orders: DataFrame, bucket: str = "HIGH") -> DataFrame:
    """Return the star rating distribution for the deliveries in one discount bucket.

    Deliveries without a valid rating form a row with `cnt` 0 but count in every row's denominator,
    so the ratios sum to the share of deliveries with a valid rating.
    """
    rating_counts = (
        delivery_orders.select(
            rules.discount_bucket().alias("discount_bucket"),
            rules.star_bucket().alias("rating_bucket"),
        )
        .filter(F.col("discount_bucket") == bucket)
        .groupBy("discount_bucket", "rating_bucket")
        .agg(F.count("rating_bucket").alias("cnt"), F.count("*").alias("deliveries"))
    )
    total_deliveries = F.sum("deliveries").over(Window.partitionBy("discount_bucket"))
    return rating_counts.withColumn("ratio", ratio("cnt", total_deliveries)).drop(
        "deliveries"
    )


def discount_effectiveness(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate revenue, ratings, cancellations and repeat orders by discount and cost bucket.

    `reorder_rate` is the share of deliveries whose customer orders in the following week. The
    latest week has no following week yet and is excluded from that rate.
    """
    week = F.col("week_number")
    reordered = F.when(week < last_week(orders), F.array_contains("weeks", week + 1))
    enriched_orders = skew_safe_join(
        orders,
        collect_active_weeks(orders),
        ["customer_id"],
        "left",
        spread_by="order_id",
    )
    return (
        with_outcomes(
            enriched_orders.withColumn("reordered", reordered.cast("int")), deliveries
        )
        .groupBy(
            rules.discount_bucket().alias("discount_bucket"),
            rules.cost_bucket().alias("cost_bucket"),
        )
        .agg(
            F.count("*").alias("delivery_count"),
            sum_or_zero(rules.revenue()).alias("revenue"),
            F.avg("star_rating").alias("avg_rating"),
            (F.count_if(rules.is_cancelled()) / F.count("*")).alias(
                "cancellation_rate"
            ),
            F.avg("reordered").alias("reorder_rate"),
        )
    )
