"""Business rules shared by all reports, as native expressions over the model's column names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of `delivery_status`.
ON_TIME, LATE, EARLY, CANCELLED = 1, 2, 3, 4

# An employee with more deliveries than this in one week is considered overworked.
WEEKLY_LOAD_LIMIT = 150

# Cancellation rate at or above which a city is flagged.
CANCELLATION_ALERT_RATE = 0.1

# Mean star rating thresholds: a customer is dissatisfied at or below the first, and satisfied
# above the second.
DISSATISFIED_RATING, SATISFIED_RATING = 3, 3.5


@dataclass(frozen=True)
class SqlRule:
    """A rule defined once in SQL to keep DataFrame code and published SQL functions consistent."""

    name: str
    parameters: tuple[str, ...]
    returns: str
    body: str


REVENUE_RULE = SqlRule(
    name="delivery_revenue",
    parameters=("order_cost", "discount", "delivery_status"),
    returns="bigint",
    body=f"""CASE
        WHEN delivery_status IN ({ON_TIME}, {LATE}, {EARLY}) THEN bigint(order_cost) - discount
        WHEN delivery_status = {CANCELLED} THEN 0
    END""",
)

# Maps delivery status codes to their report labels.
STATUS_RULE = SqlRule(
    name="status_description",
    parameters=("delivery_status",),
    returns="string",
    body=f"""CASE delivery_status
        WHEN {ON_TIME} THEN 'On-time Delivery'
        WHEN {LATE} THEN 'Late Delivery'
        WHEN {EARLY} THEN 'Early Delivery'
        WHEN {CANCELLED} THEN 'Order Cancelled'
    END""",
)

# Cost buckets and their upper bounds, in currency units before discount.
COST_RULE = SqlRule(
    name="cost_bucket",
    parameters=("order_cost",),
    returns="string",
    body="""CASE
        WHEN order_cost <= 70 THEN 'Low'
        WHEN order_cost <= 120 THEN 'Medium'
        WHEN order_cost > 120 THEN 'High'
    END""",
)

PUBLISHED_RULES = (REVENUE_RULE, STATUS_RULE, COST_RULE)


def revenue() -> Column:
    """Return cost minus discount (may be negative) if delivered, 0 if cancelled, otherwise null."""
    return F.expr(REVENUE_RULE.body)


def status_description() -> Column:
    """Return the delivery status label, or null for an unknown status."""
    return F.expr(STATUS_RULE.body)


def cost_bucket() -> Column:
    """Return the order's cost bucket before discount, or null if the cost is null."""
    return F.expr(COST_RULE.body)


def discount_bucket() -> Column:
    """Return the discount bucket, or null below 15. The labels' mixed case is intentional."""
    discount = F.col("discount")
    return (
        F.when(discount.between(15, 18), "LOW")
        .when(discount.between(19, 21), "Medium")
        .when(discount >= 22, "HIGH")
    )


def star_bucket() -> Column:
    """Return the bucket for a customer's star rating, or null outside 1 to 5."""
    rating = F.col("star_rating")
    return (
        F.when(rating.isin(1, 2), "LOW")
        .when(rating.isin(3, 4), "MEDIUM")
        .when(rating == 5, "HIGH")
    )


def restaurant_tier() -> Column:
    """Return the restaurant's rating tier, or null for ratings above 5."""
    rating = F.col("restaurant_rating")
    return (
        F.when(rating <= 3, "low").when(rating < 4, "medium").when(rating <= 5, "high")
    )


def has_status(status: int) -> Column:
    return F.col("delivery_status") == status


def is_cancelled() -> Column:
    return has_status(CANCELLED)


def has_known_status() -> Column:
    return F.col("delivery_status").between(ON_TIME, CANCELLED)


def has_valid_star_rating() -> Column:
    return F.col("star_rating").between(1, 5)
