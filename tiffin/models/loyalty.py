"""Customer churn and value prediction.

Both models compute customer features as of a cutoff week and predict `horizon` weeks ahead. They
are trained on a snapshot from `horizon` weeks earlier, so the prediction window does not leak into
the features or labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import sum_or_zero
from tiffin.models.regression import fit_poisson_regression, fit_logistic_regression
from tiffin.operators.rows import last_week
from tiffin.sources.scratch import materialize

# Weeks added to the order rate's denominator, so a single order does not imply a high rate.
_RATE_PRIOR_WEEKS = 3

# Weekly exponential decay factor for a customer's recent order rate.
_RECENCY_DECAY = 0.8

# Order pseudo-count that smooths a customer's revenue per order towards the global average.
_VALUE_PRIOR_ORDERS = 5


def customer_churn_model(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Predict `churn_risk`, each customer's probability of not ordering in the last `horizon` weeks.

    `churned` is the actual outcome, so the result also serves as a backtest.
    """
    dated_history = history.filter("week_number IS NOT NULL")
    cutoff = last_week(dated_history) - horizon
    examples = _build_training_examples(dated_history, cutoff, horizon).selectExpr(
        "*", "int(churned) AS positives", "int(NOT churned) AS negatives"
    )
    risk = fit_logistic_regression(examples, _activity_features()).alias("churn_risk")
    return _summarise_customers_as_of(dated_history, cutoff).select(
        "customer_id", "order_count", "last_week", "churned", risk
    )


def customer_value_forecast(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast `expected_orders` and `expected_revenue` per customer for the next `horizon` weeks.

    This estimates the value of retaining a customer. Cancelled orders count as zero-revenue
    orders, so frequent cancellations lower a customer's value.
    """
    dated_history = history.filter("week_number IS NOT NULL")
    cutoff = last_week(dated_history)
    examples = _build_training_examples(
        dated_history, cutoff, horizon
    ).withColumnRenamed("later_orders", "events")
    expected_orders = fit_poisson_regression(examples, _activity_features())

    customers = materialize(_summarise_customers_as_of(dated_history, cutoff))
    avg_order_value = customers.agg(F.sum("revenue") / F.sum("order_count")).scalar()
    revenue_per_order = (F.col("revenue") + avg_order_value * _VALUE_PRIOR_ORDERS) / (
        F.col("order_count") + _VALUE_PRIOR_ORDERS
    )
    return customers.select(
        "customer_id",
        "order_count",
        "revenue",
        "last_week",
        expected_orders.alias("expected_orders"),
        (expected_orders * revenue_per_order).alias("expected_revenue"),
    )


def _activity_features() -> list[Column]:
    active_span = F.col("active_span")
    inactive_weeks = F.col("silent_weeks")
    effective_weeks = (1 - F.pow(_RECENCY_DECAY, active_span + inactive_weeks + 1)) / (
        1 - _RECENCY_DECAY
    )
    return [
        F.log((F.col("recent_orders") + 0.5) / (effective_weeks + 1)),
        F.log1p(inactive_weeks),
        # Expected orders over the inactive period at the customer's historical order rate.
        F.log1p(
            F.col("order_count") / (active_span + _RATE_PRIOR_WEEKS) * inactive_weeks
        ),
    ]


def _build_training_examples(
    history: DataFrame, cutoff: int, horizon: int
) -> DataFrame:
    return _summarise_customers_as_of(
        history.filter(F.col("week_number") <= cutoff), cutoff - horizon
    )


def _summarise_customers_as_of(history: DataFrame, cutoff: int) -> DataFrame:
    """Aggregate activity to date and later outcomes for each customer seen by the cutoff week."""
    is_observed = F.col("week_number") <= cutoff
    orders = history.groupBy("customer_id", "order_id").agg(
        F.min("week_number").alias("first_seen"),
        F.max(F.when(is_observed, F.col("week_number"))).alias("last_seen"),
        F.sum(F.when(is_observed, rules.revenue())).alias("revenue"),
        F.every(is_observed).alias("is_past"),
    )
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count("last_seen").alias("order_count"),
            sum_or_zero("revenue").alias("revenue"),
            F.max("last_seen").alias("last_week"),
            F.expr("bigint(max(last_seen)) - min(first_seen) AS active_span"),
            F.expr(f"{cutoff} - bigint(max(last_seen)) AS silent_weeks"),
            F.expr(
                f"sum(pow({_RECENCY_DECAY}, {cutoff} - bigint(last_seen))) AS recent_orders"
            ),
            F.every("is_past").alias("churned"),
            F.count_if(F.isnull("last_seen")).alias("later_orders"),
        )
        .filter("last_week IS NOT NULL")
    )
