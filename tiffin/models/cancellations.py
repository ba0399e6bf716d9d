"""Order cancellation risk prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import sum_or_zero
from tiffin.functions.text import collate_text
from tiffin.models.regression import fit_logistic_regression
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import last_week
from tiffin.schema import HISTORY
from tiffin.sources.scratch import materialize

# Cancellation pseudo-counts that smooth the customer and city encodings towards the global rate.
_CUSTOMER_PRIOR, _CITY_PRIOR = 0.5, 3.0


def cancellation_risk_model(history: DataFrame, scored_weeks: int = 2) -> DataFrame:
    """Predict cancellation `risk` for deliveries with a known status in the last `scored_weeks`.

    The features are the order's cost bucket and target encodings of its customer and city over
    the training weeks. A training row's own week is excluded from its encodings to avoid target
    leakage. `cancelled` is the actual outcome, which is held out from training, so the result
    also serves as a backtest.
    """
    deliveries = history.filter(
        rules.has_known_status() & F.col("week_number").isNotNull()
    ).select(
        *HISTORY.key,
        "week_number",
        # Wrap the join key in a struct so that null cities also match.
        F.struct("city_name").alias("city"),
        rules.cost_bucket().alias("cost_bucket"),
        rules.is_cancelled().alias("cancelled"),
    )
    is_train = F.col("week_number") <= last_week(deliveries) - scored_weeks

    # The scored weeks are grouped too, but their outcomes are excluded from the counts.
    group_cols = ["customer_id", "city", "week_number", "cost_bucket"]
    counts = materialize(
        deliveries.groupBy(*group_cols).agg(
            F.count_if(is_train & F.col("cancelled")).alias("positives"),
            F.count_if(is_train & ~F.col("cancelled")).alias("negatives"),
        )
    )
    positives, negatives = counts.agg(
        sum_or_zero("positives"), sum_or_zero("negatives")
    ).first()
    base_rate = positives / max(positives + negatives, 1)
    customers = _target_encode(
        counts, "customer_id", F.col("customer_id"), base_rate, _CUSTOMER_PRIOR
    )
    cities = _target_encode(
        counts, "city", collate_text("city.city_name"), base_rate, _CITY_PRIOR
    )

    def with_encodings(df: DataFrame) -> DataFrame:
        joined = skew_safe_join(df, customers, ["customer_id", "week_number"])
        return skew_safe_join(joined, cities, ["city", "week_number"], like=df)

    features = [
        F.col("customer_id_record"),
        F.col("city_record"),
        *(F.col("cost_bucket").eqNullSafe(bucket) for bucket in ("Medium", "High")),
    ]
    risk = fit_logistic_regression(with_encodings(counts.filter(is_train)), features)
    return with_encodings(deliveries.filter(~is_train)).select(
        *HISTORY.key, "week_number", "cancelled", risk.alias("risk")
    )


def _target_encode(
    counts: DataFrame, key: str, partition_key: Column, base_rate: float, prior: float
) -> DataFrame:
    """Compute the smoothed log(observed / expected cancellations) per key, leaving each week out."""
    weekly = counts.groupBy(key, "week_number").agg(
        F.sum("positives").alias("observed"),
        F.sum(F.col("positives") + F.col("negatives")).alias("deliveries"),
    )
    all_weeks = Window.partitionBy(partition_key)
    same_week = all_weeks.orderBy("week_number").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    observed, deliveries = (
        F.sum(count_col).over(all_weeks) - F.sum(count_col).over(same_week)
        for count_col in ("observed", "deliveries")
    )
    encoding = F.log((observed + prior) / (deliveries * base_rate + prior))
    return materialize(
        weekly.select(key, "week_number", encoding.alias(f"{key}_record"))
    )
