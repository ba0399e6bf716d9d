"""Customer retention reports. Cancelled orders count as activity.

Orders are aggregated to a set of active weeks per customer. The size of that set is bounded by
the number of weeks regardless of order volume, as are the weekly aggregates used by the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import sum_or_zero
from tiffin.functions.constraints import all_not_null
from tiffin.operators.running import count_smaller
from tiffin.sources.scratch import materialize

SCORE_LEVELS = 5


def collect_active_weeks(orders: DataFrame) -> DataFrame:
    """Collect each customer's distinct order weeks into a sorted `weeks` array."""
    return (
        orders.filter(all_not_null("customer_id", "week_number"))
        .select("customer_id", "week_number")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("week_number")).alias("weeks"))
    )


def _count_activity_transitions(orders: DataFrame) -> DataFrame:
    """Count active customers by week and by their previous active week (`last_active`)."""
    return (
        collect_active_weeks(orders)
        .select("weeks", F.posexplode("weeks").alias("position", "week_number"))
        .groupBy(
            "week_number", F.get("weeks", F.col("position") - 1).alias("last_active")
        )
        .count()
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first order week.

    A week with orders only from other cohorts still gets a row, with retention 0.
    """
    active_counts = (
        collect_active_weeks(orders)
        .select(
            F.array_min("weeks").alias("cohort_week"),
            F.explode("weeks").alias("week_number"),
        )
        .groupBy("cohort_week", "week_number")
        .count()
    )
    cohorts = (
        active_counts.withColumn(
            "calendar", F.collect_set("week_number").over(Window.partitionBy())
        )
        .groupBy("cohort_week")
        .agg(
            F.first("calendar").alias("calendar"),
            F.map_from_entries(F.collect_list(F.struct("week_number", "count"))).alias(
                "active"
            ),
        )
    )
    return (
        cohorts.select(
            "cohort_week", "active", F.explode("calendar").alias("week_number")
        )
        .filter(F.col("week_number") >= F.col("cohort_week"))
        .select(
            "cohort_week",
            "week_number",
            F.try_element_at("active", "cohort_week").alias("cohort_size"),
            F.zeroifnull(F.try_element_at("active", "week_number")).alias(
                "active_customers"
            ),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def weekly_customer_flows(orders: DataFrame) -> DataFrame:
    """Count each week's active customers (new, retained or returning) and lapsed customers.

    Retained and lapsed customers were active in the previous week present in the data.
    """
    week_window = Window.orderBy(F.col("week_number").cast("bigint"))
    previous_week = F.max("week_number").over(
        week_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    last_active = F.col("last_active")
    customer_count = F.col("count")
    segments = {
        "new_customers": last_active.isNull(),
        "retained_customers": last_active == F.col("previous_week"),
        "returning_customers": last_active < F.col("previous_week"),
    }
    weekly_counts = (
        _count_activity_transitions(orders)
        .withColumn("previous_week", previous_week)
        .groupBy("week_number")
        .agg(
            F.sum(customer_count).alias("active_customers"),
            *(
                sum_or_zero(F.when(cond, customer_count)).alias(name)
                for name, cond in segments.items()
            ),
        )
    )
    prev_active = F.lag("active_customers", default=0).over(
        Window.orderBy("week_number")
    )
    return weekly_counts.withColumn(
        "lapsed_customers", prev_active - F.col("retained_customers")
    )


def rolling_active_customers(orders: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute the exact distinct customer count over a rolling window of `weeks` weeks.

    `stickiness` is the share of those customers who ordered in the window's last week. Distinct
    counts are not additive across weeks, so each customer is counted only in their first active
    week of each window.
    """
    windowed_activity = _count_activity_transitions(orders).selectExpr(
        "week_number AS visited",
        "last_active",
        "count",
        f"explode(sequence(bigint(week_number), bigint(week_number) + {weeks - 1})) AS span_end",
    )
    is_first_in_window = f"last_active IS NULL OR last_active <= span_end - {weeks}"
    return (
        windowed_activity.groupBy("span_end")
        .agg(
            F.expr("sum(count) FILTER (WHERE visited = span_end) AS active_customers"),
            F.expr(
                f"sum(count) FILTER (WHERE {is_first_in_window}) AS rolling_customers"
            ),
        )
        .filter("active_customers > 0")
        .selectExpr(
            "int(span_end) AS week_number",
            "active_customers",
            "rolling_customers",
            "active_customers / rolling_customers AS stickiness",
        )
    )


def reorder_survival(history: DataFrame) -> DataFrame:
    """Estimate time to reorder after a week with a `cancelled`, `late` or `smooth` experience.

    Each customer-week is labelled with its worst outcome. `still_away` is the Kaplan-Meier
    estimate of the share that has not reordered after `weeks_away` weeks. Customers who have not
    yet returned are right-censored at the latest week, so recent weeks do not look like churn.
    """
    customer_weeks = (
        history.filter("week_number IS NOT NULL")
        .groupBy("customer_id", F.col("week_number").cast("bigint").alias("week"))
        .agg(
            F.when(F.bool_or(rules.is_cancelled()), "cancelled")
            .when(F.bool_or(rules.has_status(rules.LATE)), "late")
            .otherwise("smooth")
            .alias("experience")
        )
    )
    next_active_week = F.lead("week").over(
        Window.partitionBy("customer_id").orderBy("week")
    )
    observation_end = F.coalesce("next_visit", F.max("week").over(Window.partitionBy()))
    duration_counts = (
        customer_weeks.withColumn("next_visit", next_active_week)
        .groupBy("experience", "week", "next_visit")
        .count()
        .withColumn("weeks_away", observation_end - F.col("week"))
        .filter("weeks_away > 0")
        .groupBy("experience", "weeks_away")
        .agg(
            F.sum("count").alias("ended"),
            F.expr("sum(if(next_visit IS NULL, 0, count)) AS returned"),
        )
    )
    window = Window.partitionBy("experience")
    conditional_survival = F.expr("1 - returned / at_risk")
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(F.desc("weeks_away")))
        )
        .withColumn(
            "still_away",
            F.product(conditional_survival).over(window.orderBy("weeks_away")),
        )
        .select("experience", "weeks_away", "at_risk", "returned", "still_away")
    )


def customer_rfm_scores(history: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and revenue from 1 (bottom quintile) to 5.

    Scores are based on the number of customers ranked strictly lower, so ties get equal scores.
    """
    customers = materialize(
        history.filter(all_not_null("week_number"))
        .groupBy("customer_id")
        .agg(
            F.max("week_number").cast("bigint").alias("last_week"),
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero(rules.revenue()).alias("revenue"),
        )
    )
    measures = {"r_score": "last_week", "f_score": "order_count", "m_score": "revenue"}
    thresholds = _compute_score_thresholds(customers, list(measures.values()))
    scores = []
    for name, measure in measures.items():
        score = F.lit(1)
        for level, threshold in sorted(thresholds[measure].items()):
            score = F.when(F.col(measure) >= threshold, level).otherwise(score)
        scores.append(score.alias(name))
    latest_week = customers.agg(F.max("last_week")).scalar()
    recency = (latest_week - F.col("last_week")).alias("recency_weeks")
    return customers.select("customer_id", recency, "order_count", "revenue", *scores)


def _compute_score_thresholds(
    customers: DataFrame, measures: list[str]
) -> dict[str, dict[int, int]]:
    """Return the exact minimum value for each score, collecting at most five rows per measure."""
    unpivoted = customers.unpivot([], measures, "measure", "value")
    level = F.expr(f"int(1 + {SCORE_LEVELS} * smaller div group_rows)")
    minimums = (
        count_smaller(unpivoted, "value", ["measure"])
        .groupBy("measure", level)
        .min("value")
    )
    thresholds: dict[str, dict[int, int]] = {measure: {} for measure in measures}
    for measure, score, value in minimums.collect():
        thresholds[measure][score] = value
    return thresholds
