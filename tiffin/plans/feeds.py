"""Data quality, drift and restatement reports for pending feed batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import percentage, sum_or_zero
from tiffin.functions.constraints import has_null_key
from tiffin.operators.id_ranges import filter_by_id_ranges
from tiffin.operators.rows import first_per_key, union_all
from tiffin.schema import HISTORY, RECORD_TYPES, FEED_ORDER_COLUMNS

# Conventional population stability index (PSI) threshold for flagging distribution drift.
DRIFT_THRESHOLD = 0.1


def feed_quality_profile(feed: DataFrame) -> DataFrame:
    """Return exact row, null, distinct and unexpected value counts per batch and column.

    Unexpected values are a week other than the batch's, an unknown status, a star rating outside
    1 to 5 and a restaurant rating above 5. All columns are profiled in one pass.
    """
    violations = {
        "week_number": F.col("week_number") != F.col("file_week"),
        "delivery_status": ~rules.has_known_status(),
        "star_rating": ~rules.has_valid_star_rating(),
        "restaurant_rating": F.col("restaurant_rating") > 5,
    }
    columns = list(RECORD_TYPES)
    position = F.col("position")
    is_unexpected = F.lit(False)
    for column, check in violations.items():
        is_unexpected = F.when(position == columns.index(column), check).otherwise(
            is_unexpected
        )

    str_values = F.expr(
        f"array({', '.join(f'string({column})' for column in columns)})"
    )
    value_counts = (
        feed.select(
            "file_week",
            *violations,
            F.posexplode(str_values).alias("position", "value"),
        )
        .groupBy("file_week", "position", "value")
        .agg(F.count("*").alias("lines"), F.count_if(is_unexpected).alias("unexpected"))
    )
    profile = value_counts.groupBy("file_week", "position").agg(
        F.get(F.lit(columns), position).alias("column_name"),
        F.sum("lines").alias("row_count"),
        sum_or_zero(F.when(F.isnull("value"), F.col("lines"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum("unexpected").alias("unexpected_count"),
    )
    return profile.drop("position")


def feed_drift(
    feed: DataFrame, history: DataFrame, limit: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Measure each batch's drift from the history in status, star rating, cost, discount and tier.

    A batch can pass every key and type check and still be wrong, for instance if the upstream
    system swaps two codes or changes a unit. `stability_index` is the population stability index
    over the measure's categories, with nulls counted as "none". Additive smoothing of 0.5 is
    applied to every category present on either side to keep the index finite.
    """
    measures = {
        "delivery_status": rules.status_description(),
        "star_rating": rules.star_bucket(),
        "order_cost": rules.cost_bucket(),
        "discount": rules.discount_bucket(),
        "restaurant_rating": rules.restaurant_tier(),
    }

    def build_histograms(df: DataFrame, name: str, *group_columns: str) -> DataFrame:
        categories = [
            F.ifnull(rule, F.lit("none")).alias(m) for m, rule in measures.items()
        ]
        return (
            df.groupBy(*group_columns, *categories)
            .count()
            .unpivot([*group_columns, "count"], list(measures), "measure", "category")
            .groupBy(*group_columns, "measure", "category")
            .agg(F.sum("count").alias("count"))
            .groupBy(*group_columns, "measure")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias(
                    name
                ),
                F.sum("count").alias(f"{name}_lines"),
            )
        )

    def smoothed_share(count: Column, total_column: str) -> Column:
        num_categories = F.size(F.array_union(F.map_keys("batch"), F.map_keys("past")))
        return (F.zeroifnull(count) + 0.5) / (
            F.col(total_column) + num_categories * 0.5
        )

    def psi_term(_: Column, batch_count: Column, history_count: Column) -> Column:
        actual = smoothed_share(batch_count, "batch_lines")
        expected = smoothed_share(history_count, "past_lines")
        return (actual - expected) * F.log(actual / expected)

    psi_terms = F.map_values(F.map_zip_with("batch", "past", psi_term))
    psi = F.reduce(psi_terms, F.lit(0.0), lambda acc, x: acc + x)
    return (
        build_histograms(feed, "batch", "file_week")
        .join(build_histograms(history, "past"), "measure")
        .select("file_week", "measure", "batch_lines", psi.alias("stability_index"))
        .withColumn("has_drifted", F.col("stability_index") >= limit)
    )


def revenue_restatements(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compute how each batch's late-arriving records will restate reported weekly revenue.

    Only the first record per key counts, and only if the key is not already in the history.
    `revenue_before` is the week's revenue from the history and all earlier batches.
    """
    key = list(HISTORY.key)
    revenue_columns = ["week_number", rules.revenue().alias("revenue")]
    incoming = feed.filter(~has_null_key(HISTORY)).select(
        *key, *FEED_ORDER_COLUMNS, *revenue_columns
    )
    existing = filter_by_id_ranges(history, incoming, HISTORY.id_column)
    new_records = first_per_key(incoming, key, FEED_ORDER_COLUMNS).join(
        existing, key, "left_anti"
    )

    # History rows have a null `file_week`, so they sort before every batch.
    running_total = F.sum("late_revenue").over(
        Window.partitionBy("week_number").orderBy("file_week")
    )
    return (
        union_all([new_records, history.select(*revenue_columns)])
        .groupBy("file_week", "week_number")
        .agg(
            F.count("*").alias("late_deliveries"),
            sum_or_zero("revenue").alias("late_revenue"),
        )
        .withColumn("revenue_before", running_total - F.col("late_revenue"))
        .withColumn("restated_pct", percentage("late_revenue", "revenue_before"))
        .filter("week_number < file_week")
    )
