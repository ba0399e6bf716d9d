"""Audits of the stored tables: what they lack, where they disagree and what looks wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.arithmetic import sum_or_zero
from tiffin.functions.text import collate_text
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import union_all
from tiffin.schema import CUSTOMERS, RESTAURANTS, Table

# An item price is an outlier if it differs from the restaurant's baseline by more than this factor.
OUTLIER_FACTOR = 3.0

# Minimum number of other orders required to compute a restaurant's baseline price.
_MIN_PEER_ORDERS = 5


def orphan_references(
    orders: DataFrame,
    deliveries: DataFrame,
    customers: DataFrame,
    restaurants: DataFrame,
) -> DataFrame:
    """Find orders and deliveries that the business views drop, one row per missing join match.

    `missing_id` is the unmatched foreign key. A null foreign key never matches.
    """
    child_dfs = {"order": orders, "delivery": deliveries}
    parent_dfs = {"order": orders, "customer": customers, "restaurant": restaurants}

    def build_findings(
        entity: str, missing_entity: str, df: DataFrame, id_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{entity}_without_{missing_entity}' AS finding",
            f"{entity}_id AS record_id",
            f"bigint({id_expr}) AS missing_id",
            "week_number",
        )

    def find_orphans(child: str, parent: str) -> DataFrame:
        join_key = f"{parent}_id"
        parent_keys = parent_dfs[parent].select(join_key)
        orphans = skew_safe_join(
            child_dfs[child],
            parent_keys,
            [join_key],
            "left_anti",
            spread_by=f"{child}_id",
        )
        return build_findings(child, parent, orphans, join_key)

    undelivered = orders.join(
        deliveries.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_all(
        [
            find_orphans("order", "customer"),
            find_orphans("order", "restaurant"),
            build_findings("order", "delivery", undelivered, "NULL"),
            find_orphans("delivery", "order"),
            find_orphans("delivery", "restaurant"),
        ]
    )


def reconcile_history_with_facts(
    history: DataFrame, delivery_orders: DataFrame
) -> DataFrame:
    """Reconcile weekly row counts and revenue between the history and the fact tables.

    Rows are matched by order and delivery id, regardless of week. Both sides are pre-aggregated by
    match key and week so that duplicate ids do not cause partition skew.
    """
    match_keys = ["order_id", "delivery_id"]

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *match_keys,
            "week_number",
            F.lit(1).alias(f"{prefix}_rows"),
            rules.revenue().alias(f"{prefix}_revenue"),
        )

    metrics = ["history_rows", "fact_rows", "history_revenue", "fact_revenue"]
    sum_exprs = [sum_or_zero(metric).alias(metric) for metric in metrics]
    key_window = Window.partitionBy(*match_keys)
    key_totals = (
        union_all(
            [
                select_metrics(history, "history"),
                select_metrics(delivery_orders, "fact"),
            ]
        )
        .groupBy(*match_keys, "week_number")
        .agg(*sum_exprs)
        .withColumns(
            {
                "in_history": F.max("history_rows").over(key_window) > 0,
                "in_facts": F.max("fact_rows").over(key_window) > 0,
            }
        )
    )
    return key_totals.groupBy("week_number").agg(
        *sum_exprs,
        (F.sum("history_revenue") - F.sum("fact_revenue")).alias("revenue_gap"),
        sum_or_zero(F.when(~F.col("in_facts"), F.col("history_rows"))).alias(
            "only_in_history"
        ),
        sum_or_zero(F.when(~F.col("in_history"), F.col("fact_rows"))).alias(
            "only_in_facts"
        ),
    )


def stale_dimension_values(
    history: DataFrame, customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Find values in the insert-only dimensions that differ from the latest history row.

    Examples are outdated e-mail addresses still used for letters and outdated ratings that reports
    still group by. The comparison ignores case and accents. Values are returned as strings.
    """
    dated_history = history.filter("week_number IS NOT NULL")
    return union_all(
        _find_stale_values(table, dated_history, dimension)
        for table, dimension in ((CUSTOMERS, customers), (RESTAURANTS, restaurants))
    )


def _find_stale_values(
    table: Table, history: DataFrame, dimension: DataFrame
) -> DataFrame:
    key, *attributes = table.columns
    sort_key = F.struct(
        "week_number", "order_id", "delivery_id", "restaurant_id", "customer_id"
    )
    latest_records = history.groupBy(key).agg(
        F.max_by(F.struct(*attributes), sort_key).alias("latest"),
        F.max("week_number").alias("week"),
    )
    value_structs = ", ".join(
        f"struct('{column}' AS column_name, try_cast({column} AS string) AS stored_value, "
        f"try_cast(latest.{column} AS string) AS latest_value)"
        for column in attributes
    )
    return (
        dimension.join(latest_records, key)
        .filter(~F.struct(*attributes).eqNullSafe(F.col("latest")))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{key} AS record_id",
            f"inline(array({value_structs}))",
            "week AS latest_week",
        )
        .filter(~collate_text("stored_value").eqNullSafe(collate_text("latest_value")))
    )


def order_cost_outliers(orders: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find orders whose cost is a likely data entry error that would distort revenue reports.

    `finding` is `not_positive`, or `too_high` or `too_low` if the price per item differs from
    `usual_item_price` by more than a factor of `factor`. That baseline is the geometric mean over
    the restaurant's other orders, which is robust to a few very large costs.
    """
    item_price = F.expr(
        "if(order_cost > 0 AND order_items > 0, order_cost / order_items, NULL)"
    )
    priced_orders = orders.withColumn("item_price", item_price)
    price_stats = priced_orders.groupBy("restaurant_id").agg(
        F.sum(F.ln("item_price")).alias("logs"), F.count("item_price").alias("prices")
    )

    peer_count = F.expr("prices - int(item_price IS NOT NULL)")
    baseline_price = F.exp(F.expr("logs - zeroifnull(ln(item_price))") / peer_count)
    price_ratio = F.round(F.col("item_price") / F.col("usual_item_price"), 9)
    finding = (
        F.when(F.col("order_cost") <= 0, "not_positive")
        .when(price_ratio > factor, "too_high")
        .when(price_ratio < round(1 / factor, 9), "too_low")
    )
    return (
        skew_safe_join(
            priced_orders, price_stats, ["restaurant_id"], "left", spread_by="order_id"
        )
        .withColumn(
            "usual_item_price", F.when(peer_count >= _MIN_PEER_ORDERS, baseline_price)
        )
        .select(
            "order_id",
            "restaurant_id",
            "week_number",
            "order_cost",
            "order_items",
            "usual_item_price",
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )
