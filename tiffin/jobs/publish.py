"""Jobs that publish the SQL layer, the report pack and the city monitor for analysts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.rules import PUBLISHED_RULES
from tiffin.functions.text import NAME_COLLATION
from tiffin.operators.joins import find_hot_keys, get_salt_count
from tiffin.operators.rows import count_rows, create_small_dataframe
from tiffin.plans import (
    customers,
    executive,
    operations,
    places,
    restaurants,
    revenue,
    views,
    workforce,
)
from tiffin.schema import ddl
from tiffin.session import run_concurrently
from tiffin.sources.files import materialize_parquet
from tiffin.sources.scratch import Scratch
from tiffin.sources.tables import Tables
from tiffin.sources.versions import VersionedFolder
from tiffin.sources.warehouse import DATABASE_PLACEHOLDER, Warehouse

_MANIFEST_SCHEMA = (
    "report_number int, report_name string, row_count bigint, column_count int"
)


def publish_sql_layer(warehouse: Warehouse, city: str = views.DEFAULT_CITY) -> None:
    """Create or replace the five business views and the three rule functions in the warehouse.

    The definitions persist across sessions. The views are not materialized, so they reflect later
    loads. They salt the keys that are hot at publish time; salting only affects performance, so
    results stay correct if the skew changes. The functions are SQL UDFs, which Spark inlines into
    the calling query. `city` sets the filter for the `city_orders` view.
    """

    def build_view_ddl(view: views.View) -> str:
        hot_keys = find_hot_keys(warehouse.read(view.facts), view.parent.key)
        query = view.sql(
            DATABASE_PLACEHOLDER, hot_keys, get_salt_count(warehouse.spark)
        )
        if view is views.CITY_ORDERS:
            query += f" WHERE p.city_name COLLATE {NAME_COLLATION} = :city"
        return f"CREATE OR REPLACE VIEW {DATABASE_PLACEHOLDER}.{view.name} AS {query}"

    statements = run_concurrently(warehouse.spark, build_view_ddl, views.BUSINESS_VIEWS)
    statements += (
        f"CREATE OR REPLACE FUNCTION {DATABASE_PLACEHOLDER}.{rule.name}({ddl(rule.parameters)}) "
        f"RETURNS {rule.returns} RETURN {rule.body}"
        for rule in PUBLISHED_RULES
    )
    warehouse.define(statements, {"city": city})


def publish_city_monitor(warehouse: Warehouse) -> DataFrame:
    """Overwrite the dashboard table `city_weekly_monitor` and return it as written."""
    inputs = warehouse.orders, warehouse.deliveries, warehouse.restaurants
    return warehouse.publish("city_weekly_monitor", places.city_weekly_monitor(*inputs))


def publish_report_pack(tables: Tables, output_path: str) -> DataFrame:
    """Write the 27 business reports, each to its own folder, and return their manifest.

    A new pack replaces the previous version only once it is complete; see `read_report`.
    """
    spark = tables.spark
    with Scratch(spark) as scratch, VersionedFolder(
        spark, output_path
    ).new_version() as path:
        reports = _bind_business_reports(tables, scratch)

        def write_report(name: str) -> DataFrame:
            return materialize_parquet(reports[name](), f"{path}/{name}")

        report_dfs = run_concurrently(spark, write_report, reports)
        results = enumerate(
            zip(reports, report_dfs, count_rows(report_dfs), strict=True), 1
        )
        entries = [
            (n, name, row_count, len(df.columns))
            for n, (name, df, row_count) in results
        ]
        manifest_df = create_small_dataframe(spark, entries, _MANIFEST_SCHEMA)
        return materialize_parquet(manifest_df.coalesce(1), f"{path}/manifest")


def read_report(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """Read a report, or the `manifest`, from the latest complete run under `output_path`."""
    return VersionedFolder(spark, output_path).read(name)


def _bind_business_reports(
    tables: Tables, scratch: Scratch
) -> dict[str, Callable[[], DataFrame]]:
    """Return the report functions by name, bound to their inputs, in report pack order.

    Eighteen of the reports read from one of two large joins, so each join is materialized once.
    """
    order_columns = ["week_number", "order_cost", "order_items"]
    customer_orders_df, delivery_orders_df = run_concurrently(
        tables.spark,
        scratch.materialize,
        [
            views.customer_orders(tables.orders, tables.customers).select(
                *order_columns
            ),
            views.delivery_orders(tables.deliveries, tables.orders).drop(
                "order_id", "delivery_id", "restaurant_id"
            ),
        ],
    )
    reports = [
        (operations.weekly_order_volume, customer_orders_df),
        (operations.weekly_avg_delivery_rating, delivery_orders_df),
        (operations.weekly_avg_order_cost, customer_orders_df),
        (operations.weekly_avg_order_quantity, customer_orders_df),
        (revenue.weekly_revenue, delivery_orders_df),
        (revenue.weekly_revenue_share, delivery_orders_df),
        (revenue.week_over_week_revenue, delivery_orders_df),
        (customers.customer_cancellation_rate, delivery_orders_df),
        (customers.customer_avg_rating, delivery_orders_df),
        (customers.dissatisfied_customers, delivery_orders_df),
        (customers.discount_vs_rating, delivery_orders_df),
        (places.customers_by_country, tables.orders, tables.restaurants),
        (workforce.weekly_employee_deliveries, delivery_orders_df),
        (workforce.weekly_employee_rating, delivery_orders_df),
        (workforce.overworked_employees, delivery_orders_df),
        (workforce.employees_by_locality, tables.deliveries, tables.restaurants),
        (restaurants.restaurant_revenue, tables.history),
        (
            restaurants.cancellation_by_restaurant_rating,
            tables.deliveries,
            tables.restaurants,
        ),
        (places.restaurants_by_city, tables.restaurants),
        (places.country_revenue, tables.history),
        (places.city_revenue, tables.history),
        (places.high_cancellation_cities, tables.deliveries, tables.restaurants),
        (executive.total_revenue, delivery_orders_df),
        (
            executive.total_active_customers,
            views.order_restaurants(tables.orders, tables.restaurants),
        ),
        (executive.overall_cancellation_rate, delivery_orders_df),
        (executive.avg_delivery_rating, delivery_orders_df),
        (executive.highest_revenue_week, delivery_orders_df),
    ]
    return {report.__name__: partial(report, *inputs) for report, *inputs in reports}
