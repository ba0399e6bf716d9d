"""Entry points for running each view, report and analysis on a table directory or a warehouse.

Any `settings` keyword arguments, such as `city="Lagos"`, are forwarded to the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import (
    audits,
    customers,
    estimates,
    executive,
    experiments,
    feeds,
    markets,
    networks,
    operations,
    places,
    restaurants,
    retention,
    revenue,
    views,
    workforce,
)
from tiffin.schema import HISTORY
from tiffin.schema import DISCOUNT_TRIAL
from tiffin.sources.tables import Source, open_tables


def customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Join orders to their customers."""
    tables = open_tables(spark, source)
    return views.customer_orders(tables.orders, tables.customers)


def order_restaurants(spark: SparkSession, source: Source) -> DataFrame:
    """Join orders to their restaurants."""
    tables = open_tables(spark, source)
    return views.order_restaurants(tables.orders, tables.restaurants)


def delivery_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Join deliveries to their orders."""
    tables = open_tables(spark, source)
    return views.delivery_orders(tables.deliveries, tables.orders)


def delivery_restaurants(spark: SparkSession, source: Source) -> DataFrame:
    """Join deliveries to their restaurants."""
    tables = open_tables(spark, source)
    return views.delivery_restaurants(tables.deliveries, tables.restaurants)


def city_orders(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Return the orders for one city."""
    tables = open_tables(spark, source)
    return views.city_orders(tables.orders, tables.restaurants, **settings)


def with_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue for each history row."""
    columns = [*HISTORY.key, "order_cost", "discount", "delivery_status"]
    return views.with_revenue(open_tables(spark, source).history.select(*columns))


def with_status_desc(spark: SparkSession, source: Source) -> DataFrame:
    """Return deliveries with their status description."""
    return views.with_status_desc(open_tables(spark, source).deliveries)


def with_cost_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with their cost bucket."""
    return views.with_cost_bucket(open_tables(spark, source).orders)


def weekly_order_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per week."""
    return operations.weekly_order_volume(customer_orders(spark, source))


def weekly_avg_delivery_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean star rating per week."""
    return operations.weekly_avg_delivery_rating(delivery_orders(spark, source))


def weekly_avg_order_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean order cost per week."""
    return operations.weekly_avg_order_cost(customer_orders(spark, source))


def weekly_avg_order_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of items per order for each week."""
    return operations.weekly_avg_order_quantity(customer_orders(spark, source))


def weekly_performance_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly KPI report."""
    return operations.weekly_performance_report(
        customer_orders(spark, source), delivery_orders(spark, source)
    )


def weekly_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivery status distribution per week and cost bucket."""
    return operations.weekly_status_mix(delivery_orders(spark, source))


def weekly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per week."""
    return revenue.weekly_revenue(delivery_orders(spark, source))


def weekly_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each week's percentage of total revenue."""
    return revenue.weekly_revenue_share(delivery_orders(spark, source))


def week_over_week_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return week-over-week revenue growth."""
    return revenue.week_over_week_revenue(delivery_orders(spark, source))


def revenue_change_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each week's revenue change into its drivers."""
    return revenue.revenue_change_bridge(delivery_orders(spark, source))


def revenue_decline_contributors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contributors to the revenue change since the first week."""
    return revenue.revenue_decline_contributors(open_tables(spark, source).history)


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative revenue curve over restaurants."""
    return revenue.revenue_concentration(open_tables(spark, source).history)


def total_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue to date."""
    return executive.total_revenue(delivery_orders(spark, source))


def total_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct customers with an order."""
    return executive.total_active_customers(order_restaurants(spark, source))


def overall_cancellation_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of deliveries that were cancelled."""
    return executive.overall_cancellation_rate(delivery_orders(spark, source))


def avg_delivery_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean star rating of all deliveries."""
    return executive.avg_delivery_rating(delivery_orders(spark, source))


def highest_revenue_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return the week with the highest revenue."""
    return executive.highest_revenue_week(delivery_orders(spark, source))


def executive_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the executive KPIs in one row."""
    return executive.executive_summary(
        delivery_orders(spark, source), order_restaurants(spark, source)
    )


def customer_cancellation_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cancellation rate per customer."""
    return customers.customer_cancellation_rate(delivery_orders(spark, source))


def customer_avg_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean rating given by each customer."""
    return customers.customer_avg_rating(delivery_orders(spark, source))


def dissatisfied_customers(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Return customers with a low mean rating."""
    return customers.dissatisfied_customers(delivery_orders(spark, source), **settings)


def customer_experience_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shares of cancelling, satisfied and dissatisfied customers."""
    return customers.customer_experience_shares(delivery_orders(spark, source))


def discount_vs_rating(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Return the rating distribution of highly discounted deliveries."""
    return customers.discount_vs_rating(delivery_orders(spark, source), **settings)


def discount_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Return outcomes per discount and cost bucket."""
    tables = open_tables(spark, source)
    return customers.discount_effectiveness(tables.orders, tables.deliveries)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer retention by first-order week cohort."""
    return retention.cohort_retention(open_tables(spark, source).orders)


def weekly_customer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, returning and lapsed customers per week."""
    return retention.weekly_customer_flows(open_tables(spark, source).orders)


def rolling_active_customers(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Count active customers over a rolling window, four weeks by default."""
    return retention.rolling_active_customers(
        open_tables(spark, source).orders, **settings
    )


def reorder_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Analyse customers' time to reorder after a week with a good or bad experience."""
    return retention.reorder_survival(open_tables(spark, source).history)


def customer_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of each customer."""
    return customers.customer_version_history(open_tables(spark, source).history)


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per customer."""
    return retention.customer_rfm_scores(open_tables(spark, source).history)


def linked_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts by shared e-mail addresses."""
    return networks.linked_customer_accounts(open_tables(spark, source).history)


def weekly_employee_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Count deliveries per employee and week."""
    return workforce.weekly_employee_deliveries(delivery_orders(spark, source))


def weekly_employee_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean star rating per employee and week."""
    return workforce.weekly_employee_rating(delivery_orders(spark, source))


def overworked_employees(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Count employee-weeks that exceed the workload limit."""
    return workforce.overworked_employees(delivery_orders(spark, source), **settings)


def employees_by_locality(spark: SparkSession, source: Source) -> DataFrame:
    """Count deliveries with an assigned employee per locality."""
    tables = open_tables(spark, source)
    return workforce.employees_by_locality(tables.deliveries, tables.restaurants)


def employee_workload_balance(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Return the employee workload distribution per city and week."""
    tables = open_tables(spark, source)
    return workforce.employee_workload_balance(
        tables.deliveries, tables.restaurants, **settings
    )


def workload_transfers(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Find employees who could have covered each overworked employee's excess deliveries."""
    tables = open_tables(spark, source)
    return workforce.workload_transfers(
        tables.deliveries, tables.restaurants, **settings
    )


def delivery_zones(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Cluster neighbouring restaurants into staffing zones."""
    tables = open_tables(spark, source)
    return networks.delivery_zones(tables.restaurants, tables.deliveries, **settings)


def restaurant_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per restaurant and name."""
    return restaurants.restaurant_revenue(open_tables(spark, source).history)


def cancellation_by_restaurant_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return cancellations per restaurant rating tier."""
    tables = open_tables(spark, source)
    return restaurants.cancellation_by_restaurant_rating(
        tables.deliveries, tables.restaurants
    )


def top_restaurants_per_city(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Return each city's top restaurants by revenue, three by default."""
    tables = open_tables(spark, source)
    return restaurants.top_restaurants_per_city(
        tables.history, tables.restaurants, **settings
    )


def cuisine_weekly_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return demand per cuisine and week."""
    tables = open_tables(spark, source)
    return restaurants.cuisine_weekly_demand(tables.orders, tables.restaurants)


def restaurant_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of each restaurant."""
    return restaurants.restaurant_version_history(open_tables(spark, source).history)


def restaurant_switching(spark: SparkSession, source: Source) -> DataFrame:
    """Return retained, lost and gained customers per restaurant."""
    return restaurants.restaurant_switching(open_tables(spark, source).orders)


def customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per restaurant country."""
    tables = open_tables(spark, source)
    return places.customers_by_country(tables.orders, tables.restaurants)


def restaurants_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count restaurants per city."""
    return places.restaurants_by_city(open_tables(spark, source).restaurants)


def country_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per country."""
    return places.country_revenue(open_tables(spark, source).history)


def city_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per city."""
    return places.city_revenue(open_tables(spark, source).history)


def high_cancellation_cities(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Return cities with a cancellation rate at or above the threshold, 10% by default."""
    tables = open_tables(spark, source)
    return places.high_cancellation_cities(
        tables.deliveries, tables.restaurants, **settings
    )


def geography_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and distinct counts at every geographic level."""
    return places.geography_rollup(open_tables(spark, source).history)


def market_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Classify cities by revenue share and growth rate."""
    return markets.market_portfolio(open_tables(spark, source).history)


def city_cancellation_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's revenue lost to excess cancellations."""
    return markets.city_cancellation_losses(open_tables(spark, source).history)


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per restaurant and week."""
    tables = open_tables(spark, source)
    return estimates.approx_active_customers(tables.orders, tables.restaurants)


def approx_order_cost_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order cost quantiles per city and week."""
    tables = open_tables(spark, source)
    return estimates.approx_order_cost_quantiles(tables.orders, tables.restaurants)


def feed_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls and unexpected values per batch and column."""
    return feeds.feed_quality_profile(open_tables(spark, source).feed)


def feed_drift(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Measure each batch's distribution drift from the history."""
    tables = open_tables(spark, source)
    return feeds.feed_drift(tables.feed, tables.history, **settings)


def revenue_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how late-arriving records will restate reported weekly revenue."""
    tables = open_tables(spark, source)
    return feeds.revenue_restatements(tables.feed, tables.history)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders and deliveries with no matching record in a related table."""
    tables = open_tables(spark, source)
    return audits.orphan_references(
        tables.orders, tables.deliveries, tables.customers, tables.restaurants
    )


def reconcile_history_with_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly differences between the history and the fact tables."""
    tables = open_tables(spark, source)
    return audits.reconcile_history_with_facts(
        tables.history, delivery_orders(spark, source)
    )


def stale_dimension_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find stale attribute values in the customer and restaurant dimensions."""
    tables = open_tables(spark, source)
    return audits.stale_dimension_values(
        tables.history, tables.customers, tables.restaurants
    )


def order_cost_outliers(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Find orders with outlier costs that suggest a data entry error."""
    return audits.order_cost_outliers(open_tables(spark, source).orders, **settings)


def discount_trial_effects(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Estimate each offer's effect on weekly orders and revenue in the randomised trial."""
    trial = open_tables(spark, source).read(DISCOUNT_TRIAL)
    return experiments.discount_trial_effects(trial, **settings)
