"""Named entry points that fit each model on a directory of tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.models import (
    cancellations,
    employee_effects,
    forecast,
    loyalty,
    offers,
    rating_factors,
    segments,
)
from tiffin.sources.tables import Source, open_tables


def adjusted_employee_rating(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Return employee ratings adjusted for restaurant effects."""
    deliveries = open_tables(spark, source).deliveries
    return employee_effects.adjusted_employee_rating(deliveries, **settings)


def rating_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how discount, price, basket size and delivery outcome affect the star rating."""
    tables = open_tables(spark, source)
    return rating_factors.rating_drivers(tables.orders, tables.deliveries)


def customer_segments(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Cluster customers into segments (four by default) by ordering behaviour."""
    return segments.customer_segments(open_tables(spark, source).orders, **settings)


def city_demand_forecast(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Forecast each city's orders for the next two weeks, with a backtest on the last two."""
    tables = open_tables(spark, source)
    return forecast.city_demand_forecast(tables.orders, tables.restaurants, **settings)


def cancellation_risk_model(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Score the cancellation risk of deliveries in the latest two weeks."""
    return cancellations.cancellation_risk_model(
        open_tables(spark, source).history, **settings
    )


def customer_churn_model(spark: SparkSession, source: Source, **settings) -> DataFrame:
    """Predict each customer's risk of churn, defined as three weeks without an order."""
    return loyalty.customer_churn_model(open_tables(spark, source).history, **settings)


def customer_value_forecast(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Forecast each customer's orders and revenue for the next three weeks."""
    return loyalty.customer_value_forecast(
        open_tables(spark, source).history, **settings
    )


def targeted_discount_offers(
    spark: SparkSession, source: Source, **settings
) -> DataFrame:
    """Estimate each customer's response to discounts and recommend an offer."""
    return offers.targeted_discount_offers(
        open_tables(spark, source).history, **settings
    )
