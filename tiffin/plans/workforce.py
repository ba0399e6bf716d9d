"""Delivery employee workload and rating reports. Cancelled deliveries count towards workload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.arithmetic import rounded_mean
from tiffin.functions.rules import WEEKLY_LOAD_LIMIT
from tiffin.operators.allocation import allocate
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.spellings import aggregate_by_name
from tiffin.plans.views import get_restaurant_cities, with_city


def _compute_weekly_workloads(delivery_orders: DataFrame) -> DataFrame:
    return delivery_orders.groupBy("week_number", "delivery_emp_id").agg(
        F.count("*").alias("no_of_deliveries")
    )


def weekly_employee_deliveries(delivery_orders: DataFrame) -> DataFrame:
    """Count deliveries per employee and week."""
    return _compute_weekly_workloads(delivery_orders).orderBy(
        "delivery_emp_id", "week_number"
    )


def weekly_employee_rating(delivery_orders: DataFrame) -> DataFrame:
    """Compute the mean star rating per employee and week, highest first within each week."""
    return (
        delivery_orders.groupBy("week_number", "delivery_emp_id")
        .agg(rounded_mean("star_rating").alias("avg_delivery_rating"))
        .orderBy("week_number", F.desc("avg_delivery_rating"), "delivery_emp_id")
    )


def overworked_employees(
    delivery_orders: DataFrame, limit: int = WEEKLY_LOAD_LIMIT
) -> DataFrame:
    """Count employee-weeks (not distinct employees) with more than `limit` deliveries."""
    return (
        _compute_weekly_workloads(delivery_orders)
        .filter(F.col("no_of_deliveries") > limit)
        .agg(F.count("delivery_emp_id").alias("count_of_overworked_employees"))
    )


def employees_by_locality(deliveries: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count assigned deliveries per locality name, across cities.

    Despite its name, `no_of_employees` counts deliveries that have an assigned employee.
    See `places.geography_rollup` for distinct employee counts.
    """
    counts = deliveries.groupBy("restaurant_id").agg(
        F.count("delivery_emp_id").alias("staffed")
    )
    localities = aggregate_by_name(
        counts.join(restaurants, "restaurant_id"),
        "locality",
        no_of_employees=F.sum("staffed"),
    )
    return localities.orderBy(F.desc("no_of_employees"), "locality")


def _compute_city_workloads(deliveries: DataFrame, restaurants: DataFrame) -> DataFrame:
    return (
        with_city(
            deliveries.filter("delivery_emp_id IS NOT NULL"), restaurants, "delivery_id"
        )
        .groupBy("city_name", "week_number", "delivery_emp_id")
        .agg(F.count("*").alias("load"))
    )


def employee_workload_balance(
    deliveries: DataFrame, restaurants: DataFrame, limit: int = WEEKLY_LOAD_LIMIT
) -> DataFrame:
    """Summarise the workload distribution and deliveries over `limit` per city and week.

    The median is exact. Spark keeps one counter per distinct load, and n deliveries produce fewer
    than sqrt(2n) distinct loads, so memory use stays low even for the largest city.
    """
    excess = F.greatest(F.col("load") - limit, F.lit(0))
    workloads = _compute_city_workloads(deliveries, restaurants)
    return workloads.groupBy("city_name", "week_number").agg(
        F.count("*").alias("employee_count"),
        F.sum("load").alias("delivery_count"),
        F.median("load").alias("median_load"),
        F.max("load").alias("max_load"),
        F.count_if(excess > 0).alias("overworked_count"),
        F.sum(excess).alias("excess_deliveries"),
    )


def workload_transfers(
    deliveries: DataFrame, restaurants: DataFrame, limit: int = WEEKLY_LOAD_LIMIT
) -> DataFrame:
    """Compute how deliveries over `limit` could be reassigned within the same city and week.

    Excess load and spare capacity are based on an employee's weekly total, including deliveries
    from unknown restaurants. Both are prorated across the employee's cities by workload, so no
    employee is pushed over the limit or transfers more deliveries than they have in a city.
    Employees with the most excess are matched first to those with the most spare capacity. Any
    unallocated excess indicates that a city is understaffed.
    """
    cities = get_restaurant_cities(restaurants).withColumn("is_placed", F.lit(True))
    assigned = deliveries.filter("delivery_emp_id IS NOT NULL")
    employee_week_window = Window.partitionBy("delivery_emp_id", "week_number")
    workloads = (
        skew_safe_join(
            assigned, cities, ["restaurant_id"], "left", spread_by="delivery_id"
        )
        .groupBy("delivery_emp_id", "week_number", "is_placed", "city_name")
        .agg(F.count("*").alias("load"))
        .withColumn("excess", F.sum("load").over(employee_week_window) - limit)
        .filter("is_placed")
    )
    matched_load = F.sum("load").over(employee_week_window)

    def prorate_excess(load: Column) -> Column:
        """Prorate the excess, truncating so that cumulative shares differ by whole deliveries."""
        return F.call_function(
            "div",
            F.least("excess", matched_load).cast("decimal(19)") * load,
            matched_load,
        )

    running_load = F.sum("load").over(employee_week_window.orderBy("load", "city_name"))
    balance = prorate_excess(running_load) - prorate_excess(
        running_load - F.col("load")
    )
    balances = workloads.withColumns(
        {"id": F.col("delivery_emp_id"), "balance": balance}
    )
    return allocate(balances, ["city_name", "week_number"]).withColumnsRenamed(
        {"giver": "from_emp_id", "taker": "to_emp_id", "amount": "delivery_count"}
    )
