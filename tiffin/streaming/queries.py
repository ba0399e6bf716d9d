"""Entry points for the streaming jobs, which read their input from a directory of tables.

Each job stores its result and checkpoint at `location` and processes only new files when rerun
there. Without a location, it starts with empty state in scratch space. It returns its result after
processing all available files, unless a trigger `interval` keeps it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.schema import DELIVERIES, DUMP_LINES, FEED, ORDERS
from tiffin.sources.tables import TableFolder
from tiffin.streaming.alerts import CityCancellationAlerts, EmployeeOverwork
from tiffin.streaming.customers import CurrentCustomers
from tiffin.streaming.dumps import DumpLanding
from tiffin.streaming.revenue import OrderDeliveryJoin, WeeklyRevenue


def stream_csv_dumps(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route dump lines to the landing or quarantine table and return per-file counts."""
    job = DumpLanding(spark, location)
    return job.await_result(
        job.start(TableFolder(spark, data_dir).stream(DUMP_LINES), interval)
    )


def stream_weekly_revenue(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate weekly revenue from the feed, handling duplicate and late-arriving records."""
    job = WeeklyRevenue(spark, location)
    return job.await_result(
        job.start(TableFolder(spark, data_dir).stream(FEED), interval)
    )


def stream_order_delivery_match(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the delivery and order streams and compute revenue per delivery."""
    tables = TableFolder(spark, data_dir)
    job = OrderDeliveryJoin(spark, location)
    return job.await_result(
        job.start(tables.stream(ORDERS), tables.stream(DELIVERIES), interval)
    )


def stream_city_cancellation_alerts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute each city's weekly cancellation rate and alert flag."""
    tables = TableFolder(spark, data_dir)
    job = CityCancellationAlerts(spark, location, restaurants=tables.restaurants)
    return job.await_result(job.start(tables.stream(DELIVERIES), interval))


def stream_employee_overwork(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute each employee's peak workload, overworked week count and longest overwork streak."""
    job = EmployeeOverwork(spark, location)
    return job.await_result(
        job.start(TableFolder(spark, data_dir).stream(DELIVERIES), interval)
    )


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the stored customers with the feed's latest details upserted."""
    tables = TableFolder(spark, data_dir)
    job = CurrentCustomers(spark, location)
    return job.await_result(job.start(tables.stream(FEED), tables.customers, interval))
