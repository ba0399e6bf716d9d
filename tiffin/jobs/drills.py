"""Recovery drills that verify repeated setup, reopening and load restarts are safe on real data.

Run them on a scratch or copy-on-write warehouse, for example after an upgrade or storage change.
"""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, Row

from tiffin.jobs.analyst_sql import run_analyst_sql
from tiffin.jobs.ingest import LoadRefused, load_week
from tiffin.jobs.publish import publish_city_monitor, publish_sql_layer
from tiffin.jobs.staging import list_batch_weeks
from tiffin.operators.rows import count_rows, create_small_dataframe, union_all
from tiffin.plans.views import BUSINESS_VIEWS, DELIVERY_ORDERS
from tiffin.schema import HISTORY, RESTAURANTS, STORED_TABLES, Table
from tiffin.session import run_concurrently
from tiffin.sources.scratch import Scratch
from tiffin.sources.tables import Tables
from tiffin.sources.trial import ScratchWarehouse
from tiffin.sources.warehouse import Warehouse, create_warehouse

log = logging.getLogger(__name__)

_SET_UP_SCHEMA = (
    "table_name string, column_name string, data_type string, is_key boolean, "
    "values_kept bigint, rows_after_reset bigint"
)

_RESTART_SCHEMA = (
    "file_week int, table_name string, rows_before bigint, rows_at_stop bigint, "
    "rows_after_restart bigint, rows_after_repeat bigint"
)


class _SimulatedLoadFailure(Exception):
    pass


def run_setup_drill(source: Tables) -> DataFrame:
    """Load the source tables into a new warehouse, rerun setup, then reset the warehouse.

    Returns one row per column with its definition, its non-null count after the second setup and
    its table's row count after the reset.
    """
    spark = source.spark
    with ScratchWarehouse(spark) as warehouse:
        create_warehouse(spark, warehouse.database, warehouse.location).move_in(source)
        reopened_warehouse = create_warehouse(
            spark, warehouse.database, warehouse.location
        )

        def count_non_nulls(table: Table) -> Row:
            count_exprs = (f"count({column}) AS {column}" for column in table.columns)
            return reopened_warehouse.read(table).selectExpr(*count_exprs).first()

        non_null_counts = run_concurrently(spark, count_non_nulls, STORED_TABLES)
        reset_warehouse = create_warehouse(
            spark, warehouse.database, warehouse.location, reset=True
        )

        report_rows = []
        for table, column_counts, row_count in zip(
            STORED_TABLES,
            non_null_counts,
            _count_table_rows(reset_warehouse),
            strict=True,
        ):
            primary_key = reset_warehouse.primary_key(table)
            for column, data_type in reset_warehouse.read(table).dtypes:
                report_rows.append(
                    (
                        table.name,
                        column,
                        data_type,
                        column in primary_key,
                        column_counts[column],
                        row_count,
                    )
                )
    return create_small_dataframe(spark, report_rows, _SET_UP_SCHEMA)


def run_reopen_drill(source: Tables) -> DataFrame:
    """Load and publish the source tables, drop the catalog database, then reopen and query by name.

    Returns the `row_count` of each table and view. Those with order costs and delivery statuses are
    grouped by status and cost bucket and include `revenue`, exercising the three rule functions.
    """
    breakdown_names = (HISTORY.name, DELIVERY_ORDERS.name)
    relation_names = [
        *(relation.name for relation in (*STORED_TABLES, *BUSINESS_VIEWS)),
        "city_weekly_monitor",
    ]
    breakdown_queries = (
        f"""SELECT '{name}' AS source_name, status_description(delivery_status) AS delivery_desc,
                   cost_bucket(order_cost) AS cost_bucket, count(*) AS row_count,
                   sum(delivery_revenue(order_cost, discount, delivery_status)) AS revenue
            FROM {name} GROUP BY 2, 3"""
        for name in breakdown_names
    )
    count_queries = (
        f"SELECT '{name}' AS source_name, count(*) AS row_count FROM {name}"
        for name in relation_names
        if name not in breakdown_names
    )
    script = ";\n".join(
        " UNION ALL ".join(queries) for queries in (breakdown_queries, count_queries)
    )

    spark = source.spark
    output_path = Scratch(source.spark).path
    with ScratchWarehouse(spark) as warehouse:
        warehouse.set_up(STORED_TABLES)
        warehouse.move_in(source)
        publish_sql_layer(warehouse)
        publish_city_monitor(warehouse)
        spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        results = run_analyst_sql(
            spark, warehouse.location, script, output_path, warehouse.database
        )
    return union_all(results.values())


def run_restart_drill(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Interrupt each batch's load after the dimensions are written, then restart it twice.

    Returns each table's row count before the load and after each of the three attempts. A rejected
    week is also attempted three times.
    """

    def fail_after_dimensions(table: Table) -> None:
        if table is RESTAURANTS:
            raise _SimulatedLoadFailure

    report_rows = []
    counts_before = _count_table_rows(warehouse)
    for week in list_batch_weeks(feed_df):
        counts_by_attempt = []
        for on_written in (fail_after_dimensions, None, None):
            try:
                with suppress(_SimulatedLoadFailure):
                    load_week(
                        warehouse, feed_df, week, resume=True, on_written=on_written
                    )
            except LoadRefused as error:
                log.warning("%s", error)
            counts_by_attempt.append(_count_table_rows(warehouse))
        for table, *row_counts in zip(
            STORED_TABLES, counts_before, *counts_by_attempt, strict=True
        ):
            report_rows.append((week, table.name, *row_counts))
        counts_before = counts_by_attempt[-1]
    return create_small_dataframe(warehouse.spark, report_rows, _RESTART_SCHEMA)


def _count_table_rows(tables: Tables) -> list[int]:
    return count_rows([tables.read(table) for table in STORED_TABLES])
