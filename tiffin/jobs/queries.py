"""Validation checks and dry runs of the batch jobs, using the source's pending feed.

Jobs that write run against an isolated copy, so the source is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs import (
    checks,
    drills,
    loads,
    publish,
    quarantine,
    removals,
    repair,
    staging,
)
from tiffin.jobs.summary import RevenueSummary
from tiffin.operators.rows import union_all
from tiffin.plans import views
from tiffin.schema import (
    CUSTOMERS,
    DELIVERIES,
    DIMENSIONS,
    DUMP_LINES,
    FACTS,
    HISTORY,
    ORDERS,
    RESTAURANTS,
    Table,
)
from tiffin.sources.dumps import parse_dump
from tiffin.sources.scratch import Scratch, materialize
from tiffin.sources.tables import Source, TableFolder, open_tables
from tiffin.sources.trial import ScratchWarehouse, TrialWarehouse


def malformed_csv_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dump lines that fail to parse, with their location and error."""
    return parse_dump(open_tables(spark, source).read(DUMP_LINES)).malformed


def stage_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate each feed batch on the history key."""
    return staging.stage_batch(open_tables(spark, source).feed)


def key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the primary key violations that each feed batch would cause."""
    tables = open_tables(spark, source)
    return checks.key_violations(materialize(staging.stage_batch(tables.feed)), tables)


def schema_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed values that exceed a target table's column width."""
    return checks.schema_violations(open_tables(spark, source).feed)


def create_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Populate a new warehouse, rerun setup and reset it; return the state after each step."""
    return drills.run_setup_drill(open_tables(spark, source))


def resume_interrupted_load(spark: SparkSession, source: Source) -> DataFrame:
    """Interrupt each weekly load and restart it twice; return the row counts between runs."""
    with TrialWarehouse(open_tables(spark, source)) as sandbox:
        return drills.run_restart_drill(sandbox, sandbox.feed)


def ingest_with_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Load the valid feed lines into all five tables; return the outcome of every line."""
    with TrialWarehouse(open_tables(spark, source)) as sandbox:
        return quarantine.ingest_with_quarantine(sandbox, sandbox.feed)


def _with_is_new(sandbox: TrialWarehouse, table: Table) -> DataFrame:
    existing_df = sandbox.original_rows(table).withColumn("is_new", F.lit(False))
    return existing_df.unionByName(
        sandbox.written_rows(table).withColumn("is_new", F.lit(True))
    )


def load_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return the history table after appending the feed; `is_new` flags the appended rows."""
    with TrialWarehouse(open_tables(spark, source), keep_files=True) as sandbox:
        loads.load_master(sandbox, sandbox.feed)
        return _with_is_new(sandbox, HISTORY)


def load_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers table after loading the feed; `is_new` flags the inserted rows."""
    with TrialWarehouse(open_tables(spark, source), keep_files=True) as sandbox:
        loads.load_customers(sandbox, sandbox.feed)
        return _with_is_new(sandbox, CUSTOMERS)


def load_restaurants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the restaurants table after loading the feed; `is_new` flags the inserted rows."""
    with TrialWarehouse(open_tables(spark, source), keep_files=True) as sandbox:
        loads.load_restaurants(sandbox, sandbox.feed)
        return _with_is_new(sandbox, RESTAURANTS)


def load_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Load every week of the feed and return the appended orders."""
    with TrialWarehouse(open_tables(spark, source), keep_files=True) as sandbox:
        loads.load_orders(sandbox, sandbox.feed)
        return sandbox.written_rows(ORDERS)


def load_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Load every week of the feed and return the appended deliveries."""
    with TrialWarehouse(open_tables(spark, source), keep_files=True) as sandbox:
        loads.load_deliveries(sandbox, sandbox.feed)
        return sandbox.written_rows(DELIVERIES)


def rebuild_model_from_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the dimensions and facts from the history table; return their control totals."""
    with TrialWarehouse(open_tables(spark, source)) as sandbox:
        return repair.rebuild_model_from_history(sandbox)


def backfill_missing_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill facts found only in the history table; return each missing id and its outcome."""
    with TrialWarehouse(open_tables(spark, source)) as sandbox:
        return repair.backfill_missing_facts(sandbox)


def merge_delivery_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the feed into the deliveries table; return every row with the `action` taken."""
    with TrialWarehouse(open_tables(spark, source), keep_files=True) as sandbox:
        actions_df = repair.merge_delivery_corrections(sandbox, sandbox.feed)
        rewritten_df = sandbox.written_rows(DELIVERIES).join(
            actions_df, "delivery_id", "left"
        )
        merged_df = union_all([rewritten_df, sandbox.original_rows(DELIVERIES)])
        return merged_df.fillna("unchanged", subset="action")


def refresh_revenue_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the restaurant-by-week summary of the history after applying each feed batch."""
    tables = open_tables(spark, source)
    summary = RevenueSummary(spark, Scratch(spark).path)
    summary.build(tables.history)
    summary.apply_batches(tables.feed)
    return summary.read()


def publish_sql_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and rule functions, then use them in SQL to summarise each view by week."""
    with ScratchWarehouse(spark) as warehouse:
        db = warehouse.database
        TableFolder(spark, data_dir).register(db, (*DIMENSIONS, *FACTS))
        publish.publish_sql_layer(warehouse)
        rule_metrics_sql = f""",
            sum({db}.delivery_revenue(order_cost, discount, delivery_status)) AS revenue,
            count_if({db}.status_description(delivery_status) = 'Late Delivery') AS late_rows,
            count_if({db}.cost_bucket(order_cost) = 'High') AS high_cost_rows"""
        summaries = (spark.sql(f"""
                SELECT '{view.name}' AS view_name, week_number, count(*) AS row_count
                       {rule_metrics_sql if view is views.DELIVERY_ORDERS else ""}
                FROM {db}.{view.name}
                GROUP BY week_number
            """) for view in views.BUSINESS_VIEWS)
        return materialize(union_all(summaries))


def publish_report_pack(spark: SparkSession, source: Source) -> DataFrame:
    """Write all 27 business reports and return the manifest."""
    return publish.publish_report_pack(open_tables(spark, source), Scratch(spark).path)


def city_weekly_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Write the city-by-week KPI table and return the written rows."""
    with TrialWarehouse(open_tables(spark, source), keep_files=True) as sandbox:
        return publish.publish_city_monitor(sandbox)


def run_analyst_sql(spark: SparkSession, source: Source) -> DataFrame:
    """Write and publish a warehouse, reopen it from storage and summarise it with a SQL script."""
    return drills.run_reopen_drill(open_tables(spark, source))


def withdraw_week(spark: SparkSession, source: Source, week: int = 4) -> DataFrame:
    """Delete a week from all five tables; return control totals of archived and remaining rows."""
    with TrialWarehouse(open_tables(spark, source)) as sandbox:
        return removals.withdraw_week(sandbox, week)


def erase_lapsed_customer_details(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Erase lapsed customers' names and emails; return remaining value counts per customer."""
    with TrialWarehouse(open_tables(spark, source)) as sandbox:
        return removals.erase_lapsed_customer_details(sandbox, **options)
