"""End-to-end job that builds the week-over-week revenue report from a folder of raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.constraints import (
    has_null_key,
    is_in_batch_week,
    exceeds_max_length,
)
from tiffin.jobs.repair import summarise_fact_versions
from tiffin.operators.rows import first_per_key, union_all
from tiffin.plans.revenue import with_revenue_growth
from tiffin.plans.views import delivery_orders
from tiffin.schema import FACTS, FEED, HISTORY, FEED_ORDER_COLUMNS, Table
from tiffin.session import run_concurrently
from tiffin.sources.dumps import read_weekly_csv
from tiffin.sources.files import materialize_parquet
from tiffin.sources.scratch import Scratch
from tiffin.sources.tables import TableFolder
from tiffin.sources.versions import VersionedFolder


def dumps_to_revenue_report(
    spark: SparkSession, dump_folder: str, output_path: str
) -> DataFrame:
    """Build new history and fact tables from dumps, then write and return the revenue report.

    Each file name must include its week. A run writes a new version under `output_path`, which
    replaces the previous version only once it is complete; see `publish.read_report`. Besides the
    three tables and `week_over_week_revenue`, each version contains the quarantined data:

    - `quarantined_lines`: raw malformed lines, and records with a null id or an overlong string;
    - `quarantined_ids`: orders and deliveries with conflicting versions, excluded from the facts.
    """
    with Scratch(spark) as scratch, VersionedFolder(
        spark, output_path
    ).new_version() as path:
        tables = TableFolder(spark, path)
        dump = read_weekly_csv(spark, dump_folder, scratch=scratch)

        reason = F.when(has_null_key(HISTORY), "null_key").when(
            exceeds_max_length(HISTORY), "too_long"
        )
        records_df = dump.dated_records().withColumn("reason", reason)
        rejected_df = union_all(
            [dump.malformed, records_df.filter("reason IS NOT NULL")]
        )
        rejected_df.write.parquet(f"{path}/quarantined_lines")

        valid_df = records_df.filter("reason IS NULL").selectExpr(*FEED.columns)
        deduplicated_df = scratch.materialize(
            first_per_key(valid_df, HISTORY.key, FEED_ORDER_COLUMNS)
        )
        tables.create(HISTORY, deduplicated_df)

        def write_facts(table: Table) -> DataFrame:
            versions_df = scratch.materialize(
                summarise_fact_versions(
                    table, deduplicated_df.filter(is_in_batch_week())
                )
            )
            tables.create(table, versions_df.filter("version_count = 1"))
            return versions_df.filter("version_count > 1").selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.id_column} AS record_id",
                "'several_versions' AS reason",
                "version_count",
            )

        conflicts_df = union_all(run_concurrently(spark, write_facts, FACTS))
        conflicts_df.write.parquet(f"{path}/quarantined_ids")

        weekly_revenue_df = (
            delivery_orders(tables.deliveries, tables.orders)
            .groupBy("week_number")
            .agg(
                F.count("*").alias("delivery_count"),
                F.sum(rules.revenue()).alias("revenue"),
            )
        )
        return materialize_parquet(
            with_revenue_growth(weekly_revenue_df), f"{path}/week_over_week_revenue"
        )
