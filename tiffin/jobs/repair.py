"""Jobs that repair the normalised tables from the history table or from resent feed lines."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.arithmetic import id_checksum, sum_or_zero
from tiffin.functions.constraints import all_not_null, is_in_weeks
from tiffin.jobs.staging import get_latest_records, has_multiple_versions
from tiffin.operators.id_ranges import filter_by_id_ranges
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import first_per_key, create_small_dataframe, union_all
from tiffin.schema import (
    CUSTOMERS,
    DELIVERIES,
    DIMENSIONS,
    FACTS,
    HISTORY,
    ORDERS,
    RESTAURANTS,
    Table,
)
from tiffin.session import run_concurrently
from tiffin.sources.scratch import Scratch, materialize
from tiffin.sources.warehouse import Warehouse

# Per-table expression summed into a control total for comparing rebuilds.
_CONTROL_TOTAL_EXPRS = {
    CUSTOMERS: "length(email_address)",
    RESTAURANTS: "length(restaurant_name)",
    ORDERS: "order_cost",
    DELIVERIES: "star_rating",
}

_REBUILD_SCHEMA = (
    "table_name string, row_count bigint, id_sum decimal(38,0), changed_ids bigint, "
    "value_sum bigint"
)

# Sorts history rows earliest first, with null weeks last.
_CHRONOLOGICAL_SORT_KEY = "struct(week_number IS NULL, week_number, order_id, delivery_id, restaurant_id, customer_id)"


def rebuild_model_from_history(warehouse: Warehouse) -> DataFrame:
    """Overwrite both dimensions and both fact tables with the earliest history row per id.

    Rows with a null week are excluded from the facts. Returns control totals of the written
    tables, with `changed_ids` counting the ids that had multiple versions.
    """
    history_df = warehouse.history

    def rebuild_table(table: Table) -> tuple:
        with Scratch(warehouse.spark) as scratch:
            earliest_df = scratch.materialize(_get_earliest_versions(table, history_df))
            changed_id_count = earliest_df.filter("changed").count()
            warehouse.replace(table, earliest_df)
        row_count, id_count, id_sum, value_sum = (
            warehouse.read(table)
            .agg(
                F.count("*"),
                F.count_distinct(table.id_column),
                id_checksum(table.id_column),
                sum_or_zero(F.expr(_CONTROL_TOTAL_EXPRS[table])),
            )
            .first()
        )
        if id_count != row_count:
            raise RuntimeError(
                f"{table.name} was rebuilt with {row_count} rows but {id_count} keys."
            )
        return table.name, row_count, id_sum, changed_id_count, value_sum

    totals = run_concurrently(warehouse.spark, rebuild_table, _CONTROL_TOTAL_EXPRS)
    return create_small_dataframe(warehouse.spark, totals, _REBUILD_SCHEMA)


def _get_earliest_versions(table: Table, history_df: DataFrame) -> DataFrame:
    """Return the earliest row per id; `changed` flags differences other than case and accents."""
    df = (
        history_df.filter(all_not_null("week_number"))
        if table.is_weekly
        else history_df
    )
    df = df.selectExpr(*table.columns, f"{_CHRONOLOGICAL_SORT_KEY} AS sent")
    if table in DIMENSIONS:
        # Drop exact duplicates first, as the case- and accent-insensitive comparison is slow.
        df = df.groupBy(*table.columns).agg(F.min("sent").alias("sent"))
    return first_per_key(
        df, table.key, ["sent"], changed=has_multiple_versions(table)
    ).drop("sent")


def summarise_fact_versions(table: Table, df: DataFrame) -> DataFrame:
    """Return each id's version with the earliest week, along with its `version_count`."""
    versions_df = df.selectExpr(*table.columns).distinct()
    order_by = ["week_number", *table.columns]
    return first_per_key(versions_df, table.key, order_by, version_count=F.count("*"))


def backfill_missing_facts(warehouse: Warehouse) -> DataFrame:
    """Append orders and deliveries found only in the history table to their own week partitions.

    These come from late-arriving rows and interrupted loads. Ids with multiple versions are
    skipped. Returns one row per missing id, with an `appended` flag read back after the write.
    """
    history_df = warehouse.history.filter("week_number IS NOT NULL")

    def backfill_table(table: Table) -> DataFrame:
        df = history_df.select(*table.columns, F.hash(*HISTORY.key).alias("line"))
        existing_keys_df = warehouse.read(table).select(*table.key)
        unmatched_df = skew_safe_join(
            df, existing_keys_df, table.key, "left_anti", spread_by="line"
        )
        missing_df = materialize(summarise_fact_versions(table, unmatched_df))
        warehouse.append(table, missing_df.filter("version_count = 1"))
        stored_df = filter_by_id_ranges(
            warehouse.read(table), missing_df, table.id_column
        )
        stored_ids_df = stored_df.selectExpr(table.id_column, "true AS is_held")
        outcomes_df = missing_df.join(
            stored_ids_df, table.id_column, "left"
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS record_id",
            "week_number",
            "version_count",
            "is_held IS NOT NULL AS appended",
        )
        return materialize(outcomes_df)

    return union_all(run_concurrently(warehouse.spark, backfill_table, FACTS))


def merge_delivery_corrections(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Upsert the feed's deliveries, replacing existing rows with their corrections.

    Only the affected week partitions are rewritten, in a single commit, so a delivery that moves
    between weeks is never duplicated or lost. Returns each changed `delivery_id` with its
    `action`: `inserted` or `updated`.
    """
    row_struct = f"struct({', '.join(DELIVERIES.columns)})"
    existing_df = filter_by_id_ranges(warehouse.deliveries, feed_df, "delivery_id")
    changes_df = materialize(
        get_latest_records(DELIVERIES, feed_df)
        .selectExpr("delivery_id", f"{row_struct} AS new")
        .join(
            existing_df.selectExpr("delivery_id", f"{row_struct} AS old"),
            "delivery_id",
            "left",
        )
        .filter("NOT new <=> old")
    )

    affected_weeks_expr = (
        "explode(array(new.week_number, coalesce(old, new).week_number))"
    )
    weeks = [
        week
        for (week,) in changes_df.selectExpr(affected_weeks_expr).distinct().collect()
    ]
    if weeks:
        unchanged_df = warehouse.deliveries.filter(is_in_weeks(weeks)).join(
            changes_df, "delivery_id", "anti"
        )
        warehouse.replace(
            DELIVERIES, unchanged_df.unionByName(changes_df.select("new.*")), weeks
        )
    return changes_df.selectExpr(
        "delivery_id", "if(old IS NULL, 'inserted', 'updated') AS action"
    )


def compact_table(
    warehouse: Warehouse, table: Table, weeks: Collection[int | None] = ()
) -> None:
    """Compact the given week partitions, or the whole table by default, into evenly sized files.

    Every load adds small files to the dimensions and to partitions with late-arriving rows.
    """
    if weeks and not table.is_weekly:
        raise ValueError(f"{table.name} is not stored by week.")
    df = warehouse.read(table)
    warehouse.replace(table, df.filter(is_in_weeks(weeks)) if weeks else df, weeks)
