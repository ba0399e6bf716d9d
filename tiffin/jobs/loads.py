"""Permissive single-table loads: append valid rows and quarantine the rest.

Loads are idempotent: existing rows never change, so a rerun appends nothing. Rejected rows are
returned and added to the warehouse table `<table>_held_back`. String lengths are not validated
here; `checks.schema_violations` reports those violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.constraints import has_null_key
from tiffin.jobs.checks import check_keys
from tiffin.jobs.staging import offered_rows, stage_batch
from tiffin.operators.id_ranges import filter_by_id_ranges
from tiffin.operators.joins import can_broadcast_keys, skew_safe_join
from tiffin.schema import (
    CUSTOMERS,
    DELIVERIES,
    HISTORY,
    ORDERS,
    RESTAURANTS,
    FEED_ORDER_COLUMNS,
    Table,
)
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Warehouse


def load_master(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append the first line for each new key to the history table, regardless of week.

    Returns the rejected lines with their `reason`: `null_key`, `already_stored` or `repeat`.
    """
    lines = feed.withColumn("reason", F.when(has_null_key(HISTORY), "null_key"))
    existing_df = filter_by_id_ranges(warehouse.history, feed, HISTORY.id_column)
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.materialize(mark_duplicate_keys(lines, existing_df))
        return _append_valid_rows(warehouse, HISTORY, validated_df)


def mark_duplicate_keys(lines: DataFrame, history_df: DataFrame) -> DataFrame:
    """Flag duplicate keys as `already_stored` or `repeat`, preserving any existing `reason`."""
    key = list(HISTORY.key)
    feed_position = F.struct(*FEED_ORDER_COLUMNS)
    keys_df = (
        lines.filter(F.isnull("reason"))
        .groupBy(*key)
        .agg(F.min(feed_position).alias("first_sent"))
        .join(history_df.selectExpr(*key, "true AS is_stored"), key, "left")
    )
    duplicate_reason = F.when(F.col("is_stored"), "already_stored").when(
        feed_position > F.col("first_sent"), "repeat"
    )
    return (
        skew_safe_join(lines, keys_df, key, "left", spread_by="line_id")
        .withColumn("reason", F.coalesce("reason", duplicate_reason))
        .select(*lines.columns)
    )


def load_customers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Insert each new customer from the first batch in which their attributes are consistent.

    Returns the conflicting versions from the inconsistent batches.
    """
    return _load_table(warehouse, CUSTOMERS, feed)


def load_restaurants(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Insert each new restaurant from the first batch in which its attributes are consistent.

    Returns the conflicting versions from the inconsistent batches.
    """
    return _load_table(warehouse, RESTAURANTS, feed)


def load_orders(
    warehouse: Warehouse, feed: DataFrame, week: int | None = None
) -> DataFrame:
    """Append the distinct orders from the batch for `week`, or from all batches in order.

    Late-arriving rows are excluded. Returns the rows rejected as `already_stored` or `repeated`.
    """
    return _load_table(warehouse, ORDERS, feed, week)


def load_deliveries(
    warehouse: Warehouse, feed: DataFrame, week: int | None = None
) -> DataFrame:
    """Append the distinct deliveries from the batch for `week`, or from all batches in order.

    Late-arriving rows are excluded. Returns the rows rejected as `already_stored` or `repeated`.
    """
    return _load_table(warehouse, DELIVERIES, feed, week)


def _load_table(
    warehouse: Warehouse, table: Table, feed: DataFrame, week: int | None = None
) -> DataFrame:
    """Load any number of batches in one pass, with the same result as loading them sequentially.

    Each id is inserted from the first batch that contains exactly one version of it. Later
    batches treat that id as already stored.
    """
    if week is not None:
        feed = feed.filter(F.col("file_week") == week)
    existing_df = filter_by_id_ranges(warehouse.read(table), feed, table.id_column)
    lines = feed.filter(~has_null_key(HISTORY))

    with Scratch(warehouse.spark) as scratch:
        if table.is_weekly:
            candidates_df = offered_rows(
                table, stage_batch(lines, table.columns), existing_df
            )
        else:
            candidates_df = _materialize_dimension_candidates(
                table, lines, existing_df, scratch
            )
        valid_week = F.when(F.isnull("reason"), F.col("file_week"))
        already_loaded = F.col("file_week") > F.min(valid_week).over(
            Window.partitionBy(*table.key)
        )
        reasons_df = check_keys(table, candidates_df, existing_df).select(
            "file_week",
            *table.key,
            F.when(already_loaded, "already_stored")
            .otherwise(F.col("reason"))
            .alias("reason"),
        )
        if not table.is_weekly:
            # Dimension ids are expected to recur across batches, so they are not violations.
            reasons_df = reasons_df.filter(
                ~F.col("reason").eqNullSafe("already_stored")
            )
        skew_reference_df = feed if table.is_weekly else candidates_df
        validated_df = skew_safe_join(
            candidates_df, reasons_df, ["file_week", *table.key], like=skew_reference_df
        )
        return _append_valid_rows(warehouse, table, scratch.materialize(validated_df))


def _materialize_dimension_candidates(
    table: Table, lines: DataFrame, existing_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize a dimension's `offered_rows` for reuse by validation and the append.

    Most lines reference an existing id. When the new ids are few enough to broadcast, those lines
    are filtered out before staging shuffles their string columns. The id is part of the staging
    key, so the filter does not affect which of the remaining lines are staged.
    """
    new_ids_df = scratch.materialize(_find_new_ids(table, lines, existing_df))
    if can_broadcast_keys(new_ids_df):
        new_lines_df = lines.join(F.broadcast(new_ids_df), list(table.key), "left_semi")
        staged_df = scratch.materialize(stage_batch(new_lines_df, table.columns))
        # None of these ids exist in the table, so skip scanning it again.
        existing_df = existing_df.limit(0)
    else:
        staged_df = stage_batch(lines, table.columns)
    return scratch.materialize(offered_rows(table, staged_df, existing_df))


def _find_new_ids(table: Table, lines: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct ids that are in `lines` but not in `existing_df`."""
    incoming_ids_df = lines.selectExpr(*table.key, "true AS is_new")
    all_ids_df = incoming_ids_df.unionByName(
        existing_df.selectExpr(*table.key, "false AS is_new")
    )
    id_flags_df = all_ids_df.groupBy(*table.key).agg(F.every("is_new").alias("is_new"))
    return id_flags_df.filter("is_new").select(*table.key)


def _append_valid_rows(
    warehouse: Warehouse, table: Table, validated_df: DataFrame
) -> DataFrame:
    is_valid = F.isnull("reason")
    rejected_df = warehouse.set_aside(
        f"{table.name}_held_back", validated_df.filter(~is_valid)
    )
    warehouse.append(table, validated_df.filter(is_valid))
    return rejected_df
