"""Permissive ingestion into all five tables: load valid lines and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.constraints import has_null_key, exceeds_max_length
from tiffin.jobs.checks import prune_by_id_range
from tiffin.jobs.loads import mark_duplicate_keys
from tiffin.operators.joins import skew_safe_join, with_size_stats
from tiffin.operators.rows import count_rows, first_per_key, union_all
from tiffin.schema import (
    DIMENSIONS,
    FACTS,
    FEED,
    HISTORY,
    FEED_ORDER_COLUMNS,
    STORED_TABLES,
    Table,
)
from tiffin.session import run_concurrently
from tiffin.sources.scratch import Scratch, materialize
from tiffin.sources.warehouse import Warehouse

_FACT_COLUMNS = tuple(
    dict.fromkeys(column for table in FACTS for column in table.columns)
)


def ingest_with_quarantine(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Load the feed's valid lines, regardless of week, and return every line's `outcome`.

    The outcome is either `loaded` or the first check that failed. Each check considers only the
    lines that passed the previous ones:

    - `null_key`: one of the four ids in the composite key is null;
    - `too_long`: a string exceeds its maximum length in one of the tables;
    - `already_stored`: the key already exists in the history table;
    - `repeat`: an earlier line has the same key;
    - `conflict`: its order or delivery attributes conflict with other lines or the existing row.

    Rejected lines are added to the `quarantine` table with all their columns and their `reason`.
    A rerun adds no rows to the five tables. The history table is written last, so a rerun also
    completes an interrupted load.
    """
    existing_dfs = prune_by_id_range(feed, warehouse)
    validated_df = _with_rejection_reasons(feed.selectExpr(*FEED.columns), existing_dfs)

    valid_df = validated_df.filter("reason IS NULL")
    quarantined_df = warehouse.set_aside(
        "quarantine", validated_df.filter("reason IS NOT NULL")
    )
    input_count, *output_counts = count_rows([feed, valid_df, quarantined_df])
    if sum(output_counts) != input_count:
        raise RuntimeError(
            f"{input_count} lines were sent, but {sum(output_counts)} are accounted for."
        )

    def append_new_rows(table: Table) -> None:
        lines = valid_df.selectExpr(*FEED_ORDER_COLUMNS, *table.columns)
        deduplicated_df = first_per_key(lines, table.key, FEED_ORDER_COLUMNS)
        warehouse.append(
            table,
            deduplicated_df.join(existing_dfs[table], table.id_column, "left_anti"),
        )

    run_concurrently(warehouse.spark, append_new_rows, (*DIMENSIONS, *FACTS))
    warehouse.append(HISTORY, valid_df)
    return validated_df.selectExpr(
        "line_id", "file_week", "coalesce(reason, 'loaded') AS outcome"
    )


def _with_rejection_reasons(
    feed: DataFrame, existing_dfs: dict[Table, DataFrame]
) -> DataFrame:
    """Add a rejection `reason` column. The feed's string columns only enter the final join."""
    reason = F.when(has_null_key(HISTORY), "null_key").when(
        exceeds_max_length(*STORED_TABLES), "too_long"
    )
    projected_df = feed.withColumn("reason", reason).selectExpr(
        *FEED_ORDER_COLUMNS, *_FACT_COLUMNS, "reason"
    )
    with Scratch(feed.sparkSession) as scratch:
        flagged_df = scratch.materialize(
            mark_duplicate_keys(projected_df, existing_dfs[HISTORY])
        )
        rejected_df = _mark_conflicts(flagged_df, existing_dfs).filter(
            "reason IS NOT NULL"
        )
        reasons_df = with_size_stats(rejected_df.select(*FEED_ORDER_COLUMNS, "reason"))
        return materialize(feed.join(reasons_df, list(FEED_ORDER_COLUMNS), "left"))


def _mark_conflicts(
    lines: DataFrame, existing_dfs: dict[Table, DataFrame]
) -> DataFrame:
    candidates_df = lines.filter("reason IS NULL")
    flagged_df = lines
    for table in FACTS:
        key = table.id_column
        version_expr = f"struct({', '.join(table.columns)}) AS version"
        conflicts_df = (
            union_all(
                df.selectExpr(key, version_expr)
                for df in (candidates_df, existing_dfs[table])
            )
            .groupBy(key)
            .agg((F.min("version") != F.max("version")).alias("disputed"))
            .filter("disputed")
        )
        flagged_df = (
            skew_safe_join(
                flagged_df,
                with_size_stats(conflicts_df),
                [key],
                "left",
                spread_by="line_id",
                like=lines,
            )
            .withColumn(
                "reason", F.expr("coalesce(reason, if(disputed, 'conflict', NULL))")
            )
            .drop("disputed")
        )
    return flagged_df
