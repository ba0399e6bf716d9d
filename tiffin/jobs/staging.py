"""Stage feed lines as candidate rows for each target table.

A feed has the 22 record columns, `file_week` (the batch) and `line_id` (the position in the batch).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.constraints import all_not_null, is_in_batch_week
from tiffin.functions.text import comparison_key
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import first_per_key
from tiffin.schema import DIMENSIONS, FACTS, HISTORY, FEED_ORDER_COLUMNS, Table


def list_batch_weeks(feed_df: DataFrame) -> list[int]:
    """Return the feed's distinct batch weeks in ascending order."""
    return sorted(
        row.file_week for row in feed_df.select("file_week").distinct().collect()
    )


def stage_batch(
    feed_df: DataFrame, columns: Sequence[str] = HISTORY.columns
) -> DataFrame:
    """Deduplicate by batch and history key, keeping the first line and counting those skipped.

    Lines with null ids are kept so that key validation can report them. Pass fewer `columns` to
    reduce the shuffle size.
    """
    key = ["file_week", *HISTORY.key]
    lines_df = feed_df.selectExpr(
        *dict.fromkeys(["file_week", "line_id", *columns, *HISTORY.key])
    )
    return first_per_key(lines_df, key, ["line_id"], skipped_lines=F.count("*") - 1)


def get_latest_records(table: Table, feed_df: DataFrame) -> DataFrame:
    """For each id, return the table's columns from its first line in its latest batch.

    Lines with a null id are ignored, and rows with a null `file_week` have the lowest priority.
    """
    lines_df = feed_df.filter(all_not_null(table.id_column)).selectExpr(
        *FEED_ORDER_COLUMNS, *table.columns
    )
    week_col = F.col("file_week")
    return first_per_key(
        lines_df, table.key, [week_col.isNull(), -week_col.cast("bigint"), "line_id"]
    )


def has_multiple_versions(table: Table) -> Column:
    """Return an aggregate that is true if a group has multiple versions of the table's columns."""
    version = comparison_key(table.columns)
    return F.min(version) != F.max(version)


def select_candidate_lines(
    table: Table, staged_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the staged lines eligible for the table, with its columns, `file_week` and `line_id`.

    All lines are eligible for the history table. Facts take only the batch's own week, so they
    exclude late-arriving rows. Dimensions are insert-only and take only new ids.
    """
    if table in FACTS:
        staged_df = staged_df.filter(is_in_batch_week())
    lines_df = staged_df.selectExpr("file_week", *table.columns, "line_id")
    if table in DIMENSIONS:
        versions_df = _deduplicate_lines(table, lines_df)
        existing_keys_df = existing_df.select(*table.key)
        return skew_safe_join(
            versions_df,
            existing_keys_df,
            table.key,
            "left_anti",
            like=lines_df,
            may_broadcast=False,
        )
    return lines_df


def offered_rows(
    table: Table, staged_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the first line from `select_candidate_lines` for each batch and row version."""
    lines_df = select_candidate_lines(table, staged_df, existing_df)
    if table in DIMENSIONS:
        versions_df = lines_df.withColumn("version", comparison_key(table.columns))
        return first_per_key(versions_df, ["file_week", "version"], ["line_id"]).drop(
            "version"
        )
    return _deduplicate_lines(table, lines_df) if table in FACTS else lines_df


def _deduplicate_lines(table: Table, lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_week", *table.columns).agg(
        F.min("line_id").alias("line_id")
    )
