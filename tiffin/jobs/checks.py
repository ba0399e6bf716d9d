"""Pre-write validation of primary keys and string lengths."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.arithmetic import id_checksum
from tiffin.functions.constraints import has_null_key, exceeds_max_length
from tiffin.jobs.staging import offered_rows
from tiffin.operators.id_ranges import IdRanges
from tiffin.operators.joins import prefilter_by_keys
from tiffin.operators.rows import union_all
from tiffin.schema import DIMENSIONS, HISTORY, STORED_TABLES, Table
from tiffin.sources.tables import Tables


class ControlTotal(NamedTuple):
    rows: int
    id_sum: Decimal


def control_totals(tables: Tables) -> dict[str, ControlTotal]:
    """Compute each stored table's row count and leading key column sum in a single job."""
    ids_df = union_all(
        tables.read(table).selectExpr(
            f"'{table.name}' AS name", f"{table.id_column} AS id"
        )
        for table in STORED_TABLES
    )
    totals = {table.name: ControlTotal(0, Decimal(0)) for table in STORED_TABLES}
    for name, *metrics in (
        ids_df.groupBy("name").agg(F.count("*"), id_checksum("id")).collect()
    ):
        totals[name] = ControlTotal(*metrics)
    return totals


def schema_violations(
    feed_df: DataFrame, tables: Iterable[Table] = STORED_TABLES
) -> DataFrame:
    """Return one row per feed line, table and column where a string exceeds the maximum length.

    Limits are per table, so the same value can be valid for one and too long for another.
    """
    tables = tuple(tables)
    length_structs = ", ".join(
        f"struct('{table.name}' AS table_name, '{column}' AS column_name, "
        f"{max_length} AS max_length, length({column}) AS actual_length)"
        for table in tables
        for column, max_length in table.widths.items()
    )
    return (
        feed_df.filter(exceeds_max_length(*tables))
        .selectExpr("line_id", f"inline(array({length_structs}))")
        .filter("actual_length > max_length")
    )


def check_keys(
    table: Table, incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return one row per batch and incoming key, with `table_name`, `offered_rows` and `reason`.

    `reason` is null if the key can be inserted. Otherwise it is the first that applies of
    `null_key`, `already_stored` and `repeated`.
    """
    if table is HISTORY:
        # Staging has already deduplicated by batch and history key.
        keys_df = incoming_df.selectExpr("file_week", *table.key, "1L AS offered_rows")
    else:
        keys_df = incoming_df.groupBy("file_week", *table.key).agg(
            F.count("*").alias("offered_rows")
        )
    if table in DIMENSIONS:
        # Incoming dimension rows already exclude existing IDs.
        keys_df = keys_df.withColumn("is_stored", F.lit(False))
    else:
        existing_keys_df = existing_df.selectExpr(*table.key, "true AS is_stored")
        keys_df = keys_df.join(existing_keys_df, list(table.key), "left")
    reason = (
        F.when(has_null_key(table), "null_key")
        .when(F.col("is_stored"), "already_stored")
        .when(F.col("offered_rows") > 1, "repeated")
    )
    return keys_df.withColumns(
        {"table_name": F.lit(table.name), "reason": reason}
    ).drop("is_stored")


def prune_by_id_range(staged_df: DataFrame, tables: Tables) -> dict[Table, DataFrame]:
    """Filter each stored table to the ID ranges of the staged rows."""
    id_ranges = IdRanges(staged_df, HISTORY.key)
    return {
        table: id_ranges.narrow(tables.read(table), table.id_column)
        for table in STORED_TABLES
    }


def key_violations(staged_df: DataFrame, tables: Tables) -> DataFrame:
    """Return the key violations each staged batch would cause in the five tables if loaded alone.

    The four ID columns hold the key and are null where they are not part of it. `staged_df` is
    read once per table, so it is best to materialize it first.
    """
    checked_keys_df = union_all(
        check_keys(
            table,
            offered_rows(table, staged_df, existing_df),
            prefilter_by_keys(existing_df, staged_df, table.key),
        )
        for table, existing_df in prune_by_id_range(staged_df, tables).items()
    )
    return checked_keys_df.filter(F.col("reason").isNotNull()).select(
        "file_week", "table_name", *HISTORY.key, "reason", "offered_rows"
    )
