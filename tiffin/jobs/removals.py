"""Deletion jobs: roll back an incorrectly loaded week or erase personal data (PII)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.constraints import is_in_weeks
from tiffin.jobs.checks import control_totals
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.rows import last_week, create_small_dataframe, union_all
from tiffin.schema import CUSTOMERS, DIMENSIONS, FACTS, HISTORY, Table
from tiffin.session import run_concurrently
from tiffin.sources.scratch import Scratch, materialize
from tiffin.sources.tables import Tables
from tiffin.sources.warehouse import Warehouse

RETENTION_WEEKS = 8

_PERSONAL_COLUMNS = ("customer_name", "email_address")

_WEEK_PARTITIONED_TABLES = (HISTORY, *FACTS)

_WITHDRAWAL_SCHEMA = (
    "table_name string, rows_removed bigint, row_count bigint, removed_id_sum decimal(38,0), "
    "id_sum decimal(38,0)"
)


class WithdrawalArchive(Tables):
    """Archived rows of one withdrawn week, stored in the `<table>_withdrawn` side tables."""

    def __init__(self, warehouse: Warehouse, week: int):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._week = week

    def read(self, table: Table) -> DataFrame:
        if not self._warehouse.has_side_table(name := f"{table.name}_withdrawn"):
            return create_small_dataframe(self.spark, [], table.schema)
        df = self._warehouse.side_table(name).filter(
            F.col("withdrawn_week") == self._week
        )
        return df.selectExpr(*table.columns)

    def add(self, table: Table, df: DataFrame) -> None:
        """Archive the rows, skipping any already archived by an interrupted run."""
        if self._warehouse.has_side_table(name := f"{table.name}_withdrawn"):
            df = df.exceptAll(self.read(table))
        self._warehouse.set_aside(
            name, df.withColumn("withdrawn_week", F.lit(self._week))
        )


def withdraw_week(warehouse: Warehouse, week: int) -> DataFrame:
    """Archive a week's rows and delete them from all five tables so the week can be reloaded.

    Deletes the week from the history and fact tables, along with dimension rows referenced only
    by that week. Dimensions are processed first so an interrupted job is safe to rerun. Returns
    each table's row count and id sum for archived and remaining rows, read back after the write.
    """
    spark = warehouse.spark
    archive = WithdrawalArchive(warehouse, week)

    def withdraw_dimension_rows(table: Table) -> None:
        key = table.id_column
        references_df = union_all(
            warehouse.read(referencing_table).select(
                key, is_in_weeks([week]).alias("goes")
            )
            for referencing_table in _WEEK_PARTITIONED_TABLES
            if key in referencing_table.columns
        )
        orphan_ids_df = (
            references_df.groupBy(key)
            .agg(F.bool_and("goes").alias("goes"))
            .filter("goes")
        )
        with Scratch(spark) as scratch:
            removed_df = scratch.materialize(
                warehouse.read(table).join(orphan_ids_df, key, "left_semi")
            )
            if not removed_df.isEmpty():
                archive.add(table, removed_df)
                warehouse.replace(
                    table, warehouse.read(table).join(removed_df, key, "left_anti")
                )

    def withdraw_partition(table: Table) -> None:
        removed_df = warehouse.read(table).filter(is_in_weeks([week]))
        if not removed_df.isEmpty():
            archive.add(table, removed_df)
            warehouse.replace(table, removed_df.filter("false"), [week])

    run_concurrently(spark, withdraw_dimension_rows, DIMENSIONS)
    run_concurrently(spark, withdraw_partition, _WEEK_PARTITIONED_TABLES)

    archived, remaining = run_concurrently(spark, control_totals, [archive, warehouse])
    report = [
        (
            n,
            archived[n].rows,
            remaining[n].rows,
            archived[n].id_sum,
            remaining[n].id_sum,
        )
        for n in remaining
    ]
    return create_small_dataframe(spark, report, _WITHDRAWAL_SCHEMA)


def erase_lapsed_customer_details(
    warehouse: Warehouse, retention_weeks: int = RETENTION_WEEKS
) -> DataFrame:
    """Null out the name and email of customers with no history row in the retention period.

    Only history partitions that still contain this PII are rewritten, so a rerun writes nothing.
    Afterwards, no current file of either table contains an erased value. The replaced files become
    obsolete, and erasure is complete only once `Warehouse.obsolete_folders` have been deleted.

    Returns one row per table and customer with the `lapsed` flag, plus `row_count`, `names_left`
    and `emails_left`, read back after the write.
    """
    if retention_weeks < 1:
        raise ValueError(
            "A retention period of less than a week would erase every customer."
        )
    recent_df = warehouse.history.filter(
        F.col("week_number") > last_week(warehouse.history) - retention_weeks
    )
    with Scratch(warehouse.spark) as scratch:
        active_df = scratch.materialize(
            recent_df.selectExpr("customer_id", "false AS lapsed").distinct()
        )

        def flag_lapsed(df: DataFrame) -> DataFrame:
            return skew_safe_join(df, active_df, ["customer_id"], "left").fillna(
                True, subset="lapsed"
            )

        def null_if_lapsed(column: str) -> Column:
            return F.when(~F.col("lapsed"), F.col(column))

        def erase_pii(table: Table) -> DataFrame:
            df = warehouse.read(table)
            pii_df = df.filter(F.coalesce(*_PERSONAL_COLUMNS).isNotNull())
            week_col = (
                F.col("week_number")
                if table.is_weekly
                else F.lit(0).alias("week_number")
            )
            to_erase_df = flag_lapsed(pii_df.select("customer_id", week_col)).filter(
                "lapsed"
            )
            weeks = [
                week
                for (week,) in to_erase_df.select("week_number").distinct().collect()
            ]
            if weeks:
                partitions = weeks if table.is_weekly else ()
                flagged_df = flag_lapsed(
                    df.filter(is_in_weeks(partitions)) if partitions else df
                )
                redacted_df = flagged_df.withColumns(
                    {name: null_if_lapsed(name) for name in _PERSONAL_COLUMNS}
                )
                warehouse.replace(table, redacted_df, partitions)
            counts_df = (
                warehouse.read(table)
                .groupBy("customer_id")
                .agg(
                    F.count("*").alias("row_count"),
                    F.count("customer_name").alias("names_left"),
                    F.count("email_address").alias("emails_left"),
                )
            )
            return counts_df.join(active_df, "customer_id", "left").selectExpr(
                f"'{table.name}' AS table_name",
                "customer_id",
                "lapsed IS NULL AS lapsed",
                *counts_df.columns[1:],
            )

        reports = run_concurrently(warehouse.spark, erase_pii, (HISTORY, CUSTOMERS))
        return materialize(union_all(reports))
