"""Exact running totals and ranks for groups too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.joins import join_null_safe
from tiffin.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<measure>` (including the current row) and `total_<measure>` per group.

    A plain window would sort a whole group in one task. Instead, rows are split into similarly
    sized range partitions, each summed independently and offset by the totals of the preceding
    ones. `order_by` must be unique within each group, and the measures must be non-null.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_key = [*within, "_range"]

    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*range_key)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .select(
            *range_key,
            *(F.sum(m).over(preceding_window).alias(f"running_{m}") for m in measures),
            *(F.sum(m).over(group_window).alias(f"total_{m}") for m in measures),
        )
    )

    running_window = Window.partitionBy(*range_key).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        f"running_{m}": F.zeroifnull(f"running_{m}") + F.sum(m).over(running_window)
        for m in measures
    }
    return (
        join_null_safe(partitioned_df, offsets, range_key)
        .withColumns(running_cols)
        .drop("_range")
    )


def count_smaller(
    df: DataFrame, value_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count the rows below each distinct value (`smaller`) and in its group (`group_rows`).

    Ties are aggregated first, so even a heavily skewed value produces only one row.
    """
    histogram = df.groupBy(*within, value_column).agg(F.count("*").alias("rows"))
    return with_running_totals(
        histogram, [F.col(value_column)], ["rows"], within
    ).select(
        *within,
        value_column,
        (F.col("running_rows") - F.col("rows")).alias("smaller"),
        F.col("total_rows").alias("group_rows"),
    )
