"""Case- and accent-insensitive grouping and standardisation of names.

The canonical spelling of a name is its smallest variant in code-point order, so labels do not
depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.text import collate_text
from tiffin.operators.joins import skew_safe_join, with_size_stats


def aggregate_by_name(
    df: DataFrame, name_column: str, within: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute additive aggregates (sums and counts) per name, ignoring case and accents.

    Rows are pre-aggregated by exact spelling, so the slow collation is applied to only one row per
    spelling.
    """
    partial_totals = df.groupBy(*within, name_column).agg(
        *(agg.alias(alias) for alias, agg in aggregates.items())
    )
    return (
        partial_totals.groupBy(*within, collate_text(name_column).alias("_name"))
        .agg(
            F.min(name_column).alias(name_column),
            *(F.sum(alias).alias(alias) for alias in aggregates),
        )
        .drop("_name")
    )


def standardise_spelling(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each value in `columns` with its canonical spelling within that column.

    Only non-canonical spellings are joined back, so the lookup stays small even with many names.
    """
    result = df
    for column in columns:
        canonical = F.min(column).over(Window.partitionBy(collate_text(column)))
        spellings = df.select(column).distinct().withColumn("_standard", canonical)
        replacements = with_size_stats(spellings.filter(f"{column} != _standard"))
        result = skew_safe_join(result, replacements, [column], "left", like=df)
        result = result.withColumn(column, F.coalesce("_standard", column)).select(
            *df.columns
        )
    return result
