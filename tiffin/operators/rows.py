"""Helpers to create, union, count and deduplicate DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows(dfs: Sequence[DataFrame]) -> list[int]:
    """Return the row count of each DataFrame using a single query."""
    tagged_df = union_all(
        df.selectExpr(f"{index} AS part") for index, df in enumerate(dfs)
    )
    counts = dict(tagged_df.groupBy("part").count().collect())
    return [counts.get(index, 0) for index in range(len(dfs))]


def last_week(df: DataFrame) -> int:
    """Return the maximum week number, or 0 if there is none."""
    return df.agg(F.max("week_number")).first()[0] or 0


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate to the first row per key, with optional aggregates over all of the key's rows.

    `order_by` is ascending with nulls first; null keys compare equal. This uses an aggregation
    rather than a window, so hot keys are partially aggregated in each task before the shuffle.
    """
    columns = df.columns
    non_key_sql = ", ".join(
        f"`{column}`" for column in columns if column not in key_cols
    )
    first_row = F.min_by(F.expr(f"struct({non_key_sql})"), F.struct(*order_by)).alias(
        "_first"
    )
    grouped_df = df.groupBy(*key_cols).agg(
        first_row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    select_exprs = (
        f"`{column}`" if column in key_cols else f"_first.`{column}`"
        for column in columns
    )
    return grouped_df.selectExpr(*select_exprs, *aggregates)
