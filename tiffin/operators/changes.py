"""Type 2 slowly changing dimension (SCD) history, built from repeated entity records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.text import comparison_key
from tiffin.operators.rows import first_per_key
from tiffin.schema import HISTORY


def build_version_history(
    history: DataFrame, id_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per id and range of weeks in which its attributes were unchanged.

    An id's weekly state comes from its first order that week. Differences in case or accents do
    not create a new version. A version is valid from `from_week` (inclusive) to `to_week`
    (exclusive), which is null for the current version.
    """
    candidate_cols = dict.fromkeys(["order_id", "delivery_id", *HISTORY.key])
    order_by = [column for column in candidate_cols if column != id_column]
    key_cols = [id_column, "week_number"]
    dated_df = history.filter("week_number IS NOT NULL").select(
        *key_cols, *order_by, *attributes
    )

    # After deduplication, each window partition has only one row per week.
    week_window = Window.partitionBy(id_column).orderBy("week_number")
    return (
        first_per_key(dated_df, key_cols, order_by)
        .withColumn("state", comparison_key(attributes))
        .withColumn("previous", F.lag("state").over(week_window))
        .filter("NOT state <=> previous")
        .select(
            id_column,
            F.row_number().over(week_window).alias("version_no"),
            F.col("week_number").alias("from_week"),
            F.lead("week_number").over(week_window).alias("to_week"),
            *attributes,
        )
    )
