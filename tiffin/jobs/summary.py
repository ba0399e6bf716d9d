"""A persisted restaurant-by-week revenue summary, updated incrementally from feed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import rules
from tiffin.functions.constraints import has_null_key
from tiffin.jobs.staging import list_batch_weeks
from tiffin.operators.id_ranges import filter_by_id_ranges
from tiffin.operators.rows import first_per_key
from tiffin.schema import HISTORY, FEED_ORDER_COLUMNS, ddl
from tiffin.sources.files import materialize_parquet
from tiffin.sources.versions import PATCH, VersionedFolder, write_shards

_SCHEMA = (
    "restaurant_id bigint, week_number int, delivery_count bigint, revenue bigint, "
    "last_file_week int"
)


class RevenueSummary:
    """Delivery count and revenue per restaurant and week, always equal to a full recomputation.

    Totals are committed together with the keys of the processed lines, so updates are idempotent:
    a line is never double-counted, even if it is resent in a later batch or a batch is replayed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = VersionedFolder(spark, location)

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def read(self) -> DataFrame:
        """Return the summary; `last_file_week` is the latest batch that contributed to a row."""
        return self._folder.read_shards("totals", _SCHEMA)

    def build(self, history_df: DataFrame) -> None:
        """Rebuild the summary from the full history."""
        df = history_df.withColumns(
            {"revenue": rules.revenue(), "file_week": F.expr("int(NULL)")}
        )
        with self._folder.new_version() as path:
            history_df.select(*HISTORY.key).write.parquet(f"{path}/counted")
            _write_totals(_to_summary_deltas(df), path)

    def apply_batches(self, feed_df: DataFrame) -> None:
        """Apply each feed batch in chronological order."""
        for week in list_batch_weeks(feed_df):
            self.apply(feed_df.filter(F.col("file_week") == week))

    def apply(self, batch_df: DataFrame) -> None:
        """Add the first line of each unprocessed key, rewriting only the affected weeks.

        Late-arriving lines count towards their own week. Lines with a null id are ignored.
        """
        key = list(HISTORY.key)
        lines_df = batch_df.filter(~has_null_key(HISTORY)).select(
            *key, *FEED_ORDER_COLUMNS, "week_number", rules.revenue().alias("revenue")
        )
        processed_keys_df = filter_by_id_ranges(
            self._folder.read_appended("counted", ddl(key)), lines_df, key[0]
        )
        new_df = first_per_key(lines_df, key, FEED_ORDER_COLUMNS).join(
            processed_keys_df, key, "left_anti"
        )

        with self._folder.new_version(PATCH) as path:
            new_df = materialize_parquet(new_df, f"{path}/counted")
            weeks = [
                week for (week,) in new_df.select("week_number").distinct().collect()
            ]
            existing_df = self._folder.read_shards("totals", _SCHEMA, weeks)
            _write_totals(existing_df.unionByName(_to_summary_deltas(new_df)), path)


def _to_summary_deltas(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "restaurant_id",
        "week_number",
        "1L AS delivery_count",
        "revenue",
        "file_week AS last_file_week",
    )


def _write_totals(partial_totals_df: DataFrame, path: str) -> None:
    totals_df = partial_totals_df.groupBy("restaurant_id", "week_number").agg(
        F.sum("delivery_count").alias("delivery_count"),
        F.sum("revenue").alias("revenue"),
        F.max("last_file_week").alias("last_file_week"),
    )
    write_shards(totals_df, F.col("week_number"), f"{path}/totals")
