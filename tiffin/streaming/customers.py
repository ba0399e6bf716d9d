"""Maintain current customer details, which the insert-only dimension does not track."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.jobs.staging import get_latest_records
from tiffin.schema import CUSTOMERS, FEED_ORDER_COLUMNS, ddl
from tiffin.sources.versions import FULL, PATCH, Version
from tiffin.streaming.base import MaterializedStream


class CurrentCustomers(MaterializedStream):
    """Upserts each customer's details from their first record in the latest batch containing them.

    Each micro-batch is deduplicated on write, and reads deduplicate again across micro-batches, so
    late data never overwrites newer records. `source_week` identifies the selected record's feed
    batch, and is null for customers not updated since the initial load.
    """

    def start(
        self, feed_df: DataFrame, initial_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the feed stream, seeding the result from `initial_df` on first run."""
        if not self._folder.latest():
            seed_df = self._lines().unionByName(initial_df, allowMissingColumns=True)
            with self._folder.new_version(FULL, 0) as path:
                seed_df.write.parquet(f"{path}/customers")
        return self._start(
            feed_df.select(*FEED_ORDER_COLUMNS, *CUSTOMERS.columns), interval
        )

    def read(self) -> DataFrame:
        latest_df = get_latest_records(CUSTOMERS, self._lines())
        return latest_df.selectExpr(*CUSTOMERS.columns, "file_week AS source_week")

    def _lines(self, versions: Sequence[Version] | None = None) -> DataFrame:
        schema = ddl([*FEED_ORDER_COLUMNS, *CUSTOMERS.columns])
        return self._folder.read_appended("customers", schema, versions)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        with self._folder.new_version(PATCH, version) as path:
            get_latest_records(CUSTOMERS, batch_df).write.parquet(f"{path}/customers")

    def _merge(self, versions: Sequence[Version]) -> dict[str, DataFrame]:
        return {"customers": get_latest_records(CUSTOMERS, self._lines(versions))}
