"""Streaming ingestion of CSV dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.arithmetic import sum_or_zero
from tiffin.operators.rows import union_all
from tiffin.schema import ddl
from tiffin.sources import dumps
from tiffin.sources.scratch import Scratch
from tiffin.sources.versions import PATCH, Version
from tiffin.streaming.base import MaterializedStream

# Output table columns for each line type.
_COLUMNS_BY_LINE_TYPE = {
    "record": dumps.RECORD_COLUMNS,
    "malformed": dumps.MALFORMED_COLUMNS,
    "skipped": ("file_name", "line_no"),
}

# Each micro-batch of files gets its own line ID range, so IDs increase in arrival order.
_IDS_PER_BATCH = 10**11


class DumpLanding(MaterializedStream):
    """Routes incoming dump lines to a landing or quarantine table with exactly-once semantics.

    Each micro-batch is parsed once and committed to both tables atomically.
    """

    _watched_folder: str | None = None

    def start(
        self, dump_lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw lines with their file name, week and line number."""
        return self._start(dump_lines_df, interval)

    def watch(self, folder: str, interval: str | None = None) -> StreamingQuery:
        """Start ingesting CSV files arriving under `folder`. Files must be added atomically."""
        self._watched_folder = folder
        return self._start(dumps.stream_file_text(self.spark, folder), interval)

    def landed(self) -> DataFrame:
        """Return the well-formed lines as typed records."""
        return self._lines("record")

    def quarantined(self) -> DataFrame:
        """Return the raw malformed lines with their file name, line number and rejection reason."""
        return self._lines("malformed")

    def read(self) -> DataFrame:
        """Return per-file line counts by type, with the landed order cost as a control total."""
        lines_df = union_all(
            self._lines(kind).withColumn("kind", F.lit(kind))
            for kind in _COLUMNS_BY_LINE_TYPE
        )
        kind = F.col("kind")
        return lines_df.groupBy("file_name").agg(
            F.count_if(kind == "record").alias("landed_lines"),
            F.count_if(kind == "malformed").alias("quarantined_lines"),
            F.count_if(kind == "skipped").alias("skipped_lines"),
            sum_or_zero("order_cost").alias("cost_sum"),
        )

    def _lines(self, kind: str, versions: Sequence[Version] | None = None) -> DataFrame:
        return self._folder.read_appended(
            f"lines/kind={kind}", ddl(_COLUMNS_BY_LINE_TYPE[kind]), versions
        )

    def _merge(self, versions: Sequence[Version]) -> dict[str, DataFrame]:
        return {
            f"lines/kind={kind}": self._lines(kind, versions)
            for kind in _COLUMNS_BY_LINE_TYPE
        }

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        columns = dict.fromkeys(
            column for columns in _COLUMNS_BY_LINE_TYPE.values() for column in columns
        )
        with Scratch(self.spark) as scratch, self._folder.new_version(
            PATCH, version
        ) as path:
            if self._watched_folder:
                lines_df = dumps.parse_file_text(
                    batch_df, self._watched_folder, scratch
                ).lines
                lines_df = lines_df.withColumn(
                    "line_id", F.col("line_id") + version * _IDS_PER_BATCH
                )
            else:
                lines_df = dumps.parse_dump(batch_df).lines
            lines_df.selectExpr("kind", *columns).write.parquet(
                f"{path}/lines", partitionBy="kind"
            )
