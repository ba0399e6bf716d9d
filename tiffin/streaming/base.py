"""Shared base for streaming jobs: triggers and idempotent micro-batch commits.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. State is stored
in Parquet instead, where it uses no executor memory and where joins against it can split skewed
keys.

Each micro-batch writes only its new rows. Small versions are then compacted until each is more than
twice the size of all later versions combined, so n batches produce about log n directories and
rewrite each row about log n times.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.sources.scratch import Scratch
from tiffin.sources.versions import Version, VersionedFolder

# Compacting fewer versions than this is not worth the cost.
_MIN_VERSIONS_TO_MERGE = 4


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by `keys` so that lookups of a batch's keys can skip most files."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


class MaterializedStream(ABC):
    """A persisted result maintained by a streaming query, resumable from the same location.

    With a trigger `interval`, such as "5 minutes", the query keeps running. Without one, it
    processes the available data and stops.

    Micro-batch n commits version n + 1 of the result. Spark may replay the last batch after a
    restart; the batch is not reapplied if its version already exists.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Store the result at `location`, or by default in scratch space until application exit."""
        location = location or Scratch(spark).path
        self.spark = spark
        self._checkpoint = f"{location}/checkpoint"
        self._folder = VersionedFolder(spark, f"{location}/result")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def obsolete_folders(self) -> list[str]:
        """List obsolete directories from earlier runs. They are safe to delete between runs."""
        return self._folder.obsolete()

    def await_result(self, query: StreamingQuery) -> DataFrame:
        """Wait for a query started by this instance to terminate, then return the result."""
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    @abstractmethod
    def _apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the stored result and commit it as `version`."""

    def _merge(self, versions: Sequence[Version]) -> dict[str, DataFrame]:
        """Return compacted datasets that replace `versions`. Required if batches write patches."""
        raise NotImplementedError

    def _start(
        self, df: DataFrame, interval: str | None, mode: str = "append"
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = df.writeStream.option("checkpointLocation", self._checkpoint).trigger(
            **trigger
        )
        return writer.outputMode(mode).foreachBatch(self._apply_once).start()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        initial_versions = self._folder.versions()
        committed_version = initial_versions[-1].number if initial_versions else 0
        if committed_version == batch_id:
            self._apply(batch_df, batch_id + 1)
        elif committed_version != batch_id + 1:
            raise RuntimeError(
                f"{self._checkpoint} does not belong to {self._folder.root}."
            )
        self._compact()
        # Readers may still be using the versions that this batch started from.
        self._folder.discard_own_versions(
            keep=initial_versions + self._folder.versions()
        )

    def _compact(self) -> None:
        """Merge versions, starting at the oldest that is at most twice the size of all later ones."""
        versions = self._folder.versions()
        sizes = [self._folder.files.size(version.path) for version in versions]
        while len(versions) >= _MIN_VERSIONS_TO_MERGE and sizes[0] > 2 * sum(sizes[1:]):
            del versions[0], sizes[0]
        if len(versions) >= _MIN_VERSIONS_TO_MERGE:
            with self._folder.merged_version(versions) as path:
                for name, df in self._merge(versions).items():
                    df.write.parquet(f"{path}/{name}")
