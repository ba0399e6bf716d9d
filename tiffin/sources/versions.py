"""Replace stored results atomically by writing new versions instead of overwriting.

Overwriting Parquet files deletes the old data before the new data is committed. Instead, each write
goes to a new numbered folder that becomes visible only once it contains a commit marker:

    <root>/version=000001-full-3fa9c2d1/_COMMITTED
    <root>/version=000002-full-77b01e5a/            uncommitted write; ignored

A job can therefore fail at any point, and readers see either the old result or the new one. A
single writer is assumed. Versions from earlier runs are never deleted; `obsolete` lists those that
are safe to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tiffin.sources.files import (
    FileSystem,
    OwnedFolder,
    base_name,
    escape_glob,
    format_partition_folder,
)

# A full version is a complete snapshot; a patch is a delta on top of earlier versions.
FULL, PATCH = "full", "patch"

# The kind `from<n>` is a compacted patch that supersedes versions n through its own number.
_MERGED = "from"

_COMMIT_MARKER = "_COMMITTED"
_SHARD_COLUMN = "shard"


class Version(NamedTuple):
    number: int
    kind: str
    path: str

    @property
    def first(self) -> int:
        """The lowest version number that this version covers."""
        if self.kind == PATCH:
            return self.number
        return 0 if self.kind == FULL else int(self.kind.removeprefix(_MERGED))


def write_shards(df: DataFrame, shard_id: Column, path: str) -> None:
    """Write `df` partitioned by an integer shard id, for `VersionedFolder.read_shards`."""
    sharded_df = df.withColumn(_SHARD_COLUMN, shard_id).hint("rebalance", _SHARD_COLUMN)
    sharded_df.write.partitionBy(_SHARD_COLUMN).parquet(path)


class VersionedFolder:
    """A folder of numbered versions, each holding named Parquet datasets committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)
        self._written: dict[str, OwnedFolder] = {}

    def versions(self) -> list[Version]:
        """Return the active (committed and not superseded) versions, oldest first."""
        candidates = []
        for name in self.files.names(self.root, r"version=\d+-\w+-\w+"):
            number, kind, _ = name.removeprefix("version=").split("-")
            candidates.append(Version(int(number), kind, f"{self.root}/{name}"))

        active_versions: list[Version] = []
        for version in sorted(
            candidates, key=lambda version: (-version.number, version.first)
        ):
            is_needed = (
                not active_versions or version.number < active_versions[-1].first
            )
            if is_needed and self.files.is_file(f"{version.path}/{_COMMIT_MARKER}"):
                active_versions.append(version)
        return active_versions[::-1]

    def latest(self) -> Version | None:
        return max(self.versions(), default=None)

    def obsolete(self) -> list[str]:
        """Return the paths of superseded or uncommitted versions."""
        active_paths = {version.path for version in self.versions()}
        return [
            path
            for path in self.files.find(self.root, "version=*")
            if path not in active_paths
        ]

    @contextmanager
    def new_version(self, kind: str = FULL, number: int | None = None) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        path = f"{self.root}/version={number:06d}-{kind}-{uuid4().hex[:8]}"
        self._written[path] = self.files.make_own_folder(path)
        yield path
        self.files.touch(f"{path}/{_COMMIT_MARKER}")

    def merged_version(
        self, versions: Sequence[Version]
    ) -> AbstractContextManager[str]:
        """Like `new_version`, for a compacted version that supersedes the most recent `versions`."""
        return self.new_version(f"{_MERGED}{versions[0].first}", versions[-1].number)

    def discard_own_versions(self, keep: Iterable[Version]) -> None:
        """Delete the versions written by this instance, except those in `keep`."""
        for path in self._written.keys() - {version.path for version in keep}:
            self._written.pop(path).remove()

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a dataset's latest snapshot. With `schema`, a missing dataset reads as empty."""
        latest = self.latest()
        return self._read(self.files.find(latest.path, name) if latest else [], schema)

    def read_appended(
        self, name: str, schema: str, versions: Sequence[Version] | None = None
    ) -> DataFrame:
        """Read an append-only dataset across all active versions, or only the given ones."""
        return self._read(self.find(name, versions), schema)

    def read_shards(
        self, name: str, schema: str, shards: Iterable[int | None] | None = None
    ) -> DataFrame:
        """Read the latest version of each shard of a dataset, optionally limited to `shards`."""
        shard_paths = self.find_newest(f"{name}/{_SHARD_COLUMN}=*")
        requested = (
            shard_paths
            if shards is None
            else [format_partition_folder(_SHARD_COLUMN, s) for s in shards]
        )
        return self._read(
            [shard_paths[folder] for folder in requested if folder in shard_paths],
            schema,
        )

    def find(
        self, pattern: str, versions: Sequence[Version] | None = None
    ) -> list[str]:
        """Return the paths matching a glob in the active or given versions, oldest version first."""
        versions = self.versions() if versions is None else versions
        return [
            path
            for version in versions
            for path in self.files.find(version.path, pattern)
        ]

    def find_newest(self, pattern: str) -> dict[str, str]:
        """Map each matching folder name to its path in the latest version that contains it."""
        return {base_name(path): path for path in self.find(pattern)}

    def _read(self, paths: list[str], schema: str | None) -> DataFrame:
        if not paths and not schema:
            raise FileNotFoundError(
                f"Nothing of that name has been written to {self.root}."
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(escape_glob, paths))
