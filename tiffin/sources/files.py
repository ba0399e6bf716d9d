"""File system utilities for any storage that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

STREAM_OPTIONS = {
    # Split a backlog into several micro-batches to limit reprocessing after a failure.
    "maxBytesPerTrigger": 2**38,
    # By default Spark ignores a file that is a week older than the newest it has seen.
    "maxFileAge": "36500d",
}

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FileSystem:
    """Wrapper around the Hadoop file system for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under `folder` that match a glob pattern."""
        matches = (
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )
        return sorted(match.getPath().toString() for match in matches)

    def names(self, folder: str, pattern: str) -> list[str]:
        """List the names in `folder` that match a regex, fetching the listing in a single call."""
        if not self._fs.exists(self._path(folder)):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return re.findall(rf"/({pattern})[,}}]", listing)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file; fails if it exists."""
        self._fs.create(self._path(path), False).close()

    def write(self, path: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(content))

    def make_own_folder(self, path: str) -> OwnedFolder:
        """Create a new folder and return the only handle that can delete it."""
        hadoop_path = self._path(path)
        if self._fs.exists(hadoop_path):
            raise FileExistsError(path)
        self._fs.mkdirs(hadoop_path)
        return OwnedFolder(self._fs, hadoop_path)


class OwnedFolder:
    """Handle to a folder that this run created and can therefore safely delete."""

    def __init__(self, hadoop_fs, hadoop_path):
        self._fs = hadoop_fs
        self._path = hadoop_path

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new or empty folder and read it back."""
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def format_partition_folder(column: str, value: int | None) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    return path.rpartition("/")[2]


def parent(path: str) -> str:
    return path.rpartition("/")[0]
