"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.files import FileSystem, materialize_parquet

# Stack of active `temporary_results` blocks, each listing the scratch folders created in it.
_active_scopes: list[list[Scratch]] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


class Scratch:
    """A unique temporary folder under the checkpoint directory.

    It is deleted when its own `with` block or an enclosing `temporary_results` block exits, or
    otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self.path = f"{get_checkpoint_dir(spark)}/tiffin-{uuid4().hex}"
        self._folder = FileSystem(spark, self.path).make_own_folder(self.path)
        self._folder.remove_on_exit()
        if _active_scopes:
            _active_scopes[-1].append(self)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._folder.remove()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute `df` once by writing it to Parquet and reading it back.

        This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the
        result only if it is small.
        """
        return materialize_parquet(df, f"{self.path}/{uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in a new `Scratch`, for data that a returned DataFrame depends on."""
    return Scratch(df.sparkSession).materialize(df)


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete, on exit, all scratch folders created by any thread within the block.

    Use this to free scratch space in long-running sessions. DataFrames created in the block must
    be written or collected before it exits.
    """
    _active_scopes.append([])
    try:
        yield
    finally:
        for scratch in _active_scopes.pop():
            scratch.remove()
