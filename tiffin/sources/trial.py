"""Temporary warehouses for dry-running a job against an isolated copy of the tables."""

from __future__ import annotations

from collections.abc import Collection
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.constraints import is_in_weeks
from tiffin.schema import Table
from tiffin.sources.files import escape_glob
from tiffin.sources.scratch import Scratch
from tiffin.sources.tables import Tables
from tiffin.sources.warehouse import Warehouse


class ScratchWarehouse(Warehouse):
    """An empty warehouse in scratch space whose database is dropped when its `with` block exits.

    With `keep_files`, the files are retained until the application exits, so DataFrames returned
    by `publish` and `set_aside` remain readable after the block.
    """

    def __init__(self, spark: SparkSession, keep_files: bool = False):
        self._scratch = Scratch(spark)
        self._keep_files = keep_files
        super().__init__(spark, f"trial_{uuid4().hex}", self._scratch.path)

    def __enter__(self) -> Self:
        self.set_up(tables=[])
        return self

    def __exit__(self, *exc_info) -> None:
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")
        if not self._keep_files:
            self._scratch.remove()


class TrialWarehouse(ScratchWarehouse):
    """A copy-on-write clone of the stored tables.

    Cloning copies no rows, however large the tables. Whatever jobs write goes to real tables in
    scratch space, and reads see those rows together with the source's, which never change.
    """

    def __init__(self, source: Tables, keep_files: bool = False):
        super().__init__(source.spark, keep_files)
        self._source = source
        self._originals: dict[Table, DataFrame] = {}
        self._written: set[Table] = set()

    def read(self, table: Table) -> DataFrame:
        source_df = self.original_rows(table)
        return (
            source_df.unionByName(super().read(table))
            if table in self._written
            else source_df
        )

    def append(self, table: Table, df: DataFrame) -> None:
        self._prepare(table)
        super().append(table, df)

    def replace(
        self, table: Table, df: DataFrame, weeks: Collection[int | None] = ()
    ) -> None:
        if weeks:
            self._prepare(table)
        super().replace(table, df, weeks)
        self._written.add(table)
        is_retained = ~is_in_weeks(weeks) if weeks else "false"
        self._originals[table] = self.original_rows(table).filter(is_retained)

    def original_rows(self, table: Table) -> DataFrame:
        """Return the source rows that have not been replaced."""
        if table not in self._originals:
            self._originals[table] = self._source.read(table)
        return self._originals[table]

    def written_rows(self, table: Table) -> DataFrame:
        """Read the rows written to the clone directly from their Parquet files."""
        folder = self._folder(table.name)
        if table.is_weekly:
            paths = list(folder.find_newest("week_number=*").values())
        else:
            paths = [version.path for version in folder.versions()]
        reader = self.spark.read.schema(table.schema)
        if paths:
            reader = reader.option("basePath", folder.root)
        return reader.parquet(*map(escape_glob, paths)).selectExpr(*table.columns)

    def _prepare(self, table: Table) -> None:
        if table not in self._written:
            self.set_up([table])
            self._written.add(table)
