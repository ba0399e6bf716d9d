"""The warehouse: a catalog database of external Parquet tables.

The history table and both fact tables are partitioned by week. Each table is stored in a
`VersionedFolder`, so a reset or replace only points the catalog at a new folder and deletes no
files. The folders are the source of truth: opening the warehouse syncs the catalog with them, even
in a new session.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.schema import FACTS, HISTORY, STORED_TABLES, Table
from tiffin.session import run_concurrently
from tiffin.sources.catalog import Database
from tiffin.sources.files import (
    FileSystem,
    base_name,
    escape_glob,
    parent,
    format_partition_folder,
    materialize_parquet,
)
from tiffin.sources.tables import Tables
from tiffin.sources.versions import FULL, PATCH, VersionedFolder

# Placeholder for the database name in persisted SQL, since the name can differ between sessions.
DATABASE_PLACEHOLDER = "<database>"

_DEFINITIONS = "_definitions"
_STATEMENTS_FILE = "statements.json"

_WEEK_COLUMN = "week_number"

# Join key of the two fact tables, also used for optional bucketing.
_BUCKET_COLUMN = "order_id"


def create_warehouse(
    spark: SparkSession,
    database: str,
    location: str,
    reset: bool = False,
    buckets: int = 0,
) -> Warehouse:
    """Create the database and its five tables, or open them if they exist.

    Existing data is preserved unless `reset` is set, which recreates the tables empty.

    With `buckets`, orders and deliveries are bucketed by order id into that many buckets, so
    reports join them without a shuffle. Bucketing can be set only when a location is initialized.
    """
    warehouse = Warehouse(spark, database, location)
    if buckets and buckets != warehouse.buckets:
        warehouse.choose_buckets(buckets)
    warehouse.set_up(STORED_TABLES, reset)
    return warehouse


def open_warehouse(spark: SparkSession, database: str, location: str) -> Warehouse:
    """Open an existing warehouse and restore its side tables, views and functions."""
    if not Warehouse(spark, database, location).exists():
        raise FileNotFoundError(f"No warehouse has been set up in {location}.")
    warehouse = create_warehouse(spark, database, location)
    warehouse.restore_published()
    return warehouse


class Warehouse(Tables):
    """Reads and writes of the stored tables. Keys and widths are the loads' concern."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self._files = FileSystem(spark, location)
        self.location = self._files.qualify(location)
        self._catalog = Database(spark, database, self.location)
        markers = self._files.find(self.location, "_buckets=*")
        self.buckets = int(markers[0].rpartition("=")[2]) if markers else 0

    def exists(self) -> bool:
        return bool(self._folder(HISTORY.name).versions())

    def choose_buckets(self, buckets: int) -> None:
        if self.buckets or self.exists():
            raise ValueError(
                f"{self.location} has been set up with {self.buckets} buckets."
            )
        self._files.touch(f"{self.location}/_buckets={buckets}")
        self.buckets = buckets

    def set_up(self, tables: Iterable[Table], reset: bool = False) -> None:
        """Create the database and tables if missing. With `reset`, recreate the tables empty."""
        self._catalog.create()
        for table in tables:
            folder = self._folder(table.name)
            if reset or not folder.versions():
                with folder.new_version():
                    pass
            self._register(table)

    def sql_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def read(self, table: Table) -> DataFrame:
        if table not in STORED_TABLES:
            raise ValueError(
                f"A warehouse holds no {table.name}; that comes from dumps."
            )
        return self.spark.table(self.sql_name(table.name)).selectExpr(*table.columns)

    def primary_key(self, table: Table) -> list[str]:
        """Return the primary key columns recorded in the catalog."""
        return self._catalog.primary_key(table.name)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name and ignoring extra columns."""
        self._catalog.insert(table.name, self._gathered(table, df))

    def move_in(self, source: Tables) -> None:
        """Copy all rows from `source` into the five empty tables, without validation."""
        if any(self._folder(table.name).find("[^._]*") for table in STORED_TABLES):
            raise ValueError(
                f"The tables in {self.location} are in use; reset them first."
            )
        run_concurrently(
            self.spark,
            lambda table: self.append(table, source.read(table)),
            STORED_TABLES,
        )

    def replace(
        self, table: Table, df: DataFrame, weeks: Collection[int | None] = ()
    ) -> None:
        """Atomically replace the given week partitions, or the whole table if none are given.

        The new rows must belong to those weeks, and may be derived from the existing rows. A listed
        week with no new rows becomes empty.
        """
        with self._folder(table.name).new_version(PATCH if weeks else FULL) as path:
            with self._catalog.draft(
                table.schema, path, self._layout(table)
            ) as staging_table:
                self._catalog.insert(staging_table, self._gathered(table, df))
            for week in weeks:
                self._files.make_folder(
                    f"{path}/{format_partition_folder(_WEEK_COLUMN, week)}"
                )
        self._register(table)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a side table and return the written rows."""
        with self._side_folder(name).new_version() as path:
            written_df = materialize_parquet(df, path)
        self._register_side_table(name, written_df)
        return written_df

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a side table that retains all runs, and return the rows written by this run.

        The table's `version` column identifies each run and sorts from oldest to newest.
        """
        with self._side_folder(name).new_version(PATCH) as path:
            written_df = materialize_parquet(df, path)
        self._register_side_table(name, written_df)
        return written_df

    def side_table(self, name: str) -> DataFrame:
        """Read a table written by `publish` or `set_aside` in this or an earlier session."""
        paths = [
            escape_glob(version.path) for version in self._side_folder(name).versions()
        ]
        if not paths:
            raise FileNotFoundError(f"{self.location} has no table {name}.")
        return self.spark.read.parquet(*paths)

    def has_side_table(self, name: str) -> bool:
        return bool(self._side_folder(name).versions())

    def define(self, statements: Sequence[str], arguments: Mapping[str, str]) -> None:
        """Run and persist view and function DDL, where `DATABASE_PLACEHOLDER` names the database."""
        content = json.dumps(
            {"statements": statements, "arguments": arguments}, indent=2
        )
        with self._folder(_DEFINITIONS).new_version() as path:
            self._files.write(f"{path}/{_STATEMENTS_FILE}", content.encode())
            self._run_definitions(path)

    def restore_published(self) -> None:
        """Register the side tables, views and functions from earlier sessions in the catalog."""
        for name in self._folder_names() - {
            _DEFINITIONS,
            *(t.name for t in STORED_TABLES),
        }:
            if self.has_side_table(name):
                self._register_side_table(name, self.side_table(name))
        if definitions := self._folder(_DEFINITIONS).latest():
            self._run_definitions(definitions.path)

    def obsolete_folders(self) -> list[str]:
        """List folders that no table references. They are safe to delete when no job is running."""
        obsolete = []
        for folder in map(self._folder, sorted(self._folder_names())):
            active_partitions = set(folder.find_newest(f"{_WEEK_COLUMN}=*").values())
            obsolete += folder.obsolete() + sorted(
                set(folder.find(f"{_WEEK_COLUMN}=*")) - active_partitions
            )
        return obsolete

    def _run_definitions(self, path: str) -> None:
        definitions = json.loads(self._files.read(f"{path}/{_STATEMENTS_FILE}"))
        for statement in definitions["statements"]:
            self.spark.sql(
                statement.replace(DATABASE_PLACEHOLDER, self.database),
                definitions["arguments"],
            )

    def _register_side_table(self, name: str, df: DataFrame) -> None:
        folder = self._side_folder(name)
        schema = df.schema.toDDL()
        versions = folder.versions()
        if versions[-1].kind == FULL:
            self._catalog.register(name, schema, versions[-1].path)
        else:
            layout = "PARTITIONED BY (version)"
            self._catalog.register(
                name, f"{schema}, version string", folder.root, layout
            )
            self._catalog.place_partitions(name, [version.path for version in versions])

    def _folder_names(self) -> set[str]:
        return {
            base_name(parent(path))
            for path in self._files.find(self.location, "*/version=*")
        }

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/{name}")

    def _side_folder(self, name: str) -> VersionedFolder:
        if any(name == table.name for table in STORED_TABLES):
            raise ValueError(f"{name} is one of the five stored tables.")
        return self._folder(name)

    def _is_bucketed(self, table: Table) -> bool:
        return self.buckets > 0 and table in FACTS

    def _layout(self, table: Table) -> str:
        layout = f"PARTITIONED BY ({_WEEK_COLUMN})" if table.is_weekly else ""
        if self._is_bucketed(table):
            layout += f" CLUSTERED BY ({_BUCKET_COLUMN}) INTO {self.buckets} BUCKETS"
        return layout

    def _gathered(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance `df` for evenly sized output files, splitting skewed weeks across tasks."""
        df = df.selectExpr(*table.columns)
        if not self._is_bucketed(table):
            return df.hint("rebalance", *table.partition_columns)
        bucket = F.pmod(F.hash(_BUCKET_COLUMN), self.buckets)
        return (
            df.withColumn("bucket", bucket)
            .hint("rebalance", _WEEK_COLUMN, "bucket")
            .drop("bucket")
        )

    def _register(self, table: Table) -> None:
        """Register the table's base version and any week partitions replaced since."""
        folder = self._folder(table.name)
        base_path = folder.versions()[0].path
        self._catalog.register(
            table.name, table.schema, base_path, self._layout(table), table.key
        )
        self._catalog.place_partitions(
            table.name, folder.find_newest(f"{_WEEK_COLUMN}=*").values()
        )
