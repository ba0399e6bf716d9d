"""Read the data model's tables with their declared schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tiffin import schema
from tiffin.schema import Table
from tiffin.sources.files import (
    STREAM_OPTIONS,
    FileSystem,
    base_name,
    escape_glob,
    parent,
)


class Tables(ABC):
    """Base class for table sources, such as a folder of Parquet files or a warehouse."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, with columns in schema order."""

    @property
    def history(self) -> DataFrame:
        return self.read(schema.HISTORY)

    @property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @property
    def restaurants(self) -> DataFrame:
        return self.read(schema.RESTAURANTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def deliveries(self) -> DataFrame:
        return self.read(schema.DELIVERIES)

    @property
    def feed(self) -> DataFrame:
        """The pending batches to load."""
        return self.read(schema.FEED)


# A query's table source: either a `TableFolder` path or an existing provider.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else TableFolder(spark, source)


class TablesWithFeed(Tables):
    """Stored tables combined with an external feed, such as newly parsed dumps."""

    def __init__(self, stored_tables: Tables, feed: DataFrame):
        self.spark = stored_tables.spark
        self._stored = stored_tables
        self._feed = feed.selectExpr(*schema.FEED.columns)

    def read(self, table: Table) -> DataFrame:
        return self._feed if table is schema.FEED else self._stored.read(table)


class TableFolder(Tables):
    """A folder with one `<table name>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            escape_glob(self._table_path(table))
        )

    def create(self, table: Table, df: DataFrame) -> None:
        """Write a new table; fails if it exists."""
        rebalanced_df = df.selectExpr(*table.columns).hint(
            "rebalance", *table.partition_columns
        )
        rebalanced_df.write.partitionBy(*table.partition_columns).parquet(
            self._table_path(table)
        )

    def stream(self, table: Table) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        return stream_table(self.spark, table, self._table_path(table))

    def register(self, database: str, tables: Iterable[Table]) -> None:
        """Register the files as external tables. Dropping the tables does not delete the files."""
        fs = FileSystem(self.spark, self.path)
        for table in tables:
            self.spark.sql(
                f"CREATE EXTERNAL TABLE {database}.{table.name} ({table.schema}) "
                "USING parquet LOCATION :path",
                {"path": fs.qualify(self._table_path(table))},
            )

    @property
    def dump_lines(self) -> DataFrame:
        return self.read(schema.DUMP_LINES)

    def _table_path(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"


def stream_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Stream a table's Parquet files from `path`, which may be a folder or a single file."""
    fs = FileSystem(spark, path)
    if fs.is_file(path):
        # The streaming file source accepts only directories and glob patterns.
        path = fs.qualify(path)
        path = f"{escape_glob(parent(path))}/{{{escape_glob(base_name(path))}}}"
    return spark.readStream.schema(table.schema).options(**STREAM_OPTIONS).parquet(path)
