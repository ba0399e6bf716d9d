"""Spark SQL catalog operations for a database of external Parquet tables."""

from __future__ import annotations

import re
import secrets
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.files import NULL_PARTITION, base_name, parent

# Table properties that store the primary key columns and the registered table location.
_KEY_PROPERTY = "primary_key"
_PATH_PROPERTY = "registered_path"

# Inserts with the same attempt id share a staging directory, and Hadoop commits everything in it,
# including files left by a killed application. Each insert therefore uses its own attempt id.
_JOB_ATTEMPT_ID_OPTION = "mapreduce.job.application.attempt.id"


class Database:
    """A catalog database whose tables are stored under `<location>/<table name>`.

    The tables are external, so dropping a table or the database does not delete the data files.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"Not a plain database name: {name!r}")
        self.spark = spark
        self.name = name
        self.location = location

    def create(self) -> None:
        path = f"{self.location}/_database"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :path", {"path": path}
        )

    def register(
        self,
        table: str,
        schema: str,
        path: str,
        layout: str = "",
        key: Iterable[str] = (),
    ) -> None:
        """Register an external table at `path`. Raise rather than replace an unrelated table."""
        name = f"{self.name}.{table}"
        if self.spark.catalog.tableExists(name):
            registered_path = self._properties(table).get(_PATH_PROPERTY, "")
            if registered_path == path:
                self.spark.catalog.refreshTable(name)
                return
            if not registered_path.startswith(f"{self.location}/{table}/"):
                raise ValueError(f"{name} exists and is not stored in {self.location}.")
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {name} ({schema}) USING parquet {layout} LOCATION :path "
            f"TBLPROPERTIES ('{_PATH_PROPERTY}' = :path, '{_KEY_PROPERTY}' = :key)",
            {"path": path, "key": ",".join(key)},
        )

    @contextmanager
    def draft(self, schema: str, path: str, layout: str) -> Iterator[str]:
        """Register a staging table at `path`, yield its name and drop it on exit."""
        table = f"draft_{uuid4().hex}"
        self.register(table, schema, path, layout)
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {self.name}.{table}")

    def place_partitions(self, table: str, paths: Collection[str]) -> None:
        """Register `<column>=<value>` directories as partitions, even outside the table path."""
        if not paths:
            return
        alter = f"ALTER TABLE {self.name}.{table}"
        self.spark.sql(
            f"{alter} ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, paths))}"
        )
        table_path = self._properties(table)[_PATH_PROPERTY]
        for path in paths:
            if parent(path) != table_path:
                self.spark.sql(
                    f"{alter} {_format_partition_spec(path)} SET LOCATION :path",
                    {"path": path},
                )

    def insert(self, table: str, df: DataFrame) -> None:
        """Append `df` to the table, matching columns by name."""
        options = f"'{_JOB_ATTEMPT_ID_OPTION}' = '{secrets.randbits(31)}'"
        statement = (
            f"INSERT INTO {self.name}.{table} WITH ({options}) BY NAME TABLE {{rows}}"
        )
        self.spark.sql(statement, rows=df)

    def primary_key(self, table: str) -> list[str]:
        return self._properties(table)[_KEY_PROPERTY].split(",")

    def _properties(self, table: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}.{table}").collect())


def _format_partition_spec(path: str) -> str:
    column, _, value = base_name(path).partition("=")
    return (
        f"PARTITION ({column} = {'NULL' if value == NULL_PARTITION else repr(value)})"
    )
