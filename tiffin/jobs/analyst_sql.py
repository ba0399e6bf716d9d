"""Run an analyst's SQL script against an existing warehouse."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.files import materialize_parquet
from tiffin.sources.versions import VersionedFolder
from tiffin.sources.warehouse import open_warehouse

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""


class StatementFailed(Exception):
    """Raised when a statement in a script fails. Subsequent statements are not run."""

    def __init__(self, number: int, statement: str, cause: Exception):
        self.number = number
        self.statement = statement
        super().__init__(f"Statement {number} failed:\n{statement}\n{cause}")


def run_analyst_sql(
    spark: SparkSession,
    location: str,
    script: str,
    output_path: str,
    database: str = "tiffin",
) -> dict[int, DataFrame]:
    """Open the warehouse at `location` and run the script's statements in order.

    The script runs in an isolated session where tables, side tables, views and rule functions
    resolve by unqualified name. The full result of statement n (1-based) is written as
    `statement_<n>`; see `publish.read_report`. The previous run's results are replaced only if
    every statement succeeds. Returns the materialized results, keyed by statement number.
    """
    session = _create_isolated_session(spark)
    open_warehouse(session, database, location)
    session.catalog.setCurrentDatabase(database)

    results = {}
    with VersionedFolder(spark, output_path).new_version() as path:
        for number, statement in enumerate(split_statements(script), 1):
            try:
                if (df := session.sql(statement)).columns:
                    results[number] = materialize_parquet(
                        _make_parquet_compatible(df), f"{path}/statement_{number}"
                    )
            except (PySparkException, Py4JJavaError) as error:
                raise StatementFailed(number, statement, error) from error
    return results


def split_statements(script: str) -> list[str]:
    """Split on semicolons outside quotes and comments, dropping blank and comment-only parts."""
    parts = re.findall(
        rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", script, re.DOTALL
    )
    return [
        part.strip()
        for part in parts
        if re.sub(_COMMENT_PATTERN, "", part, flags=re.DOTALL).strip()
    ]


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config but its own current database and temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names and cast void columns to string; Parquet supports neither."""
    lowercase_names = [name.lower() for name in df.columns]
    unique_names = (
        name if lowercase_names.index(name.lower()) == index else f"{name}_{index + 1}"
        for index, name in enumerate(df.columns)
    )
    renamed_df = df.toDF(*unique_names)
    void_columns = [
        name for name, data_type in renamed_df.dtypes if data_type == "void"
    ]
    return renamed_df.withColumns(
        {name: F.lit(None).cast("string") for name in void_columns}
    )
