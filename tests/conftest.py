from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables
from tiffin.session import build_session
from tiffin.sources.warehouse import Warehouse, create_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-database")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides the Spark config for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request) -> str:
    """Return the dataset directory for an indirect parameter: sample, large, awkward or empty."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database(spark) -> Iterator[str]:
    """Yield a unique database name and drop the database on teardown."""
    name = f"test_{uuid4().hex}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


@pytest.fixture
def warehouse(spark, database, tmp_path) -> Warehouse:
    return create_warehouse(spark, database, str(tmp_path / "warehouse"))
