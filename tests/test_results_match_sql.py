"""Check that each query with a SQL equivalent returns the same rows and types as DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import assert_matches_sql
from tiffin.operators import joins


def _discover_queries_with_sql(package: str) -> dict[str, tuple]:
    queries = import_module(f"tiffin.{package}.queries")
    sql = import_module(f"tiffin.{package}.duckdb_sql")
    return {
        name: (query, getattr(sql, name.upper()))
        for name, query in vars(queries).items()
        if getattr(query, "__module__", None) == queries.__name__
        and hasattr(sql, name.upper())
    }


QUERIES = (
    _discover_queries_with_sql("plans")
    | _discover_queries_with_sql("jobs")
    | _discover_queries_with_sql("streaming")
)

SORTED_REPORTS = {
    "city_revenue",
    "country_revenue",
    "customer_avg_rating",
    "customer_cancellation_rate",
    "customers_by_country",
    "employees_by_locality",
    "restaurant_revenue",
    "restaurants_by_city",
    "weekly_employee_deliveries",
    "weekly_employee_rating",
}

# Scenario name -> (dataset fixture, whether to disable broadcasts and use salted joins).
SCENARIOS = {
    "sample": ("sample_dir", False),
    "awkward": ("awkward_dir", False),
    "salted": ("awkward_dir", True),
    "empty": ("empty_dir", False),
}


@pytest.fixture(scope="module")
def salting_session(spark) -> Iterator[SparkSession]:
    """Yield a session with auto-broadcast disabled and a hot-key threshold of only a few rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "_SAMPLE_SHARE", 1.0)
        patch.setattr(joins, "_MIN_SAMPLED", 2)
        yield session


@pytest.fixture(scope="module")
def comparisons(
    spark, salting_session, request
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name)
        for fixture_name, _ in SCENARIOS.values()
    }

    def compare_with_sql(name: str, scenario: str) -> None:
        (query, sql), (fixture_name, use_salting) = QUERIES[name], SCENARIOS[scenario]
        result_df = query(
            salting_session if use_salting else spark, data_dirs[fixture_name]
        )
        assert_matches_sql(
            result_df, sql, data_dirs[fixture_name], ordered=name in SORTED_REPORTS
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["name"], params["scenario"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", SCENARIOS)
@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_sql(comparisons, name, scenario):
    comparisons[name, scenario].result()
